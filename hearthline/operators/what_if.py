"""What-if analysis for lots: small grid searches, single-setting changes and response surfaces.

All lots share the same small set of variants, so each row gets one array of predictions and the
best variant is selected within the row. This avoids shuffling a row per variant.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame

from hearthline.functions import model_columns
from hearthline.functions.ensemble import Model
from hearthline.functions.model_columns import Bounds
from hearthline.functions.sql import literal, unpack_array
from hearthline.operators.distribution import repartition_if_needed
from hearthline.operators.features import collect_feature_medians, observed_bounds
from hearthline.operators.formulas import with_derived_features

# Predictions within this tolerance are ties: they differ only by floating-point summation order.
TIE_TOLERANCE = 1e-12
IMPROVEMENT_EXPR = "baseline_prediction - predicted_defect_rate AS improvement"
OUTCOME_COLUMNS = ("predicted_defect_rate", "baseline_prediction", "improvement")

MAX_VARIANTS = 100_000


def levels(bounds: tuple[float, float], count: int) -> list[float]:
    """Return ``count`` evenly spaced values from the lower to the upper bound, inclusive."""
    lo, hi = bounds
    return [lo + k * (hi - lo) / (count - 1) for k in range(count)]


def grid_search(
    base_df: DataFrame, model: Model, bounds: Bounds, n_levels: int = 5
) -> DataFrame:
    """Find each lot's best point on a full grid over ``bounds``; ties go to the lowest values."""
    if n_levels ** len(bounds) > MAX_VARIANTS:
        raise ValueError(
            f"at most {MAX_VARIANTS:,} points are listed; see operators.branching"
        )
    points = list(
        product(*(levels(interval, n_levels) for interval in bounds.values()))
    )
    best_df = _with_best_variant(
        base_df, model, [dict(zip(bounds, point)) for point in points]
    )
    return best_df.selectExpr(
        "lot_no", *OUTCOME_COLUMNS, f"{literal(points)}[slot] AS point"
    ).selectExpr("* EXCEPT (point)", *unpack_array("point", bounds))


def find_best_single_change(
    base_df: DataFrame, model: Model, bounds: Bounds, n_levels: int = 11
) -> DataFrame:
    """Find each lot's best single-setting change, breaking ties by name and then by lowest level."""
    if not bounds:
        raise ValueError("no setting has a train range")
    settings = sorted(bounds)
    changes = [
        (name, level) for name in settings for level in levels(bounds[name], n_levels)
    ]
    return _with_best_variant(
        base_df, model, [dict([change]) for change in changes]
    ).selectExpr(
        "lot_no",
        f"{literal(settings)}[slot DIV {n_levels}] AS feature",
        f"{model_columns.feature_array_expr(model, settings)}[slot DIV {n_levels}] AS current_value",
        f"{literal([level for _, level in changes])}[slot] AS new_value",
        *OUTCOME_COLUMNS,
    )


def response_surface(
    df: DataFrame, model: Model, feature_a: str, feature_b: str, grid_size: int = 40
) -> DataFrame:
    """Predict on a grid over the ranges of two features, holding all others at their medians."""
    df = with_derived_features(df.drop(*model.formulas), model.formulas)
    medians = collect_feature_medians(df, model.features)
    bounds = observed_bounds(df, [feature_a, feature_b])

    def build_axis_expr(feature: str, index_col: str) -> str:
        if feature not in bounds:
            return "double(NULL)"
        return f"{literal(levels(bounds[feature], grid_size))}[{index_col}]"

    feature_exprs = {
        name: f"double({literal(median)})" for name, median in medians.items()
    }
    feature_exprs |= {
        feature_a: build_axis_expr(feature_a, "i"),
        feature_b: build_axis_expr(feature_b, "j"),
    }
    return (
        df.sparkSession.range(0, grid_size * grid_size, 1, 1)
        .selectExpr(f"int(id DIV {grid_size}) AS i", f"int(id % {grid_size}) AS j")
        .withColumn(
            "predicted",
            model_columns.prediction_column(model._replace(formulas=feature_exprs)),
        )
        .selectExpr(
            "i",
            "j",
            f"{literal(feature_a)} AS feature_a",
            f"{literal(feature_b)} AS feature_b",
            f"{feature_exprs[feature_a]} AS value_a",
            f"{feature_exprs[feature_b]} AS value_b",
            "predicted AS predicted_defect_rate",
        )
    )


def _with_variant_predictions(
    base_df: DataFrame, model: Model, variants: Sequence[Mapping]
) -> DataFrame:
    """Add ``baseline_prediction`` and a ``predictions`` array with one element per variant."""
    return (
        repartition_if_needed(base_df)
        .withColumn("scores", model_columns.variant_predictions(model, variants))
        .selectExpr(
            "* EXCEPT (scores)",
            "scores[0] AS baseline_prediction",
            f"slice(scores, 2, {len(variants)}) AS predictions",
        )
    )


def _with_best_variant(
    base_df: DataFrame, model: Model, variants: Sequence[Mapping]
) -> DataFrame:
    """Add the index (``slot``) and outcome of the first variant tied for the lowest prediction."""
    best_index_expr = f"array_position(transform(predictions, p -> p <= lowest + {TIE_TOLERANCE}), true) - 1"
    return (
        _with_variant_predictions(base_df, model, variants)
        .selectExpr("*", "explode(array(array_min(predictions))) AS lowest")
        .selectExpr("*", f"{best_index_expr} AS slot")
        .selectExpr("*", "predictions[slot] AS predicted_defect_rate")
        .selectExpr("*", IMPROVEMENT_EXPR)
    )
