"""Feature attribution for the predicted defect rate, globally and per lot.

``with_shap_values`` adds one array of Shapley values per row. The other operators aggregate those
arrays before unpivoting them, so a shuffle carries one row per lot rather than per lot and feature.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from hearthline.functions import model_columns, shapley
from hearthline.functions.ensemble import Model
from hearthline.functions.sql import array_expr, to_columns, literal, unpivot_arrays
from hearthline.operators.distribution import repartition_if_needed
from hearthline.operators.ranking import with_rank

_IMPORTANCE_ORDER = "mean_abs_phi DESC, feature"


def with_shap_values(df: DataFrame, model: Model) -> DataFrame:
    """Add ``phis``, an array with the Shapley value of each model feature."""
    return repartition_if_needed(df).withColumn(
        "phis", model_columns.shapley_values(model)
    )


def explode_attributions(shap_df: DataFrame, model: Model) -> DataFrame:
    """Return ``value`` and ``phi`` for each row and feature.

    A row's prediction equals ``base_value`` plus the sum of its ``phi`` values.
    """
    unpivot_expr = unpivot_arrays(
        feature=literal(model.features),
        value=model_columns.feature_array_expr(model, model.features),
        phi="phis",
    )
    base_value_expr = f"{literal(shapley.base_value(model))} AS base_value"
    return shap_df.selectExpr("row_id", "lot_no", unpivot_expr, base_value_expr)


def feature_ranking(shap_df: DataFrame, model: Model) -> DataFrame:
    """Return ``n_rows``, ``mean_abs_phi`` and the resulting importance ``rank`` per feature."""
    importance_df = _aggregate_mean_abs_phi(shap_df).selectExpr(
        f"{literal(model.features)}[slot] AS feature", "n_rows", "mean_abs_phi"
    )
    return with_rank(importance_df, [], _IMPORTANCE_ORDER)


def top_features(ranking_df: DataFrame, k: int) -> list[str]:
    """Return the names of the top ``k`` features in rank order."""
    return [row["feature"] for row in ranking_df.orderBy("rank").take(k)]


def summary_points(
    shap_df: DataFrame, model: Model, features: Sequence[str]
) -> DataFrame:
    """Return the feature value and Shapley value for each row and each of the ranked ``features``."""
    unpivot_expr = unpivot_arrays(
        feature=literal(features),
        feature_rank=f"sequence(1, {len(features)})",
        value=model_columns.feature_array_expr(model, features),
        phi=select_phis_expr(model, features),
    )
    return shap_df.selectExpr("row_id", "lot_no", unpivot_expr)


def select_phis_expr(model: Model, features: Sequence[str]) -> str:
    """Build a SQL array expression selecting the elements of ``phis`` for ``features``."""
    return array_expr(f"phis[{model.features.index(name)}]" for name in features)


def aggregate_lot_patterns(shap_df: DataFrame, model: Model) -> DataFrame:
    """Return ``n_rows``, ``pattern`` (mean |phi| by feature) and its sum ``lot_score`` per lot."""
    feature_indices = range(len(model.features))
    pattern_expr = array_expr(
        f"sum(abs(phis[{i}])) / count(*)" for i in feature_indices
    )
    return (
        shap_df.groupBy("lot_no")
        .agg(*to_columns("count(*) AS n_rows", f"{pattern_expr} AS pattern"))
        .selectExpr(
            "*", "aggregate(pattern, 0D, (total, part) -> total + part) AS lot_score"
        )
    )


def lot_attribution(patterns_df: DataFrame, model: Model) -> DataFrame:
    """Return ``mean_abs_phi`` and its ``share`` of the lot total for each lot and feature."""
    unpivot_expr = unpivot_arrays(
        feature=literal(model.features), mean_abs_phi="pattern"
    )
    share_expr = "try_divide(mean_abs_phi, lot_score) AS share"
    return patterns_df.selectExpr("*", unpivot_expr).selectExpr(
        "lot_no", "feature", "n_rows", "mean_abs_phi", share_expr
    )


def keep_top_drivers(patterns_df: DataFrame, model: Model, k: int) -> DataFrame:
    """Replace ``pattern`` in ``aggregate_lot_patterns`` output with each lot's top ``k`` ``drivers``.

    Driver reports only need to store and sort these. Input that already has a ``drivers`` column
    is returned unchanged.
    """
    if "drivers" in patterns_df.columns:
        return patterns_df
    top_k_expr = f"slice({_sort_by_magnitude_expr(model, 'pattern')}, 1, {k})"
    drivers_expr = f"transform({top_k_expr}, entry -> struct(entry.feature AS feature, entry.phi AS phi))"
    return patterns_df.selectExpr("* EXCEPT (pattern)", f"{drivers_expr} AS drivers")


def lot_drivers(
    patterns_df: DataFrame, model: Model, k: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each lot's top ``k`` features with their ``rank``, using a per-row array sort."""
    exploded_df = keep_top_drivers(patterns_df, model, k).selectExpr(
        "*", f"posexplode(slice(drivers, 1, {k})) AS (place, entry)"
    )
    return exploded_df.selectExpr(
        "lot_no",
        *keep,
        "place + 1 AS rank",
        "entry.feature",
        "entry.phi AS mean_abs_phi",
    )


def most_affected_lots(
    patterns_df: DataFrame, model: Model, n_lots: int, k: int
) -> DataFrame:
    """Return the top ``n_lots`` lots by ``lot_score``, each with its top ``k`` drivers."""
    top_lots_df = patterns_df.orderBy(
        "lot_score", "lot_no", ascending=[False, True]
    ).limit(n_lots)
    ranked_df = with_rank(top_lots_df, [], "lot_score DESC, lot_no", "lot_rank")
    return lot_drivers(ranked_df, model, k, keep=["lot_rank", "lot_score"]).selectExpr(
        "lot_no",
        "lot_rank",
        "lot_score",
        "feature",
        "rank AS feature_rank",
        "mean_abs_phi",
    )


def with_top_driver(shap_df: DataFrame, model: Model) -> DataFrame:
    """Add ``top_driver``, the feature with the largest |phi|, and its signed value ``top_phi``."""
    return shap_df.selectExpr(
        "*", f"{_sort_by_magnitude_expr(model, 'phis')}[0] AS top"
    ).selectExpr("* EXCEPT (top)", "top.feature AS top_driver", "top.phi AS top_phi")


def driver_stability(
    df: DataFrame,
    model_groups: Iterable[Sequence[Model]],
    current: Model,
    top_n: int = 15,
) -> DataFrame:
    """Compare feature importance rankings across models.

    For each model and feature, return the rank, its shift from the ``current`` model's rank, and
    the number of models that rank the feature in their ``top_n``.
    """

    def compute_importance(models: Sequence[Model]) -> DataFrame:
        experiment_ids, features = zip(
            *((m.experiment_id, name) for m in models for name in m.features)
        )
        phis_col = model_columns.shapley_values(*models)
        return _aggregate_mean_abs_phi(
            repartition_if_needed(df).withColumn("phis", phis_col)
        ).selectExpr(
            f"{literal(experiment_ids)}[slot] AS experiment_id",
            f"{literal(features)}[slot] AS feature",
            "mean_abs_phi",
        )

    importance_df = reduce(DataFrame.union, map(compute_importance, model_groups))
    current_rank_expr = (
        f"max(if(experiment_id = {literal(current.experiment_id)}, rank, NULL))"
    )
    return with_rank(importance_df, ["experiment_id"], _IMPORTANCE_ORDER).selectExpr(
        "*",
        f"rank - {current_rank_expr} OVER (PARTITION BY feature) AS rank_shift",
        f"count_if(rank <= {top_n}) OVER (PARTITION BY feature) AS n_models_top{top_n}",
    )


def feature_shifts(shap_df: DataFrame, model: Model, baseline: str) -> DataFrame:
    """Return mean value, mean phi and the phi shift from split ``baseline`` per split and feature.

    A split's ``phi_shift`` values sum to the shift in its ``mean_predicted``.
    """
    unpivot_expr = unpivot_arrays(
        feature=literal(model.features),
        value=model_columns.feature_array_expr(model, model.features),
        phi="phis",
    )
    agg_exprs = (
        "avg(value) AS mean_value",
        "avg(phi) AS mean_phi",
        "avg(abs(phi)) AS mean_abs_phi",
    )
    prediction_expr = f"{literal(shapley.base_value(model))} + sum(mean_phi) OVER (PARTITION BY split_name)"
    baseline_expr = f"max(if(split_name = {literal(baseline)}, mean_phi, NULL)) OVER (PARTITION BY feature)"
    return (
        shap_df.selectExpr("split_name", unpivot_expr)
        .groupBy("split_name", "feature")
        .agg(*to_columns(*agg_exprs))
        .selectExpr(
            "*",
            f"{prediction_expr} AS mean_predicted",
            f"mean_phi - {baseline_expr} AS phi_shift",
        )
    )


def _aggregate_mean_abs_phi(shap_df: DataFrame) -> DataFrame:
    return (
        shap_df.selectExpr("posexplode(phis) AS (slot, phi)")
        .groupBy("slot")
        .agg(*to_columns("count(*) AS n_rows", "avg(abs(phi)) AS mean_abs_phi"))
    )


def _sort_by_magnitude_expr(model: Model, array_col: str) -> str:
    """Build SQL that sorts a per-feature array into structs by descending |phi|, then by name."""
    struct_expr = f"struct(-abs(phi) AS weakness, {literal(model.features)}[slot] AS feature, phi)"
    return f"sort_array(transform({array_col}, (phi, slot) -> {struct_expr}))"
