"""Feature statistics for lot tables (ranges and medians) and selection of tunable features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hearthline.functions.model_columns import Bounds
from hearthline.functions.sql import (
    array_expr,
    to_columns,
    literal,
    nan_to_null,
    unpivot_arrays,
)
from hearthline.operators.distribution import collect_small, create_small_df
from hearthline.operators.quantiles import exact_quantiles

# Substrings of a feature name that identify it as a temperature or a controller output.
TUNABLE_KEYWORDS = ("temp", "op")


def feature_ranges(lots_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the non-missing count ``n_values``, minimum ``lo`` and maximum ``hi`` per feature."""
    names_df = create_small_df(
        lots_df.sparkSession, enumerate(features), "slot int, feature string"
    )
    return names_df.join(_ranges_by_slot(lots_df, features), "slot", "left").selectExpr(
        "feature", "coalesce(n_values, 0) AS n_values", "lo", "hi"
    )


def observed_bounds(lots_df: DataFrame, features: Sequence[str]) -> Bounds:
    """Return the (min, max) of each of ``features`` in order, omitting those with no values."""
    ranges_df = (
        _ranges_by_slot(lots_df, features).filter("n_values > 0").orderBy("slot")
    )
    return {
        features[slot]: (lo, hi) for slot, _, lo, hi in ranges_df.take(len(features))
    }


def get_search_bounds(train_df: DataFrame, settings: Sequence[str]) -> Bounds:
    """Return the search range of each setting, raising if any setting has no training values."""
    if not settings:
        raise ValueError("no setting is selected")
    bounds = observed_bounds(train_df, settings)
    missing_settings = [name for name in settings if name not in bounds]
    if missing_settings:
        raise ValueError(
            f"settings without a train range: {', '.join(missing_settings)}"
        )
    return bounds


def find_out_of_range_values(
    df: DataFrame, bounds: Bounds, keep: Sequence[str]
) -> DataFrame:
    """Return one row per value outside its feature's bounds, with its ``side`` and ``excess``."""
    lower_bounds, upper_bounds = (
        [interval[i] for interval in bounds.values()] for i in (0, 1)
    )
    return (
        _unpivot_by_slot(df, list(bounds), keep)
        .selectExpr(
            *keep,
            f"string({literal(list(bounds))}[slot]) AS feature",
            "value",
            f"double({literal(lower_bounds)}[slot]) AS lo",
            f"double({literal(upper_bounds)}[slot]) AS hi",
        )
        .filter("value < lo OR value > hi")
        .selectExpr(
            "*",
            "if(value < lo, 'below', 'above') AS side",
            "greatest(lo - value, value - hi) AS excess",
        )
    )


def feature_medians(
    lots_df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the non-missing count ``n_values`` and exact ``median_value`` per group and feature."""
    values_df = _unpivot_by_slot(lots_df, features, by)
    return exact_quantiles(values_df, [*by, "slot"], [0.5], lots_df.count()).selectExpr(
        *by,
        f"{literal(features)}[slot] AS feature",
        "n_values",
        "quantiles[0] AS median_value",
    )


def collect_feature_medians(
    lots_df: DataFrame, features: Sequence[str]
) -> dict[str, float | None]:
    """Collect the exact median of each feature, or None for a feature with no values."""
    median_rows = collect_small(feature_medians(lots_df, features), "the feature list")
    return dict.fromkeys(features) | {
        row["feature"]: row["median_value"] for row in median_rows
    }


def approximate_medians(
    lots_df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    accuracy: int = 4_000,
) -> DataFrame:
    """Approximate ``feature_medians`` in a single scan, within a rank error of 1 / ``accuracy``."""
    value_exprs = [nan_to_null(name) for name in features]
    counts_expr = array_expr(f"count({expr})" for expr in value_exprs)
    medians_expr = array_expr(
        f"percentile_approx({expr}, 0.5, {accuracy})" for expr in value_exprs
    )
    unpivot_expr = unpivot_arrays(
        feature=literal(features), n_values="counts", median_value="medians"
    )
    aggregated_df = lots_df.groupBy(*by).agg(
        *to_columns(f"{counts_expr} AS counts", f"{medians_expr} AS medians")
    )
    return aggregated_df.selectExpr(*by, unpivot_expr)


def select_tunable_features(
    features: Sequence[str],
    listed: Sequence[str] | None = None,
    keywords: Sequence[str] = TUNABLE_KEYWORDS,
    first: int | None = None,
) -> list[str]:
    """Select the features that a search may tune.

    If ``listed`` is given, return its distinct names that exist in ``features``. Otherwise return
    the features whose name contains a keyword, limited to ``first`` matches.
    """
    if listed:
        selected = [name for name in dict.fromkeys(listed) if name in features]
    else:
        selected = [
            name for name in features if any(keyword in name for keyword in keywords)
        ][:first]
    if not selected:
        raise ValueError("no setting is selected")
    return selected


def tunable_values(
    df: DataFrame, selections: Mapping[str, Sequence[str]], keep: Sequence[str]
) -> DataFrame:
    """Unpivot each row to its current value for every feature in each named selection."""
    entries = [
        (selection, feature, position)
        for selection, selected_features in selections.items()
        for position, feature in enumerate(selected_features, start=1)
    ]
    selection_names, features, positions = zip(*entries)
    unpivot_expr = unpivot_arrays(
        selection=literal(selection_names),
        feature=literal(features),
        position=literal(positions),
        value=array_expr(map(nan_to_null, features)),
    )
    return df.selectExpr(*keep, unpivot_expr)


def _unpivot_by_slot(
    df: DataFrame, features: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per feature value. Grouping by the ``slot`` index is cheaper than by name."""
    values_expr = f"CAST({array_expr(map(nan_to_null, features))} AS array<double>)"
    return df.selectExpr(*keep, f"posexplode({values_expr}) AS (slot, value)")


def _ranges_by_slot(lots_df: DataFrame, features: Sequence[str]) -> DataFrame:
    agg_cols = to_columns(
        "count(value) AS n_values", "min(value) AS lo", "max(value) AS hi"
    )
    return _unpivot_by_slot(lots_df, features, ()).groupBy("slot").agg(*agg_cols)
