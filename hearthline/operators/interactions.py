"""Pairwise SHAP interaction effects on the predicted defect rate.

An interaction value is half the Shapley interaction index of two features; the reversed pair holds
the other half. The number of pairs depends only on the model's features, not on the row count.
Features that share no tree path have an interaction value of 0.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from hearthline.columns import TARGET
from hearthline.functions import model_columns, shapley
from hearthline.functions.ensemble import Model
from hearthline.functions.shapley import Pair
from hearthline.functions.sql import array_expr, to_columns, literal, unpivot_arrays
from hearthline.operators.attribution import select_phis_expr
from hearthline.operators.distribution import join_salted, repartition_if_needed
from hearthline.operators.features import collect_feature_medians
from hearthline.operators.ranking import top_per_group, with_rank

# Mean interaction values within this tolerance of zero are rounding noise and have no direction.
_ZERO_TOLERANCE = 1e-12


def compute_interactions(df: DataFrame, model: Model) -> DataFrame:
    """Compute per-row main effects of used features and interactions of pairs sharing a tree path."""
    pairs = shapley.path_pairs(model)
    return (
        _with_pair_values(df, model, pairs)
        .selectExpr("row_id", "posexplode(phis) AS (slot, phi)")
        .selectExpr("row_id", *_pair_name_exprs(pairs), "phi")
    )


def interaction_strength(
    df: DataFrame, model: Model, involving: Sequence[str] | None = None
) -> DataFrame:
    """Return each feature pair's mean absolute interaction value as ``strength``, with its ``rank``.

    ``involving`` restricts the result to pairs that contain one of the given features. The output
    of ``attribution.with_shap_values`` is already repartitioned and is not shuffled again.
    """
    df = df if "phis" in df.columns else repartition_if_needed(df)
    selected_features = set(involving or model.features)
    pairs = [
        pair
        for pair in _feature_pairs(model.features)
        if selected_features.intersection(pair)
    ]
    strengths_df = (
        model_columns.sum_abs_interactions(df, model, pairs)
        .groupBy("slot")
        .agg(*to_columns("sum(total) / sum(n_rows) AS strength"))
        .selectExpr(*_pair_name_exprs(pairs), "strength")
    )
    return with_rank(strengths_df, [], "strength DESC, feature_a, feature_b")


def top_interactions(strengths_df: DataFrame, k: int) -> DataFrame:
    """Return the symmetric strength matrix for the top ``k`` features by total strength."""
    total_expr = "sum(strength) OVER (PARTITION BY feature_a) AS total_a"
    rank_a_expr = "dense_rank() OVER (ORDER BY total_a DESC, feature_a) AS rank_a"
    rank_b_expr = "max(if(feature_a = feature_b, rank_a, NULL)) OVER (PARTITION BY feature_b) AS rank_b"
    return (
        _to_symmetric_matrix(strengths_df)
        .selectExpr("*", total_expr)
        .selectExpr("*", rank_a_expr)
        .selectExpr(
            "feature_a", "feature_b", "rank_a", rank_b_expr, "total_a", "strength"
        )
        .filter(f"rank_a <= {k} AND rank_b <= {k}")
    )


def find_strongest_partners(
    strengths_df: DataFrame, features: Sequence[str]
) -> dict[str, str]:
    """Map each of ``features`` to the other feature it interacts with most strongly."""
    candidates_df = _to_symmetric_matrix(strengths_df).filter(
        f"feature_a != feature_b AND array_contains({literal(features)}, feature_a)"
    )
    strongest_df = top_per_group(
        candidates_df, ["feature_a"], "strength DESC, feature_b", 1
    )
    return dict(strongest_df.select("feature_a", "feature_b").take(len(features)))


def dependence_points(
    shap_df: DataFrame, model: Model, partners: Mapping[str, str | None]
) -> DataFrame:
    """Return the feature value, SHAP value and partner's value (if any) per row and feature."""
    features = list(partners)
    partner_features = list(partners.values())
    unpivot_expr = unpivot_arrays(
        feature=literal(features),
        value=model_columns.feature_array_expr(model, features),
        phi=select_phis_expr(model, features),
        partner=f"CAST({literal(partner_features)} AS array<string>)",
        partner_value=array_expr(
            model_columns.feature_value_expr(model, name) if name else "double(NULL)"
            for name in partner_features
        ),
    )
    return shap_df.selectExpr("row_id", unpivot_expr)


def interaction_direction(
    df: DataFrame, model: Model, settings: Sequence[str]
) -> DataFrame:
    """Report whether each pair of settings raises or lowers the rate, per median-split quadrant."""
    pairs = _feature_pairs(settings)
    medians = collect_feature_medians(df, settings)
    direction_expr = f"""CASE
        WHEN mean_interaction > {_ZERO_TOLERANCE} THEN 'raises'
        WHEN mean_interaction < -{_ZERO_TOLERANCE} THEN 'lowers'
        ELSE 'none'
    END AS direction"""
    mean_exprs = (
        "sum(total) / sum(n_rows) AS mean_interaction",
        "try_divide(sum(label_total), sum(n_labels)) AS mean_defect_rate",
    )
    return (
        model_columns.sum_interactions_by_quadrant(
            repartition_if_needed(df), model, pairs, medians, TARGET
        )
        .filter("n_rows > 0")
        .groupBy(
            *to_columns(
                "slot % 4 >= 2 AS high_a", "slot % 2 = 1 AS high_b", "slot >> 2 AS slot"
            )
        )
        .agg(*to_columns("sum(n_rows) AS n_rows", *mean_exprs))
        .selectExpr(
            *_pair_name_exprs(pairs),
            *(f"if(high_{side}, 'high', 'low') AS side_{side}" for side in "ab"),
            "n_rows",
            "mean_interaction",
            "mean_defect_rate",
            direction_expr,
        )
    )


def lot_top_pairs(
    df: DataFrame, model: Model, features: Sequence[str], k: int
) -> DataFrame:
    """Return each lot's top ``k`` pairs of ``features`` by mean absolute interaction value.

    Most lots have a single row, so they are filtered to their ``k`` strongest pairs before the
    shuffle. Lots with several rows shuffle every pair, because values must be averaged first.
    """
    pairs = _feature_pairs(features)
    with_counts_df = join_salted(df, df.groupBy("lot_no").count(), ["lot_no"])
    kth_strongest = (
        f"get(sort_array(transform(phis, phi -> abs(phi))), size(phis) - {k})"
    )
    means_df = (
        _with_pair_values(with_counts_df, model, pairs)
        .selectExpr(
            "lot_no",
            "phis",
            f"if(count = 1, coalesce({kth_strongest}, 0), 0) AS cutoff",
        )
        .selectExpr("lot_no", "cutoff", "posexplode(phis) AS (slot, phi)")
        .filter("abs(phi) >= cutoff")
        .groupBy("lot_no", "slot")
        .agg(
            *to_columns(
                "avg(abs(phi)) AS mean_abs_interaction", "avg(phi) AS mean_interaction"
            )
        )
    )
    return top_per_group(
        means_df, ["lot_no"], "mean_abs_interaction DESC, slot", k
    ).selectExpr(
        "lot_no",
        "rank",
        *_pair_name_exprs(pairs),
        "mean_abs_interaction",
        "mean_interaction",
    )


def _feature_pairs(features: Sequence[str]) -> list[Pair]:
    """Return pairs of distinct features sorted by name, so ordering by ``slot`` breaks ties by name."""
    return list(combinations(sorted(features), 2))


def _with_pair_values(df: DataFrame, model: Model, pairs: Sequence[Pair]) -> DataFrame:
    return repartition_if_needed(df).withColumn(
        "phis", model_columns.interaction_values(model, pairs)
    )


def _pair_name_exprs(pairs: Sequence[Pair]) -> list[str]:
    return [
        f"string({literal([pair[index] for pair in pairs])}[slot]) AS {column}"
        for index, column in enumerate(("feature_a", "feature_b"))
    ]


def _to_symmetric_matrix(strengths_df: DataFrame) -> DataFrame:
    """Expand pair strengths into a long-format symmetric matrix with a zero diagonal."""
    unpivot_expr = unpivot_arrays(
        feature_a="array(feature_a, feature_b, feature_a, feature_b)",
        feature_b="array(feature_b, feature_a, feature_a, feature_b)",
        strength="array(strength, strength, 0D, 0D)",
    )
    return strengths_df.selectExpr(unpivot_expr).distinct()
