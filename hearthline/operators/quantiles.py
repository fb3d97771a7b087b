"""Compute exact quantiles for groups of any size.

Spark's built-in ``percentile`` collects every distinct value of a group in one task. For large
groups, this module uses Floyd-Rivest selection ("Expected Time Bounds for Selection", 1975)
instead: a sample brackets each quantile, then a full scan counts the values on either side of the
bracket and ranks those inside it. Sampling affects only performance; the result is exact.
"""

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import DataFrame

from hearthline.functions.sql import array_expr, to_columns, literal
from hearthline.operators.distribution import join_broadcast_or_salted
from hearthline.operators.ranking import with_rows_before
from hearthline.session import materialize

# Maximum number of values per group to sort in a single task, whether sampled or in full.
MAX_SORTED_VALUES = 20_000

# Half-width of a bracket, in standard errors of the sample.
_BRACKET_MARGIN = 7
_BUCKETS = 4_096

# Zero-based index of a quantile in the sorted values.
_INTERPOLATED_INDEX = "({share} * (n_values - 1))"
_NEAREST_RANK_INDEX = (
    "double(greatest(ceil(CAST({share} AS decimal(10, 9)) * n_values), 1) - 1)"
)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    max_group_rows: int,
    interpolate: bool = True,
) -> DataFrame:
    """Return ``n_values`` and the ``quantiles`` of the ``value`` column per group, ignoring nulls.

    The quantile for probability p is at index p * (n - 1) of the sorted values; without
    ``interpolate`` it is the ceil(p * n)-th value. It is null for a group with no values. Keys must
    not be null, and no group may have more than ``max_group_rows`` rows.
    """
    index_template = _INTERPOLATED_INDEX if interpolate else _NEAREST_RANK_INDEX
    index_expr = index_template.format(share="share")
    margin = _BRACKET_MARGIN
    while max_group_rows > MAX_SORTED_VALUES:
        sample_df = df.sample(MAX_SORTED_VALUES / max_group_rows, seed=0)
        # Materialize so that every task sees the same brackets, including retried tasks.
        brackets_df = materialize(
            _estimate_brackets(sample_df, keys, probabilities, index_expr, margin)
        )
        counts_df = materialize(
            _count_bracketed_values(df, keys, len(probabilities), brackets_df)
        )
        quantiles_df = materialize(
            _quantiles_from_counts(counts_df, keys, probabilities, index_template)
        )
        unresolved_df = quantiles_df.filter(
            "n_values > 0 AND exists(quantiles, value -> value IS NULL)"
        )
        if margin > MAX_SORTED_VALUES or unresolved_df.isEmpty():
            return quantiles_df
        margin = 4 * margin + 1
    quantile_expr = _interpolate_expr(
        *(f"get(sorted, int({fn}({index_expr})))" for fn in ("floor", "ceil")),
        index_expr,
    )
    return _collect_sorted_values(df, keys).selectExpr(
        *keys,
        "n_values",
        f"transform({literal(probabilities)}, share -> {quantile_expr}) AS quantiles",
    )


def column_quantiles(
    df: DataFrame, value_expr: str, probabilities: Sequence[float]
) -> list[float] | None:
    """Return exact quantiles of an expression over the whole DataFrame, or None if it is empty."""
    values_df = df.selectExpr("0 AS whole_table", f"{value_expr} AS value")
    row = exact_quantiles(values_df, ["whole_table"], probabilities, df.count()).first()
    return row["quantiles"] if row else None


def _collect_sorted_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *to_columns(
            "count(value) AS n_values", "sort_array(collect_list(value)) AS sorted"
        )
    )


def _estimate_brackets(
    sample_df: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    index_expr: str,
    margin: float,
) -> DataFrame:
    """Return each sampled group's min, max and bracket ``lows`` and ``highs`` (null if unbounded)."""
    half_width = f"{margin} * (sqrt(n_values * share * (1 - share)) + 1)"
    bound_exprs = (
        f"transform({literal(probabilities)}, share -> get(sorted, int({bound_index}))) AS {name}"
        for name, bound_index in (
            ("lows", f"{index_expr} - {half_width}"),
            ("highs", f"{index_expr} + {half_width}"),
        )
    )
    min_max_exprs = ("array_min(sorted) AS least", "array_max(sorted) AS most")
    return _collect_sorted_values(sample_df, keys).selectExpr(
        *keys, *min_max_exprs, *bound_exprs
    )


def _count_bracketed_values(
    df: DataFrame, keys: Sequence[str], n_quantiles: int, brackets_df: DataFrame
) -> DataFrame:
    """Count values per group and quantile (``which``), mapping those outside the bracket to +/-inf."""
    sentinel_expr = "CASE WHEN value < lo THEN -double('inf') WHEN value > hi THEN double('inf') END"
    bucket_expr = (
        f"width_bucket(value, coalesce(lo, least), coalesce(hi, most), {_BUCKETS})"
    )
    return (
        join_broadcast_or_salted(df, brackets_df, keys, "left")
        .selectExpr("*", f"explode({literal(range(n_quantiles))}) AS which")
        .selectExpr("*", "lows[which] AS lo", "highs[which] AS hi")
        .selectExpr("* EXCEPT (value)", f"coalesce({sentinel_expr}, value) AS value")
        .selectExpr("*", f"coalesce({bucket_expr}, 0) AS bucket")
        .groupBy(*keys, "which", "bucket", "value")
        .count()
    )


def _quantiles_from_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    index_template: str,
) -> DataFrame:
    """Compute quantiles from cumulative counts. A quantile outside its bracket is null."""
    group_keys = [*keys, "which"]
    group_sizes_df = (
        counts_df.filter("which = 0")
        .groupBy(*keys)
        .agg(*to_columns("sum(if(value IS NULL, 0, count)) AS n_values"))
    )
    ranked_df = with_rows_before(
        counts_df.filter("value IS NOT NULL"), group_keys, "value", "bucket"
    )

    def quantile_expr(quantile_id: int, probability: float) -> str:
        index_expr = index_template.format(share=literal(probability))
        lower, upper = (
            f"""max(value) FILTER (WHERE which = {quantile_id} AND abs(value) < double('inf')
                AND {fn}({index_expr}) BETWEEN n_before AND n_before + count - 1)"""
            for fn in ("floor", "ceil")
        )
        return _interpolate_expr(lower, upper, index_expr)

    quantiles_df = (
        join_broadcast_or_salted(ranked_df, group_sizes_df, keys)
        .groupBy(*keys, "n_values")
        .agg(
            *to_columns(
                f"{array_expr(starmap(quantile_expr, enumerate(probabilities)))} AS quantiles"
            )
        )
    )
    null_quantiles = f"array_repeat(double(NULL), {len(probabilities)})"
    return group_sizes_df.join(quantiles_df, [*keys, "n_values"], "left").selectExpr(
        *keys, "n_values", f"coalesce(quantiles, {null_quantiles}) AS quantiles"
    )


def _interpolate_expr(lower: str, upper: str, index: str) -> str:
    interpolated = (
        f"(ceil({index}) - {index}) * {lower} + ({index} - floor({index})) * {upper}"
    )
    return f"if({lower} = {upper}, {lower}, {interpolated})"
