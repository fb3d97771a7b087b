"""Resample sources to target weights by Poisson replication, using only built-in Spark functions.

A source with ``S`` characters and a target share ``w`` of a mix of ``B`` characters is sampled at
the rate ``w * B / S``. Each document's copy count is drawn from a Poisson distribution with that
mean, so downsampling and upsampling share one code path and the expected shares are exact.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    element_at,
    exp,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from hearthline.llm.expressions import (
    bind,
    count_at_most,
    prefix_sums,
    unique_column_name,
)
from hearthline.session import materialize

# Maximum factor by which a single task may multiply its rows.
_FAN_OUT = 64


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return ``source_chars``, ``target_share`` and the sampling ``rate`` for each ``source``.

    ``weights`` need not sum to 1, and omitted sources get weight 0. By default, a source's weight
    is its size to the power ``1 / temperature``. The mix is ``epochs`` times the size of the
    input. A null source is treated as its own group. A source with no text gets rate 0.
    """
    if (
        epochs < 0
        or temperature <= 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "weights and epochs cannot be negative, and temperature must be positive"
        )
    size = col("source_chars")
    sizes_df = docs.groupBy("source").agg(F.sum(length("text")).alias("source_chars"))
    weight = (
        F.pow(size, 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    weighted_df = materialize(sizes_df.withColumn("weight", when(size > 0, weight)))
    total_chars, total_weight = weighted_df.agg(F.sum(size), F.sum("weight")).first()
    share = coalesce(col("weight") / (total_weight or 1.0), lit(0.0))
    rate = coalesce(try_divide(share * epochs * (total_chars or 0), size), lit(0.0))
    return weighted_df.select(
        "source", size, share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 42) -> DataFrame:
    """Replicate each row at its source's sampling rate and return the copies in random order.

    ``rates`` is the output of ``compute_source_rates``. Adds ``target_share``, ``rate``,
    ``n_copies``, ``copy_no`` (1-based) and ``shuffle_key``, and sorts by ``shuffle_key``. Random
    values are hashes of the seed, ``doc_id`` and ``text``, so they are independent of partitioning
    and task retries. Nulls are hashed like any other value, duplicate rows get the same count and
    keys, and texts are never truncated. Rows whose source has no rate are dropped. Empty input
    returns an empty DataFrame.
    """
    plan_name = unique_column_name(docs, "plan")
    plan, rate = col(plan_name), col("rate")
    fields = (
        "source",
        "target_share",
        "rate",
        _poisson_cdf_table(rate).alias("poisson"),
    )
    # Materialize so each CDF is computed once per source and Spark picks the join strategy by size.
    plans_df = materialize(
        rates.filter(rate > 0).select(struct(*fields).alias(plan_name))
    )
    row_hash = xxhash64(lit(seed), "doc_id", "text")
    uniform = shiftrightunsigned(row_hash, 11) / float(1 << 53)
    n_copies = plan.poisson.least + bind(
        uniform, lambda u: count_at_most(plan.poisson.cdf, u)
    )
    counts_df = (
        docs.join(plans_df, col("source").eqNullSafe(plan.source))
        .withColumns(
            {"target_share": plan.target_share, "rate": plan.rate, "n_copies": n_copies}
        )
        .drop(plan_name)
    )
    (max_copies,) = plans_df.agg(
        F.max(plan.poisson.least + F.size(plan.poisson.cdf))
    ).first()
    key = xxhash64(row_hash, "copy_no")
    copies_df = _explode_copies(counts_df, max_copies or 0, key).withColumn(
        "shuffle_key", key
    )
    # Duplicate rows share a key. The input partition id lets the sort split them to avoid skew.
    return copies_df.orderBy("shuffle_key", spark_partition_id())


def _explode_copies(counts_df: DataFrame, max_copies: int, key: Column) -> DataFrame:
    """Return one row per ``copy_no`` from 1 to ``n_copies``, which is at most ``max_copies``.

    Large counts are split into ranges, repartitioned by ``key`` and split again, so a small,
    heavily weighted source is not replicated entirely by the few tasks that read it.
    """
    range_start = col("copy_no")
    count = col("n_copies")

    def split_ranges(df: DataFrame, step: int) -> DataFrame:
        starts = sequence(
            range_start, least(range_start + step * _FAN_OUT - 1, count), lit(step)
        )
        return df.withColumn("copy_no", explode(when(count > 0, starts)))

    ranges_df = counts_df.withColumn("copy_no", lit(1).cast("long"))
    if max_copies > _FAN_OUT:
        high_count_df = ranges_df.filter(count > _FAN_OUT)
        for level in range(int(math.log(max_copies, _FAN_OUT)), 0, -1):
            high_count_df = split_ranges(high_count_df, _FAN_OUT**level).repartition(
                key
            )
        ranges_df = ranges_df.filter(count <= _FAN_OUT).union(high_count_df)
    return split_ranges(ranges_df, 1)


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_weights)).cast("array<string>"),
        lit(list(named_weights.values())).cast("array<double>"),
    )
    null_source_weight = when(col("source").isNull(), float(weights.get(None, 0)))
    return null_source_weight.otherwise(try_element_at(weight_map, col("source")))


def _poisson_cdf_table(mean: Column) -> Column:
    """Return a struct with the Poisson ``cdf`` for counts starting at ``least``.

    The table spans ten standard deviations plus twenty counts on either side of the mean; the tail
    probability beyond that is below the resolution of a 53-bit random value. Probability masses are
    computed from ratios of consecutive terms because ``exp(-mean)`` underflows for large means.
    """
    half_width = 10 * sqrt(mean) + 20
    min_count = greatest(floor(mean - half_width), lit(0))
    counts = sequence(min_count, ceil(mean + half_width))
    log_ratios = transform(
        counts, lambda k, i: when(i > 0, log(mean / k)).otherwise(0.0)
    )
    cum_masses = prefix_sums(
        transform(prefix_sums(log_ratios), lambda log_mass: exp(log_mass))
    )
    cdf = bind(
        cum_masses,
        lambda sums: transform(sums, lambda mass: mass / element_at(sums, -1)),
    )
    return struct(min_count.alias("least"), cdf.alias("cdf"))
