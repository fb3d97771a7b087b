"""Ranks, row numbers and cumulative counts that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthline.functions.sql import to_columns, quote_identifier
from hearthline.operators.distribution import join_broadcast_or_salted
from hearthline.session import materialize


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group, ascending by the ``order_by`` columns.

    Rows are range-partitioned and numbered per partition. A group that spans partitions is offset
    by its row count in the preceding ones. Range bounds come from sampling, so the partitions are
    materialized before they are counted.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _id",
        )
    )
    preceding_rows = f"sum(_size) OVER ({_partition_by(keys)} ORDER BY _slice) - _size"
    offsets_df = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(*to_columns("count(*) AS _size", "min(_id) AS _first"))
        .selectExpr(
            *map(quote_identifier, keys),
            "_slice",
            f"{preceding_rows} - _first + 1 AS _shift",
        )
    )
    return join_broadcast_or_salted(
        partitioned_df, offsets_df, [*keys, "_slice"]
    ).selectExpr(*map(quote_identifier, df.columns), f"_id + _shift AS {output_col}")


def with_rows_before(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, bucket: str
) -> DataFrame:
    """Add ``n_before``, the number of rows in the group with a lower value, to value counts.

    ``counts_df`` has one row per group and ``value_col`` with its ``count``. ``bucket`` is an
    expression that must be non-decreasing in the value. One cumulative sum runs within each bucket
    and another over each group's bucket totals, so neither window processes a whole group.
    """
    bucket_keys = [*keys, "_bucket"]
    bucketed_df = counts_df.selectExpr("*", f"{bucket} AS _bucket")
    bucket_offset = f"sum(_size) OVER ({_partition_by(keys)} ORDER BY _bucket) - _size"
    offset_in_bucket = (
        f"sum(count) OVER ({_partition_by(bucket_keys)} ORDER BY {value_col}) - count"
    )
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(*to_columns("sum(count) AS _size"))
        .selectExpr(*map(quote_identifier, bucket_keys), f"{bucket_offset} AS _offset")
    )
    return bucketed_df.join(offsets_df, bucket_keys).selectExpr(
        *map(quote_identifier, counts_df.columns),
        f"_offset + {offset_in_bucket} AS n_before",
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: str, output_col: str = "rank"
) -> DataFrame:
    """Rank rows by an ORDER BY clause within groups of bounded size, such as a model's features."""
    window_spec = f"{_partition_by(keys)} ORDER BY {order_by}"
    return df.selectExpr("*", f"row_number() OVER ({window_spec}) AS {output_col}")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark also applies the limit before the shuffle, so a hot key shuffles ``k`` rows per partition.
    """
    return with_rank(df, keys, order_by).filter(f"rank <= {k}")


def _partition_by(keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(map(quote_identifier, keys))}" if keys else ""
