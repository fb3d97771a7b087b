"""Partitioning helpers, skew-tolerant joins, and size checks for collects and broadcasts."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps, SparkSession
from pyspark.sql.functions import broadcast, col, expr, greatest, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthline.functions.sql import quote_identifier
from hearthline.session import materialize

# A table is collected or broadcast only after it is verified to be within these limits.
MAX_SMALL_TABLE_ROWS = 100_000
SMALL_BYTES = 8 * 1024**2

HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 10_000

_ROW_KEYS = ("row_id", "row_no", "trial_id", "request_id")
_MIN_TASK_BYTES = 256 * 1024
_MAX_TASK_BYTES = 128 * 1024**2
_MAX_TASKS = 100_000
_MIN_COSTLY_ROWS, _MAX_COSTLY_ROWS = 50, 20_000


def collect_small(
    df: DataFrame, description: str, max_rows: int = MAX_SMALL_TABLE_ROWS
) -> list[dict]:
    """Collect an inherently small table, such as a model or a list of formulas, to the driver.

    Raises ``ValueError`` instead of truncating if the table exceeds ``max_rows``.
    """
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"{description} has more than {max_rows:,} rows")
    return table.to_pylist()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables of ``df`` without triggering a Spark job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def needs_repartition(df: DataFrame) -> bool:
    """Return whether the input of ``df`` is too small for its scan to use all cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return estimate_input_bytes(df) <= n_cores * _MAX_TASK_BYTES


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition across the available cores before expensive per-row work.

    Input that is already large enough to use all cores is not shuffled, and tiny input gets fewer
    partitions to limit task overhead.
    """
    if not needs_repartition(df):
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(min(n_cores, 1 + estimate_input_bytes(df) // _MIN_TASK_BYTES))


def estimate_task_count(
    spark: SparkSession, n_rows: int, max_rows: int = _MAX_COSTLY_ROWS
) -> int:
    """Estimate a task count for rows that take milliseconds each, up to about ``max_rows`` per task."""
    n_cores = spark.sparkContext.defaultParallelism
    return 1 + max(min(n_cores - 1, n_rows // _MIN_COSTLY_ROWS), n_rows // max_rows)


def deal(df: DataFrame, n_rows: int, keys: Sequence[str]) -> DataFrame:
    """Hash-partition compute-heavy rows, sizing partitions by row count instead of by bytes."""
    return df.repartition(estimate_task_count(df.sparkSession, n_rows), *keys)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for a single task, with their ``count``.

    A hot key has more than ``HOT_KEY_ROWS`` rows and more than 1 / ``MAX_HOT_KEYS`` of all rows,
    which bounds the size of the result without truncating it.
    """
    counts_df = df.groupBy(*keys).count()
    relative_threshold = df.selectExpr(f"count(*) / {MAX_HOT_KEYS}").scalar()
    return counts_df.where(
        col("count") > greatest(relative_threshold, lit(HOT_KEY_ROWS))
    )


def join_salted(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key, salting hot keys.

    Each hot key gets a number of salts proportional to its row count, and only the lookup rows of
    hot keys are replicated. Adaptive query execution would not split such a key when the join is
    followed by an aggregation on the same key. Only the bounded list of hot key hashes is broadcast;
    all other keys join unsalted. ``how`` must be an inner, left, semi or anti join.

    Salting is skipped if either side's source tables total less than ``SMALL_BYTES``: Spark then
    broadcasts that side, if its measured size allows.
    """
    if (
        min(estimate_input_bytes(fact_df), estimate_input_bytes(lookup_df))
        < SMALL_BYTES
    ):
        return fact_df.join(lookup_df, list(keys), how)
    key_hash_expr = f"xxhash64({', '.join(map(quote_identifier, keys))}) AS _key"
    salt_counts_df = broadcast(
        find_hot_keys(fact_df, keys)
        .selectExpr(key_hash_expr, f"ceil(count / {HOT_KEY_ROWS}) AS _salts")
        .groupBy("_key")
        .agg(expr("max(_salts) AS _salts"))
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.selectExpr("*", key_hash_expr).join(
            salt_counts_df, "_key", "left"
        )
        return joined_df.selectExpr("* EXCEPT (_key, _salts)", f"{salt_expr} AS _salt")

    # The partition id spreads duplicate rows and, unlike a row counter, is stable across task retries.
    hash_inputs = ", ".join(
        ["spark_partition_id()", *(c for c in _ROW_KEYS if c in fact_df.columns)]
    )
    salted_fact_df = with_salt(
        fact_df, f"coalesce(pmod(xxhash64({hash_inputs}), _salts), 0)"
    )
    salted_lookup_df = with_salt(
        lookup_df, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    )
    return salted_fact_df.join(salted_lookup_df, [*keys, "_salt"], how).drop("_salt")


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other_df``. Either side may be skewed."""
    return join_salted(df, other_df.select(*keys).distinct(), keys, "semi")


def join_broadcast_or_salted(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a narrow lookup table, using a broadcast join if it is small and a salted join if not."""
    lookup_head = lookup_df.limit(MAX_SMALL_TABLE_ROWS + 1).toArrow()
    if lookup_head.num_rows > MAX_SMALL_TABLE_ROWS:
        return join_salted(fact_df, lookup_df, keys, how)
    local_lookup_df = fact_df.sparkSession.createDataFrame(
        lookup_head, lookup_df.schema
    )
    return fact_df.join(broadcast(local_lookup_df), list(keys), how)


def replicate_rows(df: DataFrame, replica_ids: range, output_col: str) -> DataFrame:
    """Replicate each row once for each of the consecutive ``replica_ids``, stored in ``output_col``.

    The input is repartitioned first so that no task outputs more than a full input partition's size.
    """
    n_tasks = min(
        estimate_input_bytes(df) * len(replica_ids) // _MAX_TASK_BYTES, _MAX_TASKS
    )
    repartitioned_df = (
        df.repartition(n_tasks) if min(n_tasks, len(replica_ids)) > 1 else df
    )
    return repartitioned_df.selectExpr(
        "*", f"explode(sequence({replica_ids[0]}, {replica_ids[-1]})) AS {output_col}"
    )


def cogroup_cross_blocks(
    left_df: DataFrame, right_df: DataFrame, left_block_size: int, right_block_size: int
) -> PandasCogroupedOps:
    """Cogroup two tables for a blockwise cross join, with one group per pair of blocks.

    Both tables are hashed into blocks of about the given row counts, and each block is replicated
    once per block of the other side, so row pairs are never shuffled. Adds a unique ``serial`` column.
    """
    serial_expr = "monotonically_increasing_id() AS serial"
    left_df, right_df = (
        materialize(df.selectExpr("*", serial_expr)) for df in (left_df, right_df)
    )
    n_left_blocks = 1 + left_df.count() // left_block_size
    n_right_blocks = 1 + right_df.count() // right_block_size

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_col: str,
        n_other_blocks: int,
    ) -> GroupedData:
        block_expr = f"int(pmod(xxhash64(serial), {n_blocks})) AS {block_col}"
        replicated_df = replicate_rows(
            df.selectExpr("*", block_expr), range(n_other_blocks), other_col
        )
        return replicated_df.groupBy("_left", "_right")

    left_grouped = group_by_block_pair(
        left_df, "_left", n_left_blocks, "_right", n_right_blocks
    )
    return left_grouped.cogroup(
        group_by_block_pair(right_df, "_right", n_right_blocks, "_left", n_left_blocks)
    )
