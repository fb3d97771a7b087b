"""Helpers for running NumPy functions on Arrow batches in blocks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Maximum number of values per result block (32 MB). Arrow batches are sliced to stay within it.
BLOCK_VALUES = 4_000_000


def struct_column(
    func: Callable[..., pa.Array], inputs: Sequence[str], fields: str, block_rows: int
) -> Column:
    """Build a struct column of ``fields`` by calling ``func`` with one array per input expression."""

    @arrow_udf(f"struct<{fields}>")
    def apply_to_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in blocks(batches, block_rows):
            yield func(*block.flatten())

    return prevent_udf_duplication(apply_to_batches)(
        F.expr(f"struct({', '.join(inputs)})")
    )


def sum_per_partition(
    df: DataFrame,
    inputs: Sequence[str],
    compute_sums: Callable[..., Iterable[np.ndarray]],
    values_per_row: int,
    **columns: str,
) -> DataFrame:
    """Sum the arrays from ``compute_sums(*inputs)`` across blocks, per partition and ``slot``.

    ``columns`` maps each array's column name to its SQL type. Empty partitions produce no rows.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for block in blocks(batches, BLOCK_VALUES // (values_per_row + 1)):
            for name, sums in zip(columns, compute_sums(*block.columns), strict=True):
                totals.setdefault("slot", np.arange(len(sums), dtype=np.int32))
                totals[name] = totals.get(name, 0) + sums
        if totals:
            yield pa.record_batch(totals)

    schema = ", ".join(
        ["slot int", *(f"{name} {sql_type}" for name, sql_type in columns.items())]
    )
    aliased_inputs = (f"{expr} AS input_{index}" for index, expr in enumerate(inputs))
    return df.selectExpr(*aliased_inputs).mapInArrow(sum_partition, schema)


def prevent_udf_duplication(udf: Callable[..., Column]) -> Callable[..., Column]:
    """Stop the optimizer from duplicating an expensive UDF in the filter inferred for an explode.

    This also blocks pushdown of the caller's filters, so skip it for results that are not exploded.
    """
    return udf.asNondeterministic()


def blocks(batches: Iterator[pa.Array], max_rows: int) -> Iterator[pa.Array]:
    """Slice batches into blocks of at most ``max_rows`` rows, with a minimum of one row."""
    block_rows = max(max_rows, 1)
    for batch in batches:
        for start in range(0, len(batch), block_rows):
            yield batch.slice(start, block_rows)


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert equal-length Arrow lists to the rows of a matrix, mapping null to NaN."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(fields.values(), list(fields))
