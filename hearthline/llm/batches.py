"""Utilities for running NumPy code on Arrow batches in bounded-size chunks."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, spark_partition_id

from hearthline.operators.distribution import estimate_input_bytes

T = TypeVar("T")

CHUNK_BYTES = 1 << 20
_SUM_BLOCK_SIZE = 4096
_BYTES_PER_TASK = 32 << 20


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer: string ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create an instance from a string or binary column. Nulls become empty strings."""
        column = column.cast(pa.large_binary())
        column = column.fill_null(b"") if column.null_count else column
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.bounds.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def to_arrow(self, arrow_type: pa.DataType) -> pa.Array:
        """Return a zero-copy ``large_string`` or ``large_binary`` array of the strings."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(arrow_type, len(self), buffers)

    def pieces(self, chunk_bytes: int = CHUNK_BYTES) -> Iterator["Texts"]:
        """Yield chunks of about ``chunk_bytes`` without splitting any string."""
        for rows in slices_by_weight(self.sizes + 1, chunk_bytes):
            bounds = self.bounds[rows.start : rows.stop + 1]
            yield Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - sizes_to_offsets(sizes)[run_ids]


def slices_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices of total weight at most ``limit``, excluding each one's last item."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(weights)[:-1] // limit, prepend=-1)
    )
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(weights)])]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer ``key`` so that no key spans two batches."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending = batch.slice(last_group_start)
    if pending is not None:
        yield pending


def broadcast_model(spark: SparkSession, model: T) -> Callable[[], T]:
    """Broadcast a bounded-size model with its class, and return a lazy loader for tasks to call."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    cache = []

    def load() -> T:
        if not cache:
            cache.append(cloudpickle.loads(broadcast.value))
        return cache[0]

    return load


def make_text_udf(
    compute: Callable[[Texts], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``compute`` on whole texts, about ``chunk_bytes`` at a time."""

    def process_batch(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(chunk) for chunk in Texts.of(column).pieces(chunk_bytes)]
        )

    return arrow_udf(process_batch, result_type)


def sum_over_rows(
    df: DataFrame,
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type = np.float64,
) -> np.ndarray:
    """Accumulate every batch of ``df`` into an array of fixed ``shape`` using ``add_batch``.

    Each task computes a partial sum. These are merged block by block in a two-level tree
    aggregation, first within groups of tasks and then across groups. This limits each reducer's
    fan-in to about the square root of the task count, and the driver receives a single array.
    """
    schema = "block int, values binary"

    def to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
        values = pa.array(
            [block.astype(dtype).tobytes() for block in blocks.values()], pa.binary()
        )
        return pa.record_batch(
            {"block": pa.array(list(blocks), pa.int32()), "values": values}
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            add_batch(total, batch)
        blocks = np.split(
            total.ravel(), range(_SUM_BLOCK_SIZE, total.size, _SUM_BLOCK_SIZE)
        )
        yield to_record_batch(
            {block_id: block for block_id, block in enumerate(blocks) if block.any()}
        )

    def sum_blocks(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
        sums = {}
        for batch in batches:
            for block_id, values in zip(batch["block"].to_pylist(), batch["values"]):
                block = np.frombuffer(values.as_buffer(), dtype).astype(np.float64)
                sums[block_id] = sums.get(block_id, 0) + block
        return sums

    def reduce_blocks(blocks_df: DataFrame, n_groups: int) -> DataFrame:
        grouped_df = blocks_df.withColumn("group", spark_partition_id() % n_groups)
        shuffled_df = grouped_df.repartition("block", "group").coalesce(
            min(n_tasks, n_blocks * n_groups)
        )
        return shuffled_df.mapInArrow(
            lambda batches: iter([to_record_batch(sum_blocks(batches))]), schema
        )

    result = np.zeros(shape)
    n_blocks = -(-result.size // _SUM_BLOCK_SIZE)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = (
        parallelism + len(df.inputFiles()) + estimate_input_bytes(df) // _BYTES_PER_TASK
    )
    totals_df = reduce_blocks(
        reduce_blocks(df.mapInArrow(sum_partition, schema), 4 * math.isqrt(n_tasks)), 1
    )
    for block_id, block in sum_blocks(totals_df.toArrow().to_batches()).items():
        result.ravel()[block_id * _SUM_BLOCK_SIZE :][: len(block)] = block
    return result
