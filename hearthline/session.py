"""Spark session setup and the shared checkpoint directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hearthline.sources import files

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

# The JVM does not JIT-compile methods over 8,000 bytes, and whole-stage codegen exceeds that for a
# table as wide as the lot table, so a plain scan takes over ten times the CPU. This limit makes
# Spark fall back to per-operator code in those cases, which does get JIT-compiled.
_DEFAULTS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Streaming queries keep state for every run seen, which outgrows the heap at production scale.
_CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_BUCKETS_KEY = "hearthline.buckets"

_scratch_tables: ContextVar[list[str]] = ContextVar("scratch_tables")
_concurrent_jobs: ContextVar[int] = ContextVar("side_by_side", default=1)


def apply_default_config(spark: SparkSession) -> SparkSession:
    """Apply the library's defaults to any Spark config keys that are not already set."""
    # Streaming queries cannot coalesce the default 200 shuffle partitions, too many for one machine.
    local_defaults = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism
    }
    defaults = _DEFAULTS | (local_defaults if _is_local(spark) else _CLUSTER_DEFAULTS)
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def create_local_session(cores: int | str = "*", memory: str = "6g") -> SparkSession:
    """Create a local-mode session with one shuffle partition per core."""
    return apply_default_config(
        SparkSession.builder.master(f"local[{cores}]")
        .appName("hearthline")
        .config("spark.driver.memory", memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's checkpoint folder, under the one named in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it is then given a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="hearthline-"))
    return sc.getCheckpointDir()


def new_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that the enclosing ``scratch_scope``, if any, deletes on exit."""
    path = new_unique_path(spark, prefix)
    _scratch_tables.get([]).append(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the checkpoint directory and read it back.

    The result survives executor loss. Downstream steps get column pruning, and Spark plans them
    using the table's actual size.
    """
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, "table")
    # Measured values rarely repeat, so dictionary encoding doubles the write cost for no benefit.
    writer = df.write.option("parquet.enable.dictionary", "false")
    bucket_field = next(
        (field for field in df.schema if _BUCKETS_KEY in field.metadata), None
    )
    if bucket_field is None:
        writer.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    # Bucketing requires a catalog table. It can be dropped once resolved, as its files are external.
    table_name = f"hearthline_{uuid.uuid4().hex}"
    writer.bucketBy(bucket_field.metadata[_BUCKETS_KEY], bucket_field.name).saveAsTable(
        table_name, "parquet", path=path
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def with_bucketing(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Mark ``df`` so that ``materialize`` writes it bucketed by ``key``.

    Tables with the same bucket count can be grouped and joined on that key without a shuffle.
    """
    return df.withMetadata(key, {_BUCKETS_KEY: n_buckets})


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the files that ``materialize`` and ``checkpoint_frame`` wrote in the block.

    Use it only around jobs that persist all their outputs before the block ends. Outside any
    scope the files are retained, because a DataFrame returned to the caller may still read them.
    """
    token = _scratch_tables.set(scratch_paths := [])
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for path in scratch_paths:
            files.delete_folder(spark, path)


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike ``materialize``, this preserves partitioning and row order."""
    get_checkpoint_dir(df.sparkSession)
    checkpointed = df.checkpoint()
    path = checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    _scratch_tables.get([]).append(path)
    return checkpointed


def checkpoint_rdd(rdd: RDD) -> RDD:
    """Like ``checkpoint_frame``, but for an RDD, in place. No job may have run on the RDD yet."""
    get_checkpoint_dir(SparkSession.active())
    rdd.checkpoint()
    rdd.count()
    _scratch_tables.get([]).append(rdd.getCheckpointFile())
    return rdd


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    inherit_job_group, actions, context = (
        inheritable_thread_target(spark),
        list(actions),
        copy_context(),
    )
    context.run(
        _concurrent_jobs.set,
        _concurrent_jobs.get() * min(len(actions), MAX_CONCURRENT_JOBS),
    )
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(context.copy().run, inherit_job_group(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def get_available_cores(spark: SparkSession) -> int:
    """Return the total number of cores, or the caller's share inside ``run_concurrently``."""
    return max(spark.sparkContext.defaultParallelism // _concurrent_jobs.get(), 1)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
