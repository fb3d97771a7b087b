"""Parquet tables written in numbered batches, used as sinks for incremental jobs.

Each batch is a directory that becomes visible only once its commit marker exists. Rewriting a batch
overwrites that directory, so replaying the last batch after a restart is idempotent.
"""

import json
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthline.functions.sql import quote_identifier
from hearthline.operators.distribution import semi_join, create_small_df
from hearthline.operators.ranking import top_per_group
from hearthline.sources import files

_MANIFEST_FILE = "_live.json"
_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned by batch ID."""

    spark: SparkSession
    path: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch, overwriting any previous attempt."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/batch_id={batch_id}", mode="overwrite")

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return _list_marked_batches(self.spark, self.path, "_SUCCESS")

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed ones) with a ``batch_id`` column."""
        selected_ids = self.batch_ids() if batch_ids is None else batch_ids
        if not selected_ids:
            raise LookupError(f"no batch has been stored in {self.path}")
        batch_dirs = (f"{self.path}/batch_id={batch_id}" for batch_id in selected_ids)
        return self.spark.read.option("basePath", self.path).parquet(*batch_dirs)


class UpsertTable:
    """A merge-on-read table of the latest row per key, hash-bucketed by the first key column.

    A batch writes only changed rows, and reads select the latest version of each key. A bucket is
    compacted into a snapshot once it has ``snapshot_every`` directories, so lookups and compactions
    skip buckets that the batch does not touch. Each batch writes a manifest of the live
    directories; older ones may be expired by the storage's retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
        n_buckets: int = 1,
    ):
        self._spark = spark
        self._path = path
        self._keys = keys
        self._snapshot_every = snapshot_every
        self._n_buckets = n_buckets
        self._bucket = f"string(pmod(xxhash64({quote_identifier(keys[0])}), {n_buckets})) AS bucket"

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert new keys and replace existing ones. Batch IDs must be non-decreasing."""
        live_dirs = self._listing(batch_id - 1).get("live", {})
        for bucket, directory in self._write(df, "changes", batch_id).items():
            live_dirs.setdefault(bucket, []).append(directory)
        if to_compact := [
            dirs for dirs in live_dirs.values() if len(dirs) >= self._snapshot_every
        ]:
            snapshot_dirs = self._write(
                self._merged(to_compact, df.schema), "snapshots", batch_id
            )
            live_dirs |= {
                bucket: [directory] for bucket, directory in snapshot_dirs.items()
            }
        manifest = {
            "n_buckets": self._n_buckets,
            "schema": df.schema.jsonValue(),
            "live": live_dirs,
        }
        directory = f"{self._path}/changes/batch_id={batch_id}"
        files.write_marker(
            self._spark, f"{directory}/{_MANIFEST_FILE}", json.dumps(manifest)
        )
        files.write_marker(self._spark, f"{directory}/{_COMMIT_MARKER}", "")

    def last_batch_id(self, as_of: float = math.inf) -> int | None:
        """Return the latest committed batch ID up to ``as_of``, or None if there is none."""
        committed_ids = _list_marked_batches(
            self._spark, f"{self._path}/changes", _COMMIT_MARKER
        )
        return max(
            (batch_id for batch_id in committed_ids if batch_id <= as_of), default=None
        )

    def changed_in(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by the given batch."""
        reader = self._spark.read.schema(
            StructType.fromJson(self._listing(batch_id)["schema"])
        )
        return reader.parquet(f"{self._path}/changes/batch_id={batch_id}").drop(
            "bucket"
        )

    def read(
        self, as_of: float = math.inf, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of batch ``as_of`` (default: the latest).

        ``among`` filters on values of the first key column; only their buckets are scanned.
        """
        manifest = self._listing(as_of)
        if not manifest:
            raise LookupError(f"no batch has been stored in {self._path}")
        live_dirs, schema = manifest["live"], StructType.fromJson(manifest["schema"])
        if among is not None:
            bucket_rows = (
                among.selectExpr(self._bucket).distinct().take(self._n_buckets)
            )
            live_dirs = {
                bucket: live_dirs[bucket]
                for (bucket,) in bucket_rows
                if bucket in live_dirs
            }
        return self._merged(list(live_dirs.values()), schema, among)

    def _listing(self, as_of: float) -> dict:
        batch_id = self.last_batch_id(as_of)
        if batch_id is None:
            return {}
        manifest_path = f"{self._path}/changes/batch_id={batch_id}/{_MANIFEST_FILE}"
        manifest = json.loads(files.read_marker(self._spark, manifest_path))
        if manifest["n_buckets"] != self._n_buckets:
            raise ValueError(
                f"{self._path} was written in {manifest['n_buckets']} buckets"
            )
        return manifest

    def _write(self, df: DataFrame, subdir: str, batch_id: int) -> dict[str, str]:
        """Write rows partitioned by bucket and return each non-empty bucket's relative path."""
        batch_dir = f"{subdir}/batch_id={batch_id}"
        df = df.selectExpr("*", f"{batch_id}L AS _version", self._bucket)
        df = df.hint("rebalance", "bucket") if self._n_buckets > 1 else df
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(f"{self._path}/{batch_dir}", "overwrite", "bucket")
        bucket_paths = files.glob_paths(
            self._spark, f"{self._path}/{batch_dir}/bucket=*"
        )
        buckets = (path.rpartition("=")[2] for path in bucket_paths)
        return {bucket: f"{batch_dir}/bucket={bucket}" for bucket in buckets}

    def _merged(
        self,
        bucket_dirs: list[list[str]],
        schema: StructType,
        among: DataFrame | None = None,
    ) -> DataFrame:
        if not bucket_dirs:
            return create_small_df(self._spark, [], schema.toDDL())
        reader = self._spark.read.schema(f"{schema.toDDL()}, _version bigint")
        paths = (
            f"{self._path}/{directory}" for dirs in bucket_dirs for directory in dirs
        )
        versions = reader.parquet(*paths)
        if among is not None:
            versions = semi_join(versions, among, self._keys[:1])
        if any(len(dirs) > 1 for dirs in bucket_dirs):
            versions = top_per_group(versions, self._keys, "_version DESC", 1).drop(
                "rank"
            )
        return versions.drop("_version")


def _list_marked_batches(spark: SparkSession, path: str, marker: str) -> list[int]:
    marker_paths = files.glob_paths(spark, f"{path}/batch_id=*/{marker}")
    return sorted(
        int(re.search(rf"=(\d+)/{marker}$", marker_path)[1])
        for marker_path in marker_paths
    )
