"""Versioned directories whose contents are replaced atomically.

New contents are written to a staging directory and committed as the next ``version=...`` with a
single rename. Readers use the highest version, so failed or in-progress writes are never visible
and running readers keep their files. Cleanup of old versions is left to the storage retention
policy. The file system must support atomic directory renames, as HDFS and POSIX file systems do.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from hearthline.sources import files

VERSION = "version"


@contextmanager
def staging_folder(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a unique staging path under ``root`` and delete any uncommitted contents on exit."""
    path = f"{root}/_staging/{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        files.delete_folder(spark, path)


def commit_version(spark: SparkSession, staging_dir: str, target_dir: str) -> str:
    """Commit a staging directory as the latest version of ``target_dir`` and return its new path.

    Concurrent commits get the same version number, and the random suffix breaks the tie.
    """
    existing_versions = (
        path.rpartition("=")[2]
        for path in files.glob_paths(spark, f"{target_dir}/{VERSION}=*")
    )
    next_version = 1 + max(
        (int(version.partition("-")[0]) for version in existing_versions), default=0
    )
    path = f"{target_dir}/{VERSION}={next_version:08d}-{uuid.uuid4().hex[:8]}"
    if not files.move_path(spark, staging_dir, path):
        raise OSError(f"could not move {staging_dir} to {path}")
    return path


def find_latest_versions(spark: SparkSession, pattern: str) -> list[str]:
    """Return the latest version of each matching directory, or the directory itself if unversioned."""
    latest_by_dir = {}
    for path in sorted(files.glob_paths(spark, f"{pattern}/{{part-*,{VERSION}=*}}")):
        parent_dir, _, name = path.rpartition("/")
        latest_by_dir[parent_dir] = path if name.startswith(VERSION) else parent_dir
    return list(latest_by_dir.values())
