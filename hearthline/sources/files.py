"""Utilities for listing, renaming and deleting paths and managing marker files on Hadoop file systems."""

import re

from pyspark.sql import SparkSession

# Characters that Spark escapes in partition directory names.
_RESERVED_CHARS = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def partition_path(root: str, **values: str | None) -> str:
    """Return the directory that ``partitionBy`` writes these values to; None becomes a wildcard."""

    def escape_value(value: str | None) -> str:
        return (
            "*"
            if value is None
            else _RESERVED_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", value)
        )

    return "/".join(
        [root, *(f"{key}={escape_value(value)}" for key, value in values.items())]
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text marker file, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a marker file, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode(errors="replace")
    finally:
        stream.close()


def move_path(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a file or directory, creating the target's parents. Return True on success."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    return fs.rename(_resolve_hadoop_path(spark, source)[1], target_path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Only used on scratch and staging directories from this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
