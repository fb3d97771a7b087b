"""Read the plant's Parquet tables at ``<base_dir>/<name>.parquet``, each a file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.columns import COUNT_COLUMNS, LINE_CHANNELS


def _build_columns_ddl(columns: tuple[str, ...], sql_type: str) -> str:
    return ", ".join(f"{name} {sql_type}" for name in columns)


# Streams need explicit schemas because there is no data to infer them from at startup.
STREAM_SCHEMAS = {
    "sensor_readings": (
        f"run_id bigint, tag_min string, {_build_columns_ddl(LINE_CHANNELS.every, 'double')}, loaded_at timestamp_ntz"
    ),
    "inspections": (
        f"run_id bigint, lot_no string, work_date string, {_build_columns_ddl(COUNT_COLUMNS, 'bigint')}, "
        "loaded_at timestamp_ntz"
    ),
    "export_files": (
        "file_id bigint, kind string, file_name string, loaded_at timestamp_ntz, content string"
    ),
    "lot_archive": (
        "row_id bigint, lot_no string, split_name string, work_date string, last_seen string, "
        + _build_columns_ddl(
            (*COUNT_COLUMNS, "defect_rate", *LINE_CHANNELS.features), "double"
        )
    ),
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a full table as a batch DataFrame."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, base_dir: str, name: str, bytes_per_batch: int = 64 * 1024**3
) -> DataFrame:
    """Read a table as a file stream, splitting any backlog into micro-batches of bounded size."""
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    # The file source only accepts a single file if the path is a glob pattern.
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(
        f"{base_dir}/{name}.{{parquet}}"
    )
