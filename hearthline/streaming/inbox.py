"""Streaming ingestion of CSV exports."""

from functools import partial

from pyspark.sql import DataFrame

from hearthline.session import run_concurrently
from hearthline.sources.batch_tables import AppendTable
from hearthline.sources.exports import ParsedExports, load_exports
from hearthline.streaming.job import StreamJob


def ingest_exports(files_df: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that loads each ``file_id`` once, appending to one table per ``ParsedExports`` field.

    The job's result is the ledger, which is written after the data rows it describes.
    """
    spark = files_df.sparkSession
    tables = {
        name: AppendTable(spark, f"{output_dir}/{name}")
        for name in ParsedExports._fields
    }
    ledger = tables.pop("ledger")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = load_exports(batch_df)
        write_tasks = (
            partial(table.write, getattr(parsed, name), batch_id)
            for name, table in tables.items()
        )
        run_concurrently(spark, write_tasks)
        ledger.write(parsed.ledger, batch_id)

    deduplicated_df = files_df.dropDuplicates(["file_id"])
    return StreamJob(
        deduplicated_df, output_dir, write_batch, lambda: ledger.read().drop("batch_id")
    )
