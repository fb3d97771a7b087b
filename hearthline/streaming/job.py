"""Shared logic for starting streaming jobs, processing backlogs and reading results."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hearthline.session import scratch_scope
from hearthline.sources.batch_tables import UpsertTable


@dataclass(frozen=True)
class StreamJob:
    """A stream of changed rows, with callbacks to write each micro-batch and ``read`` the result."""

    changes: DataFrame
    folder: str
    store_batch: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]

    @classmethod
    def upserting(
        cls, changes_df: DataFrame, output_dir: str, keys: list[str]
    ) -> "StreamJob":
        """Build a job that upserts changed rows into a single table under ``output_dir``."""
        table = UpsertTable(changes_df.sparkSession, f"{output_dir}/table", keys)
        return cls(changes_df, output_dir, table.upsert, table.read)

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or restart the job with a trigger such as ``processingTime="1 minute"``."""
        return (
            self.changes.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._store_and_tidy)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all currently available data, stop, and return the stored result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            self.store_batch(batch_df, batch_id)
