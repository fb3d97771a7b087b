"""Incrementally update the stored lot table from monthly batches of readings and inspections.

Each month of each feed is persisted as intermediate state (run moments or run-to-lot assignments),
including unmatched rows, and is reprocessed only if it gains rows. Only the lots affected by a
month are recomputed, from the accumulated state, so the two feeds can arrive independently.
"""

from collections.abc import Collection
from datetime import date
from functools import partial
from itertools import groupby, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthline.columns import LINE_CHANNELS, SensorChannels
from hearthline.functions.sql import to_columns
from hearthline.operators import lots, runs
from hearthline.operators.distribution import collect_small, join_salted
from hearthline.operators.inspections import get_run_lot_assignments
from hearthline.operators.readings import filter_usable_readings
from hearthline.session import (
    materialize,
    run_concurrently,
    new_scratch_path,
    scratch_scope,
)
from hearthline.sources import files
from hearthline.sources.batch_tables import UpsertTable

# A batch id is the year and month (YYYYMM) followed by a sequence number within that month.
_MAX_BATCHES_PER_MONTH = 1_000_000


class IncrementalLotTable:
    """The lot table stored under ``folder``, with the state needed for incremental updates."""

    def __init__(
        self, spark: SparkSession, folder: str, channels: SensorChannels = LINE_CHANNELS
    ):
        self._spark = spark
        self._folder = folder
        self._channels = channels
        self._lots = UpsertTable(spark, f"{folder}/lots", ["lot_no"])

    def apply(self, sensor_log: DataFrame, inspections: DataFrame) -> list[date]:
        """Apply each calendar month of ``loaded_at``, oldest first, and return the months applied.

        A feed's month is recomputed whenever it gains rows, regardless of age, so pass either all
        of its rows to date or none; a partial month is rejected. Unchanged months that were already
        applied are skipped, so the call is idempotent and safe to retry after a failure.
        """
        month_expr = "trunc(date(loaded_at), 'month') AS month"
        feeds = {"readings": sensor_log, "inspections": inspections}
        feeds = {name: rows.selectExpr("*", month_expr) for name, rows in feeds.items()}
        pending = {name: self._grown_months(name, rows) for name, rows in feeds.items()}
        months = sorted(
            {month for month_stats in pending.values() for month in month_stats}
        )
        if months:
            with scratch_scope(self._spark):
                self._commit(
                    *(_within(feeds[name], pending[name]) for name in feeds),
                    months,
                    pending,
                )
        return months

    def read(self, month: date = date.max) -> DataFrame:
        """Read the lot table as of the end of ``month``; ``last_batch`` is each lot's latest month.

        Late rows that arrived after a later month was applied are visible only from that month on.
        """
        return self._lots.read(
            as_of=_first_batch_id(month) + _MAX_BATCHES_PER_MONTH - 1
        )

    def _commit(
        self,
        sensor_log: DataFrame,
        inspections: DataFrame,
        months: list[date],
        pending: dict[str, dict],
    ) -> None:
        """Compute the revisions for all pending months together, then upsert them batch by batch.

        Batch ids only increase, so months up to the latest committed one form a single batch.
        """
        usable_readings = filter_usable_readings(
            sensor_log, self._channels, keep=["month"]
        )
        moments = runs.run_moments(
            usable_readings, self._channels.measured, by=["month"]
        )
        write_tasks = (
            partial(
                _overwrite_month_and_reload, moments, f"{self._folder}/run_moments"
            ),
            partial(
                _overwrite_month_and_reload,
                get_run_lot_assignments(inspections, keep=["month"]),
                f"{self._folder}/bookings",
            ),
        )
        last_id = self._lots.last_batch_id() or 0
        latest_month = (
            date(*divmod(last_id // _MAX_BATCHES_PER_MONTH, 100), 1)
            if last_id
            else months[0]
        )
        revisions = self._revisions(
            *run_concurrently(self._spark, write_tasks), months[0], latest_month
        )
        revisions = _overwrite_month_and_reload(
            revisions, new_scratch_path(self._spark, "revisions")
        )
        for batch_month, source_months in groupby(
            months, lambda month: max(month, latest_month)
        ):
            updates = revisions.filter(
                f"greatest(month, DATE '{latest_month}') = DATE '{batch_month}'"
            )
            batch_id = max(_first_batch_id(batch_month), last_id + 1)
            self._lots.upsert(
                updates.withColumnRenamed("month", "last_batch"), batch_id
            )
            for month, (feed, month_stats) in product(source_months, pending.items()):
                if month in month_stats:
                    files.write_marker(
                        self._spark, self._marker(feed, month, *month_stats[month]), ""
                    )

    def _grown_months(self, feed: str, rows: DataFrame) -> dict[date, tuple[int, int]]:
        """Return the months of a feed that have unapplied rows, mapped to their statistics.

        These are the row count and the earliest row's offset into the month, in microseconds.
        """
        first_offset = "min(timestampdiff(MICROSECOND, CAST(month AS timestamp_ntz), loaded_at)) AS first"
        by_month = rows.groupBy("month").agg(
            *to_columns("count(*) AS n_rows", first_offset)
        )
        pending = {}
        for month, n_rows, first_offset in map(
            dict.values, collect_small(by_month, "the list of months")
        ):
            markers = files.glob_paths(self._spark, self._marker(feed, month, "*", "*"))
            applied_stats = [tuple(map(int, path.split("_")[-2:])) for path in markers]
            if (n_rows, first_offset) in applied_stats:
                continue
            if any(
                n_rows < prev_count or first_offset > prev_offset
                for prev_count, prev_offset in applied_stats
            ):
                raise ValueError(f"pass all {feed} of {month:%Y-%m}, not only new ones")
            pending[month] = n_rows, first_offset
        return pending

    def _marker(
        self, feed: str, month: date, n_rows: int | str, first_offset: int | str
    ) -> str:
        """Build a marker path. All state is in the file name, so a partial write is impossible."""
        return f"{self._folder}/applied/{feed}/{month}_{n_rows}_{first_offset}"

    def _revisions(
        self,
        moments: DataFrame,
        assignments: DataFrame,
        start_month: date,
        latest_month: date,
    ) -> DataFrame:
        """Build a version of each lot for every ``month`` from ``start_month`` on that changes it.

        A run-to-lot assignment and a month of that run's readings take effect once both have
        arrived. That month is part of the lot and run keys, so each version is built independently.
        Of a lot's versions up to ``latest_month``, only the last is built.
        """
        reading_months = moments.selectExpr("run_id", "month AS read_month")
        changes = (
            join_salted(
                assignments.select("run_id", "lot_no", "month"),
                reading_months,
                ["run_id"],
            )
            .selectExpr("lot_no", "greatest(month, read_month) AS as_of")
            .filter(f"as_of >= DATE '{start_month}'")
            .groupBy(
                "lot_no",
                *to_columns(f"greatest(as_of, DATE '{latest_month}') AS batch"),
            )
            .agg(*to_columns("max(as_of) AS as_of"))
            .drop("batch")
        )
        affected = materialize(
            join_salted(assignments, changes, ["lot_no"]).filter("month <= as_of")
        )
        run_versions = affected.select("run_id", "as_of").distinct()
        partial_moments = moments.join(run_versions, "run_id").filter("month <= as_of")
        profiles = runs.merge_partial_profiles(
            _with_versioned_key(partial_moments, "run_id"), self._channels
        )
        pairs = lots.pair_runs(
            profiles,
            _with_versioned_key(_with_versioned_key(affected, "run_id"), "lot_no"),
        )
        return lots.lot_table(pairs, self._channels.features).selectExpr(
            "lot_no.lot_no", "* EXCEPT (lot_no)", "lot_no.as_of AS month"
        )


def _within(rows: DataFrame, months: Collection[date]) -> DataFrame:
    """Filter to the given months, with a lower bound on ``loaded_at`` for predicate pushdown."""
    start = f"TIMESTAMP_NTZ '{min(months, default=date.max)}'"
    return rows.filter(f"loaded_at >= {start}").filter(col("month").isin(*months))


def _overwrite_month_and_reload(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the rows' month partitions, replacing any failed attempt, and read all months."""
    writer = rows.write.partitionBy("month").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _with_versioned_key(rows: DataFrame, key: str) -> DataFrame:
    return rows.selectExpr(f"struct({key}, as_of) AS {key}", f"* EXCEPT ({key})")


def _first_batch_id(month: date) -> int:
    return (month.year * 100 + month.month) * _MAX_BATCHES_PER_MONTH
