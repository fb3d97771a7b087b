"""Tests for monthly incremental and streaming jobs, with restarts between and during batches."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hearthline import session
from hearthline.operators.distribution import create_small_df
from hearthline.plans.incremental import IncrementalLotTable
from hearthline.queries import intake_sql, live_sql, production_sql
from hearthline.queries.inputs import (
    read_lot_archive,
    load_current_model,
    read_raw_tables,
)
from hearthline.sources.batch_tables import AppendTable, UpsertTable
from hearthline.sources.tables import stream_table
from hearthline.streaming import furnace, inbox, quality
from hearthline.streaming.job import StreamJob
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    get_file_mtimes,
    collect_records,
)

N_PARTS = 3


class StreamFeeder:
    """Writes tables to stream source directories in random parts to simulate out-of-order data."""

    def __init__(self, spark, source, folder):
        self.spark = spark
        self.source = source
        self.folder = folder
        self.output = str(folder / "output")
        self.names = []

    def stream(self, name):
        self.names.append(name)
        (self.folder / f"{name}.parquet").mkdir()
        return stream_table(self.spark, str(self.folder), name)

    def deliver(self, part, file_name):
        for name in self.names:
            table = pq.read_table(f"{self.source}/{name}.parquet")
            part_ids = np.random.default_rng(0).integers(N_PARTS, size=table.num_rows)
            pq.write_table(
                table.filter(part_ids == part),
                self.folder / f"{name}.parquet" / file_name,
            )

    def run(self, job):
        """Restart the job for each part, failing once between write and commit on the second."""

        def write_then_fail(batch_df, batch_id):
            job.store_batch(batch_df, batch_id)
            raise InterruptedError("stopped by the test")

        for part in range(N_PARTS):
            self.deliver(part, f"part-{part}.parquet")
            if part == 1:
                with pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    StreamJob(
                        job.changes, job.folder, write_then_fail, job.read
                    ).catch_up()
            job.catch_up()
        return job.catch_up()


@pytest.fixture
def feed(spark, small, tmp_path):
    return StreamFeeder(spark, small, tmp_path)


def test_streamed_run_profiles(feed, small):
    job = furnace.run_profiles(feed.stream("sensor_readings"), feed.output)
    assert_same_rows(
        feed.run(job),
        run_duckdb_query(small, production_sql.RUN_PROFILES),
        absolute=1e-10,
    )


@pytest.fixture
def as_if_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(session, "_is_local", lambda _: False)
    session.apply_default_config(spark)
    yield
    for name in session._CLUSTER_DEFAULTS:
        spark.conf.unset(name)


@pytest.mark.usefixtures("as_if_on_a_cluster")
def test_streamed_hourly_exceedance_with_disk_backed_state_store(feed, small):
    job = furnace.hourly_exceedance(feed.stream("sensor_readings"), feed.output)
    assert_same_rows(feed.run(job), run_duckdb_query(small, live_sql.HOURLY_EXCEEDANCE))
    assert any(feed.folder.rglob("*.changelog"))


def test_streamed_run_scores(spark, feed, small):
    model = load_current_model(spark, small)
    lots = read_lot_archive(spark, small)
    job = furnace.run_scores(feed.stream("sensor_readings"), model, lots, feed.output)
    assert_same_rows(feed.run(job), run_duckdb_query(small, live_sql.RUN_SCORES))


def test_streamed_defect_rates(feed, small):
    streams = feed.stream("sensor_readings"), feed.stream("inspections")
    job = quality.lot_defect_rates(*streams, feed.output)
    assert_same_rows(feed.run(job), run_duckdb_query(small, live_sql.LIVE_DEFECT_RATES))


def test_streamed_model_errors(spark, feed, small):
    job = quality.model_errors(
        feed.stream("lot_archive"), load_current_model(spark, small), feed.output
    )
    assert_same_rows(feed.run(job), run_duckdb_query(small, live_sql.MONTHLY_ERRORS))
    errors_df = AppendTable(spark, f"{feed.output}/errors").read()
    assert collect_records(errors_df, "row_id") == collect_records(
        read_lot_archive(spark, small), "row_id"
    )


def test_streamed_exports_deduplicate_redelivered_files(spark, feed, small):
    job = inbox.ingest_exports(feed.stream("export_files"), feed.output)
    feed.run(job)
    feed.deliver(0, "resent.parquet")
    assert_same_rows(job.catch_up(), run_duckdb_query(small, live_sql.EXPORT_AUDIT_LOG))
    reference_queries = {
        "readings": intake_sql.EXPORTED_READINGS,
        "inspections": intake_sql.EXPORTED_INSPECTIONS,
    }
    for name, sql in reference_queries.items():
        stored_df = AppendTable(spark, f"{feed.output}/{name}").read().drop("batch_id")
        assert_same_rows(stored_df, run_duckdb_query(small, sql))


def test_upsert_handles_snapshots_replays_and_uncommitted_batches(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], snapshot_every=2)
    expected = {}
    for batch_id, keys in [
        (0, "ab"),
        (1, "bc"),
        (1, "bc"),
        (2, ""),
        (3, "a"),
        (4, "cd"),
    ]:
        changes = dict.fromkeys(keys, batch_id)
        table.upsert(
            create_small_df(spark, changes.items(), "key string, version int"), batch_id
        )
        expected |= changes
        assert dict(
            collect_records(table.read())
        ) == expected and table.read().count() == len(expected)
    (tmp_path / "changes/batch_id=5").mkdir()
    (tmp_path / "changes/batch_id=5/part-0.parquet").write_text(
        "a torn file, made up for the test"
    )
    assert dict(collect_records(table.read())) == expected
    assert collect_records(table.read(as_of=2)) == [("a", 0), ("b", 1), ("c", 1)]


def test_lookups_and_merges_prune_buckets_by_key(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], snapshot_every=3, n_buckets=8)
    for batch_id, n_keys in enumerate([100, 1, 1]):
        table.upsert(
            spark.range(n_keys).selectExpr("id", f"{batch_id} AS version"), batch_id
        )
    assert collect_records(table.read()) == [
        (0, 2),
        *((key, 0) for key in range(1, 100)),
    ]
    assert len(list(tmp_path.glob("snapshots/*/bucket=*"))) == 1
    lookup_df = table.read(among=spark.range(7, 8))
    assert collect_records(lookup_df) == [(7, 0)] and len(lookup_df.inputFiles()) == 1


def test_incremental_lot_table_handles_mid_month_loads_without_data_loss(
    spark, small, tmp_path
):
    lot_table = IncrementalLotTable(spark, str(tmp_path))
    raw_dfs = read_raw_tables(spark, small)

    def load_where(condition):
        return [
            month.month
            for month in lot_table.apply(*(df.filter(condition) for df in raw_dfs))
        ]

    assert load_where("loaded_at < '2025-01-15'") == [1]
    assert load_where("loaded_at < '2025-01-15'") == []
    with pytest.raises(ValueError, match="not only new ones"):
        load_where("loaded_at >= '2025-01-15'")
    assert load_where("loaded_at < '2025-02-20'") == [1, 2]
    assert load_where("loaded_at >= '2025-02-01'")[0] == 2
    assert load_where("loaded_at < '2025-01-15'") == []
    expected = run_duckdb_query(small, production_sql.LOTS_WITH_LAST_BATCH)
    assert_same_rows(lot_table.read(), expected, absolute=1e-10)


@pytest.mark.parametrize("ahead", ["readings", "inspections"])
def test_incremental_lot_table_handles_lagging_source_without_data_loss(
    spark, small, tmp_path, ahead
):
    lot_table = IncrementalLotTable(spark, str(tmp_path))
    raw_dfs = read_raw_tables(spark, small)
    for cutoffs in (
        ("2025-03-01", "2025-01-01"),
        ("2026-01-01", "2025-01-20"),
        ("2026-01-01",) * 2,
    ):
        cutoffs = cutoffs if ahead == "readings" else cutoffs[::-1]
        input_dfs = (
            df.filter(f"loaded_at < '{cutoff}'") for df, cutoff in zip(raw_dfs, cutoffs)
        )
        assert lot_table.apply(*input_dfs)[0].month == 1
    expected = run_duckdb_query(small, production_sql.LOTS_WITH_LAST_BATCH)
    assert_same_rows(lot_table.read(), expected, absolute=1e-10)


def test_incremental_lot_table_resumes_after_last_committed_month(
    spark, tiny, tmp_path, monkeypatch
):
    readings_df, inspections_df = read_raw_tables(spark, tiny)
    original_upsert = UpsertTable.upsert

    def fail_on_april_batch(table, batch_df, batch_id):
        if batch_id == 202504_000_000:
            raise InterruptedError
        original_upsert(table, batch_df, batch_id)

    initial_dfs = [
        df.filter("loaded_at < '2025-06-01'") for df in (readings_df, inspections_df)
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "upsert", fail_on_april_batch)
        IncrementalLotTable(spark, str(tmp_path)).apply(*initial_dfs)
    lot_table = IncrementalLotTable(spark, str(tmp_path))
    assert lot_table.apply(readings_df, inspections_df)[0].isoformat() == "2025-04-01"
    assert_same_rows(
        lot_table.read(),
        run_duckdb_query(tiny, production_sql.LOTS_WITH_LAST_BATCH),
        absolute=1e-10,
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert lot_table.apply(*initial_dfs) == []
    assert get_file_mtimes(tmp_path) == mtimes_before
