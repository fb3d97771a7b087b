"""Tests for building lots from readings, using a worked example. The dirty rows are synthetic."""

import pytest

from hearthline.columns import MissingColumnsError
from hearthline.operators import inspections, readings, runs
from hearthline.operators.distribution import create_small_df
from tests.support import collect_records
from tests.toy import CHANNELS, NAN

INSPECTIONS_SCHEMA = (
    "run_id bigint, lot_no string, work_date string, "
    "good_qty bigint, defect_qty bigint, total_qty bigint"
)


@pytest.fixture
def log(spark):
    rows = [
        (1, "2022.3.9 12:00", 100.0, 60.0),
        (1, "2022-03-09 12:00:00", 102.0, 62.0),
        (1, "2022.3.9 12:02", 104.0, NAN),
        (1, "2022.3.9 12:03", NAN, 99.0),
        (1, "junk", 500.0, 60.0),
        (1, None, None, 60.0),
        (None, "2022.3.9", 1.0, 1.0),
        (2, "2022.3.10 1:00", 110.0, None),
        (3, "2022.3.13 1:55", 96.0, 70.0),
        (3, "2022.3.13 3:05", 100.0, 70.0),
        (4, "2022.3.12 9:00", 90.0, 50.0),
        (5, "2022.3.13 9:00", 80.0, 40.0),
    ]
    df = create_small_df(
        spark, rows, "run_id bigint, tag_min string, a double, b double"
    )
    return df.selectExpr("*", "TIMESTAMP_NTZ '2022-04-01 23:30:00' AS loaded_at")


@pytest.fixture
def inspected(spark):
    rows = [
        (1, "L1", "2022.3.9", 99, 1, 100),
        (2, "L1", "tbd", 297, 3, 300),
        (3, "L1", "2022-03-13", 0, 0, 0),
        (4, "L2", None, None, None, None),
        (4, None, "2022-03-12", 5, 5, 10),
        (9, "L1", "2020-01-01", 9, 1, 11),
    ]
    return create_small_df(spark, rows, INSPECTIONS_SCHEMA)


def test_durations_ignore_daylight_saving(log):
    cadence_df = runs.run_cadence(readings.filter_usable_readings(log, CHANNELS))
    actual = collect_records(
        cadence_df, "run_id", "duration_minutes", "avg_interval_seconds"
    )
    assert actual[:3] == [(1, 2.0, 60.0), (2, 0.0, None), (3, 70.0, 4200.0)]


def test_all_missing_required_columns_are_listed(log):
    with pytest.raises(MissingColumnsError) as exc_info:
        readings.filter_usable_readings(log.drop("tag_min", "a"), CHANNELS)
    assert exc_info.value.missing == ["tag_min", "a"]


def test_bath_run_overrides_run_id_when_present(inspected):
    with_bath_run_df = inspected.selectExpr("*", "77 AS bath_run_1")
    assert collect_records(
        inspections.get_run_lot_assignments(with_bath_run_df)
        .select("run_id")
        .distinct()
    ) == [(77,)]


def test_unmatched_runs_report_first_applicable_reason(log, inspected):
    unmatched_df = inspections.find_unmatched_runs(
        readings.with_outcome(log, CHANNELS), inspected
    )
    assert collect_records(unmatched_df) == [
        (5, "no_inspection", 1, 1, 0, 0),
        (9, "no_readings", 0, 0, 1, 11),
    ]
