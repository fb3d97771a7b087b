"""Tests for CSV ingestion. All data, including the malformed files, is synthetic."""

from datetime import date

import pytest

from hearthline.columns import LINE_CHANNELS
from hearthline.operators import distribution
from hearthline.operators.distribution import create_small_df
from hearthline.operators.readings import filter_usable_readings
from hearthline.sources import csv_files, exports, plant_files
from tests.support import collect_records
from tests.toy import LOTS_SCHEMA, NAN, make_lot_per_leaf

SENSOR_HEADER = ",".join(["run id", "tag/min", *LINE_CHANNELS.required])
NINE_VALUES = ",".join("123456789")
COUNT_HEADER = "lot no,work date,good qty,defect qty,total qty"

FILE_CONTENTS = {
    1: (
        "sensor",
        f"\ufeff{SENSOR_HEADER}\r\n7.0,2025.1.2,{NINE_VALUES},extra\r\n\r\n7,never,{NINE_VALUES}\r\n",
    ),
    2: (
        "sensor",
        f"washer,{SENSOR_HEADER}\nERR,8,2025-1-2,{NINE_VALUES}\n5,8.5,2025-1-2,{NINE_VALUES}\n5,8,2025-1-2",
    ),
    3: ("sensor", None),
    4: ("sensor", f"\r\n{SENSOR_HEADER}"),
    5: ("sensor", f"{SENSOR_HEADER},run_id.\n1"),
    6: ("sensor", SENSOR_HEADER.replace("quench_cp", "QUENCH CP")),
    7: (
        "inspection",
        f"run id,bath run. (1),{COUNT_HEADER}\n1,7, L1 ,2025.1.2,9,1,10\n2,,\n \n",
    ),
    8: ("inspection", COUNT_HEADER),
    9: ("photo", "x"),
}


@pytest.fixture
def files(spark):
    rows = [(file_id, *file) for file_id, file in FILE_CONTENTS.items()]
    return create_small_df(spark, rows, "file_id bigint, kind string, content string")


def test_check_headers_assigns_first_matching_status(files):
    actual = collect_records(
        exports.check_headers(files), "file_id", "status", "key_name", "missing_names"
    )
    all_required = ",".join(sorted(["run_id", "tag_min", *LINE_CHANNELS.required]))
    assert [row[1:] for row in actual] == [
        ("ok", "run_id", ""),
        ("ok", "run_id", ""),
        ("empty", None, all_required),
        ("empty", None, all_required),
        ("clash", "run_id", ""),
        ("missing_columns", "run_id", "quench_cp"),
        ("ok", "bath_run_1", ""),
        ("missing_columns", None, "run_id"),
    ]


def test_long_file_is_parsed_across_partitions_even_for_large_input(
    spark, files, monkeypatch
):
    monkeypatch.setattr(distribution, "_MAX_TASK_BYTES", 0)
    monkeypatch.setattr(exports, "LONG_FILE_BYTES", 1_000)
    monkeypatch.setattr(exports, "BLOCK_LINES", 10)
    content = "\n".join(
        [SENSOR_HEADER, *(f"{n},2025-1-2,{NINE_VALUES}" for n in range(2, 300))]
    )
    all_files_df = files.union(
        create_small_df(spark, [(10, "sensor", content)], files.schema.toDDL())
    )
    readings_df = exports.get_usable_readings(
        exports.parse_sensor_lines(exports.check_headers(all_files_df))
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = collect_records(
            readings_df.selectExpr(
                "file_id", "line_no", "run_id", "spark_partition_id()"
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    long_file_rows = [(10, n, n) for n in range(2, 300)]
    assert [row[:3] for row in actual] == [(1, 2, 7), (2, 2, 8), *long_file_rows]
    assert len({row[3] for row in actual[2:]}) > 1


def test_ledger_counts_total_and_loaded_lines_per_file(files):
    ledger = collect_records(
        exports.load_exports(files).ledger, "file_id", "n_lines", "n_loaded"
    )
    assert [row[1] for row in ledger] == [2, 3, 0, 1, 1, 0, 3, 0]
    assert [row[2] for row in ledger] == [1, 1, 0, 0, 0, 0, 3, 0]


def test_reads_sensor_exports_from_directory(spark, tmp_path):
    for file_id in (1, 2):
        (tmp_path / f"{file_id}.csv").write_bytes(FILE_CONTENTS[file_id][1].encode())
    readings_df = plant_files.read_sensor_files(spark, str(tmp_path)).whole()
    assert collect_records(filter_usable_readings(readings_df), "run_id") == [
        (7,),
        (8,),
    ]


def test_plant_headers_map_to_canonical_column_names(spark, tmp_path):
    text = "\ufeffLOT_NO,총수량,불량률,소입로 온도 1 Zone_mean,Belt m/min.\nA1,74993.0,1.12E-05,NaN,3\n"
    (tmp_path / "lots.csv").write_text(text, encoding="utf-8")
    assert csv_files.read_csv(spark, f"{tmp_path}/lots.csv").first().asDict() == {
        "lot_no": "A1",
        "total_qty": 74993,
        "defect_rate": 1.12e-05,
        "quench_temp_1_mean": None,
        "Belt_m_min": 3.0,
    }


def test_normalize_columns_rejects_name_collisions(spark):
    with pytest.raises(ValueError, match="run_id"):
        csv_files.normalize_columns(
            spark.range(1).selectExpr("id AS `run id`", "id AS `run/id`")
        )
