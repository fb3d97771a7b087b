"""Build a copy of the smallest dataset with extreme but valid edge cases. All data is synthetic."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN = float("nan")
EDGE_CASE_LOT_NOS = [
    "",
    " ",
    "a,b",
    'q"',
    "it's",
    "line\nbreak",
    "\\",
    "재-1",
    "～",
    "\U0001f525",
]


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    """Read the plant's tables from ``source_dir``, inject edge cases, and write shuffled part files."""
    rng = random.Random(11)
    for name, perturb in _PERTURBATIONS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        perturb(rows, rng)
        rng.shuffle(rows)
        (target_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            part_table = pa.Table.from_pylist(rows[part::3], table.schema)
            pq.write_table(
                part_table, target_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )


def _perturb_readings(rows, rng):
    for row in rows:
        row["conveyor_temp_2"] = rng.choice([None, NAN])
        row["quench_op_1"] = 0.0
    for row, timestamp in zip(
        rows, ["2025-03-09 2:30", "2025.3.9", "2025-2-29", "2025-1-1 24:00"]
    ):
        row["tag_min"] = timestamp
    rows += [rows[40] | {"quench_temp_1": 850.0}] * (len(rows) // 2)
    rows.append(rows[41] | {"loaded_at": datetime(2026, 1, 31, 23, 59, 59)})


def _perturb_inspections(rows, rng):
    rows += [rng.choice(rows) | {"lot_no": lot_no} for lot_no in EDGE_CASE_LOT_NOS]
    totals = [None, 0, 0, 1, 7, 2**40]
    rows += [
        rng.choice(rows) | {"lot_no": "HOT", "total_qty": total} for total in totals * 4
    ]
    rows += [dict.fromkeys(rows[0]) | {"loaded_at": datetime(2024, 12, 1)}] * 2


def _perturb_exports(rows, rng):
    contents = [
        None,
        "",
        "\ufeff",
        "\n\n",
        ",",
        "\nrun_id",
        "run_id,run_id,run id\n1,2,3",
    ]
    for i, content in enumerate(contents, start=1):
        kind = rng.choice(["sensor", "inspection"])
        rows.append(rows[0] | {"file_id": -i, "kind": kind, "content": content})
    rows += [rows[0] | {"file_id": -100, "kind": "photo"}, rows[1] | {"file_id": -101}]


def _perturb_archive(rows, rng):
    for row in rows:
        row["bath_temp_2_range"] = rng.choice([None, NAN])
        row["washer_std"] = rng.choice([0.0, -0.0])
        row["defect_rate"] = rng.choice([0.0, row["defect_rate"]])
    splits = ["train", "validation", "test", "holdout"]
    for i, lot_no in enumerate(EDGE_CASE_LOT_NOS * 2 + ["HOT"] * 40, start=1):
        overrides = {"row_id": -i, "lot_no": lot_no, "split_name": rng.choice(splits)}
        rows.append(rows[i if lot_no != "HOT" else i % 3] | overrides)
        if lot_no != "HOT":
            rows[-1]["quench_temp_1_std"] = rng.uniform(0, 9)
            rows[-1]["bath_temp_1_mean"] = rng.uniform(320, 335)


def _perturb_experiments(rows, rng):
    for row in rows:
        if row["model_name"] in ("deep_boost", "wide_boost"):
            row["finished_at"] = datetime(2025, 3, 9, 2, 30)
    rows.append(
        rows[0] | {"experiment_id": "treeless", "finished_at": datetime(2026, 1, 1)}
    )


def _trees(rows, rng):
    """Add gaps and duplicates to the boosting rounds, and make node ids non-sequential."""
    rows[:] = [
        tree for tree in rows if tree["round_no"] <= 12 or tree["round_no"] % 9 == 0
    ]
    for tree in rows:
        tree["round_no"] += tree["round_no"] % 2
        rng.shuffle(tree["nodes"])
        for node in tree["nodes"]:
            for id_field in ("node_id", "left_id", "right_id"):
                node[id_field] = node[id_field] and node[id_field] * 7_919 % 1_009


def _perturb_requests(rows, rng):
    lot_no_lists = [None, [], [None], EDGE_CASE_LOT_NOS + ["HOT", "HOT"]]
    for i in range(1, 25):
        overrides = {
            "request_id": -i,
            "experiment_id": rng.choice([None, None, None, "", "treeless"]),
            "split_name": rng.choice([None, "TRAINING", "Test", "holdout"]),
            "lot_nos": rng.choice(lot_no_lists),
            "max_lots": rng.choice([None, 0, 3, 2**31 - 1]),
        }
        rows += [rows[0] | overrides] * 2


def _perturb_trials(rows, rng):
    metadata_columns = ("trial_id", "lot_no", "trial_no", "loaded_at")
    nan_row = {
        name: value if name in metadata_columns else NAN
        for name, value in rows[0].items()
    }
    for i in range(1, 150):
        overrides = {
            "trial_id": -i,
            "lot_no": rng.choice(["HOT", "HOT", "", "unknown"]),
        }
        rows.append(
            rng.choice([nan_row, rows[i]])
            | overrides
            | {"trial_no": rng.randint(55, 70)}
        )


def _perturb_scenarios(rows, rng):
    rows.append({"scenario_id": -1, "title": None, "overrides": None})
    rows.append(
        {"scenario_id": 2**40, "title": "", "overrides": [None, *rows[0]["overrides"]]}
    )


def _perturb_formulas(rows, rng):
    rows.append(
        {"formula_name": "lot_no", "kind": "ratio", "inputs": ["washer_std"] * 2}
    )
    rows.append(
        {"formula_name": "it's {a.b} `c`", "kind": "mean", "inputs": ["washer_mean"]}
    )
    rows.append({"formula_name": "", "kind": "mean", "inputs": ["washer_mean", None]})


_PERTURBATIONS = {
    "sensor_readings": _perturb_readings,
    "inspections": _perturb_inspections,
    "export_files": _perturb_exports,
    "lot_archive": _perturb_archive,
    "experiments": _perturb_experiments,
    "model_trees": _trees,
    "search_requests": _perturb_requests,
    "search_trials": _perturb_trials,
    "scenarios": _perturb_scenarios,
    "feature_formulas": _perturb_formulas,
}
