"""End-to-end CLI test that runs each job in turn, starting from CSV files with plant headers."""

import json

import pandas as pd

from hearthline.__main__ import main
from hearthline.sources.csv_files import PLANT_COLUMN_ALIASES
from hearthline.sources.store import ExperimentStore


def test_each_job_runs_as_separate_command(spark, tiny, tmp_path, capsys):
    headers = {
        name: alias.replace("_", " ") for alias, name in PLANT_COLUMN_ALIASES.items()
    }
    for name in ("sensor_readings", "inspections"):
        table = pd.read_parquet(f"{tiny}/{name}.parquet").drop(
            columns="remark", errors="ignore"
        )
        table.rename(columns=headers).to_csv(tmp_path / f"{name}.csv", index=False)
    config = {
        "boosting": {"max_trees": 2, "min_leaf_rows": 1},
        "search": {"n_trials": 12},
    }
    (tmp_path / "config.json").write_text(json.dumps(config))
    lot_args = f"--lots {tmp_path}/lots --format csv"
    input_args = f"--readings {tmp_path}/sensor_readings.csv --inspections {tmp_path}/inspections.csv"

    main(f"ingest {input_args} --output {tmp_path}/typed".split())
    counts = json.loads(capsys.readouterr().out)
    assert (counts["inspections"], counts["refused_files"]) == (len(table), 0)

    main(f"prepare {lot_args} {input_args}".split())
    assert json.loads(capsys.readouterr().out) == {
        "train": 13,
        "validation": 5,
        "test": 5,
    }

    for job in (
        "train --experiment first",
        "explain --sample-rows 10",
        "recommend --split test --max-lots 2",
        "evaluate --split test --no-drivers",
    ):
        main(
            f"{job} {lot_args} --store {tmp_path}/store --config {tmp_path}/config.json".split()
        )
    store = ExperimentStore(spark, f"{tmp_path}/store")
    reports = ("summary_points", "recommendations", "lot_errors")
    assert [store.read_report(name, "first").count() for name in reports] == [150, 2, 5]

    override_args = (
        f"--test {tmp_path}/lots/split_name=train --format csv --csv-reports"
    )
    main(f"evaluate --split test {override_args} --store {tmp_path}/store".split())
    assert store.read_report("top_drivers").count() == 13 * 5
