"""Export user-facing reports as sorted CSV files."""

from functools import reduce

from pyspark.sql import DataFrame

from hearthline.columns import LINE_CHANNELS
from hearthline.operators import attribution, trees
from hearthline.operators.ranking import with_position
from hearthline.operators.splitting import filter_by_split
from hearthline.operators.trials import ScoredTrials
from hearthline.plans.evaluate import top_drivers
from hearthline.plans.explain import ReportSizes, build_driver_table
from hearthline.session import materialize
from hearthline.sources.registry import ModelRegistry
from hearthline.sources.store import ExperimentStore

# The primary metric column of each published report.
_REPORT_METRIC_COLUMNS = {
    "importances": "importance",
    "feature_ranking": "mean_abs_phi",
    "lot_drivers": "mean_abs_phi",
    "top_drivers": "mean_abs_phi",
    "recommendations": "predicted_defect_rate",
}


def publish_reports(
    lots: DataFrame,
    trial_log: DataFrame,
    registry: ModelRegistry,
    folder: str,
    experiment_id: str | None = None,
) -> DataFrame:
    """Write a model's importances, ranking, drivers and best logged trials under ``folder``.

    Defaults to the latest model and overwrites only that model's reports. Returns one row per
    record read back from the files, with its ``position`` in the report and its primary metric.
    """
    model = registry.load(experiment_id)
    store = ExperimentStore(lots.sparkSession, folder, csv_reports=True)
    train_shap = materialize(
        attribution.with_shap_values(filter_by_split(lots, "train"), model)
    )
    patterns = attribution.aggregate_lot_patterns(train_shap, model)
    best_trials = materialize(
        ScoredTrials(trial_log, lots, model, LINE_CHANNELS.settings).best()
    )
    train_reports = {
        "importances": trees.gain_importance(
            trees.to_node_table(store.spark, model)
        ).orderBy("rank"),
        "feature_ranking": attribution.feature_ranking(train_shap, model).drop(
            "n_rows"
        ),
        "lot_drivers": build_driver_table(
            patterns, model, ReportSizes().drivers_per_lot
        ),
    }
    validation_shap = attribution.with_shap_values(
        filter_by_split(lots, "validation"), model
    )
    validation_reports = {"top_drivers": top_drivers(validation_shap, model)}
    overall_reports = {
        "recommendations": best_trials.orderBy("predicted_defect_rate", "lot_no")
    }
    stored = {}
    for split, reports in (
        ("train", train_reports),
        ("validation", validation_reports),
        ("all", overall_reports),
    ):
        stored |= store.write_reports(model, split, reports)

    records = materialize(
        reduce(DataFrame.union, map(_read_report_records, stored, stored.values()))
    )
    return with_position(records, ["report"], ["file_name", "record_id"]).select(
        "experiment_id", "report", "position", "lot_no", "feature", "value"
    )


def _read_report_records(name: str, report: DataFrame) -> DataFrame:
    """Project a report to a common schema. One task reads each file, so ids follow file order."""
    key_exprs = (
        key if key in report.columns else f"'' AS {key}"
        for key in ("lot_no", "feature")
    )
    return report.selectExpr(
        "experiment_id",
        f"'{name}' AS report",
        *key_exprs,
        f"{_REPORT_METRIC_COLUMNS[name]} AS value",
        "_metadata.file_name",
        "monotonically_increasing_id() AS record_id",
    )
