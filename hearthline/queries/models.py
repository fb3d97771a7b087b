"""Queries for scoring, evaluating and inspecting the stored models."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from hearthline.columns import TARGET
from hearthline.functions.sql import to_columns, literal
from hearthline.operators import scoring, splitting, trees
from hearthline.operators.lots import lots_from_log
from hearthline.plans import evaluate, publish
from hearthline.queries.inputs import (
    read_lot_archive,
    load_current_model,
    create_empty_store,
    read_raw_tables,
)
from hearthline.session import new_unique_path, materialize, run_concurrently
from hearthline.sources.registry import ModelRegistry
from hearthline.sources.splits import SplitLocations
from hearthline.sources.store import REPORT_KEYS
from hearthline.sources.tables import read_table


def score_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every lot row with the current model, in both scaled and original units."""
    model = load_current_model(spark, data_dir)
    return scoring.score_lots(read_lot_archive(spark, data_dir), model).selectExpr(
        "row_id",
        "lot_no",
        f"{literal(model.experiment_id)} AS experiment_id",
        f"{TARGET} * {literal(model.scale_factor)} AS scaled_actual",
        "scaled_score",
        "predicted_defect_rate",
    )


def score_new_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction and top driver for each lot in the raw tables, without retraining."""
    registry = ModelRegistry.from_tables(spark, data_dir)
    scored_df = evaluate.score_new_lots(
        *read_raw_tables(spark, data_dir), registry, create_empty_store(spark)
    )
    return scored_df.drop(*REPORT_KEYS)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's MAE, RMSE and R-squared on each split."""
    model = load_current_model(spark, data_dir)
    errors_df = scoring.lot_errors(
        read_lot_archive(spark, data_dir), [model], keep=["split_name"]
    )
    return scoring.regression_metrics(errors_df, ["split_name"])


def evaluate_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current model's evaluation reports and return its error per validation row."""
    registry = ModelRegistry.from_tables(spark, data_dir)
    errors_df = evaluate.evaluate(
        read_lot_archive(spark, data_dir), registry, create_empty_store(spark)
    )
    metric_columns = (
        "actual_defect_rate",
        "predicted_defect_rate",
        "absolute_error",
        "squared_error",
    )
    return errors_df.select("row_id", "lot_no", "experiment_id", *metric_columns)


def evaluate_separate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the current model on archived validation lots and new lots, in separate CSVs.

    For each split and feature, the result shows how much the feature shifts the mean prediction
    relative to the validation split.
    """
    registry = ModelRegistry.from_tables(spark, data_dir)
    split_dfs = {
        "validation": read_lot_archive(spark, data_dir, "validation"),
        "test": lots_from_log(*read_raw_tables(spark, data_dir)),
    }
    locations = SplitLocations(
        spark, {split: new_unique_path(spark, split) for split in split_dfs}, "csv"
    )
    run_concurrently(
        spark,
        (partial(locations.write, *split_and_df) for split_and_df in split_dfs.items()),
    )
    return evaluate.compare_stored_splits(
        locations, registry, create_empty_store(spark, csv_reports=True)
    )


def publish_csv_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current model's five CSV reports and read back all records in stored order."""
    lots_df = read_lot_archive(spark, data_dir)
    trials_df = read_table(spark, data_dir, "search_trials")
    registry = ModelRegistry.from_tables(spark, data_dir)
    return publish.publish_reports(
        lots_df, trials_df, registry, new_unique_path(spark, "published")
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation rows with their predictions, ranked by actual defect rate."""
    validation_df = read_lot_archive(spark, data_dir, "validation")
    model = load_current_model(spark, data_dir)
    return scoring.actual_vs_predicted(
        materialize(scoring.lot_errors(validation_df, [model]))
    )


def compare_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stored models on the same held-out rows, excluding lots in the train split."""
    registry = ModelRegistry.from_tables(spark, data_dir)
    held_out_df = splitting.get_held_out_rows(read_lot_archive(spark, data_dir))
    return scoring.compare_models(
        held_out_df, registry.load_groups(), current=registry.load()
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's error per boosting round and mark its early stopping point."""
    lots_df = read_lot_archive(spark, data_dir)
    registry = ModelRegistry.from_tables(spark, data_dir)
    curve_dfs = (
        scoring.learning_curves(lots_df, models) for models in registry.load_groups()
    )
    return scoring.with_early_stopping(reduce(DataFrame.union, curve_dfs))


def gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each stored model's features by mean split gain."""
    return trees.gain_importance(
        ModelRegistry.from_tables(spark, data_dir).stored_nodes()
    )


def model_node_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all stored models into a new experiment store and read back their tree nodes."""
    store = create_empty_store(spark)
    store.import_models(ModelRegistry.from_tables(spark, data_dir))
    return trees.describe_nodes(store.registry().stored_nodes())


def write_experiment_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every model, re-evaluate the latest one, and summarize the stored error reports."""
    lots_df = read_lot_archive(spark, data_dir)
    store = create_empty_store(spark)
    store.import_models(ModelRegistry.from_tables(spark, data_dir))
    for models in store.registry().load_groups():
        evaluate.write_error_reports(lots_df, models, store, ["validation", "test"])
    latest_model = store.registry().load()
    evaluate.write_error_reports(lots_df, [latest_model], store, ["validation"])
    return (
        store.read_all_reports("lot_errors")
        .groupBy(*REPORT_KEYS)
        .agg(*to_columns("count(*) AS n_rows", "avg(absolute_error) AS mae"))
        .selectExpr(
            "*", f"experiment_id = {literal(latest_model.experiment_id)} AS is_latest"
        )
    )
