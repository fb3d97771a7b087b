"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.queries.inputs import read_lot_archive, load_current_model
from hearthline.session import new_unique_path
from hearthline.sources.tables import stream_table
from hearthline.streaming import furnace, inbox, quality


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export files and return an audit log of loaded and rejected line counts."""
    files_df = stream_table(spark, data_dir, "export_files")
    return inbox.ingest_exports(files_df, new_unique_path(spark, "inbox")).catch_up()


def stream_run_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel statistics for each run."""
    readings_df = stream_table(spark, data_dir, "sensor_readings")
    return furnace.run_profiles(
        readings_df, new_unique_path(spark, "run-profiles")
    ).catch_up()


def stream_hourly_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quench zone's hourly mean, min, max and fraction of readings above 850."""
    readings_df = stream_table(spark, data_dir, "sensor_readings")
    return furnace.hourly_exceedance(
        readings_df, new_unique_path(spark, "hours")
    ).catch_up()


def stream_score_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each run's defect rate and flag at-risk runs before inspection."""
    readings_df = stream_table(spark, data_dir, "sensor_readings")
    model = load_current_model(spark, data_dir)
    output_dir = new_unique_path(spark, "run-scores")
    return furnace.run_scores(
        readings_df, model, read_lot_archive(spark, data_dir), output_dir
    ).catch_up()


def stream_lot_defect_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lot's defect rate from the reading and inspection streams."""
    readings_df = stream_table(spark, data_dir, "sensor_readings")
    inspections_df = stream_table(spark, data_dir, "inspections")
    return quality.lot_defect_rates(
        readings_df, inspections_df, new_unique_path(spark, "lot-rates")
    ).catch_up()


def stream_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's bias and error by production month to monitor drift."""
    lots_df = stream_table(spark, data_dir, "lot_archive")
    model = load_current_model(spark, data_dir)
    return quality.model_errors(
        lots_df, model, new_unique_path(spark, "model-errors")
    ).catch_up()
