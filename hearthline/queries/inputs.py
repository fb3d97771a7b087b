"""Input readers and output locations shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.functions.ensemble import Model
from hearthline.operators.readings import filter_usable_readings
from hearthline.operators.splitting import filter_by_split
from hearthline.session import new_unique_path
from hearthline.sources.registry import ModelRegistry
from hearthline.sources.store import ExperimentStore
from hearthline.sources.tables import read_table


def usable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sensor readings and keep only the usable rows."""
    return filter_usable_readings(read_table(spark, data_dir, "sensor_readings"))


def read_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw sensor readings and inspections tables."""
    readings_df = read_table(spark, data_dir, "sensor_readings")
    return readings_df, read_table(spark, data_dir, "inspections")


def read_lot_archive(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    """Read the lot archive, optionally filtered to one split."""
    lots_df = read_table(spark, data_dir, "lot_archive")
    return lots_df if split is None else filter_by_split(lots_df, split)


def load_current_model(spark: SparkSession, data_dir: str) -> Model:
    """Load the model from the most recently finished experiment."""
    return ModelRegistry.from_tables(spark, data_dir).load()


def create_empty_store(
    spark: SparkSession, csv_reports: bool = False
) -> ExperimentStore:
    """Create an empty experiment store at a unique path in the shared directory."""
    return ExperimentStore(spark, new_unique_path(spark, "experiments"), csv_reports)
