"""Ingestion and data quality queries for export files, sensor readings and inspections."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.operators import inspections, readings
from hearthline.plans import prepare
from hearthline.queries.inputs import read_raw_tables
from hearthline.session import new_unique_path
from hearthline.sources import exports
from hearthline.sources.tables import read_table


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw column name with its normalized name and how many files it collides in."""
    return exports.summarize_header_spellings(
        read_table(spark, data_dir, "export_files")
    )


def validate_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export file's header validation status and any missing columns."""
    validated_df = exports.check_headers(read_table(spark, data_dir, "export_files"))
    return validated_df.select(
        "file_id", "kind", "status", "missing_names", "n_optional", "key_name"
    )


def ingest_sensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sensor exports into typed, usable readings with source file and line number."""
    files_df = read_table(spark, data_dir, "export_files")
    return prepare.ingest_sensor_files(files_df, new_unique_path(spark, "ingest"))


def ingest_inspection_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the inspection exports into a single typed label table."""
    files_df = read_table(spark, data_dir, "export_files")
    return prepare.ingest_inspection_files(files_df, new_unique_path(spark, "ingest"))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable readings with parsed timestamps, stored sorted by run and time."""
    readings_df = read_table(spark, data_dir, "sensor_readings")
    return prepare.clean_log(readings_df, new_unique_path(spark, "cleaning"))


def rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize validation outcomes by load date, so sensor failures surface on the same day."""
    readings_df = read_table(spark, data_dir, "sensor_readings")
    return prepare.quarantine_readings(readings_df, new_unique_path(spark, "cleaning"))


def label_defect_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the inspections into typed rows and compute each row's defect rate."""
    return inspections.parse_inspections(read_table(spark, data_dir, "inspections"))


def inspection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the inspection rows that would be dropped from the lot table or bias it, by problem."""
    return inspections.audit_inspections(read_table(spark, data_dir, "inspections"))


def unmatched_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that cannot be joined to a lot, with the reason for each."""
    readings_df, inspections_df = read_raw_tables(spark, data_dir)
    return inspections.find_unmatched_runs(
        readings.with_outcome(readings_df), inspections_df
    )
