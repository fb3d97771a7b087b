"""Storage for experiment models, reports and stage progress.

Every table is partitioned by experiment and model; reports are also partitioned by split::

    <root>/experiments/experiment_id=.../model_name=...                 one row, written last
    <root>/model_nodes/experiment_id=.../model_name=...                 flattened tree nodes
    <root>/reports/<report>/experiment_id=.../model_name=.../split_name=.../version=...
    <root>/stages/experiment_id=.../model_name=.../<stage>              stage completion markers
    <root>/latest                                                       see ``claims``

Each write overwrites only its own partitions. Reports are replaced by committing a new version, so
a failed rewrite leaves the previous report intact and concurrent writers can share a store.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthline.functions.ensemble import Model
from hearthline.operators.distribution import create_small_df
from hearthline.operators.trees import NODE_TABLE_SCHEMA, to_node_table
from hearthline.session import run_concurrently
from hearthline.sources import csv_files, files, versions
from hearthline.sources.claims import ClaimLog
from hearthline.sources.registry import EXPERIMENT_SCHEMA, ModelRegistry

MODEL_KEYS = ("experiment_id", "model_name")
REPORT_KEYS = (*MODEL_KEYS, "split_name")

_EXPERIMENTS_SCHEMA = (
    f"{EXPERIMENT_SCHEMA}, features array<string>, formulas map<string, string>, "
    "label string, held_back boolean"
)
_METRICS_SCHEMA = "n_rows bigint, mae double, rmse double, r2 double"
_ERRORS_SCHEMA = (
    "row_id bigint, lot_no string, actual_defect_rate double, predicted_defect_rate double, "
    "absolute_error double, squared_error double"
)

# Format and schema of the human-readable reports. All others default to Parquet.
_TEXT_REPORTS = {
    "lot_errors": ("csv", _ERRORS_SCHEMA),
    "metrics": ("json", _METRICS_SCHEMA),
    "training_metrics": ("json", _METRICS_SCHEMA),
}
# Reports written as CSV when ``csv_reports`` is set, each with a sidecar schema file.
_OPTIONAL_CSV_REPORTS = (
    "gain_importance",
    "importances",
    "feature_ranking",
    "lot_drivers",
    "top_drivers",
    "recommendations",
)
_CSV_COLUMNS_FILE = "_columns.txt"
_WRITE_OPTIONS = {"csv": csv_files.WRITE_OPTIONS, "json": {"ignoreNullFields": False}}


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the tables' timestamp columns."""
    return datetime.now(UTC).replace(tzinfo=None)


def new_experiment_id() -> str:
    """Generate a time-sortable id with a random suffix to avoid collisions within the same second."""
    return f"{utc_now():%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:6]}"


@dataclass(frozen=True)
class ExperimentStore:
    """Stores models, reports and stage markers under a single root directory.

    If ``csv_reports`` is set, importances, rankings, drivers and recommendations are written as
    CSV with a header row instead of Parquet.
    """

    spark: SparkSession
    root: str
    csv_reports: bool = False

    @property
    def claims(self) -> ClaimLog:
        """The claim log that records which model is the latest."""
        return ClaimLog(self.spark, f"{self.root}/latest")

    def registry(self) -> ModelRegistry:
        """Return a registry of the models published to this store so far."""
        # Read the claim before listing the tables, so they include the model it refers to.
        latest_claim = self.claims.latest()
        return ModelRegistry(
            self._read_table("experiments", _EXPERIMENTS_SCHEMA),
            self._read_table("model_nodes", NODE_TABLE_SCHEMA),
            latest_claim.names if latest_claim.seat else None,
        )

    def publish(
        self, model: Model, started_at: datetime, held_back: bool = False
    ) -> None:
        """Save a model and make it current; a ``held_back`` model can only be looked up by id.

        The trees are written first, then the experiment row, then the latest-model claim, so a
        partially saved model is never visible. Each model is published only once.
        """
        model_key = (model.experiment_id, model.model_name)
        scaling = (model.scale_factor, model.base_score)
        inputs = (model.features, model.formulas)

        def save_and_claim() -> None:
            self._write_partitions(to_node_table(self.spark, model), "model_nodes")
            row = (
                *model_key,
                started_at,
                utc_now(),
                *scaling,
                *inputs,
                model.label,
                held_back,
            )
            self._write_partitions(
                create_small_df(self.spark, [row], _EXPERIMENTS_SCHEMA), "experiments"
            )
            if not held_back:
                self.claims.take_over(*model_key)

        self.run_once(
            *model_key, "hold_back" if held_back else "publish", save_and_claim
        )

    def finish_publishing(self, experiment_id: str, model_name: str) -> None:
        """Complete a publish that was interrupted after saving the model but before its claim."""
        model_key = (experiment_id, model_name)
        if (
            files.read_marker(self.spark, self._marker(*model_key, "publish"))
            is not None
        ):
            self.run_once(
                *model_key, "publish", partial(self.claims.take_over, *model_key)
            )

    def import_models(self, source: ModelRegistry) -> None:
        """Copy all stored models from another registry, preserving their ids and finish times.

        If this store has no latest model yet, it adopts the source's latest model.
        """
        node_columns = dict.fromkeys([*MODEL_KEYS, *source.nodes.columns])
        self._write_partitions(
            source.stored_nodes().select(*node_columns), "model_nodes"
        )
        self._write_partitions(source.stored().drop("is_latest"), "experiments")
        if source.latest and not (latest_claim := self.claims.latest()).seat:
            self.claims.claim(*source.latest, latest_claim)

    def write_reports(
        self, model: Model, split: str, reports: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Write reports for one model and split, preserving each report's row order.

        Returns the stored reports, with the experiment, model and split as their last columns.
        """

        def write_report(name: str, report_df: DataFrame) -> DataFrame:
            report_dir = self._report_path(
                name, model.experiment_id, model.model_name, split
            )
            output_df = report_df.drop(*REPORT_KEYS)
            file_format = self._format_of(name)
            with versions.staging_folder(self.spark, self.root) as staging_dir:
                output_df.write.save(
                    staging_dir, file_format, **_WRITE_OPTIONS.get(file_format, {})
                )
                if file_format == "csv":
                    files.write_marker(
                        self.spark,
                        f"{staging_dir}/{_CSV_COLUMNS_FILE}",
                        output_df.schema.toDDL(),
                    )
                version_path = versions.commit_version(
                    self.spark, staging_dir, report_dir
                )
            return self._load_reports(name, [version_path], output_df.schema.toDDL())

        write_tasks = (
            partial(write_report, name, report_df)
            for name, report_df in reports.items()
        )
        return dict(zip(reports, run_concurrently(self.spark, write_tasks)))

    def write_keyed_report(self, name: str, report_df: DataFrame) -> None:
        """Write a report in one pass, partitioned by its experiment, model and split columns.

        Existing reports are replaced only after all new partitions have been staged.
        """
        file_format = self._format_of(name)
        wildcard_keys = dict.fromkeys(REPORT_KEYS)
        writer = report_df.write.partitionBy(*REPORT_KEYS)
        with versions.staging_folder(self.spark, self.root) as staging_dir:
            writer.save(staging_dir, file_format, **_WRITE_OPTIONS.get(file_format, {}))
            for partition_dir in files.glob_paths(
                self.spark, files.partition_path(staging_dir, **wildcard_keys)
            ):
                relative_path = "/".join(partition_dir.split("/")[-len(REPORT_KEYS) :])
                versions.commit_version(
                    self.spark,
                    partition_dir,
                    f"{self.root}/reports/{name}/{relative_path}",
                )

    def add_new_rows(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        partition_columns: Sequence[str] = (),
    ) -> None:
        """Append rows whose ``keys`` are not yet in a Parquet table, leaving existing rows unchanged.

        Concurrent Spark appends to a table share a temporary directory, which the first job to
        finish deletes. To avoid this, files are staged separately and moved in once complete. A key
        is duplicated only if two writers add it concurrently.
        """
        existing_keys_df = self._read_table(table, df.schema.toDDL()).select(*keys)
        new_df = df.join(existing_keys_df, list(keys), "anti")
        with versions.staging_folder(self.spark, self.root) as staging_dir:
            new_df.write.partitionBy(*partition_columns).parquet(staging_dir)
            partition_glob = files.partition_path(
                staging_dir, **dict.fromkeys(partition_columns)
            )
            for part_file in files.glob_paths(self.spark, f"{partition_glob}/part-*"):
                target = "/".join(
                    [
                        self.root,
                        table,
                        *part_file.split("/")[-len(partition_columns) - 1 :],
                    ]
                )
                if not files.move_path(self.spark, part_file, target):
                    raise OSError(f"could not move {part_file} to {target}")

    def read_report(
        self,
        name: str,
        experiment_id: str | None = None,
        model_name: str | None = None,
        split: str | None = None,
    ) -> DataFrame:
        """Read a report for one experiment (default: latest), optionally for one model or split."""
        if experiment_id is None:
            experiment_id = self.registry().load(None, model_name).experiment_id
        return self._read_reports(
            name, self._report_path(name, experiment_id, model_name, split)
        )

    def read_all_reports(self, name: str) -> DataFrame:
        """Read a report across all experiments, models and splits."""
        return self._read_reports(name, self._report_path(name, None, None, None))

    def run_once(
        self,
        experiment_id: str,
        model_name: str,
        stage: str,
        action: Callable[[], object],
        arguments: object = None,
    ) -> bool:
        """Run a stage unless it has already completed with the same ``arguments``.

        The stage is marked incomplete from the moment it starts until ``action`` returns.
        Returns True if the stage ran.
        """
        marker_path = self._marker(experiment_id, model_name, stage)
        finished_json = json.dumps({"finished": arguments}, default=repr)
        if files.read_marker(self.spark, marker_path) == finished_json:
            return False
        files.write_marker(
            self.spark, marker_path, json.dumps({"started": arguments}, default=repr)
        )
        action()
        files.write_marker(self.spark, marker_path, finished_json)
        return True

    def pin_arguments(
        self, experiment_id: str, model_name: str, stage: str, arguments: object
    ) -> None:
        """Record the arguments of a stage that affects a model; reject changes once the model is stored."""
        marker_path = self._marker(experiment_id, model_name, f"{stage}.arguments")
        current_json = json.dumps(arguments, default=vars)
        recorded_json = files.read_marker(self.spark, marker_path)
        if recorded_json == current_json:
            return
        if self.registry().find(experiment_id, model_name) is None:
            files.write_marker(self.spark, marker_path, current_json)
        elif recorded_json is not None:
            raise ValueError(
                f"experiment {experiment_id!r} ran {stage} with {recorded_json}; start a new experiment"
            )

    def _marker(self, experiment_id: str, model_name: str, name: str) -> str:
        partition_values = {"experiment_id": experiment_id, "model_name": model_name}
        return (
            f"{files.partition_path(f'{self.root}/stages', **partition_values)}/{name}"
        )

    def _format_of(self, name: str) -> str:
        if name in _TEXT_REPORTS:
            return _TEXT_REPORTS[name][0]
        return (
            "csv" if self.csv_reports and name in _OPTIONAL_CSV_REPORTS else "parquet"
        )

    def _report_path(self, name: str, *partition_values: str | None) -> str:
        return files.partition_path(
            f"{self.root}/reports/{name}", **dict(zip(REPORT_KEYS, partition_values))
        )

    def _read_reports(self, name: str, pattern: str) -> DataFrame:
        paths = versions.find_latest_versions(self.spark, pattern)
        if not paths:
            raise LookupError(f"no report at {pattern}")
        return self._load_reports(name, paths)

    def _load_reports(
        self, name: str, paths: list[str], schema: str | None = None
    ) -> DataFrame:
        file_format, schema = _TEXT_REPORTS.get(name, ("parquet", schema))
        if name in _OPTIONAL_CSV_REPORTS:
            if csv_schema := files.read_marker(
                self.spark, f"{paths[0]}/{_CSV_COLUMNS_FILE}"
            ):
                file_format, schema = "csv", csv_schema
        options = csv_files.READ_OPTIONS if file_format == "csv" else {}
        reader = self.spark.read.format(file_format).options(
            basePath=f"{self.root}/reports/{name}", **options
        )
        if schema is None:
            schema = (
                reader.load(paths).drop(*REPORT_KEYS, versions.VERSION).schema.toDDL()
            )
        # Declare the partition columns so Spark does not infer an id such as '0042' as a number.
        partition_schema = ", ".join(f"{key} string" for key in REPORT_KEYS)
        return (
            reader.schema(f"{schema}, {partition_schema}")
            .load(paths)
            .drop(versions.VERSION)
        )

    def _read_table(self, name: str, schema: str) -> DataFrame:
        if not files.exists(self.spark, f"{self.root}/{name}"):
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")

    def _write_partitions(self, df: DataFrame, name: str) -> None:
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(f"{self.root}/{name}", "overwrite", list(MODEL_KEYS))
