"""Track the latest model across concurrent writers, using file system renames as compare-and-swap.

Each accepted claim has a sequence number, its ``seat``. A writer that read seat n claims seat n + 1
by renaming a fully written directory to that number. Only one rename can create the target; later
ones are moved inside it. The directories therefore serve as both current state and audit log::

    <folder>/0000000003/claim.json              the accepted claim
    <folder>/0000000003/<claim id>/claim.json   each rejected claim

There is no lock to time out, and a writer that crashes leaves either a complete claim or none.
"""

import json
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hearthline.operators.distribution import create_small_df
from hearthline.sources import files, versions

_CLAIM_FILE = "claim.json"
_CLAIM_SCHEMA = (
    "claim_id string, claimed_at timestamp_ntz, seat bigint, experiment_id string, "
    "model_name string, replaces_experiment_id string, replaces_model_name string"
)


class LatestModelSnapshot(NamedTuple):
    """The latest model at read time. ``seat`` is its sequence number, or 0 if no claim exists."""

    seat: int = 0
    experiment_id: str | None = None
    model_name: str | None = None

    @property
    def names(self) -> tuple[str | None, str | None]:
        return self.experiment_id, self.model_name


@dataclass(frozen=True)
class ClaimLog:
    """An append-only log of claims stored under one directory."""

    spark: SparkSession
    folder: str

    def latest(self) -> LatestModelSnapshot:
        """Return the model from the accepted claim with the highest sequence number."""
        claim_dirs = files.glob_paths(self.spark, f"{self.folder}/[0-9]*")
        if not claim_dirs:
            return LatestModelSnapshot()
        claim = json.loads(
            files.read_marker(self.spark, f"{max(claim_dirs)}/{_CLAIM_FILE}")
        )
        return LatestModelSnapshot(
            *(claim[field] for field in LatestModelSnapshot._fields)
        )

    def claim(
        self, experiment_id: str, model_name: str, expected: LatestModelSnapshot
    ) -> bool:
        """Set the latest model if ``expected`` is still current, and return True on success."""
        claim = {
            "claim_id": uuid.uuid4().hex,
            "claimed_at": f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%S.%f}",
            **LatestModelSnapshot(
                expected.seat + 1, experiment_id, model_name
            )._asdict(),
            "replaces_experiment_id": expected.experiment_id,
            "replaces_model_name": expected.model_name,
        }
        target_dir = f"{self.folder}/{claim['seat']:010d}"
        claim_json = json.dumps(claim)
        with versions.staging_folder(self.spark, self.folder) as staging_dir:
            source_dir = f"{staging_dir}/{claim['claim_id']}"
            files.write_marker(self.spark, f"{source_dir}/{_CLAIM_FILE}", claim_json)
            moved = files.move_path(self.spark, source_dir, target_dir)
            accepted_json = files.read_marker(self.spark, f"{target_dir}/{_CLAIM_FILE}")
            if accepted_json is None:
                raise OSError(f"could not move {source_dir} to {target_dir}")
            # Some file systems reject a rename onto an existing directory instead of moving into it.
            if not moved:
                files.move_path(
                    self.spark, source_dir, f"{target_dir}/{claim['claim_id']}"
                )
        return accepted_json == claim_json

    def take_over(self, experiment_id: str, model_name: str) -> None:
        """Set the latest model unconditionally, retrying until the claim is accepted."""
        accepted = False
        while not accepted:
            accepted = self.claim(experiment_id, model_name, self.latest())

    def log(self) -> DataFrame:
        """Return every claim, with the model it tried to replace and an ``accepted`` flag."""
        if self.latest().seat == 0:
            return create_small_df(self.spark, [], f"{_CLAIM_SCHEMA}, accepted boolean")
        reader = self.spark.read.schema(_CLAIM_SCHEMA).option(
            "recursiveFileLookup", True
        )
        is_rejected = f"endswith(_metadata.file_path, claim_id || '/{_CLAIM_FILE}')"
        return reader.json(self.folder).selectExpr(
            "*", f"NOT {is_rejected} AS accepted"
        )
