"""Publish a named dataset to an output folder without exposing partial writes or deleting the previous version.

A new version is staged under ``_drafts`` and renamed into place once complete. The version it replaces is kept
under ``_previous``, where it can be restored or left to expire under the storage retention policy.
"""

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from worktally.files import Location

RESERVED_PATH_CHARS = frozenset("/\\:*?[]{}")


@dataclass(frozen=True)
class StagedDataset:
    """The staging location for the next version of the dataset ``name`` in ``folder``."""

    folder: Location
    name: str
    edition: str

    @property
    def path(self) -> str:
        """The staging path to write this version to."""
        return f"{self.folder.path}/_drafts/{self.edition}"

    def publish(self) -> str:
        """Replace the current version with the staged one and return the published path."""
        current = self.folder / self.name
        if current.exists():
            current.move_to(
                self.folder / f"_previous/{self.name}/replaced-{self.edition}"
            )
        Location(self.folder.spark, self.path).move_to(current)
        return current.path


def create_staged_dataset(spark: SparkSession, folder: str, name: str) -> StagedDataset:
    """Allocate a unique staging location for a new version of a dataset."""
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    return StagedDataset(Location(spark, folder), validate_dataset_name(name), version)


def locate_latest_version(folder: Location, name: str) -> Location:
    """Locate a dataset, falling back to the previous version if a publish was interrupted between its two renames."""
    current = folder / validate_dataset_name(name)
    previous = folder / f"_previous/{name}"
    if not current.exists():
        for backup_name in reversed(previous.entries("replaced-*")):
            if (folder / f"_drafts/{backup_name.removeprefix('replaced-')}").exists():
                return previous / backup_name
    return current


def validate_dataset_name(name: str) -> str:
    """Return ``name`` after checking it is a single non-hidden path segment that cannot refer to another dataset."""
    if not name or name[0] in "._" or RESERVED_PATH_CHARS & set(name):
        raise ValueError(f"Not a valid dataset name: {name!r}")
    return name


def publish_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Create or replace the Parquet table ``name`` in ``folder``, and read it back."""
    staged_dataset = create_staged_dataset(rows.sparkSession, folder, name)
    rows.write.parquet(staged_dataset.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(staged_dataset.publish())
