"""Prepared exports: the cleaned, deduplicated issues of an export, materialized for reuse across jobs.

A job given the prepared folder instead of the raw export skips the cleaning and the deduplication shuffle, and reads
only the state partitions it needs. All other tables are still read from the source export.
"""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from worktally.config import Vocabulary
from worktally.files import Location
from worktally.sources.publish import create_staged_dataset

MANIFEST_FILE = "_PREPARED"


@dataclass(frozen=True)
class PreparedExport:
    """Cleaned ``issues`` from the export in ``source``, with the ``repr`` of the vocabulary used to clean them."""

    source: str
    vocabulary: str
    issues: DataFrame

    def issues_in(self, vocabulary: Vocabulary) -> DataFrame:
        """Return the issues, or raise ``ValueError`` if they were cleaned with a different vocabulary."""
        if self.vocabulary != repr(vocabulary):
            raise ValueError(
                f"The export was prepared with another vocabulary: {self.vocabulary}"
            )
        return self.issues

    def write(self, output: str, name: str) -> str:
        """Create or replace the prepared export ``name`` in ``output``, and return its folder."""
        spark = self.issues.sparkSession
        staged_dataset = create_staged_dataset(spark, output, name)
        self.issues.write.partitionBy("ESTADO_AGRUPADO").parquet(staged_dataset.path)
        manifest = {
            "source": self.source,
            "vocabulary": self.vocabulary,
            "schema": self.issues.schema.jsonValue(),
        }
        (Location(spark, staged_dataset.path) / MANIFEST_FILE).create_text(
            json.dumps(manifest)
        )
        return staged_dataset.publish()


def open_prepared_export(spark: SparkSession, folder: str) -> PreparedExport | None:
    """Open the prepared export in ``folder``, or return None if the folder has no manifest."""
    location = Location(spark, folder)
    if not (location / MANIFEST_FILE).exists():
        return None
    manifest = json.loads((location / MANIFEST_FILE).read_text())
    issues_df = spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
        location.path
    )
    return PreparedExport(manifest["source"], manifest["vocabulary"], issues_df)
