"""Read the result of a streaming or incremental job from any session, even while the job is running."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from worktally.files import Location
from worktally.sources.stored import StoredTable

RESULT_MANIFEST_FILE = "_RESULT"


def write_result_manifest(
    root: Location,
    table: StoredTable,
    columns: Sequence[str] = (),
    unless: str | None = None,
) -> None:
    """Write a manifest of the job's result table and columns, if absent. ``unless`` flags the rows to exclude."""
    if not (manifest_file := root / RESULT_MANIFEST_FILE).exists():
        metadata = {
            "table": table.location.hadoop_path.getName(),
            "schema": table.schema.jsonValue(),
            "key": table.key,
        }
        manifest_file.create_text(
            json.dumps(
                metadata
                | {"columns": list(columns or table.schema.names), "unless": unless}
            )
        )


def read_result(spark: SparkSession, folder: str) -> DataFrame:
    """Read the result stored in ``OUTPUT/JOB`` as of its last committed batch."""
    root = Location(spark, folder)
    manifest = json.loads((root / RESULT_MANIFEST_FILE).read_text())
    df = StoredTable(
        root / manifest["table"],
        StructType.fromJson(manifest["schema"]),
        manifest["key"],
    ).read()
    return (df.filter(~col(manifest["unless"])) if manifest["unless"] else df).select(
        *manifest["columns"]
    )
