"""Stored table of the latest version of each issue, bootstrapped from the export and maintained by upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from worktally.files import Location
from worktally.operators.versions import VERSION_ORDER, export_versions, version_columns
from worktally.sources.arrivals import iter_pending_batches
from worktally.sources.stored import StoredTable


def open_issue_table(
    location: Location, issues_df: DataFrame, columns: Sequence[str]
) -> StoredTable:
    """Open the issue table with the given columns, loading the cleaned export ``issues_df`` if the table is new."""
    snapshot_df = export_versions(issues_df).select(*version_columns(*columns))
    table = StoredTable(location, snapshot_df.schema, ["CLAVE"])
    table.load(snapshot_df)
    return table


def merge_pending_updates(
    table: StoredTable, updates_df: DataFrame, batches: int
) -> None:
    """Upsert the updates from arrival days that are not yet fully ingested. The merge is idempotent."""
    for batch_df, commit_metadata in iter_pending_batches(
        table, updates_df, "update_id", batches
    ):
        table.merge(table.last_batch + 1, batch_df, VERSION_ORDER, commit_metadata)
