"""Issue version history: each issue's initial export row, followed by its change events."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    greatest,
    lead,
    lit,
    to_date,
    when,
)

from worktally.config import DELETED, Vocabulary
from worktally.operators.issues import clean, flatten
from worktally.operators.keyed import latest_per_key
from worktally.operators.ordered import with_running_aggregates

# Sort key for an issue's versions. Both columns are null for the export row, so it sorts first.
VERSION_ORDER = ("changed_at", "update_id")


def clean_updates(raw_updates: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Clean change events like export rows, adding ``is_deleted`` and ``state`` (the state group or DELETED)."""
    is_deleted = col("change_type") == "deleted"
    return clean(flatten(raw_updates), vocabulary).withColumns(
        {
            "is_deleted": is_deleted,
            "state": when(is_deleted, DELETED).otherwise(col("ESTADO_AGRUPADO")),
        }
    )


def export_versions(issues: DataFrame) -> DataFrame:
    """Add version columns to the cleaned export, making each row its issue's initial version."""
    return issues.withColumns(
        {
            "changed_at": lit(None).cast("timestamp"),
            "update_id": lit(None).cast("long"),
            "is_deleted": lit(False),
            "state": col("ESTADO_AGRUPADO"),
        }
    )


def version_columns(*columns: str) -> list[str]:
    """Return the key, ordering and deletion flag columns followed by ``columns``, without duplicates."""
    return list(dict.fromkeys(["CLAVE", *VERSION_ORDER, "is_deleted", *columns]))


def all_versions(issues: DataFrame, updates: DataFrame, *columns: str) -> DataFrame:
    """Union the export rows and updates, selecting :func:`version_columns`. Duplicate events are kept."""
    selected_columns = version_columns(*columns)
    return (
        export_versions(issues)
        .select(*selected_columns)
        .unionByName(updates.select(*selected_columns))
    )


def state_versions(issues: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the ``state`` of every issue version, with updates deduplicated."""
    return all_versions(
        issues, updates.select(*version_columns("state")).distinct(), "state"
    )


def with_previous_state(versions: DataFrame) -> DataFrame:
    """Add ``state_before``: the state of the issue's previous version, or null for its first version."""
    return with_running_aggregates(
        versions, ["CLAVE"], VERSION_ORDER, lasts={"state_before": col("state")}
    )


def drop_tombstones(versions: DataFrame) -> DataFrame:
    """Filter out tombstones. Stored tables retain them so that a late-arriving update cannot undo a delete."""
    return versions.filter(~col("is_deleted"))


def daily_snapshot_versions(
    issues: DataFrame,
    updates: DataFrame,
    columns: Sequence[str],
    first_day: date,
    last_day: date,
    cutoff: timedelta,
) -> DataFrame:
    """Return the versions visible in daily snapshots taken ``cutoff`` after midnight UTC.

    Each is valid from ``from_day`` (inclusive) to ``until_day`` (exclusive). A change at the cutoff is included.
    """
    first_seen = date_add(
        to_date(col("changed_at") - lit(cutoff + timedelta.resolution)), 1
    )
    from_day = greatest(first_seen, lit(first_day))
    in_range = updates.withColumn("from_day", from_day).filter(
        col("from_day") <= lit(last_day)
    )
    # Keep one update per issue and day, so the window partitions stay small even for frequently updated issues.
    daily_updates = latest_per_key(in_range, ["CLAVE", "from_day"], VERSION_ORDER)
    next_from_day = lead("from_day").over(
        Window.partitionBy("CLAVE").orderBy(*VERSION_ORDER)
    )
    versions = all_versions(issues, daily_updates, *columns).withColumn(
        "from_day", from_day
    )
    versions = versions.withColumn(
        "until_day", coalesce(next_from_day, lit(last_day + timedelta(days=1)))
    )
    return drop_tombstones(versions).filter(col("from_day") < col("until_day"))
