"""Jobs that replay the change events received after the full export."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from worktally.analyses import history
from worktally.config import DEFAULT_SETTINGS, Settings
from worktally.files import Location
from worktally.operators.effort import EFFORT_INPUTS
from worktally.operators.periods import DAYS_PER_WEEK
from worktally.operators.versions import daily_snapshot_versions
from worktally.scratch import resolve_output_folder, stage, staging_scope
from worktally.session import run_in_parallel
from worktally.sources.publish import publish_table
from worktally.sources.stored import pin_parameters
from worktally.tracker import Tracker

OUTLOOK_SCHEMA = "SOLUCION string, MES string, remaining_hours double, blocked_hours double, estimated_hours double"


def register_changes(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Diff the current portfolio against the export: added issues, removed issues and changes to tracked fields."""
    tracker = Tracker(spark, folder, settings)
    return history.diff_issue_register(
        tracker.portfolio, tracker.in_portfolio(tracker.updates)
    )


def issue_state_history(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    output: str | None = None,
) -> DataFrame:
    """Write the ``state_history`` table, which records how long each issue spent in each state."""
    tracker = Tracker(spark, folder, settings)
    with staging_scope():
        state_intervals = history.build_state_history(tracker.issues, tracker.updates)
        return publish_table(
            state_intervals, resolve_output_folder(spark, output), "state_history"
        )


def daily_burndown(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute daily issue counts and remaining hours per project and state, from the export date to today."""
    tracker = Tracker(spark, folder, settings)
    updates = tracker.in_portfolio(tracker.updates)
    return history.compute_daily_burndown(
        tracker.portfolio, updates, settings.history_start.date(), settings.today
    )


def effort_backfill(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    output: str | None = None,
    days: Sequence[date] = (),
    redo: Sequence[date] = (),
) -> DataFrame:
    """Backfill the monthly effort forecast as of past days, by default weekly since the export, to show its drift.

    Each snapshot uses the time of day of ``settings.as_of`` and is written to its own partition of the
    ``effort_outlook`` table. Existing partitions are skipped unless their day is listed in ``redo``, so an
    interrupted run resumes with the missing partitions.
    """
    tracker = Tracker(spark, folder, settings)
    table = Location(spark, resolve_output_folder(spark, output)) / "effort_outlook"
    time_of_day = settings.as_of - datetime.combine(settings.today, time.min, UTC)
    pin_parameters(
        table,
        category=settings.category,
        time_of_day=time_of_day,
        vocabulary=settings.vocabulary,
    )
    partitions = {
        day: f"as_of_day={day}"
        for day in sorted({*(days or _weekly_days(settings)), *redo})
    }
    pending = [
        day
        for day, name in partitions.items()
        if day in redo or not (table / name).exists()
    ]

    def write_partition(snapshot_versions: DataFrame, day: date) -> None:
        publish_table(
            history.compute_effort_as_of(snapshot_versions, day),
            table.path,
            partitions[day],
        )

    if pending:
        updates = tracker.in_portfolio(tracker.updates)
        versions = daily_snapshot_versions(
            tracker.portfolio,
            updates,
            EFFORT_INPUTS,
            pending[0],
            pending[-1],
            time_of_day,
        )
        with staging_scope():
            staged = stage(versions)
            run_in_parallel(
                spark, [partial(write_partition, staged, day) for day in pending]
            )

    reader = spark.read.schema(f"{OUTLOOK_SCHEMA}, as_of_day date").option(
        "basePath", table.path
    )
    snapshots = reader.parquet(
        *(f"{table.path}/{name}" for name in partitions.values())
    )
    return snapshots.select("as_of_day", *snapshots.drop("as_of_day").columns)


def _weekly_days(settings: Settings) -> list[date]:
    start = settings.history_start.date()
    return [
        start + timedelta(offset)
        for offset in range(0, (settings.today - start).days + 1, DAYS_PER_WEEK)
    ]
