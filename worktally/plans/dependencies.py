"""Jobs that analyse direct and transitive issue dependencies to help resolve blockers."""

from pyspark.sql import DataFrame, SparkSession

from worktally.analyses import chains, escalation, schedule
from worktally.config import DEFAULT_SETTINGS, Settings
from worktally.sources.sheets import FOLLOWUP_COLUMNS, FOLLOWUP_TAB, read_tab
from worktally.tracker import Tracker


def blocker_aging(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute blocker counts, blocker ages and blocked hours per service and owner."""
    tracker = Tracker(spark, folder, settings)
    return escalation.compute_blocker_aging(
        tracker.portfolio, tracker.issues, settings.today
    )


def top_blockers(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    limit: int = 10
) -> DataFrame:
    """Return each project's top unclosed blockers, ranked by the remaining hours they directly block."""
    tracker = Tracker(spark, folder, settings)
    return escalation.find_top_blockers(
        tracker.portfolio, tracker.issues, settings.today, limit
    )


def silent_blockers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find unclosed blockers with no comments in the lookback window, for escalation."""
    tracker = Tracker(spark, folder, settings)
    return escalation.find_stale_blockers(
        tracker.portfolio,
        tracker.issues,
        tracker.comments,
        settings.comment_cutoff,
        settings.today,
    )


def blocked_issue_triage(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find issues that can resume, are blocked with no recorded blocker, or have a blocker but no blocked status."""
    tracker = Tracker(spark, folder, settings)
    return escalation.triage_blocked_issues(tracker.portfolio, tracker.issues)


def cross_project_dependencies(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate links, issues and hours for each portfolio project's dependencies on other projects."""
    tracker = Tracker(spark, folder, settings)
    return escalation.find_cross_project_dependencies(
        tracker.portfolio, tracker.issues, tracker.projects
    )


def schedule_conflicts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find issues scheduled to start before a blocker can finish, with the delay each requires."""
    tracker = Tracker(spark, folder, settings)
    return schedule.find_schedule_conflicts(
        tracker.portfolio, tracker.issues, settings.today
    )


def followup_merge(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each blocked issue to its latest manual follow-up note, so that notes persist across daily refreshes."""
    tracker = Tracker(spark, folder, settings)
    notes = read_tab(tracker.export.table("sheet_rows"), FOLLOWUP_TAB, FOLLOWUP_COLUMNS)
    return escalation.join_followup_notes(tracker.portfolio, notes)


def transitive_blockers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find all direct and transitive blockers of each blocked portfolio issue, flagging the root causes."""
    tracker = Tracker(spark, folder, settings)
    return chains.find_transitive_blockers(tracker.issues, tracker.portfolio_projects)


def blocker_impact(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute how much work each open issue blocks, directly or transitively, to prioritise resolution."""
    return chains.compute_blocker_impact(Tracker(spark, folder, settings).issues)


def dependency_components(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the dependency graph's connected components: groups of issues that must be planned together."""
    return chains.find_dependency_components(Tracker(spark, folder, settings).issues)


def dependency_cycles(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find dependency cycles: groups of open issues that all block each other."""
    return chains.find_dependency_cycles(Tracker(spark, folder, settings).issues)


def critical_path(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each open issue's position in topological order and the longest path to it, weighted by hours."""
    return chains.compute_critical_path(Tracker(spark, folder, settings).issues)


def delay_propagation(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each open issue's earliest start and end by propagating delays through the dependency graph."""
    return chains.propagate_delays(
        Tracker(spark, folder, settings).issues, settings.today
    )
