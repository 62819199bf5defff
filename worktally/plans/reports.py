"""Jobs that build the five portfolio reports and their intermediate tables."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from worktally.config import DEFAULT_SETTINGS, Settings
from worktally.operators import blockers, comments, effort, phases, register, relations
from worktally.operators.issues import CLEAN_COLUMNS, filter_not_closed
from worktally.tracker import Tracker


def issue_register(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every portfolio issue with its cleaned fields, formatted links and, if blocked, its latest comment."""
    tracker = Tracker(spark, folder, settings)
    last_comments = comments.stage_and_warn(
        comments.summarize_threads(tracker.comments_on_blocked)
    )
    return register.issue_register(tracker.portfolio, last_comments).drop("source_pos")


def monthly_effort(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate monthly hours by project, site and state, prorating each task evenly over its days."""
    return effort.monthly_effort(
        Tracker(spark, folder, settings).portfolio, settings.today
    )


def phase_matrix(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot available, blocked and closed estimated hours by phase, for every site with available work."""
    return phases.phase_matrix(
        Tracker(spark, folder, settings).portfolio, settings.vocabulary.phases
    )


def blocker_report(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the blockers of each blocked portfolio issue, with each blocker's owner and age."""
    tracker = Tracker(spark, folder, settings)
    return blockers.blocker_report(tracker.portfolio, tracker.issues, settings.today)


def blocker_comments(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the comments on current blockers within the lookback window."""
    tracker = Tracker(spark, folder, settings)
    return blockers.blocker_comments(
        tracker.portfolio, tracker.issues, tracker.comments, settings.comment_cutoff
    )


def clean_issues(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return typed issues from all projects, with project, phase, work code, duration, hours and state group."""
    return Tracker(spark, folder, settings).issues.select(*CLEAN_COLUMNS, "source_pos")


def extract_relations(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all issue links as a directed, labelled edge list."""
    return relations.extract_relations(Tracker(spark, folder, settings).issues)


def relation_summary(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Format each linked issue's links as a single line of text, grouped by label."""
    return relations.relation_summary(Tracker(spark, folder, settings).issues)


def dependency_register(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join the dependency links of all portfolio issues, blocked or not, to their blockers, keeping duplicates."""
    tracker = Tracker(spark, folder, settings)
    links = blockers.dependency_links(
        tracker.portfolio, tracker.issues, settings.vocabulary.blocking_label
    )
    return links.withColumnRenamed("CLAVE", "CLAVE_ORIGEN").select(
        *blockers.DEPENDENCY_COLUMNS
    )


def last_comment(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest comment for each portfolio issue, blocked or not."""
    tracker = Tracker(spark, folder, settings)
    return comments.last_comment(tracker.comments, tracker.portfolio)


def recent_comments(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    days: int = 30,
) -> DataFrame:
    """Return comments from the last ``days`` days on all unclosed portfolio issues."""
    tracker = Tracker(spark, folder, settings)
    cutoff = replace(settings, look_back_days=days).comment_cutoff
    return comments.recent_comments(
        tracker.comments, filter_not_closed(tracker.portfolio), cutoff
    )


def effort_slices(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return prorated hours per task and month, as a drill-down for the monthly effort report."""
    slices = effort.effort_slices(
        Tracker(spark, folder, settings).portfolio, settings.today
    )
    return slices.select(*effort.SLICE_COLUMNS)


def monthly_effort_all_sites(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly effort including tasks with a null site, so that site totals sum to the project total."""
    return effort.monthly_effort(
        Tracker(spark, folder, settings).portfolio, settings.today, keep_null_site=True
    )


def pivot_by_phase(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    measures: Sequence[str] = ("HBS_RESTANTES", "DIAS"),
) -> DataFrame:
    """Sum ``measures`` per project and site, pivoted by phase. Defaults to remaining hours and planned days."""
    return phases.pivot_by_phase(
        Tracker(spark, folder, settings).portfolio, measures, settings.vocabulary.phases
    )
