"""Jobs that analyse the comment log."""

from pyspark.sql import DataFrame, SparkSession

from worktally.analyses import discussion, history, sketches
from worktally.config import DEFAULT_SETTINGS, Settings
from worktally.tracker import Tracker


def unlinked_mentions(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find likely unrecorded blockers: issues mentioned in a blocked issue's comments but not linked from it."""
    tracker = Tracker(spark, folder, settings)
    return discussion.find_unlinked_mentions(
        tracker.issues, tracker.portfolio_projects, tracker.comments
    )


def first_response_times(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute time to first comment for portfolio issues, per project and priority."""
    tracker = Tracker(spark, folder, settings)
    return discussion.compute_first_response_times(
        tracker.portfolio, tracker.in_portfolio(tracker.comments)
    )


def comments_by_state_at_time(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count comments since the export by issue state at comment time, to show whether blocked work gets attention."""
    tracker = Tracker(spark, folder, settings)
    updates = tracker.in_portfolio(tracker.updates)
    comments = tracker.in_portfolio(tracker.comments)
    return history.count_comments_by_state(
        tracker.portfolio, updates, comments, settings.history_start
    )


def approx_active_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of commented issues and authors per project and month, and per project overall."""
    return sketches.count_active_issues(Tracker(spark, folder).comments)


def approx_comment_hotspots(
    spark: SparkSession, folder: str, *, min_share: float = 0.01
) -> DataFrame:
    """Find heavy-hitter issues and authors in the comment log, such as very long threads and bots."""
    return sketches.find_comment_heavy_hitters(
        Tracker(spark, folder).comments, min_share
    )
