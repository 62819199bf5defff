"""Incremental batch jobs that update stored tables with the changes received since their last run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from worktally.config import DEFAULT_SETTINGS, Settings
from worktally.files import Location
from worktally.operators import effort
from worktally.operators.issues import CLEAN_COLUMNS
from worktally.operators.keyed import skew_join
from worktally.operators.versions import drop_tombstones
from worktally.scratch import resolve_output_folder, stage, staging_scope
from worktally.sources.archive import CommentArchive
from worktally.sources.export import Export
from worktally.sources.issue_table import merge_pending_updates, open_issue_table
from worktally.sources.results import write_result_manifest, read_result
from worktally.sources.stored import StoredTable, pin_parameters
from worktally.tracker import Tracker


def issue_upsert(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    output: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Maintain a table of current issues by merging inserts, updates and deletes into the full export.

    The export is loaded on the first run only. Pending changes are applied in arrival order, in
    up to ``batches`` batches. Returns the stored issues, each with the ``update_id`` of its version.
    """
    tracker = Tracker(spark, folder, settings)
    job_dir = Location(spark, resolve_output_folder(spark, output)) / "issue_upsert"
    pin_parameters(job_dir, vocabulary=settings.vocabulary)
    issues = open_issue_table(job_dir / "issues", tracker.issues, CLEAN_COLUMNS)
    write_result_manifest(
        job_dir, issues, [*CLEAN_COLUMNS, "update_id"], unless="is_deleted"
    )
    merge_pending_updates(issues, tracker.updates, batches)
    return read_result(spark, job_dir.path)


def incremental_monthly_effort(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    output: str | None = None,
) -> DataFrame:
    """Refresh a stored monthly effort report from issue changes, recomputing only sites whose hours are affected.

    Open task windows depend on ``settings.today``, so a report can only be refreshed for the date it was created with.
    """
    tracker = Tracker(spark, folder, settings)
    job_dir = (
        Location(spark, resolve_output_folder(spark, output))
        / "incremental_monthly_effort"
    )
    pin_parameters(
        job_dir,
        category=settings.category,
        today=settings.today,
        vocabulary=settings.vocabulary,
    )
    issues = open_issue_table(
        job_dir / "issues", tracker.portfolio, effort.EFFORT_INPUTS
    )
    initial_effort = effort.monthly_effort(issues.read(through=0), settings.today)
    report = StoredTable(job_dir / "report", initial_effort.schema, effort.SITE_KEY)
    report.load(initial_effort)
    write_result_manifest(job_dir, report)

    merge_pending_updates(issues, tracker.in_portfolio(tracker.updates), batches=1)
    # Report commits reuse the issue table's batch ID, so an interrupted run resumes from the last committed batch.
    if report.last_batch < issues.last_batch:
        changes = drop_tombstones(issues.changes_since(report.last_batch))
        with staging_scope():
            affected_sites = stage(effort.find_affected_sites(changes, settings.today))
            site_issues = skew_join(
                drop_tombstones(issues.read()),
                affected_sites,
                effort.SITE_KEY,
                "left_semi",
            )
            report.commit(
                issues.last_batch,
                effort.monthly_effort(site_issues, settings.today),
                cleared=affected_sites,
            )
    return report.read()


def comment_archive(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    batches: int = 3,
    since: datetime | None = None,
) -> DataFrame:
    """Maintain a typed, deduplicated archive of the comment log, partitioned by month.

    Comments received since the last run are ingested in up to ``batches`` batches. Returns the archive including
    quarantined rows or, with ``since``, only the comments from that time onward, pruning older month partitions.
    """
    raw_comments = Export(spark, folder).table("issue_comments")
    archive = CommentArchive(
        Location(spark, resolve_output_folder(spark, output)) / "comment_archive"
    )
    archive.take_in(raw_comments, batches)
    return archive.read() if since is None else archive.written_since(since)
