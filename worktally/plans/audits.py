"""Data quality jobs that validate an export and report what needs correcting in the tracker."""

from pyspark.sql import DataFrame, SparkSession

from worktally.analyses import audits, workload
from worktally.config import DEFAULT_SETTINGS, Settings
from worktally.scratch import resolve_output_folder, stage
from worktally.sources.export import Export
from worktally.sources.publish import publish_table
from worktally.sources.responses import parse_pages
from worktally.tracker import Tracker


def export_page_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each paginated search for completeness, to identify those that must be refetched."""
    pages = parse_pages(Export(spark, folder).table("issue_pages"))
    return audits.check_search_completeness(stage(pages.drop("issues", "payload")))


def issue_quality_audit(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    output: str | None = None
) -> DataFrame:
    """Write the ``issue_faults`` table: per-issue violations that cause reports to drop or misattribute work."""
    tracker = Tracker(spark, folder, settings)
    violations = audits.validate_issues(
        tracker.flat_rows, tracker.projects, settings.vocabulary
    )
    violations = publish_table(
        violations, resolve_output_folder(spark, output), "issue_faults"
    )
    audits.log_violation_counts(violations)
    return violations


def link_integrity_audit(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find links that are duplicated, dangling, self-referencing or missing their reciprocal link."""
    return audits.find_invalid_links(Tracker(spark, folder, settings).issues)


def work_code_coverage(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find work plan steps that are duplicated or probably missing at each site."""
    return audits.check_work_code_coverage(Tracker(spark, folder, settings).portfolio)


def effort_reconciliation(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile estimated hours with the monthly effort report, accounting for exclusions and warning on mismatches."""
    reconciliation = stage(
        workload.reconcile_effort(
            Tracker(spark, folder, settings).portfolio, settings.today
        )
    )
    workload.log_mismatch_count(reconciliation)
    return reconciliation
