"""The daily job, which builds the five reports from one snapshot and overwrites the tabs of the output workbook."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, try_divide

from worktally.analyses.audits import check_search_completeness
from worktally.config import BLOCKED, DEFAULT_SETTINGS, Settings
from worktally.operators import blockers, columns, effort, fields, phases, register
from worktally.operators.comments import (
    COMMENT_COLUMNS,
    latest_comments,
    stage_and_warn,
    summarize_threads,
    filter_invalid,
)
from worktally.operators.issues import clean, deduplicate_issues, issues_in_state
from worktally.operators.keyed import bloom_filter_by_keys
from worktally.operators.relations import attach_relations
from worktally.scratch import resolve_output_folder, stage, staging_scope
from worktally.session import run_in_parallel
from worktally.sources import responses, sheets
from worktally.sources.export import Export
from worktally.sources.publish import publish_table
from worktally.sources.workbook import Tab, Workbook
from worktally.tracker import Tracker

logger = logging.getLogger(__name__)

# Workbook tab names.
REGISTER_TAB = "REGISTROS"
PHASES_TAB = "FASES"
BLOCKERS_TAB = "BLOQUEOS"
EFFORT_TAB = "HBS"
COMMENTS_TAB = "COMENTARIOS_BLOQUEO"

# Quarantine table names.
BAD_PAGES = "BAD_PAGES"
BAD_COMMENT_CALLS = "BAD_COMMENT_CALLS"
UNREADABLE_COMMENTS = "UNREADABLE_COMMENTS"


class IncompleteExportError(RuntimeError):
    """Raised when search result pages are missing, which would leave issues out of the reports."""


def daily_reports(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    output: str | None = None,
) -> DataFrame:
    """Build the five reports from an export and overwrite the five tabs of the workbook in ``output``.

    Returns each tab's name, data row count and column count as read back. An interrupted run is safe to retry.
    """
    tracker = Tracker(spark, folder, settings)
    workbook = Workbook(spark, resolve_output_folder(spark, output))
    with staging_scope():
        sizes = _publish_tabs(
            workbook,
            _get_tab_builders(
                tracker, tracker.issues, tracker.comments, tracker.comments_on_blocked
            ),
        )
    return columns.literal_table(
        spark, sizes, "tab_name string, row_count bigint, column_count int"
    )


def daily_reports_from_payloads(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    output: str | None = None,
    fail_on_missing_pages: bool = False,
) -> DataFrame:
    """Run the daily job from stored JSON responses, writing failed API calls to ``output``/quarantine.

    Returns row counts for each tab and for the two failed-call tables. Pages still missing after retries trigger a
    warning or, with ``fail_on_missing_pages``, an error before any tab is overwritten.
    """
    tracker = Tracker(spark, folder, settings)
    output = resolve_output_folder(spark, output)
    quarantine = f"{output}/quarantine"
    with staging_scope():
        (issues, bad_pages), (comments, bad_calls) = run_in_parallel(
            spark,
            [
                partial(_ingest_issues, tracker, quarantine, fail_on_missing_pages),
                partial(_ingest_comments, tracker, quarantine),
            ],
        )
        comments_on_blocked = bloom_filter_by_keys(
            comments, issues_in_state(issues, BLOCKED)
        )
        sizes = _publish_tabs(
            Workbook(spark, output),
            _get_tab_builders(tracker, issues, comments, comments_on_blocked),
        )
    counts = [
        *((name, count) for name, count, _ in sizes),
        (BAD_PAGES, bad_pages),
        (BAD_COMMENT_CALLS, bad_calls),
    ]
    return columns.literal_table(spark, counts, "dataset string, row_count bigint")


def write_report(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    output: str | None = None,
) -> DataFrame:
    """Overwrite only the register tab of the workbook in ``output``, then read it back and return it."""
    tracker = Tracker(spark, folder, settings)
    workbook = Workbook(spark, resolve_output_folder(spark, output))
    tab = _build_register_tab(
        register.issue_register(
            tracker.portfolio, latest_comments(tracker.comments_on_blocked)
        )
    )
    workbook.write(tab)
    return workbook.read(tab.name, tab.header)


def read_report(
    spark: SparkSession,
    folder: str,
    *,
    tab: str = sheets.FOLLOWUP_TAB,
    header: Sequence[str] = (),
) -> DataFrame:
    """Read one tab from all team workbooks as string columns. Defaults to the follow-up notes tab.

    If ``header`` is omitted, the notes tab uses its five standard columns and other tabs use their header rows.
    """
    sheet_rows = Export(spark, folder).table("sheet_rows")
    sheets.warn_of_missing_tabs(sheet_rows, tab)
    if header or tab == sheets.FOLLOWUP_TAB:
        return sheets.read_tab(sheet_rows, tab, header or sheets.FOLLOWUP_COLUMNS)
    return sheets.read_tab_all_columns(sheet_rows, tab)


def import_workbooks(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    workbook: int | None = None,
    tab: str | None = None,
) -> DataFrame:
    """Return one row per cell of the team workbooks, labelled with the column name from its tab's header.

    ``workbook`` and ``tab`` are optional filters. If ``tab`` is given, it is also written to the ``imported_tab``
    table, with columns taken from its header.
    """
    sheet_rows = Export(spark, folder).table("sheet_rows")
    if workbook is not None:
        sheet_rows = sheet_rows.filter(col("workbook_id") == workbook)
    sheets.warn_of_missing_tabs(sheet_rows, tab)
    if tab is None:
        return sheets.explode_cells(sheet_rows)
    publish_table(
        sheets.read_tab_all_columns(sheet_rows, tab),
        resolve_output_folder(spark, output),
        "imported_tab",
    )
    return sheets.explode_cells(sheet_rows.filter(col("tab_name") == tab))


def format_for_export(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Format each issue's start, duration, deadline flag and remaining hours ratio as spreadsheet-safe strings."""
    timing = Tracker(spark, folder, settings).issues.select(
        "CLAVE",
        "TITULO",
        "INICIO",
        "DIAS",
        (col("FIN") - col("INICIO")).alias("duration"),
        (col("FIN") > col("LIMITE")).alias("past_deadline"),
        try_divide("HBS_RESTANTES", "HBS_ESTIMADAS").alias("remaining_ratio"),
    )
    return columns.format_for_export(timing)


def _get_tab_builders(
    tracker: Tracker,
    issues: DataFrame,
    comments: DataFrame,
    comments_on_blocked: DataFrame,
) -> list[Callable[[], Tab]]:
    """Return a builder for each of the five tabs, staging the cleaned issues so they are computed only once."""
    # The issues are already partitioned by key, so joining the latest comments here avoids reshuffling them.
    issues = stage_and_warn(
        register.attach_last_comment(issues, summarize_threads(comments_on_blocked))
    )
    portfolio = tracker.in_portfolio(issues)
    settings = tracker.settings

    def build_blockers_tab() -> Tab:
        df = blockers.blocker_report(portfolio, issues, settings.today)
        return Tab(BLOCKERS_TAB, df.sortWithinPartitions("CLAVE", "CLAVE_BLOQUEO"))

    def build_comments_tab() -> Tab:
        df = blockers.blocker_comments(
            portfolio, issues, comments, settings.comment_cutoff
        )
        return Tab(COMMENTS_TAB, df.sortWithinPartitions(*COMMENT_COLUMNS))

    return [
        lambda: _build_register_tab(attach_relations(portfolio)),
        lambda: Tab(
            PHASES_TAB,
            phases.phase_matrix(portfolio, settings.vocabulary.phases),
            effort.SITE_KEY,
        ),
        build_blockers_tab,
        lambda: Tab(
            EFFORT_TAB,
            effort.monthly_effort(portfolio, settings.today),
            effort.SITE_MONTH_KEY,
        ),
        build_comments_tab,
    ]


def _build_register_tab(df: DataFrame) -> Tab:
    return Tab(REGISTER_TAB, df, ["source_pos"], register.REGISTER_COLUMNS)


def _publish_tabs(
    workbook: Workbook, tab_builders: Sequence[Callable[[], Tab]]
) -> list[tuple[str, int, int]]:
    """Overwrite the tabs, then read each back and return its name, data row count and column count."""

    def get_tab_size(name: str) -> tuple[str, int, int]:
        df = workbook.read(name)
        row_count = df.count()
        logger.info("Tab %s: %d rows written", name, row_count)
        return name, row_count, len(df.columns)

    return run_in_parallel(
        workbook.spark,
        [partial(get_tab_size, name) for name in workbook.write(*tab_builders)],
    )


def _ingest_issues(
    tracker: Tracker, quarantine: str, fail_on_missing_pages: bool
) -> tuple[DataFrame, int]:
    """Parse search responses and return the cleaned, staged issues and the number of quarantined responses."""
    pages = stage(responses.parse_pages(tracker.export.table("issue_pages")))
    rejected_count = _write_quarantine(
        responses.get_rejected_responses(pages), quarantine, BAD_PAGES
    )
    if (
        missing_count := check_search_completeness(pages)
        .agg(F.sum("missing_pages"))
        .first()[0]
    ):
        message = f"{missing_count} pages of the searches never arrived, so the reports may lack issues"
        if fail_on_missing_pages:
            raise IncompleteExportError(message)
        logger.warning(message)

    field_ids = fields.known_report_fields(tracker.export.table("field_catalog"))
    flat = fields.issues_to_table(
        responses.extract_raw_issues(responses.get_latest_pages(pages)), field_ids
    )
    cleaned = clean(
        flat.withColumn("source_pos", struct("response_id", "page_pos")),
        tracker.settings.vocabulary,
    )
    return stage(deduplicate_issues(cleaned)), rejected_count


def _ingest_comments(tracker: Tracker, quarantine: str) -> tuple[DataFrame, int]:
    """Parse comment responses and return the staged comment log and the number of quarantined responses."""
    threads = stage(
        responses.parse_comment_responses(tracker.export.table("comment_payloads"))
    )
    rejected_count = _write_quarantine(
        responses.get_rejected_responses(threads), quarantine, BAD_COMMENT_CALLS
    )
    comments = stage(responses.extract_comments(threads))
    _write_quarantine(filter_invalid(comments), quarantine, UNREADABLE_COMMENTS)
    return comments.withColumnRenamed("comment_pos", "comment_id"), rejected_count


def _write_quarantine(df: DataFrame, quarantine: str, table_name: str) -> int:
    if row_count := publish_table(df, quarantine, table_name).count():
        logger.warning("Set %d rows aside in %s/%s", row_count, quarantine, table_name)
    return row_count
