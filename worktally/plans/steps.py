"""Intermediate results of the daily reports, one function per step, for tracing where a value originates or is lost.

Each function runs the reports' own operator on the full export and selects the step's input and output columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from worktally.config import BLOCKED, DEFAULT_SETTINGS, STATES, Settings
from worktally.functions import issue, parsing
from worktally.operators import (
    blockers,
    columns,
    comments,
    crosstab,
    effort,
    issues,
    keyed,
    phases,
    register,
    relations,
)
from worktally.schemas import FIELD_COLUMNS
from worktally.scratch import stage
from worktally.sources.export import Export
from worktally.sources.sheets import FOLLOWUP_TAB, read_tab
from worktally.tracker import Tracker

WINDOW_COLUMNS = ("INICIO_PRORR", "FIN_PRORR")


# Portfolio selection


def scan_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Return all projects with their category, which may be null."""
    return Tracker(spark, folder).projects


def projects_in_category(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the projects in the portfolio."""
    return Tracker(spark, folder, settings).portfolio_projects.drop("category")


def issues_in_projects(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the issues that belong to portfolio projects."""
    return Tracker(spark, folder, settings).portfolio.select(
        "CLAVE", "SOLUCION", "TITULO"
    )


def issues_in_state(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    state: str = BLOCKED,
) -> DataFrame:
    """Return the portfolio issues in the given state group (blocked by default)."""
    filtered_df = issues.issues_in_state(
        Tracker(spark, folder, settings).portfolio, state
    )
    return filtered_df.select("CLAVE", "SOLUCION", "ESTADO", "HBS_RESTANTES")


# Export flattening


def normalize_field_values(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the exported fields, replacing structs with their labels and concatenating array elements."""
    return columns.normalize_field_values(
        _read_exported_fields(spark, folder), FIELD_COLUMNS
    )


def blanks_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Replace empty values in the normalised fields with null."""
    return columns.blanks_to_null(normalize_field_values(spark, folder), FIELD_COLUMNS)


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flattened fields with their report column names."""
    return Tracker(spark, folder).flat_rows.select(
        "source_pos", "CLAVE", *FIELD_COLUMNS.values()
    )


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Conform the flattened export to the schema of the table built from JSON responses, so they can be unioned."""
    entry_schema = StructType.fromDDL("response_id bigint, page_pos int, CLAVE string")
    return columns.conform_schema(
        Tracker(spark, folder).flat_rows,
        StructType([*entry_schema, *issues.FLAT_FIELDS]),
    )


# Issue cleaning


def project_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the project key extracted from each issue key."""
    return Tracker(spark, folder).issues.select("CLAVE", "SOLUCION")


def work_code(spark: SparkSession, folder: str) -> DataFrame:
    """Return the work code, if any, at the start of each issue's description."""
    return Tracker(spark, folder).issues.select("CLAVE", "DESCRIPCION", "CLAVE_MCMI")


def phase_code(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the phase parsed from each issue's description, with the phase number for known phases."""
    return Tracker(spark, folder, settings).issues.select("CLAVE", "FASE", "phase_no")


def composite_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each issue's composite step and site key, and the ``ID`` of the report rows it contributes to."""
    report_row_id = issue.site_id(col("SOLUCION"), col("CENTRO"))
    return Tracker(spark, folder).issues.select(
        "CLAVE", "ICLAVE", report_row_id.alias("ID")
    )


def parse_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Return each issue's timestamps in UTC, with null for unparseable values."""
    return Tracker(spark, folder).issues.select("CLAVE", *issues.TIME_COLUMNS)


def duration_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of whole days between each issue's planned start and end."""
    return Tracker(spark, folder).issues.select("CLAVE", "INICIO", "FIN", "DIAS")


def seconds_to_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each issue's estimated and remaining effort in hours."""
    return Tracker(spark, folder).issues.select("CLAVE", *issues.SECONDS_COLUMNS)


def group_status(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Map each issue's status to its state group."""
    return Tracker(spark, folder, settings).issues.select(
        "CLAVE", "ESTADO", "ESTADO_AGRUPADO"
    )


# Issue register


def relation_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each issue's link targets, concatenated per label in link order."""
    return relations.relation_targets(Tracker(spark, folder).issues)


def attach_relations(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each portfolio issue with its links formatted as text, or null if it has none."""
    return relations.attach_relations(
        Tracker(spark, folder, settings).portfolio
    ).select("CLAVE", "RELACIONES")


def attach_last_comment(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all portfolio issues, with the latest comment attached to the blocked ones."""
    tracker = Tracker(spark, folder, settings)
    joined_df = register.attach_last_comment(
        tracker.portfolio, comments.latest_comments(tracker.comments_on_blocked)
    )
    return joined_df.select(
        "CLAVE", "ESTADO_AGRUPADO", *comments.LAST_COMMENT_RENAMES.values()
    )


def order_report(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the portfolio issues sorted by rank, as in the register tab."""
    return (
        Tracker(spark, folder, settings)
        .portfolio.select("source_pos", "CLAVE", "TITULO")
        .orderBy("source_pos")
    )


# Monthly effort


def schedulable_tasks(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the portfolio tasks that have the fields required for scheduling."""
    tasks_df = effort.schedulable_tasks(Tracker(spark, folder, settings).portfolio)
    return tasks_df.select(
        "CLAVE", "ESTADO_AGRUPADO", "INICIO", "FIN", *issues.SECONDS_COLUMNS
    )


def get_effort_windows(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each schedulable task with the date range for prorating its hours, which may be empty."""
    return effort.with_effort_window(
        schedulable_tasks(spark, folder, settings), settings.today
    )


def get_valid_windows(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the effort windows that span at least one day, with their length in days."""
    windows_df = effort.effort_windows(
        Tracker(spark, folder, settings).portfolio, settings.today
    )
    return windows_df.select(
        "CLAVE", *WINDOW_COLUMNS, effort.window_days().alias("DIAS_TOTALES")
    )


def union_effort_windows(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Union the past windows of closed tasks and the upcoming windows of open tasks, with their sites and hours."""
    windows_df = effort.effort_windows(
        Tracker(spark, folder, settings).portfolio, settings.today
    )
    return windows_df.select(
        "CLAVE",
        *effort.SITE_KEY,
        "ESTADO_AGRUPADO",
        *WINDOW_COLUMNS,
        *issues.SECONDS_COLUMNS,
    )


def expand_months(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Explode each task's window into one row per month it overlaps."""
    return _get_effort_slices(spark, folder, settings).select(
        "CLAVE", "MES", *WINDOW_COLUMNS
    )


def compute_month_overlap_days(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the days of each task's window that fall in each month."""
    return _get_effort_slices(spark, folder, settings).select(
        "CLAVE", "MES", "DIAS_EN_MES", "DIAS_TOTALES"
    )


def prorate_effort(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Prorate each task's hours by month."""
    return _get_effort_slices(spark, folder, settings).select(
        "CLAVE", "MES", "HBS_ESTIMADAS_PRORR", "HBS_RESTANTES_PRORR"
    )


def aggregate_monthly_effort_by_state(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate prorated hours by project, site, month and state, in long format."""
    return effort.effort_by_state(
        effort.filter_has_site(_get_effort_slices(spark, folder, settings))
    )


def pivot_remaining(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return remaining hours per project, site and month, pivoted by state."""
    return effort.pivot_by_state(
        effort.filter_has_site(_get_effort_slices(spark, folder, settings)),
        "HBS_RESTANTES_PRORR",
    )


def pivot_estimated(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return estimated hours per project, site and month, pivoted by state."""
    return effort.pivot_by_state(
        effort.filter_has_site(_get_effort_slices(spark, folder, settings)),
        "HBS_ESTIMADAS_PRORR",
    )


def add_row_total(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the total across states to the remaining hours pivot."""
    return pivot_remaining(spark, folder, settings).withColumn(
        "TOTAL_HBS_RESTANTES", crosstab.row_total(STATES)
    )


def merge_effort_pivots(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot remaining and estimated hours by state and join the two pivots."""
    long_df = stage(aggregate_monthly_effort_by_state(spark, folder, settings))
    measures = {
        "": "HBS_RESTANTES_PRORR",
        effort.ESTIMATED_SUFFIX: "HBS_ESTIMADAS_PRORR",
    }
    pivots = {
        suffix: crosstab.crosstab(
            long_df, effort.SITE_MONTH_KEY, "ESTADO_AGRUPADO", STATES, measure
        )
        for suffix, measure in measures.items()
    }
    return crosstab.join_crosstabs(pivots, effort.SITE_MONTH_KEY)


# Phase matrix


def assign_task_buckets(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each portfolio task as available, blocked or closed."""
    tasks_df = phases.task_buckets(Tracker(spark, folder, settings).portfolio)
    return tasks_df.select("CLAVE", *effort.SITE_KEY, "FASE", "HBS_ESTIMADAS", "bucket")


def merge_phase_buckets(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    measure: str = "HBS_ESTIMADAS",
) -> DataFrame:
    """Pivot ``measure`` by phase for available, blocked and closed tasks, and join the pivots on the site key."""
    tasks_df = phases.task_buckets(Tracker(spark, folder, settings).portfolio)
    pivot_df = stage(
        phases.pivot_by_phase(
            tasks_df,
            [measure],
            settings.vocabulary.phases,
            (*effort.SITE_KEY, "bucket"),
        )
    )
    pivots = {
        f"_{name}": pivot_df.filter(col("bucket") == name).drop("bucket", "measure")
        for name in phases.BUCKETS
    }
    return crosstab.join_crosstabs(pivots, effort.SITE_KEY)


def coerce_numeric(
    spark: SparkSession, folder: str, *, truncate: bool = False
) -> DataFrame:
    """Convert the manually entered hours in the follow-up notes to numbers, using 0 for unparseable values."""
    notes_df = read_tab(
        Export(spark, folder).table("sheet_rows"), FOLLOWUP_TAB, ["HORAS"]
    )
    return notes_df.withColumn(
        "hours", parsing.coerce_numeric(col("HORAS"), truncate=truncate)
    )


# Blockers and their comments


def get_blocking_edges(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the dependency edges between issues."""
    edges_df = relations.extract_relations(Tracker(spark, folder, settings).issues)
    return relations.filter_edges_by_label(edges_df, settings.vocabulary.blocking_label)


def get_distinct_blocker_keys(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the distinct keys that any issue depends on, including keys missing from the export."""
    return keyed.distinct_keys(
        get_blocking_edges(spark, folder, settings), "CLAVE_DESTINO"
    )


def lookup_blockers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the issues that blocked portfolio issues depend on, including those outside the portfolio."""
    tracker = Tracker(spark, folder, settings)
    return blockers.lookup_blockers(tracker.portfolio, tracker.issues).select(
        "CLAVE", "SOLUCION", "TITULO", "ESTADO"
    )


def compute_blocker_age(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each blocker's creation date and age in days."""
    tracker = Tracker(spark, folder, settings)
    blockers_df = blockers.as_blockers(
        blockers.lookup_blockers(tracker.portfolio, tracker.issues)
    )
    return blockers.with_blocker_age(blockers_df, settings.today).select(
        "CLAVE_BLOQUEO", "INICIO_BLOQUEO", "DIAS"
    )


def resolve_blocker_edges(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return links from blocked portfolio issues to blockers in the export, with blocker state. Keeps duplicates."""
    tracker = Tracker(spark, folder, settings)
    blocked_df = issues.issues_in_state(tracker.portfolio, BLOCKED)
    links_df = blockers.dependency_links(
        blocked_df, tracker.issues, settings.vocabulary.blocking_label
    )
    return links_df.select("CLAVE", "edge_pos", "CLAVE_BLOQUEO", "blocker_state")


def join_blocked_with_blockers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Left join blocked portfolio issues to their blockers: one row per link, or a single row if there is none."""
    tracker = Tracker(spark, folder, settings)
    joined_df = blockers.with_blockers(
        issues.issues_in_state(tracker.portfolio, BLOCKED), tracker.issues
    )
    return joined_df.select("CLAVE", "CLAVE_BLOQUEO", "TITULO_BLOQUEO")


def get_blocker_comments(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all comment rows for blockers as received, before the lookback filter is applied."""
    tracker = Tracker(spark, folder, settings)
    df = comments.comments_for_keys(
        tracker.comments, blockers.lookup_blockers(tracker.portfolio, tracker.issues)
    )
    return df.select("comment_id", *comments.COMMENT_COLUMNS)


def _read_exported_fields(spark: SparkSession, folder: str) -> DataFrame:
    return (
        Export(spark, folder)
        .table("issues")
        .select("source_pos", "issue_key", *FIELD_COLUMNS)
    )


def _get_effort_slices(
    spark: SparkSession, folder: str, settings: Settings
) -> DataFrame:
    return effort.effort_slices(
        Tracker(spark, folder, settings).portfolio, settings.today
    )
