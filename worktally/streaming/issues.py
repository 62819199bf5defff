"""Streaming jobs over issue changes and search responses. They replace a daily full refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit

from worktally.analyses.history import detect_block_transitions
from worktally.config import BLOCKED, DEFAULT_SETTINGS, VOCABULARY_ONLY, Settings
from worktally.functions.measures import age_in_days
from worktally.operators import blockers, fields, phases
from worktally.operators.effort import SITE_KEY
from worktally.operators.issues import CLEAN_COLUMNS, issues_in_state
from worktally.operators.keyed import latest_per_key, skew_join
from worktally.operators.versions import (
    VERSION_ORDER,
    export_versions,
    drop_tombstones,
    version_columns,
)
from worktally.scratch import stage
from worktally.sources import responses
from worktally.sources.issue_table import open_issue_table
from worktally.sources.stored import SNAPSHOT, pin_parameters
from worktally.streaming.runner import MicroBatchConfig, StreamJob

ALERT_SCHEMA = """
    update_id bigint, CLAVE string, SOLUCION string, changed_at timestamp, alert string, state_before string,
    state_after string
"""


def stream_page_ingest(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Upsert the latest flattened row for each issue from incoming search responses, quarantining failed responses."""
    job = StreamJob("stream_page_ingest", spark, folder, VOCABULARY_ONLY, output, pace)
    field_ids = fields.known_report_fields(job.tracker.export.table("field_catalog"))
    pin_parameters(job.home, field_ids=field_ids)

    def flatten_issues(parsed_pages: DataFrame) -> DataFrame:
        flattened_df = fields.issues_to_table(
            responses.extract_raw_issues(responses.get_valid_responses(parsed_pages)),
            field_ids,
        )
        return flattened_df.select(
            "CLAVE", *(name for name in fields.TABLE_COLUMNS if name != "CLAVE")
        )

    pages = responses.parse_pages(job.source("issue_pages"))
    issues = job.table("issues", flatten_issues(pages).schema, ["CLAVE"])
    bad_pages = job.table("bad_pages", responses.get_rejected_responses(pages).schema)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        bad_pages.commit(batch_id, responses.get_rejected_responses(batch_df))
        issues.merge(
            batch_id, stage(flatten_issues(batch_df)), ["response_id", "page_pos"]
        )

    job.deliver(issues)
    return job.run(pages, process_batch)


def stream_issue_upsert(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    output: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Upsert changes into the cleaned issue table. An older change never overwrites a newer one or undoes a delete."""
    job = StreamJob("stream_issue_upsert", spark, folder, settings, output, pace)
    pin_parameters(job.home, vocabulary=settings.vocabulary)
    issues = open_issue_table(job.home / "issues", job.tracker.issues, CLEAN_COLUMNS)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        issues.merge(batch_id, batch_df, VERSION_ORDER)

    job.deliver(issues, [*CLEAN_COLUMNS, "update_id"], unless="is_deleted")
    return job.run(job.updates().select(*issues.schema.names), process_batch)


def stream_phase_matrix(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    output: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Incrementally update the phase matrix as issues are created, changed and deleted.

    The matrix is derived from totals stored in exact seconds. Each batch subtracts its issues' previous contributions
    and adds their current ones, so a site is never re-aggregated from its tasks.
    """
    job = StreamJob("stream_phase_matrix", spark, folder, settings, output, pace)
    pin_parameters(
        job.home,
        category=settings.category,
        vocabulary=settings.vocabulary,
        stores="matrix",
    )
    phase_names = settings.vocabulary.phases
    issues = open_issue_table(
        job.home / "issues", job.tracker.portfolio, phases.MATRIX_INPUTS
    )
    initial_totals = phases.matrix_totals(issues.read(through=0), phase_names)
    totals = job.table("totals", initial_totals.schema, SITE_KEY)
    totals.load(initial_totals)
    initial_matrix = phases.matrix_from_totals(totals.read(through=0), phase_names)
    matrix = job.table("matrix", initial_matrix.schema, SITE_KEY)
    matrix.load(initial_matrix)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        issues.merge(batch_id, job.tracker.in_portfolio(batch_df), VERSION_ORDER)
        totals_delta = stage(
            phases.matrix_totals(
                drop_tombstones(issues.changes_since(batch_id - 1)),
                phase_names,
                col("sign"),
            )
        )
        totals.commit(
            batch_id, phases.merge_totals(totals.rows_for(totals_delta), totals_delta)
        )
        matrix.commit(
            batch_id,
            phases.matrix_from_totals(totals.written_by(batch_id), phase_names),
            cleared=totals_delta,
        )

    job.deliver(matrix)
    return job.run(job.updates().select(*issues.schema.names), process_batch)


def stream_blocker_report(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    output: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Incrementally update the blocker report as blocked issues, their links or their blockers change.

    Each batch recomputes the rows for its changed issues and for the blocked issues that depend on them, found through
    a stored dependency index. If restarted with a different ``settings.today``, the job first recomputes the stored
    ages as of that date.
    """
    job = StreamJob("stream_blocker_report", spark, folder, settings, output, pace)
    pin_parameters(
        job.home,
        category=settings.category,
        vocabulary=settings.vocabulary,
        stores="aged report",
    )
    issues = open_issue_table(
        job.home / "issues", job.tracker.issues, blockers.BLOCKER_INPUTS
    )

    def filter_blocked(issues_df: DataFrame) -> DataFrame:
        return job.tracker.in_portfolio(issues_in_state(issues_df, BLOCKED))

    def build_report(
        blocked_issues: DataFrame, candidate_blockers: DataFrame
    ) -> DataFrame:
        report_df = blockers.with_blocker_age(
            blockers.with_blockers(blocked_issues, candidate_blockers), settings.today
        )
        return report_df.select(*blockers.BLOCKER_COLUMNS)

    initial_issues = issues.read(through=0)
    today = settings.today.isoformat()
    dependency_index = job.table(
        "waits",
        "CLAVE_BLOQUEO string, CLAVE string",
        ["CLAVE_BLOQUEO", "CLAVE"],
        ["CLAVE_BLOQUEO"],
    )
    dependency_index.load(
        blockers.explode_dependencies(filter_blocked(drop_tombstones(issues.read())))
    )
    initial_report = build_report(filter_blocked(initial_issues), initial_issues)
    report = job.table("report", initial_report.schema, ["CLAVE"])
    if report.last_batch < 0:
        report.rewrite(initial_report, today)
    elif report.notes(SNAPSHOT)[-1:] != [today]:
        report.rewrite(
            report.read().withColumn(
                "DIAS", age_in_days(col("INICIO_BLOQUEO"), settings.today)
            ),
            today,
        )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        issues.merge(batch_id, batch_df, VERSION_ORDER)
        link_changes = stage(
            blockers.explode_dependencies(
                filter_blocked(drop_tombstones(issues.changes_since(batch_id - 1)))
            )
        )
        dependency_index.commit(
            batch_id,
            link_changes.filter(col("sign") > 0),
            cleared=link_changes.filter(col("sign") < 0),
        )
        changed_keys = issues.written_by(batch_id).select("CLAVE")
        affected_keys = stage(
            changed_keys.union(
                dependency_index.rows_for(changed_keys.toDF("CLAVE_BLOQUEO")).select(
                    "CLAVE"
                )
            )
        )
        affected_issues = stage(
            filter_blocked(drop_tombstones(issues.rows_for(affected_keys)))
        )
        blocker_issues = drop_tombstones(
            issues.rows_for(
                affected_issues.select(explode("depends_on").alias("CLAVE"))
            )
        )
        report.commit(
            batch_id,
            build_report(affected_issues, blocker_issues),
            cleared=changed_keys,
        )

    job.deliver(report)
    return job.run(job.updates().select(*issues.schema.names), process_batch)


def stream_block_alerts(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    output: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Record an alert for every update that moves a portfolio issue into or out of the blocked state.

    A late update changes the previous state of the next version, so each batch recomputes an issue's alerts from the
    batch's earliest change to that issue onward. This may insert, update or retract alerts.
    """
    job = StreamJob("stream_block_alerts", spark, folder, settings, output, pace)
    pin_parameters(job.home, category=settings.category, vocabulary=settings.vocabulary)
    state_updates = job.updates().select(*version_columns("SOLUCION", "state"))
    versions = job.table("versions", state_updates.schema, lookup_by=["CLAVE"])
    versions.load(export_versions(job.tracker.portfolio))
    alerts = job.table("alerts", ALERT_SCHEMA, ["update_id"])

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        new_versions = versions.append_new(
            batch_id, job.tracker.in_portfolio(batch_df), "update_id"
        )
        earliest_changes = new_versions.groupBy("CLAVE").agg(
            F.min("changed_at").alias("redo_from")
        )
        history = skew_join(versions.rows_for(new_versions), earliest_changes, "CLAVE")
        is_affected = coalesce(col("changed_at") >= col("redo_from"), lit(False))
        affected_versions = history.filter(is_affected)
        # Treat the latest unaffected version as the export row: it supplies the previous state but emits no alert.
        baseline_versions = latest_per_key(
            history.filter(~is_affected), ["CLAVE"], VERSION_ORDER
        ).withColumn("update_id", lit(None))
        alerts.commit(
            batch_id,
            detect_block_transitions(affected_versions.unionByName(baseline_versions)),
            cleared=affected_versions,
        )

    job.deliver(alerts)
    return job.run(state_updates, process_batch)
