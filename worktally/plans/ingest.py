"""Jobs that ingest raw input into tables for downstream jobs. Each payload is parsed once for all its output tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from worktally.config import DEFAULT_SETTINGS, Settings
from worktally.operators import fields
from worktally.operators.comments import filter_valid, filter_invalid
from worktally.operators.keyed import latest_per_key
from worktally.scratch import resolve_output_folder, stage, staging_scope
from worktally.session import run_in_parallel
from worktally.sources import responses
from worktally.sources.export import Export
from worktally.sources.prepared import PreparedExport
from worktally.sources.publish import publish_table
from worktally.tracker import Tracker


def prepare_export(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    output: str | None = None
) -> DataFrame:
    """Write the cleaned issues to the ``prepared`` folder, which any job accepts in place of the export folder.

    This avoids repeating the cleaning when several jobs use the same export. Returns the issue count per state.
    """
    tracker = Tracker(spark, folder, settings)
    cleaned = PreparedExport(
        tracker.export.folder.absolute_path, repr(settings.vocabulary), tracker.issues
    )
    prepared = Tracker(
        spark, cleaned.write(resolve_output_folder(spark, output), "prepared"), settings
    )
    return prepared.issues.groupBy("ESTADO_AGRUPADO").agg(
        count("*").alias("issue_count")
    )


def scan_issue_pages(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Parse search responses into the ``raw_issues`` table, deduplicating pages.

    Failed calls go to ``bad_pages`` and issues without a key to ``keyless_issues``, each with a reason. Returns the
    position, key, title, status and type of each issue; the table also stores the full ``fields`` document as JSON.
    """
    raw_responses = Export(spark, folder).table("issue_pages")
    with staging_scope():
        parsed = stage(responses.parse_pages(raw_responses))
        issues, *_ = _publish_all(
            resolve_output_folder(spark, output),
            raw_issues=fields.with_json_fields(
                responses.extract_raw_issues(responses.get_latest_pages(parsed))
            ),
            keyless_issues=fields.with_json_fields(
                responses.get_keyless_issues(parsed)
            ),
            bad_pages=responses.get_rejected_responses(parsed),
        )
    return issues.drop("fields")


def scan_comments(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Parse comment responses into the typed ``comment_log`` table, using each issue's latest valid response.

    Failed calls go to ``bad_comment_calls`` and comments without a valid timestamp to ``unreadable_comments``.
    """
    raw_responses = Export(spark, folder).table("comment_payloads")
    with staging_scope():
        parsed = stage(responses.parse_comment_responses(raw_responses))
        comments = responses.extract_comments(parsed)
        comment_log, *_ = _publish_all(
            resolve_output_folder(spark, output),
            comment_log=filter_valid(comments).select(
                "CLAVE",
                "comment_pos",
                "FECHA_COMENTARIO",
                "AUTOR_COMENTARIO",
                "COMENTARIO",
            ),
            unreadable_comments=filter_invalid(comments),
            bad_comment_calls=responses.get_rejected_responses(parsed),
        )
    return comment_log


def flatten_issue_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten fetched issues to one row per issue and field, with the field's catalog name and string value."""
    export = Export(spark, folder)
    return fields.flatten_issue_fields(
        _load_raw_issues(export), export.catalog("field_catalog")
    )


def field_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum every field per project over the latest version of each fetched issue, treating non-numeric values as 0."""
    export = Export(spark, folder)
    latest_issues = latest_per_key(
        _load_raw_issues(export), ["CLAVE"], ["response_id", "page_pos"]
    )
    return fields.field_totals(latest_issues, export.catalog("field_catalog"))


def issues_to_table(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Flatten the fetched issues into the ``flat_issues`` table, with the report columns and issue links."""
    export = Export(spark, folder)
    flat = fields.issues_to_table(
        _load_raw_issues(export),
        fields.known_report_fields(export.table("field_catalog")),
    )
    return publish_table(
        flat, resolve_output_folder(spark, output), "flat_issues"
    ).select(*fields.TABLE_COLUMNS)


def drop_empty_columns(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write the ``wide_issues`` table, with one column per field populated in any issue, and profile its columns."""
    export = Export(spark, folder)
    output = resolve_output_folder(spark, output)
    with staging_scope():
        issues = stage(_load_raw_issues(export))
        long_form = fields.flatten_issue_fields(issues, export.catalog("field_catalog"))
        populated = stage(long_form.dropna(subset="field_value"))
        profile = fields.profile_populated_fields(populated).withColumn(
            "total_rows", lit(issues.count()).cast("long")
        )
        profile = publish_table(profile, output, "field_profile")
        publish_table(
            fields.pivot_to_wide(issues, populated, profile), output, "wide_issues"
        )
    return profile


def _load_raw_issues(export: Export) -> DataFrame:
    return responses.extract_raw_issues(
        responses.get_latest_pages(responses.parse_pages(export.table("issue_pages")))
    )


def _publish_all(output: str, **tables: DataFrame) -> list[DataFrame]:
    spark = next(iter(tables.values())).sparkSession
    return run_in_parallel(
        spark, [partial(publish_table, df, output, name) for name, df in tables.items()]
    )
