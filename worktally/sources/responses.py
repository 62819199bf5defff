"""Parse stored tracker API responses into tables. Failed calls are quarantined and never fail the run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    from_json,
    lit,
    posexplode,
    struct,
    transform,
    when,
    zip_with,
)

from worktally.functions import documents
from worktally.functions.parsing import empty_to_null, parse_utc
from worktally.operators.columns import with_expensive_column
from worktally.operators.keyed import latest_per_key

# The fields are a map rather than a single variant because a variant does not preserve key order.
RAW_ISSUE_SCHEMA = "struct<key: variant, fields: map<string, variant>>"
HTTP_OK = 200


def parse_pages(responses_df: DataFrame) -> DataFrame:
    """Parse search responses. Adds ``total``, ``issues``, ``issue_keys`` and ``reason``.

    ``reason`` is null for a valid response: status 200 and a well-formed JSON object with an ``issues`` list. Only
    rejected responses keep their ``payload``. ``issue_keys`` has a null for each issue without a valid key.
    """
    payload, page = col("payload"), col("page")
    issues = when(page["misfit"].isNull(), page["body"]["issues"]).otherwise(
        _parse_issues_individually(payload)
    )
    keys = transform(
        "issues", lambda issue: empty_to_null(documents.string_value(issue["key"]))
    )
    document = documents.parse_document(
        payload, f"total: variant, issues: array<{RAW_ISSUE_SCHEMA}>"
    )
    return (
        with_expensive_column(responses_df, "page", document)
        .withColumns(
            {"total": documents.integer_value(page["body"]["total"]), "issues": issues}
        )
        .withColumns(
            {"issue_keys": keys, "reason": _get_rejection_reason(page, "issues")}
        )
        .withColumn("payload", when(col("reason").isNotNull(), payload))
        .drop("page")
    )


def parse_comment_responses(responses_df: DataFrame) -> DataFrame:
    """Parse comment responses. Adds ``comments`` and ``reason``, in the same way as :func:`parse_pages`."""
    payload = col("payload")
    thread = col("thread")

    def parse_comment(item: Column) -> Column:
        return struct(
            documents.get_text_at_path(item, "$.created").alias("created"),
            documents.get_text_at_path(item, "$.author.displayName").alias(
                "AUTOR_COMENTARIO"
            ),
            documents.get_text_at_path(item, "$.body").alias("COMENTARIO"),
        )

    return (
        with_expensive_column(
            responses_df,
            "thread",
            documents.parse_document(payload, "comments: array<variant>"),
        )
        .withColumn("comments", transform(thread["body"]["comments"], parse_comment))
        .withColumn("reason", _get_rejection_reason(thread, "comments"))
        .withColumn("payload", when(col("reason").isNotNull(), payload))
        .drop("thread")
    )


def get_valid_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the search or comment responses that passed validation."""
    return parsed_df.filter(col("reason").isNull())


def get_rejected_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected search or comment responses with their original columns and rejection ``reason``."""
    return parsed_df.filter(col("reason").isNotNull()).drop(
        "total", "issues", "issue_keys", "comments"
    )


def get_latest_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the latest valid response for each page of each search."""
    return latest_per_key(
        get_valid_responses(parsed_df), ["search_id", "start_at"], ["response_id"]
    )


def explode_page_entries(pages_df: DataFrame) -> DataFrame:
    """Explode each page's issue list into one row per entry. ``CLAVE`` is null for entries without a valid key."""
    entries_df = pages_df.select(
        "*", posexplode(arrays_zip("issue_keys", "issues")).alias("page_pos", "entry")
    )
    return entries_df.select(
        "response_id",
        "page_pos",
        "search_id",
        (col("start_at") + col("page_pos")).alias("source_pos"),
        col("entry.issue_keys").alias("CLAVE"),
        col("entry.issues.fields").alias("fields"),
    )


def extract_raw_issues(pages_df: DataFrame) -> DataFrame:
    """Return the page entries that have a key, keeping duplicates within and across pages."""
    return explode_page_entries(pages_df).filter(col("CLAVE").isNotNull())


def get_keyless_issues(parsed_df: DataFrame) -> DataFrame:
    """Return the entries in the latest pages that have no key, with ``reason`` set to ``no_key``."""
    # Filter to the few keyless entries first to avoid shuffling the full pages a second time.
    keyless_df = (
        explode_page_entries(get_valid_responses(parsed_df))
        .filter(col("CLAVE").isNull())
        .drop("CLAVE")
    )
    return keyless_df.join(
        get_latest_pages(parsed_df), "response_id", "left_semi"
    ).withColumn("reason", lit("no_key"))


def extract_comments(parsed_df: DataFrame) -> DataFrame:
    """Explode the comments in each issue's latest valid response. ``FECHA_COMENTARIO`` is null if unparseable."""
    threads_df = latest_per_key(
        get_valid_responses(parsed_df), ["issue_key"], ["request_id"]
    )
    return (
        threads_df.select(
            "request_id",
            "issue_key",
            posexplode("comments").alias("comment_pos", "comment"),
        )
        .select(
            "request_id", col("issue_key").alias("CLAVE"), "comment_pos", "comment.*"
        )
        .withColumn("FECHA_COMENTARIO", parse_utc(col("created")))
    )


def _parse_issues_individually(payload: Column) -> Column:
    """Parse issues one by one, as a slower fallback so one schema mismatch does not discard the rest of the page."""
    values = documents.parse_document(payload, "issues: array<variant>")["body"][
        "issues"
    ]
    texts = documents.parse_document(payload, "issues: array<string>")["body"]["issues"]
    return zip_with(
        values,
        texts,
        lambda value, text: when(
            documents.is_object(value), from_json(text, RAW_ISSUE_SCHEMA)
        ),
    )


def _get_rejection_reason(document: Column, array_column: str) -> Column:
    status = col("http_status")
    payload = col("payload")
    return (
        when(status.isNull(), "no_status")
        .when(status != HTTP_OK, concat(lit("http_"), status.cast("string")))
        .when(empty_to_null(payload).isNull(), "empty_payload")
        .when(~documents.is_well_formed(payload, document), "malformed_json")
        .when(col(array_column).isNull(), f"no_{array_column}_list")
    )
