"""Parse the comment log and select the latest or recent comments for a set of issues."""

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from worktally.functions.issue import project_key
from worktally.functions.parsing import parse_utc
from worktally.operators.columns import with_expensive_column
from worktally.operators.keyed import latest_per_key, skew_join
from worktally.scratch import stage

logger = logging.getLogger(__name__)

COMMENT_COLUMNS = ("CLAVE", "FECHA_COMENTARIO", "AUTOR_COMENTARIO", "COMENTARIO")

# Maps comment column names to the names used for an issue's latest comment.
LAST_COMMENT_RENAMES = {
    "FECHA_COMENTARIO": "FECHA_ULTIMO_COMENTARIO",
    "AUTOR_COMENTARIO": "AUTOR_ULTIMO_COMENTARIO",
    "COMENTARIO": "ULTIMO_COMENTARIO",
}


def parse_comment_log(raw_comments: DataFrame) -> DataFrame:
    """Parse raw comments without dropping rows. ``FECHA_COMENTARIO`` is null where ``created`` cannot be parsed."""
    return raw_comments.select(
        "comment_id",
        col("issue_key").alias("CLAVE"),
        project_key(col("issue_key")).alias("SOLUCION"),
        "created",
        parse_utc(col("created")).alias("FECHA_COMENTARIO"),
        col("author.display_name").alias("AUTOR_COMENTARIO"),
        col("author.name").alias("login"),
        col("body").alias("COMENTARIO"),
    )


def filter_valid(comments: DataFrame) -> DataFrame:
    """Return the comments with a valid timestamp."""
    return with_expensive_column(
        comments, "FECHA_COMENTARIO", col("FECHA_COMENTARIO")
    ).dropna(subset="FECHA_COMENTARIO")


def filter_invalid(comments: DataFrame) -> DataFrame:
    """Return the comments with a missing or unparseable timestamp, adding a quarantine ``reason``."""
    invalid_comments = comments.filter(col("FECHA_COMENTARIO").isNull())
    return invalid_comments.drop("FECHA_COMENTARIO").withColumn(
        "reason", lit("unreadable_time")
    )


def stage_and_warn(df: DataFrame, skipped_col: Column | str = "skipped") -> DataFrame:
    """Stage ``df`` and log the number of invalid comments, summed from ``skipped_col``, without rescanning the log.

    An ``Observation`` would avoid this aggregation, but a session that has used one cannot serialise some Spark ML models.
    """
    staged_df = stage(df)
    if skipped_count := staged_df.agg(F.sum(skipped_col)).first()[0]:
        logger.warning(
            "Skipping %d comment rows whose time is unreadable", skipped_count
        )
    return staged_df


def comments_for_keys(comments: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the comments on the issues listed in the ``CLAVE`` column of ``keys``."""
    return skew_join(comments, keys.select("CLAVE"), "CLAVE", "left_semi")


def written_since(comments: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the comments created at or after ``cutoff``.

    ISO timestamp strings sort chronologically to within their UTC offset, which is under a day. A looser filter on
    the raw string is pushed down to the Parquet scan so that it can skip older data.
    """
    return filter_valid(comments.filter(_date_prefilter(cutoff))).filter(
        col("FECHA_COMENTARIO") >= lit(cutoff)
    )


def filter_recent_or_invalid(comments: DataFrame, cutoff: datetime) -> DataFrame:
    """Filter like :func:`written_since`, but keep invalid timestamps unless their prefix looks like an older date."""
    raw_timestamp = col("created")
    created_at = col("FECHA_COMENTARIO")
    candidates = comments.filter(
        _date_prefilter(cutoff) | raw_timestamp.isNull() | (raw_timestamp < "2000")
    )
    return with_expensive_column(candidates, "FECHA_COMENTARIO", created_at).filter(
        created_at.isNull() | (created_at >= cutoff)
    )


def recent_comments(
    comments: DataFrame, keys: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the deduplicated comments since ``cutoff`` on the issues in ``keys``."""
    return (
        comments_for_keys(written_since(comments, cutoff), keys)
        .select("comment_id", *COMMENT_COLUMNS)
        .distinct()
    )


def latest_comments(comments: DataFrame) -> DataFrame:
    """Return the latest valid comment for each issue that has one, breaking ties by highest comment id."""
    latest_df = filter_valid(
        latest_per_key(comments, ["CLAVE"], ["FECHA_COMENTARIO", "comment_id"])
    )
    return latest_df.select(*COMMENT_COLUMNS).withColumnsRenamed(LAST_COMMENT_RENAMES)


def last_comment(comments: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row per row of ``keys`` with that issue's latest comment, or nulls if it has none."""
    return keys.select("CLAVE").join(latest_comments(comments), "CLAVE", "left")


def summarize_threads(comments: DataFrame) -> DataFrame:
    """Return each issue's latest comment (see :func:`latest_comments`) and its ``skipped`` count of invalid rows."""
    created_at = col("FECHA_COMENTARIO")
    valid_comment = when(
        created_at.isNotNull(),
        struct(created_at, "comment_id", "AUTOR_COMENTARIO", "COMENTARIO"),
    )
    threads = comments.groupBy("CLAVE").agg(
        F.max(valid_comment).alias("last"),
        count_if(created_at.isNull()).alias("skipped"),
    )
    return (
        threads.select("CLAVE", "last.*", "skipped")
        .drop("comment_id")
        .withColumnsRenamed(LAST_COMMENT_RENAMES)
    )


def _date_prefilter(cutoff: datetime) -> Column:
    return (
        col("created")
        >= (cutoff.astimezone(UTC) - timedelta(days=1)).date().isoformat()
    )
