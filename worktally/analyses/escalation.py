"""Analyses that identify blockers to escalate and their owners."""

import string
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode_outer,
    greatest,
    least,
    lit,
    size,
    struct,
    translate,
    trim,
    when,
)

from worktally.config import BLOCKED, CLOSED
from worktally.functions.issue import in_state
from worktally.functions.measures import (
    age_in_days,
    coalesce_zero,
    seconds_to_hours,
    total,
    total_hours,
)
from worktally.functions.parsing import parse_number, parse_utc
from worktally.operators import blockers
from worktally.operators.issues import issues_in_state, filter_not_closed
from worktally.operators.keyed import skew_join, bloom_filter_by_keys, top_per_key
from worktally.scratch import stage


def compute_blocker_aging(
    portfolio: DataFrame, issues: DataFrame, today: date
) -> DataFrame:
    """Compute blocker counts and ages per service and owner, along with the issues and hours blocked."""
    owner_keys = ["SERVICIO_BLOQUEO", "RESPONSABLE_BLOQUEO"]
    pairs = blockers.with_blocker_age(blockers.blocked_pairs(portfolio, issues), today)
    # Compute the exact median from a histogram, which has one row per day of age regardless of the blocker count.
    histogram = (
        _deduplicate_endpoints(pairs, owner_keys, blocker_columns=["DIAS"])
        .groupBy(*owner_keys, "DIAS")
        .agg(
            count("CLAVE_BLOQUEO").alias("blockers"),
            count("CLAVE").alias("issues"),
            F.sum("remaining_seconds").alias("seconds"),
        )
    )
    count_with_age = F.sum(when(col("DIAS").isNotNull(), col("blockers")))
    owner_window = Window.partitionBy(*owner_keys)
    midpoint_offset = 2 * count_with_age.over(
        owner_window.orderBy("DIAS")
    ) - count_with_age.over(owner_window)
    lower_median = F.min(when(col("past_half") >= 0, col("DIAS")))
    upper_median = F.min(when(col("past_half") > 0, col("DIAS")))
    return (
        histogram.withColumn("past_half", midpoint_offset)
        .groupBy(*owner_keys)
        .agg(
            F.sum("blockers").alias("blocker_count"),
            F.sum("issues").alias("blocked_issues"),
            total_hours("seconds").alias("blocked_hours"),
            ((lower_median + upper_median) / 2).alias("median_days"),
            F.max("DIAS").alias("max_days"),
        )
    )


def find_top_blockers(
    portfolio: DataFrame, issues: DataFrame, today: date, limit: int
) -> DataFrame:
    """Return the top ``limit`` unclosed blockers per project, ranked by the remaining hours they directly block."""
    blocker_totals = (
        blockers.explode_dependencies(issues_in_state(portfolio, BLOCKED))
        .groupBy("SOLUCION", "CLAVE_BLOQUEO")
        .agg(
            count("*").alias("blocked_issues"),
            count_distinct("CENTRO").alias("blocked_sites"),
            total("remaining_seconds").alias("seconds"),
        )
        .join(
            blockers.with_blocker_age(
                blockers.as_blockers(filter_not_closed(issues)), today
            ),
            "CLAVE_BLOQUEO",
        )
    )
    order_by = [desc("seconds"), desc("blocked_issues"), asc("CLAVE_BLOQUEO")]
    return top_per_key(
        blocker_totals, ["SOLUCION"], order_by, limit, "blocker_rank"
    ).select(
        "SOLUCION",
        "blocker_rank",
        "CLAVE_BLOQUEO",
        "TITULO_BLOQUEO",
        "DIAS",
        "blocked_issues",
        "blocked_sites",
        seconds_to_hours(col("seconds")).alias("blocked_hours"),
    )


def find_stale_blockers(
    portfolio: DataFrame,
    issues: DataFrame,
    comments: DataFrame,
    cutoff: datetime,
    today: date,
) -> DataFrame:
    """Find unclosed blockers with no comments since ``cutoff``, along with their days of inactivity."""
    last_at = col("last_comment_at")
    columns = [
        "CLAVE_BLOQUEO",
        "RESPONSABLE_BLOQUEO",
        "SERVICIO_BLOQUEO",
        "blocked_issues",
    ]
    blocker_totals = stage(
        blockers.count_blocked_per_blocker(portfolio, filter_not_closed(issues)).select(
            *columns, "blocker_created"
        )
    )
    blocker_comments = bloom_filter_by_keys(
        comments.withColumnRenamed("CLAVE", "CLAVE_BLOQUEO"),
        blocker_totals,
        "CLAVE_BLOQUEO",
    )
    last_comments = blocker_comments.groupBy("CLAVE_BLOQUEO").agg(
        F.max("FECHA_COMENTARIO").alias("last_comment_at")
    )
    return (
        blocker_totals.join(last_comments, "CLAVE_BLOQUEO", "left")
        .filter(last_at.isNull() | (last_at < lit(cutoff)))
        .select(
            *columns,
            last_at,
            age_in_days(coalesce(last_at, "blocker_created"), today).alias(
                "silent_days"
            ),
        )
    )


def triage_blocked_issues(portfolio: DataFrame, issues: DataFrame) -> DataFrame:
    """Classify unclosed issues by comparing their state with the states of their blockers, ignoring self-links."""
    columns = ["CLAVE", "SOLUCION", "ESTADO_AGRUPADO", "HBS_RESTANTES"]
    blocker_keys = array_except("depends_on", array("CLAVE"))
    links = (
        filter_not_closed(portfolio)
        .filter(in_state(BLOCKED) | (size(blocker_keys) > 0))
        .select(*columns, explode_outer(blocker_keys).alias("CLAVE_BLOQUEO"))
    )
    blocker_state = col("blocker_state")
    triage_status = (
        when(~in_state(BLOCKED), "unflagged")
        .when(col("open_blockers") > 0, "waiting")
        .when(col("missing_blockers") > 0, "unknown")
        .when(col("closed_blockers") > 0, "can_resume")
        .otherwise("no_blocker")
    )
    return (
        skew_join(links, blockers.as_blockers(issues), "CLAVE_BLOQUEO", "left")
        .groupBy(*columns)
        .agg(
            count_if(blocker_state != CLOSED).alias("open_blockers"),
            count_if(blocker_state == CLOSED).alias("closed_blockers"),
            count_if(col("CLAVE_BLOQUEO").isNotNull() & blocker_state.isNull()).alias(
                "missing_blockers"
            ),
        )
        .filter(in_state(BLOCKED) | (col("open_blockers") > 0))
        .withColumn("verdict", triage_status)
    )


def find_cross_project_dependencies(
    portfolio: DataFrame, issues: DataFrame, projects: DataFrame
) -> DataFrame:
    """Aggregate each portfolio project's open dependencies on each other project, and flag mutual dependencies."""
    group_keys = ["SOLUCION", "blocking_project"]
    pairs = blockers.resolve_blockers(
        filter_not_closed(portfolio), filter_not_closed(issues)
    )
    totals = (
        _deduplicate_endpoints(
            pairs.filter(col("SOLUCION") != col("blocking_project")),
            group_keys,
            blocker_columns=[],
        )
        .groupBy(*group_keys)
        .agg(
            F.sum(when(col("CLAVE").isNotNull(), col("pairs"))).alias("link_count"),
            count("CLAVE").alias("waiting_issues"),
            count("CLAVE_BLOQUEO").alias("blocking_issues"),
            total_hours("remaining_seconds").alias("waiting_hours"),
        )
    )
    categories = projects.select(
        col("SOLUCION").alias("blocking_project"),
        col("category").alias("blocking_category"),
    )
    direction_count = count("*").over(
        Window.partitionBy(least(*group_keys), greatest(*group_keys))
    )
    return totals.join(categories, "blocking_project", "left").select(
        *group_keys,
        "blocking_category",
        "link_count",
        "waiting_issues",
        "blocking_issues",
        "waiting_hours",
        (direction_count == 2).alias("mutual"),
    )


def join_followup_notes(issues: DataFrame, notes: DataFrame) -> DataFrame:
    """Enrich each blocked issue with its count of manually entered notes and its latest note."""
    note = struct(
        parse_utc(col("FECHA")).alias("reviewed_at"),
        "workbook_id",
        "row_no",
        "HORAS",
        "REVISOR",
        "NOTA",
    )
    note_summaries = notes.groupBy(
        _normalize_issue_key(col("CLAVE")).alias("CLAVE")
    ).agg(count("*").alias("note_count"), F.max(note).alias("note"))
    return (
        issues_in_state(issues, BLOCKED)
        .join(note_summaries, "CLAVE", "left")
        .select(
            "CLAVE",
            "SOLUCION",
            "HBS_RESTANTES",
            coalesce_zero("note_count").alias("note_count"),
            "note.reviewed_at",
            parse_number(col("note.HORAS")).alias("revised_hours"),
            "note.REVISOR",
            "note.NOTA",
        )
    )


def _normalize_issue_key(raw_key: Column) -> Column:
    """Trim and uppercase a manually entered key. Avoids ``upper``, which maps some non-ASCII characters to ASCII."""
    return translate(trim(raw_key), string.ascii_lowercase, string.ascii_uppercase)


def _deduplicate_endpoints(
    pairs: DataFrame, group_keys: list[str], blocker_columns: list[str]
) -> DataFrame:
    """Return one row per distinct dependent issue and per distinct blocker in each group, with a ``pairs`` count.

    The opposite endpoint's columns are null, so an issue's hours are counted once even if it has multiple blockers.
    """
    issue_keys = ["CLAVE", "remaining_seconds"]
    blocker_keys = ["CLAVE_BLOQUEO", *blocker_columns]
    endpoints = pairs.groupingSets(
        [group_keys + issue_keys, group_keys + blocker_keys],
        *group_keys,
        *issue_keys,
        *blocker_keys,
    )
    return endpoints.agg(count("*").alias("pairs"))
