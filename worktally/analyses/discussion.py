"""Issue metrics derived from comment timestamps and text."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    date_trunc,
    explode,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    unix_micros,
    when,
    window,
)

from worktally.config import BLOCKED
from worktally.functions.issue import in_state
from worktally.functions.measures import elapsed_hours, floor_divide, truncate_divide
from worktally.operators.comments import LAST_COMMENT_RENAMES, filter_valid
from worktally.operators.issues import issues_in_projects, issues_in_state
from worktally.operators.keyed import skew_join, bloom_filter_by_keys
from worktally.operators.ordered import with_running_aggregates
from worktally.scratch import stage

WORD_PATTERN = r"[A-Za-z0-9_-]+"
HYPHENATED_WORD_PATTERN = r"(?<![A-Za-z0-9_-])[A-Za-z0-9_]*+-[A-Za-z0-9_-]*"


def find_unlinked_mentions(
    issues: DataFrame, projects: DataFrame, comments: DataFrame
) -> DataFrame:
    """Find whole-word mentions of unlinked issues in the comments on blocked issues in the given projects."""
    linked_keys = when(in_state(BLOCKED), col("edges.CLAVE_DESTINO")).alias("linked")
    issues = stage(issues.select("CLAVE", "SOLUCION", "ESTADO_AGRUPADO", linked_keys))
    blocked = issues_in_projects(issues_in_state(issues, BLOCKED), projects).select(
        "CLAVE", "linked"
    )

    # If every issue key contains a hyphen, only hyphenated words can match, so drop the rest before any shuffle.
    pattern = (
        HYPHENATED_WORD_PATTERN
        if issues.filter(~col("CLAVE").contains("-")).isEmpty()
        else WORD_PATTERN
    )
    words = array_distinct(regexp_extract_all("COMENTARIO", lit(pattern), 0))
    group_keys = ["CLAVE", "mentioned_key"]
    mentions = (
        filter_valid(
            bloom_filter_by_keys(comments, blocked).withColumn(
                "mentioned_key", explode(words)
            )
        )
        .filter(col("CLAVE") != col("mentioned_key"))
        .groupBy(*group_keys)
        .agg(
            count_distinct("comment_id").alias("comment_count"),
            F.max("FECHA_COMENTARIO").alias("last_mentioned_at"),
        )
    )
    is_linked = array_contains("linked", col("mentioned_key")).eqNullSafe(True)
    states = issues.select(
        col("CLAVE").alias("mentioned_key"),
        col("ESTADO_AGRUPADO").alias("mentioned_state"),
    )
    return skew_join(
        skew_join(mentions, blocked, "CLAVE").filter(~is_linked),
        states,
        "mentioned_key",
    ).select(*group_keys, "mentioned_state", "comment_count", "last_mentioned_at")


def compute_first_response_times(issues: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of time to first comment per project and priority."""
    group_keys = ["SOLUCION", "PRIORIDAD"]
    created_issues = issues.dropna(subset="CREACION").select(
        "CLAVE", *group_keys, "CREACION"
    )
    comment_times = filter_valid(comments).select("CLAVE", "FECHA_COMENTARIO")
    first_responses = (
        skew_join(comment_times, created_issues.select("CLAVE", "CREACION"), "CLAVE")
        .filter(col("FECHA_COMENTARIO") >= col("CREACION"))
        .groupBy("CLAVE")
        .agg(
            F.min(elapsed_hours(col("CREACION"), col("FECHA_COMENTARIO"))).alias("wait")
        )
    )
    response_times = created_issues.join(first_responses, "CLAVE", "left").select(
        *group_keys, "wait", "CLAVE"
    )
    answered = col("wait").isNotNull().cast("int")
    ranked = with_running_aggregates(
        response_times,
        group_keys,
        ["wait", "CLAVE"],
        sums={"shorter_waits": answered},
        totals={"all_waits": answered},
    )

    def percentile(percent: int) -> Column:
        target_rank = truncate_divide(col("all_waits") * percent + 99, 100)
        return F.max(when(col("shorter_waits") + 1 == target_rank, col("wait")))

    return ranked.groupBy(*group_keys).agg(
        count("*").alias("issue_count"),
        count("wait").alias("answered_issues"),
        avg("wait").alias("mean_hours"),
        percentile(50).alias("median_hours"),
        percentile(90).alias("p90_hours"),
    )


def update_thread_summaries(
    summaries: DataFrame, batch_comments: DataFrame, new_comments: DataFrame
) -> DataFrame:
    """Merge ``batch_comments`` into ``summaries``, updating each issue's ``comment_count`` and latest comment.

    ``new_comments`` has one row for each comment in the batch that has not been counted before.
    """
    latest_columns = [
        "FECHA_ULTIMO_COMENTARIO",
        "comment_id",
        "AUTOR_ULTIMO_COMENTARIO",
        "ULTIMO_COMENTARIO",
    ]
    candidates = batch_comments.withColumnsRenamed(LAST_COMMENT_RENAMES).select(
        "CLAVE", *latest_columns
    )
    return (
        summaries.unionByName(candidates, allowMissingColumns=True)
        .unionByName(
            new_comments.select("CLAVE", lit(1).alias("comment_count")),
            allowMissingColumns=True,
        )
        .groupBy("CLAVE")
        .agg(
            F.sum("comment_count").alias("comment_count"),
            F.max(struct(*latest_columns)).alias("last"),
        )
        .select("CLAVE", "comment_count", "last.*")
    )


def count_sliding_activity(
    comments: DataFrame, window_duration: timedelta
) -> DataFrame:
    """Count comments per project in sliding windows that start every midnight. Expects valid, deduplicated input."""
    event_time = col("FECHA_COMENTARIO")
    daily_counts = comments.groupBy(
        "SOLUCION", date_trunc("day", event_time).alias("day")
    ).agg(count("*").alias("comment_count"), F.max(event_time).alias("last_comment_at"))
    windows = daily_counts.withColumn(
        "window", window("day", f"{window_duration.days} days", "1 day")
    )
    return merge_activity_counts(
        windows.withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
    )


def merge_activity_counts(partial_counts: DataFrame) -> DataFrame:
    """Merge partial results of :func:`count_sliding_activity` by project and window."""
    return partial_counts.groupBy("SOLUCION", "window_start", "window_end").agg(
        F.sum("comment_count").alias("comment_count"),
        F.max("last_comment_at").alias("last_comment_at"),
    )


def count_followups(events: DataFrame, followup_window: timedelta) -> DataFrame:
    """Count the comments on an issue within ``followup_window`` after each update, and find the first one's time.

    ``events`` has ``CLAVE``, ``at``, and either an ``update_id`` or a ``comment_id``. Both bounds of each update's
    window are added to the issue's timeline, and the result is the difference between their running counts of later
    comments. This avoids a range join between updates and comments, so rows do not multiply for high-volume issues.
    """
    ts, kind = col("at"), col("end")
    # The timeline is in descending time order. On tied timestamps, a window's end sorts first and its start last.
    end, comment, start = -1, 0, 1
    is_update = col("update_id").isNotNull()
    markers = events.withColumn(
        "end", explode(when(is_update, lit([end, start])).otherwise(lit([comment])))
    )
    timeline = markers.withColumn(
        "backward",
        -unix_micros(when(kind == end, ts + lit(followup_window)).otherwise(ts)),
    )
    running_counts = with_running_aggregates(
        timeline,
        ["CLAVE"],
        ["backward", "end", "update_id", "comment_id"],
        sums={"later_comments": (kind == comment).cast("int")},
        lasts={"next_comment_at": when(kind == comment, ts)},
    )
    followup_count = F.sum(kind * col("later_comments"))
    return (
        running_counts.filter(is_update)
        .groupBy("update_id", "CLAVE", ts.alias("changed_at"))
        .agg(
            followup_count.alias("followup_count"),
            when(followup_count > 0, F.min("next_comment_at")).alias(
                "first_followup_at"
            ),
        )
    )


def select_affected_events(
    events: DataFrame, new_events: DataFrame, followup_window: timedelta
) -> DataFrame:
    """Select the updates whose follow-ups ``new_events`` may change, and the comments needed to recount them."""
    ts, interval = col("at"), lit(followup_window)
    bounds = new_events.groupBy("CLAVE").agg(
        (F.min(ts) - interval).alias("earliest"), F.max(ts).alias("latest")
    )
    upper_bound = when(col("update_id").isNull(), col("latest") + interval).otherwise(
        col("latest")
    )
    return (
        skew_join(events, bounds, "CLAVE")
        .filter(ts.between(col("earliest"), upper_bound))
        .select(*events.columns)
    )


def time_bucket(event_time: Column, gap: timedelta) -> Column:
    """Return the index of a timestamp's ``gap``-wide bucket. An issue's comments in one bucket share a session."""
    return floor_divide(unix_micros(event_time), gap // timedelta.resolution)


def aggregate_bucket_spans(comments: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate valid, deduplicated comments into one time span and comment count per issue and time bucket."""
    event_time = col("FECHA_COMENTARIO")
    return (
        comments.groupBy("CLAVE", time_bucket(event_time, gap).alias("slot"))
        .agg(
            F.min(event_time).alias("first_at"),
            F.max(event_time).alias("last_at"),
            count("*").alias("comment_count"),
        )
        .drop("slot")
    )


def sessionize_new_spans(
    new: DataFrame, existing: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the ``new`` spans and the ``existing`` spans in the same sessions, distinguished by ``is_new``.

    An issue's spans share a ``session_start`` unless separated by inactivity longer than ``gap``. Each span is a time
    bucket or a whole session, so spans per issue are bounded by the time range rather than by comment volume.
    """
    spans = new.withColumn("is_new", lit(True)).unionByName(
        existing.select(*new.columns, lit(False).alias("is_new"))
    )
    issue_window = Window.partitionBy("CLAVE").orderBy("first_at")
    previous_end = F.max("last_at").over(
        issue_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = previous_end.isNull() | (
        col("first_at") > previous_end + lit(gap)
    )
    flagged = spans.withColumn("session_start", when(is_session_start, col("first_at")))
    return (
        flagged.withColumn("session_start", F.max("session_start").over(issue_window))
        .withColumn(
            "has_new",
            F.max("is_new").over(Window.partitionBy("CLAVE", "session_start")),
        )
        .filter("has_new")
        .drop("has_new")
    )


def aggregate_sessions(
    session_spans: DataFrame, comments: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge spans into one row per session, with its comment count and distinct author count from ``comments``."""
    sessions = session_spans.groupBy("CLAVE", "session_start").agg(
        F.max("last_at").alias("last_at"), F.sum("comment_count").alias("comment_count")
    )
    sessions = sessions.withColumnRenamed("session_start", "first_at")
    buckets = sequence(
        time_bucket(col("first_at"), gap), time_bucket(col("last_at"), gap)
    )
    authors = comments.select(
        "CLAVE", time_bucket(col("FECHA_COMENTARIO"), gap).alias("slot"), "login"
    )
    return (
        skew_join(
            authors, sessions.withColumn("slot", explode(buckets)), ["CLAVE", "slot"]
        )
        .groupBy(*sessions.columns)
        .agg(count_distinct("login").alias("author_count"))
    )
