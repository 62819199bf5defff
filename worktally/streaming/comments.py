"""Streaming jobs over the comment log.

Redelivered comments are counted only once. Streaming ``dropDuplicates`` is avoided because it shuffles every copy of
a row to the same task. Instead, the jobs deduplicate by ID against a stored log and keep no streaming state.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from worktally.analyses import discussion
from worktally.config import BLOCKED, DEFAULT_SETTINGS, VOCABULARY_ONLY, Settings
from worktally.operators.blockers import count_blocked_per_blocker
from worktally.operators.comments import COMMENT_COLUMNS, filter_valid, filter_invalid
from worktally.operators.keyed import skew_join
from worktally.scratch import stage, staging_scope
from worktally.sources.stored import filter_since_batch_start, pin_parameters
from worktally.streaming.runner import MicroBatchConfig, StreamJob

THREAD_SCHEMA = """
    CLAVE string, comment_count bigint, FECHA_ULTIMO_COMENTARIO timestamp, comment_id bigint,
    AUTOR_ULTIMO_COMENTARIO string, ULTIMO_COMENTARIO string
"""
ACTIVITY_SCHEMA = """
    SOLUCION string, window_start timestamp, window_end timestamp, comment_count bigint, last_comment_at timestamp
"""
SESSION_SCHEMA = "CLAVE string, first_at timestamp, last_at timestamp, comment_count bigint, author_count bigint"
FOLLOWUP_SCHEMA = """
    update_id bigint, CLAVE string, changed_at timestamp, followup_count bigint, first_followup_at timestamp
"""


def stream_last_comment(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Maintain the latest comment and comment count for each issue. Invalid comments are quarantined."""
    job = StreamJob("stream_last_comment", spark, folder, VOCABULARY_ONLY, output, pace)
    comments = job.comments()
    rejected_comments = job.table(
        "unreadable_comments", filter_invalid(comments).schema
    )
    counted_comments = job.table("counted_comments", "comment_id bigint, CLAVE string")
    threads = job.table("last_comments", THREAD_SCHEMA, ["CLAVE"])

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        rejected_comments.append_new(batch_id, filter_invalid(batch_df), "comment_id")
        valid_comments = filter_valid(batch_df)
        new_comments = counted_comments.append_new(
            batch_id, valid_comments, "comment_id"
        )
        threads.commit(
            batch_id,
            discussion.update_thread_summaries(
                threads.rows_for(valid_comments), valid_comments, new_comments
            ),
        )

    job.deliver(
        threads, [name for name in threads.schema.names if name != "comment_id"]
    )
    return job.run(comments, process_batch)


def stream_blocker_comments(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    output: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Append recent comments on blockers to a deduplicated feed. Blockers are read from the export at startup."""
    job = StreamJob("stream_blocker_comments", spark, folder, settings, output, pace)
    pin_parameters(
        job.home,
        category=settings.category,
        cutoff=settings.comment_cutoff,
        vocabulary=settings.vocabulary,
    )
    comment_time = col("FECHA_COMENTARIO")
    comments = job.comments().filter(
        comment_time.isNull() | (comment_time >= lit(settings.comment_cutoff))
    )
    rejected_comments = job.table(
        "unreadable_comments", filter_invalid(comments).schema
    )

    with staging_scope():
        blocked_counts = count_blocked_per_blocker(
            job.tracker.portfolio, job.tracker.issues
        )
        blockers = stage(
            blocked_counts.select(col("CLAVE_BLOQUEO").alias("CLAVE"), "blocked_issues")
        )

        def get_blocker_comments(df: DataFrame) -> DataFrame:
            return skew_join(filter_valid(df), blockers, "CLAVE").select(
                "comment_id", *COMMENT_COLUMNS, "blocked_issues"
            )

        def process_batch(batch_id: int, batch_df: DataFrame) -> None:
            rejected_comments.append_new(
                batch_id, filter_invalid(batch_df), "comment_id"
            )
            feed.append_new(batch_id, get_blocker_comments(batch_df), "comment_id")

        feed = job.table("feed", get_blocker_comments(comments).schema)
        job.deliver(feed)
        return job.run(comments, process_batch)


def stream_comment_activity(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    output: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Count comments per portfolio project in sliding windows that span the look-back period and slide by one day."""
    job = StreamJob("stream_comment_activity", spark, folder, settings, output, pace)
    pin_parameters(
        job.home, category=settings.category, look_back_days=settings.look_back_days
    )
    comments = filter_valid(job.comments()).select(
        "comment_id", "SOLUCION", "FECHA_COMENTARIO"
    )
    counted_comments = job.table("counted_comments", comments.schema)
    windows = job.table("windows", ACTIVITY_SCHEMA, ["SOLUCION", "window_start"])

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        new_comments = counted_comments.append_new(
            batch_id, job.tracker.in_portfolio(batch_df), "comment_id"
        )
        new_counts = stage(
            discussion.count_sliding_activity(
                new_comments, timedelta(days=settings.look_back_days)
            )
        )
        windows.commit(
            batch_id,
            discussion.merge_activity_counts(
                windows.rows_for(new_counts).unionByName(new_counts)
            ),
        )

    job.deliver(windows)
    return job.run(comments, process_batch)


def stream_comment_sessions(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
    gap: timedelta = timedelta(minutes=60),
) -> DataFrame:
    """Sessionize each issue's comments, ending a session after inactivity longer than ``gap``.

    A late comment can extend a stored session or merge two sessions. Spark's built-in session windows cannot emit
    such corrections, so each batch is merged with the stored sessions of its issues.
    """
    job = StreamJob(
        "stream_comment_sessions", spark, folder, VOCABULARY_ONLY, output, pace
    )
    pin_parameters(job.home, gap=gap)
    comments = filter_valid(job.comments()).select(
        "comment_id", "CLAVE", "FECHA_COMENTARIO", "login"
    )
    comment_log = job.table("comments", comments.schema)
    sessions = job.table(
        "sessions", SESSION_SCHEMA, ["CLAVE", "first_at"], lookup_by=["CLAVE"]
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        new_comments = comment_log.append_new(batch_id, batch_df, "comment_id")
        stored_sessions = filter_since_batch_start(
            sessions.rows_for(new_comments),
            "last_at",
            new_comments,
            col("FECHA_COMENTARIO") - lit(gap),
        )
        spans = stage(
            discussion.sessionize_new_spans(
                discussion.aggregate_bucket_spans(new_comments, gap),
                stored_sessions,
                gap,
            )
        )
        candidate_comments = filter_since_batch_start(
            comment_log.read(), "FECHA_COMENTARIO", spans, col("first_at")
        )
        sessions.commit(
            batch_id,
            discussion.aggregate_sessions(spans, candidate_comments, gap),
            cleared=spans.filter("NOT is_new"),
        )

    job.deliver(sessions)
    return job.run(comments, process_batch)


def stream_block_followups(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    output: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
    within: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Count the comments in the ``within`` window after each change to a blocked issue. Either may arrive first.

    A stream-stream join would pair every change to a high-volume issue with every comment on it. Instead, both streams
    are logged, and each batch recomputes the counts for the changes whose windows it may affect.
    """
    job = StreamJob("stream_block_followups", spark, folder, settings, output, pace)
    pin_parameters(job.home, within=within, vocabulary=settings.vocabulary)
    event_time = col("at")
    changes = (
        job.updates()
        .filter(col("state") == BLOCKED)
        .withColumnRenamed("changed_at", "at")
    )
    comments = filter_valid(job.comments()).withColumnRenamed("FECHA_COMENTARIO", "at")
    event_stream = changes.select("CLAVE", event_time, "update_id").unionByName(
        comments.select("CLAVE", event_time, "comment_id"), allowMissingColumns=True
    )
    event_logs = {
        "update_id": job.table("changes", event_stream.schema),
        "comment_id": job.table("comments", event_stream.schema),
    }
    followups = job.table("followups", FOLLOWUP_SCHEMA, ["update_id"])

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        appended_dfs = [
            log.append_new(batch_id, batch_df.dropna(subset=id_col), id_col)
            for id_col, log in event_logs.items()
        ]
        new_events = DataFrame.unionByName(*appended_dfs)
        all_events = DataFrame.unionByName(*(log.read() for log in event_logs.values()))
        affected_events = discussion.select_affected_events(
            filter_since_batch_start(
                all_events, "at", new_events, event_time - lit(within)
            ),
            new_events,
            within,
        )
        followups.commit(batch_id, discussion.count_followups(affected_events, within))

    job.deliver(followups)
    return job.run(event_stream, process_batch)
