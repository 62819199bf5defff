"""Document normalization rules and shared table and span utilities.

All document operators follow the same rules. Rows with a null ``doc_id`` are dropped. Rows are deduplicated by
``doc_id``, keeping the lexicographically greatest text. Null text is treated as empty. Columns that an operator does
not use are ignored, regardless of their names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    lead,
    length,
    lit,
    sort_array,
    struct,
)

from worktally.operators.keyed import latest_per_key
from worktally.scratch import restage, stage
from worktally.session import configure_session

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SPANS_TYPE = "array<struct<start: long, end: long>>"


def configure_text_session(spark: SparkSession) -> SparkSession:
    """Enable skew handling and set a small Arrow batch size unless one is already configured."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, "4m")
    return configure_session(spark)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or dataset ``<name>.parquet`` from ``base_dir``."""
    return configure_text_session(spark).read.parquet(
        f"{str(base_dir).rstrip('/')}/{name}.parquet"
    )


def settle(rows: DataFrame, superseded: DataFrame | None = None) -> DataFrame:
    """Stage ``rows`` in shared storage, then clean up their shuffle files and the ``superseded`` table, if any."""
    conf = rows.sparkSession.conf
    previous_setting = conf.get(SHUFFLE_CLEANUP_KEY)
    conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        return stage(rows) if superseded is None else restage(superseded, rows)
    finally:
        conf.set(SHUFFLE_CLEANUP_KEY, previous_setting)


def deduplicate_by_key(
    rows: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Return ``key`` and ``order_cols`` from the row with the greatest ``order_cols`` for each non-null key.

    The key column is checked for duplicates first, to avoid shuffling full rows in the common case of unique keys.
    """
    configure_text_session(rows.sparkSession)
    rows = rows.select(col(key).cast("long").alias(key), *order_cols).filter(
        col(key).isNotNull()
    )
    n_duplicates = rows.select(count(key) - count_distinct(key)).first()[0]
    return latest_per_key(rows, [key], order_cols) if n_duplicates else rows


def encode_utf8(text_col: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("string"), lit("")).cast("binary")


def encode_documents(documents_df: DataFrame) -> DataFrame:
    """Return one row per document with ``doc_id`` and its UTF-8 encoded text as ``data``."""
    return deduplicate_by_key(documents_df, "doc_id", ["text"]).select(
        "doc_id", encode_utf8("text").alias("data")
    )


def sort_partitions_by_id(texts_df: DataFrame) -> DataFrame:
    """Sort each partition by ``doc_id`` so that tasks that combine adjacent rows are deterministic on retry."""
    return texts_df.sortWithinPartitions("doc_id")


def total_bytes(texts_df: DataFrame) -> int:
    """Return the total size of the ``data`` column in bytes, used to choose the number of tasks."""
    return texts_df.select(F.sum(length("data"))).first()[0] or 0


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` intervals into a sorted ``spans`` array per ``doc_id``."""
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    doc_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    starts_df = spans_df.select(
        "doc_id", "start", "end", prev_max_end.alias("reach"), doc_max_end.alias("last")
    )
    starts_df = starts_df.filter(col("reach").isNull() | (col("start") > col("reach")))
    end = coalesce(lead("reach").over(window), "last")
    span = struct(
        col("start").cast("long").alias("start"), end.cast("long").alias("end")
    )
    merged_df = starts_df.select("doc_id", span.alias("span"))
    return merged_df.groupBy("doc_id").agg(
        sort_array(collect_list("span")).alias("spans")
    )


def join_to_texts(
    texts_df: DataFrame, annotations_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a narrow table with at most one row per ``doc_id``, using a shuffle hash join to avoid sorting the texts."""
    return texts_df.join(annotations_df.hint("shuffle_hash"), "doc_id", how)


def with_spans(texts_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Add the ``spans`` from :func:`merge_spans` to each text, defaulting to an empty array."""
    return join_to_texts(texts_df, spans_df, "left").withColumn(
        "spans", coalesce("spans", array().cast(SPANS_TYPE))
    )


def total_span_length(spans_col: str = "spans") -> Column:
    """Sum the lengths of the spans in an array column."""
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def slices_outside_spans(items: Sequence, spans: Sequence[dict]) -> list[Sequence]:
    """Return the slices of ``items`` not covered by ``spans``, which must be sorted and disjoint."""
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(items)]
    return [items[start:end] for start, end in zip(starts, ends)]
