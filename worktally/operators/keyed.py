"""Per-key operators that handle data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc_nulls_last,
    greatest,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# Maximum rows in a Bloom filter, which bounds its broadcast size. Each row is a 64-bit word, and a key sets three bits
# in one word. The false positive rate is about 5% at 20 million keys and rises as more keys are added.
FILTER_WORDS = 1 << 21


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies a limit of up to 1,000 in every task before the shuffle, so a hot key shuffles few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``version_cols``, treating nulls as oldest."""
    return top_per_key(
        df, keys, [desc_nulls_last(name) for name in version_cols], 1, "_recency"
    ).drop("_recency")


def distinct_keys(df: DataFrame, key_col: str, output_col: str = "CLAVE") -> DataFrame:
    """Return the distinct non-null values of ``key_col`` as a single-column table of join keys."""
    return df.select(col(key_col).alias(output_col)).dropna().distinct()


def filter_by_issue_keys(
    issues: DataFrame, keys_df: DataFrame, key_col: str
) -> DataFrame:
    """Return the issues whose key appears at least once in ``key_col`` of ``keys_df``.

    This avoids a semi-join, which Spark would push down below :func:`latest_per_key` and its per-task limit.
    """
    return issues.join(distinct_keys(keys_df, key_col), "CLAVE")


def bloom_filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key_col: str = "CLAVE"
) -> DataFrame:
    """Keep the rows whose ``key_col`` appears in ``keys_df``, plus some false positives, without shuffling ``df``.

    The keys are broadcast as a Bloom filter. Use this to prefilter before expensive work, then apply an exact join.
    """
    key_hash = xxhash64(key_col)
    word_index = pmod(key_hash, lit(FILTER_WORDS))
    bit_positions = (
        shiftrightunsigned(key_hash, shift).cast("int") for shift in (40, 46, 52)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    return df.join(
        bloom,
        (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask),
        "left_semi",
    )


def skew_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed table to a lookup table with few rows per key, splitting hot keys across tasks.

    Adaptive query execution splits a skewed join partition only if both inputs come directly from a shuffle.
    A side that was just grouped or deduplicated by the join key does not: its partitioning is reused, and all rows
    of a hot key end up in one task. Rewriting that side's key as an equivalent expression forces a separate shuffle.
    A side that Spark measures to be small is broadcast as usual.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return skewed_df.join(
        lookup_df.withColumns({key: greatest(key, key) for key in join_keys}),
        join_keys,
        how,
    )


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side is broadcast when both grow with the input.

    Spark estimates a Parquet table's size from its compressed files. Keys compress so well that millions of them fit
    under the broadcast threshold, and are then collected on the driver at twenty times that size or more.
    """
    return df.hint("merge")


def shuffle_skew_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run :func:`skew_join` using :func:`with_shuffle_hint` to shuffle both sides regardless of estimated size."""
    return skew_join(skewed_df, with_shuffle_hint(lookup_df), on, how)


def null_safe_skew_join(
    skewed_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`skew_join` with null-safe equality on the join keys."""
    key = struct(*on)
    return skew_join(
        skewed_df.withColumn("_key", key),
        lookup_df.withColumn("_key", key).drop(*on),
        "_key",
        how,
    ).drop("_key")
