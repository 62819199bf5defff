"""Tests for data skew: a hot key with a third of the rows is split across tasks without changing the results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    lit,
    spark_partition_id,
    when,
)

from tests.checks import configured, get_physical_plan, rows
from worktally.operators.keyed import (
    latest_per_key,
    skew_join,
    bloom_filter_by_keys,
    shuffle_skew_join,
)
from worktally.operators.ordered import with_running_aggregates

# Make Spark plan a few thousand rows as it would a large table.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.shuffle.partitions": 40,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def skewed(spark):
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").when(
        row_id % 100 != 1, (row_id % 500).cast("string")
    )
    return spark.range(30_000, numPartitions=6).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_unlike_plain_join(spark, skewed, how):
    latest = latest_per_key(skewed, ["key"], ["id"]).withColumnRenamed("id", "newest")
    with configured(spark, LARGE_TABLE_CONF | AGGRESSIVE_SKEW_JOIN_CONF):
        skew_joined = skew_join(skewed, latest, "key", how)
        plain_joined = skewed.join(latest, "key", how)
        assert "skew=true" in get_physical_plan(skew_joined, run=True)
        assert "skew=true" not in get_physical_plan(plain_joined, run=True)
        assert rows(skew_joined) == rows(plain_joined)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_shuffle_skew_join_splits_hot_key_without_broadcast(spark, skewed, how):
    latest = latest_per_key(skewed, ["key"], ["id"]).withColumnRenamed("id", "newest")
    with configured(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        joined = shuffle_skew_join(skewed, latest, "key", how)
        plan = get_physical_plan(joined, run=True)
        assert "skew=true" in plan and "Broadcast" not in plan
        assert rows(joined) == rows(skewed.join(latest, "key", how))


@pytest.mark.parametrize(("words", "most"), [(1 << 21, 1_001), (4, 10_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr("worktally.operators.keyed.FILTER_WORDS", words)
    matched_ids = {
        row_id
        for (row_id,) in rows(
            bloom_filter_by_keys(spark.range(10_000), spark.range(0, 10_000, 10), "id")
        )
    }
    assert matched_ids >= set(range(0, 10_000, 10)) and len(matched_ids) <= most


def test_latest_per_key_applies_window_group_limit_before_shuffle(skewed):
    pre_shuffle_plan = get_physical_plan(latest_per_key(skewed, ["key"], ["id"])).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_running_aggregates_match_plain_window_and_split_hot_key(spark, skewed):
    row_id = col("id")
    df = skewed.withColumn("day", when(row_id % 50 > 0, row_id % 7))
    amount = when(row_id % 4 > 0, row_id)
    sparse_value = when(row_id % 6_000 == 0, row_id)
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("day", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.select(
        "*",
        coalesce(F.sum(amount).over(preceding_window), lit(0)).alias("so_far"),
        last(sparse_value, ignorenulls=True).over(preceding_window).alias("mark"),
    )
    with configured(spark, LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": 40}):
        actual = with_running_aggregates(
            df,
            ["key"],
            ["day", "id"],
            sums={"so_far": amount},
            lasts={"mark": sparse_value},
        )
        max_partition_rows = (
            actual.groupBy(spark_partition_id())
            .agg(count("so_far").alias("n"))
            .agg(F.max("n"))
        )

        assert rows(actual) == rows(expected)
        assert max_partition_rows.first()[0] < 6_000
