"""Approximate aggregations using fixed-size, mergeable sketches. Each scans once and shuffles only the sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
)

from worktally.functions.measures import month_label
from worktally.operators.comments import filter_valid

# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard errors.
DISTINCT_SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# A frequent-items sketch of this size keeps each item's count error below 0.1% of the total row count.
TRACKED_ITEMS = 2_048

# Number of intermediate tasks that merge the per-partition sketches before the final single-task merge.
MERGE_TASKS = 256


def count_active_issues(comments: DataFrame) -> DataFrame:
    """Estimate distinct commented issues and authors per project and month, with project totals as ``MES`` 'ALL'."""
    metric_columns = {"active_issues": "CLAVE", "active_authors": "login"}

    def build_hll_sketch(column: str) -> Column:
        # Hash values first because the sketch would otherwise ignore empty strings.
        return hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), DISTINCT_SKETCH_BITS
        )

    monthly_sketches = (
        filter_valid(comments)
        .groupBy("SOLUCION", trunc("FECHA_COMENTARIO", "month").alias("month"))
        .agg(
            *(
                build_hll_sketch(column).alias(name)
                for name, column in metric_columns.items()
            )
        )
    )
    return (
        monthly_sketches.withColumn(
            "MES", explode(array(month_label(col("month")), lit("ALL")))
        )
        .groupBy("SOLUCION", "MES")
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in metric_columns
            )
        )
    )


def find_comment_heavy_hitters(comments: DataFrame, min_share: float) -> DataFrame:
    """Find issues and authors that account for approximately ``min_share`` or more of all ingested comment rows.

    The threshold is 25% below ``min_share`` so that items undercounted by the sketch are still reported.
    """
    if not 0.005 <= min_share <= 1:
        raise ValueError("min_share must lie between 0.005 and 1")
    threshold = 0.75 * min_share
    kinds = {"issue": "CLAVE", "author": "login"}
    max_items = lit(TRACKED_ITEMS)

    def estimate_top_k(kind: str) -> Column:
        merged_sketch = call_function("approx_top_k_combine", col(kind), max_items)
        return call_function(
            "approx_top_k_estimate", merged_sketch, lit(math.ceil(2 / threshold))
        )

    # The error bounds hold for any assignment of rows to merge tasks, so a retry can safely reassign them.
    partial_sketches = (
        comments.withColumn("merger", spark_partition_id() % MERGE_TASKS)
        .groupBy("merger")
        .agg(
            count("*").alias("rows"),
            *(
                call_function("approx_top_k_accumulate", col(c), max_items).alias(kind)
                for kind, c in kinds.items()
            ),
        )
    )
    return (
        partial_sketches.groupBy(lit(True).alias("all"))
        .agg(
            F.sum("rows").alias("total_rows"),
            *(estimate_top_k(kind).alias(kind) for kind in kinds),
        )
        .unpivot("total_rows", list(kinds), "kind", "items")
        .select("kind", inline("items").alias("item", "row_estimate"), "total_rows")
        .filter(
            col("item").isNotNull()
            & (col("row_estimate") >= threshold * col("total_rows"))
        )
    )


def estimate_duration_quantiles(
    issues: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each task measure per phase, ignoring negative values."""
    tasks = issues.filter(
        col("is_task") & ~col("is_milestone") & col("phase_no").isNotNull()
    )
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx("value", list(levels.values()), QUANTILE_ACCURACY)
    return (
        tasks.unpivot(
            "FASE",
            [col(name).cast("double").alias(name) for name in measures],
            "measure",
            "value",
        )
        .filter(col("value") >= 0)
        .groupBy("FASE", "measure")
        .agg(
            count("*").alias("value_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(levels)),
        )
    )
