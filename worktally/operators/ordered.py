"""Running totals and previous non-null values over ordered groups of any size.

A plain window sorts each group in one task, which fails when one project or one issue has a third of the rows.
Here the rows are range-partitioned into evenly sized blocks, so a large group spans many. Each block is scanned
independently and then combined with its group's aggregates from the other blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from worktally.functions.measures import coalesce_zero
from worktally.scratch import stage


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    lasts: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows in each row's group.

    Args:
        df: The input. It is materialized once, so select only the required columns first.
        group_by: The grouping columns. Null is treated as a regular key value.
        order_by: The sort columns, ascending with nulls first. Together they must be unique within a group.
        sums: New columns that hold the sum of an expression over the preceding rows, or 0 if there are none.
        lasts: New columns that hold the last non-null value of an expression among the preceding rows.
        totals: New columns that hold the sum of an expression over the whole group, for comparison with ``sums``.
    """
    sums, lasts, totals = dict(sums or {}), dict(lasts or {}), dict(totals or {})
    # Range boundaries are sampled. Staging fixes them, so a retried task cannot put a row in another block.
    blocks = stage(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_block", spark_partition_id()
        )
    )
    blocks = blocks.withColumns(sums | lasts | totals)
    segment_key = struct(*group_by, "_block").alias("_segment")

    def build_window_columns(
        partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            "_size": count("*").over(full_frame),
            **{name: F.sum(name).over(preceding_frame) for name in sums},
            **{
                name: last(name, ignorenulls=True).over(preceding_frame)
                for name in lasts
            },
            **{name: F.sum(name).over(full_frame) for name in totals},
        }

    per_block = blocks.groupBy(*group_by, "_block").agg(
        *(F.sum(name).alias(name) for name in sums | totals),
        *(
            max_by(name, when(col(name).isNotNull(), struct(*order_by))).alias(name)
            for name in lasts
        ),
    )
    # Only a block's first and last groups can span multiple blocks, so this has at most two rows per block.
    cross_block = per_block.withColumns(
        build_window_columns(group_by, ["_block"])
    ).filter(col("_size") > 1)
    carryover = broadcast(
        cross_block.select(
            segment_key, struct(*sums, *lasts, *totals).alias("_carried")
        )
    )

    windowed = (
        blocks.withColumns(build_window_columns([*group_by, "_block"], order_by))
        .select("*", segment_key)
        .join(carryover, "_segment", "left")
    )
    return windowed.select(
        *df.columns,
        *(
            (coalesce_zero(name) + coalesce_zero(col("_carried")[name])).alias(name)
            for name in sums
        ),
        *(coalesce(name, col("_carried")[name]).alias(name) for name in lasts),
        *(
            coalesce_zero(coalesce(col("_carried")[name], name)).alias(name)
            for name in totals
        ),
    )
