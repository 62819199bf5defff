"""Split date ranges into months or weeks, and aggregate overlapping ranges."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    last_day,
    lead,
    least,
    lit,
    months_between,
    sequence,
    struct,
    trunc,
    when,
)

from worktally.functions.measures import inclusive_days, total

DAYS_PER_WEEK = 7


def expand_months(ranges: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode each inclusive date range into one row per calendar month it overlaps. Inverted ranges are dropped.

    Adds ``month_start`` and ``days_in_period``, the number of days of the range that fall in the month.
    """
    first_month = trunc(start_col, "month")
    max_offset = months_between(trunc(end_col, "month"), first_month).cast("int")
    months = _explode_periods(ranges, start_col, end_col, sequence(lit(0), max_offset))
    start = add_months(first_month, col("_step"))
    return months.withColumns(
        {
            "month_start": start,
            "days_in_period": _overlap_days(start_col, end_col, start, last_day(start)),
        }
    ).drop("_step")


def expand_weeks(ranges: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Like :func:`expand_months` for weeks from Monday to Sunday. Adds ``week_start`` and ``days_in_period``."""
    first_monday = trunc(start_col, "week")
    weeks = _explode_periods(
        ranges,
        start_col,
        end_col,
        sequence(lit(0), datediff(end_col, first_monday), lit(DAYS_PER_WEEK)),
    )
    start = date_add(first_monday, col("_step"))
    return weeks.withColumns(
        {
            "week_start": start,
            "days_in_period": _overlap_days(
                start_col, end_col, start, date_add(start, DAYS_PER_WEEK - 1)
            ),
        }
    ).drop("_step")


def sum_overlapping_ranges(
    ranges: DataFrame,
    group_by: Sequence[str],
    start_col: str,
    end_col: str,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Sum the ``amounts`` of overlapping date ranges into disjoint intervals with constant totals.

    Ranges and intervals are half-open: ``start_col`` is inclusive and ``end_col`` is exclusive. A group's final,
    empty interval has a null end. ``opened`` counts the ranges that begin on an interval's first day. Ranges are
    pre-aggregated to daily deltas before windowing, so a group has at most one row per calendar day.
    """

    def build_delta(date_col: str, sign: int) -> Column:
        signed_amounts = [
            (amount * sign).alias(name) for name, amount in amounts.items()
        ]
        return struct(
            col(date_col).alias(start_col),
            lit(sign > 0).alias("opens"),
            *signed_amounts
        )

    deltas = (
        ranges.select(
            *group_by,
            inline(array(build_delta(start_col, 1), build_delta(end_col, -1)))
        )
        .groupBy(*group_by, start_col)
        .agg(
            count_if("opens").alias("opened"),
            *(total(name).alias(name) for name in amounts)
        )
    )
    window = Window.partitionBy(*group_by).orderBy(start_col)
    return deltas.withColumns(
        {
            end_col: lead(start_col).over(window),
            **{n: F.sum(n).over(window) for n in amounts},
        }
    )


def _explode_periods(
    ranges: DataFrame, start_col: str, end_col: str, offsets: Column
) -> DataFrame:
    return ranges.withColumn(
        "_step", explode(when(col(start_col) <= col(end_col), offsets))
    )


def _overlap_days(
    start_col: str, end_col: str, period_start: Column, period_end: Column
) -> Column:
    return inclusive_days(greatest(start_col, period_start), least(end_col, period_end))
