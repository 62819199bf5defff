"""Property tests for splitting and overlapping date ranges, checked against a naive day-by-day count."""

from collections import Counter
from datetime import date, timedelta

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, lit

from tests.checks import rows
from worktally.operators import periods
from worktally.plans import reports, steps

DATE_RANGES = st.lists(
    st.builds(
        lambda start, length: (start, start + timedelta(length)),
        st.dates(date(2023, 11, 1), date(2024, 4, 1)),
        st.integers(-40, 400),
    ),
    min_size=20,
    max_size=60,
)


def days(start: date, end: date) -> list[date]:
    return [start + timedelta(n) for n in range((end - start).days + 1)]


def make_ranges_df(spark, ranges):
    return spark.createDataFrame(
        [(n, *bounds) for n, bounds in enumerate(ranges)],
        "n int, first date, last date",
    )


@given(DATE_RANGES)
@example([(date(2024, 1, 31), date(2024, 3, 1)), (date(2024, 1, 10), date(2024, 1, 5))])
def test_expand_months_counts_days_per_month(spark, ranges):
    expected = Counter(
        (n, day.replace(day=1))
        for n, bounds in enumerate(ranges)
        for day in days(*bounds)
    )
    months = periods.expand_months(make_ranges_df(spark, ranges), "first", "last")
    assert {
        (n, start): count
        for n, start, count in rows(months, "n", "month_start", "days_in_period")
    } == expected


@given(DATE_RANGES)
def test_expand_weeks_counts_days_per_week(spark, ranges):
    expected = Counter(
        (n, day - timedelta(day.weekday()))
        for n, bounds in enumerate(ranges)
        for day in days(*bounds)
    )
    weeks = periods.expand_weeks(make_ranges_df(spark, ranges), "first", "last")
    assert {
        (n, start): count
        for n, start, count in rows(weeks, "n", "week_start", "days_in_period")
    } == expected


@given(DATE_RANGES)
def test_sum_overlapping_ranges_counts_active_ranges_per_day(spark, ranges):
    df = (
        make_ranges_df(spark, ranges)
        .filter("first <= last")
        .withColumn("until", date_add("last", 1))
    )
    intervals = periods.sum_overlapping_ranges(
        df.withColumn("g", lit(1)), ["g"], "first", "until", {"active": lit(1)}
    )
    actual = {
        day: active
        for start, until, active in rows(
            intervals.filter("active > 0"), "first", "until", "active"
        )
        for day in days(start, until - timedelta(1))
    }
    assert actual == Counter(day for bounds in ranges for day in days(*bounds))


def test_prorating_preserves_total_hours(spark, sample):
    expected_totals = (
        steps.union_effort_windows(spark, sample)
        .agg(F.sum("HBS_ESTIMADAS"), F.sum("HBS_RESTANTES"))
        .first()
    )
    report = reports.monthly_effort_all_sites(spark, sample)
    estimated_hours = sum(
        F.sum(name) for name in report.columns if name.endswith("_EST")
    )
    assert tuple(
        report.agg(estimated_hours, F.sum("TOTAL_HBS_RESTANTES")).first()
    ) == pytest.approx(tuple(expected_totals))
