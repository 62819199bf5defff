"""Column expressions for hours and day counts.

Effort is summed exactly in seconds and converted to hours at the end. This keeps totals independent of
partitioning and safe to compare for equality.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_format,
    datediff,
    lit,
    pmod,
    unix_micros,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def truncate_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return truncate_divide(dividend - pmod(dividend, lit(divisor)), divisor)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0 of the same type."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce_zero(F.sum(value))


def seconds_to_hours(seconds: Column) -> Column:
    """Convert seconds to fractional hours, preserving nulls."""
    return seconds.cast("double") / SECONDS_PER_HOUR


def total_hours(seconds: Column | str) -> Column:
    """Sum ``seconds`` and convert to hours, treating nulls as 0."""
    return seconds_to_hours(total(seconds))


def elapsed_micros(start: Column, end: Column) -> Column:
    """Return the microseconds elapsed between two timestamps."""
    return unix_micros(end) - unix_micros(start)


def elapsed_hours(start: Column, end: Column) -> Column:
    """Return the fractional hours elapsed between two timestamps."""
    return elapsed_micros(start, end) / (SECONDS_PER_HOUR * MICROS_PER_SECOND)


def duration_days(start: Column, end: Column) -> Column:
    """Return the 24-hour days between two timestamps, floored: an end one hour before the start gives -1."""
    return floor_divide(elapsed_micros(start, end), SECONDS_PER_DAY * MICROS_PER_SECOND)


def age_in_days(since: Column, today: date) -> Column:
    """Return the calendar days from the UTC date of ``since`` to ``today``, negative for future dates."""
    return calendar_days(since, lit(today))


def calendar_days(start: Column, end: Column) -> Column:
    """Return the difference in calendar days between two dates or timestamps."""
    return datediff(end, start).cast("long")


def inclusive_days(first: Column, last: Column) -> Column:
    """Return the number of days in a date range, including both endpoints."""
    return calendar_days(first, last) + 1


def prorate(amount: Column, days: Column, total_days: Column) -> Column:
    """Return the share of ``amount`` allocated to ``days`` when spread evenly over ``total_days``."""
    return amount * days / total_days


def month_label(day: Column) -> Column:
    """Format a date or timestamp as a report month, e.g. ``2024-02``."""
    return date_format(day, "yyyy-MM")
