"""Strict parsers for manually entered text. Invalid values become null instead of failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, when
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

# Spark's casts also accept padding, partial dates and time zone names, so validate the format first.
TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}(?:T\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:?\d{2})?)?\z"
NUMBER_PATTERN = r"^-?\d+(?:\.\d+)?\z"


def parse_utc(text: Column) -> Column:
    """Parse an ISO date or timestamp. Dates become midnight UTC, and timestamps without an offset default to UTC."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_number(text: Column, data_type: str = "double") -> Column:
    """Parse digits with an optional minus sign and decimal point. Values like ``7,5`` and ``3 h`` become null."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast(data_type))


def coerce_numeric(
    value: Column,
    data_type: str = "double",
    given: DataType = StringType(),
    truncate: bool = False,
) -> Column:
    """Coerce a value of source type ``given`` to a number, optionally truncating toward zero.

    Null, invalid and non-finite values become 0. Strings are parsed with :func:`parse_number`, true becomes 1, and
    numeric types are cast directly, regardless of their string representation.
    """
    match given:
        case StringType():
            number = parse_number(value, data_type)
        case NumericType() | BooleanType():
            number = when(
                F.abs(value.cast("double")) < math.inf, value.try_cast(data_type)
            )
        case _:
            number = lit(None)
    number = coalesce(number, lit(0).cast(data_type))
    return (number - number % 1).cast(data_type) if truncate else number


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))
