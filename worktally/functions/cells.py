"""Type-aware conversions: extract labels, replace blanks with null, and format spreadsheet cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    date_format,
    floor,
    isnan,
    lit,
    pmod,
    size,
    timestamp_seconds,
    to_json,
    transform,
    upper,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DayTimeIntervalType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from worktally.functions.measures import SECONDS_PER_DAY, floor_divide
from worktally.functions.parsing import empty_to_null

# Fields that can serve as a tracker object's label, in order of precedence.
LABEL_MEMBERS = ("name", "value", "id")
LIST_SEPARATOR = ", "
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def label_of(value: Column, data_type: DataType) -> Column:
    """Flatten a typed nested value to a scalar: a struct to its label, an array to its joined non-null labels."""
    match data_type:
        case StructType(names=field_names):
            label_field = next(
                (name for name in LABEL_MEMBERS if name in field_names), None
            )
            return (
                label_of(value[label_field], data_type[label_field].dataType)
                if label_field
                else to_json(value)
            )
        case ArrayType(elementType=StringType()):
            return array_join(value, LIST_SEPARATOR)
        case ArrayType(elementType=item_type):
            labels = transform(
                value, lambda item: label_of(item, item_type).cast("string")
            )
            return array_join(labels, LIST_SEPARATOR)
    return value


def blank_to_null(value: Column, data_type: DataType) -> Column:
    """Replace empty strings, empty arrays and NaN with null."""
    match data_type:
        case StringType():
            return empty_to_null(value)
        case ArrayType():
            return when(size(value) > 0, value)
        case FloatType() | DoubleType():
            return when(~isnan(value), value)
    return value


def cell_text(value: Column, data_type: DataType) -> Column:
    """Format a value for a spreadsheet cell. Null, NaN and infinities become empty strings."""
    match data_type:
        case TimestampType() | TimestampNTZType():
            text = date_format(value, TIMESTAMP_FORMAT)
        case DayTimeIntervalType():
            text = _format_duration(value)
        case BooleanType():
            text = upper(value.cast("string"))
        case FloatType() | DoubleType():
            # Spark orders NaN above infinity, so one comparison excludes both.
            text = when(F.abs(value) < float("inf"), value.cast("string"))
        case ArrayType() | MapType() | StructType():
            text = to_json(value)
        case _:
            text = value.cast("string")
    return coalesce(text, lit(""))


def _format_duration(duration: Column) -> Column:
    """``1 days 02:03:04``. Days are floored, so minus one hour is ``-1 days +23:00:00``."""
    seconds = floor(duration.cast("interval day to second").cast("decimal(19,6)")).cast(
        "long"
    )
    return concat(
        floor_divide(seconds, SECONDS_PER_DAY).cast("string"),
        when(seconds < 0, " days +").otherwise(" days "),
        date_format(timestamp_seconds(pmod(seconds, lit(SECONDS_PER_DAY))), "HH:mm:ss"),
    )
