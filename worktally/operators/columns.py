"""Schema-agnostic DataFrame projections."""

from collections.abc import Callable, Collection, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, struct
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from worktally.functions.cells import blank_to_null, cell_text, label_of


def named(name: str) -> Column:
    """Reference a column by its exact name, quoted so that it may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def with_expensive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column like ``withColumn``, but prevent downstream filters from re-evaluating it.

    Predicate pushdown inlines a projected expression into the filter, once per reference. Spark does not push
    filters on a generator's output below the generator, so wrapping the expression in one evaluates it only once.
    """
    return df.withColumn(name, explode(array(expr)))


def normalize_field_values(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Flatten ``columns`` to scalars: a struct to its name, value or id, and an array to its joined elements."""
    nested_fields = [
        f
        for f in df.schema
        if f.name in columns and isinstance(f.dataType, StructType | ArrayType)
    ]
    return df.withColumns(
        {f.name: _cached_conversion(label_of, f) for f in nested_fields}
    )


def blanks_to_null(df: DataFrame, columns: Collection[str] | None = None) -> DataFrame:
    """Replace empty strings, empty arrays and NaN with null in ``columns`` (all columns by default)."""
    fields = [f for f in df.schema if columns is None or f.name in columns]
    return df.withColumns(
        {f.name: _cached_conversion(blank_to_null, f) for f in fields}
    )


def drop_empty_columns(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Drop all-null columns, except those in ``keep``. Triggers one pass over the data to count non-null values."""
    non_null_counts = df.agg(*(F.count(named(name)) for name in df.columns)).first()
    return df.select(
        *(
            named(name)
            for name, count in zip(df.columns, non_null_counts)
            if count or name in keep
        )
    )


def suffix_columns(df: DataFrame, suffix: str, keys: Collection[str]) -> DataFrame:
    """Append ``suffix`` to the name of every non-key column."""
    return df.toDF(*(name if name in keys else name + suffix for name in df.columns))


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add the columns of ``schema`` that are missing from ``df`` as typed nulls."""
    missing = {
        f.name: lit(None).cast(f.dataType) for f in schema if f.name not in df.columns
    }
    return df.withColumns(missing) if missing else df


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``, filling missing columns with nulls."""
    return add_missing_columns(df, schema).select(
        *(named(f.name).cast(f.dataType) for f in schema)
    )


def format_for_export(df: DataFrame) -> DataFrame:
    """Format every column as a spreadsheet-compatible string, using empty strings for missing values."""
    return df.select(
        *(_cached_conversion(cell_text, f).alias(f.name) for f in df.schema)
    )


def deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Add a numeric suffix to duplicate names, compared case-insensitively as in Spark: ``LOTE``, ``Lote (2)``."""
    unique_names: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.casefold() in unique_names:
            suffix += 1
            candidate = f"{name} ({suffix})"
        unique_names[candidate.casefold()] = candidate
    return list(unique_names.values())


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a small DataFrame from literals. Unlike ``createDataFrame``, reading it starts no Python workers."""
    structs = array(*(struct(*map(lit, row)) for row in rows)).cast(
        f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(structs))


@lru_cache(maxsize=1024)
def _cached_conversion(
    convert: Callable[[Column, DataType], Column], field: StructField
) -> Column:
    """Cache a field's conversion expression across an application's jobs, since building it takes many JVM calls."""
    return convert(named(field.name), field.dataType)
