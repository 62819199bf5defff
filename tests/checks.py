"""Helpers for comparing query results and inspecting query plans."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from worktally.schemas import TABLES

# String columns containing numbers, which Spark and DuckDB may format differently.
NUMERIC_STRING_COLUMNS = {
    "write_report": ("HBS_ESTIMADAS", "HBS_RESTANTES"),
    "format_for_export": ("remaining_ratio",),
}


def query_duckdb(export_dir: str, sql: str) -> pa.Table:
    """Run SQL against an export's tables using in-process DuckDB."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(export_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a canonical order, with all timestamps in UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    values = (table.column(name).to_pylist() for name in columns or table.column_names)
    return sort_rows(
        tuple(v.replace(tzinfo=UTC) if isinstance(v, datetime) else v for v in row)
        for row in zip(*values)
    )


def sort_rows(unsorted_rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, since rounding may order them differently across results."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (
                value is not None,
                0 if value is None or isinstance(value, float) else value,
            )
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(unsorted_rows, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, wanted {wanted}"
    assert len(actual) == len(expected)


@contextmanager
def configured(spark: SparkSession, conf: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = spark.conf.getAll
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in conf:
            if name in original_conf:
                spark.conf.set(name, original_conf[name])
            else:
                spark.conf.unset(name)


def get_physical_plan(df: DataFrame, run: bool = False) -> str:
    """Return the physical plan. If ``run`` is true, execute the query first to get the final adaptive (AQE) plan."""
    if run:
        df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type))
        for f in table.schema
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
