"""Edge-case tests for column expressions and schema-driven projections."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tests.checks import rows
from tests.exports import parse_utc
from worktally.config import Vocabulary
from worktally.functions import issue, measures, parsing
from worktally.operators import columns, crosstab, phases


def assert_expression_results(spark, expression, cases: dict) -> None:
    """Assert that the expression maps each input string in `cases` to its expected value."""
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(rows(df.select("text", expression(col("text")).alias("value")))) == cases
    )


def test_parse_utc_parses_valid_timestamps(spark):
    cases = {
        "2024-02-29": parse_utc("2024-02-29"),
        "2024-02-01T00:30:00.000+0100": parse_utc("2024-01-31T23:30"),
        "2024-02-01T23:30:00-02:00": parse_utc("2024-02-02T01:30"),
        "2024-02-01T10:00:00.1234567Z": parse_utc("2024-02-01T10:00:00.123456"),
        "2024-02-01T10:00:00": parse_utc("2024-02-01T10:00"),
    }
    assert_expression_results(spark, parsing.parse_utc, cases)


def test_parse_utc_returns_null_for_invalid_timestamps(spark):
    invalid_inputs = [
        None,
        "",
        "n/a",
        "31/01/2024",
        "2023-02-30",
        "2024",
        "2024-2-1",
        "2024-02-01 ",
        "2024-02-01\n",
        "today",
    ]
    invalid_inputs += [
        "2024-02-01T10:00",
        "2024-02-01 10:00:00",
        "2024-02-01T24:00:00",
        "2024-02-01T10:00:00CET",
        "0000-01-01",
    ]
    assert_expression_results(spark, parsing.parse_utc, dict.fromkeys(invalid_inputs))


def test_parses_and_coerces_numeric_strings(spark):
    invalid_inputs = [
        None,
        "",
        "7,5",
        "3 h",
        "#REF!",
        " 4",
        "1e3",
        ".5",
        "5.",
        "+1",
        "NaN",
        "٣",
    ]
    assert_expression_results(
        spark,
        parsing.parse_number,
        {"7": 7.0, "-2.50": -2.5} | dict.fromkeys(invalid_inputs),
    )
    assert_expression_results(
        spark, parsing.coerce_numeric, {"7": 7.0} | dict.fromkeys(invalid_inputs, 0.0)
    )


def test_extracts_work_code_phase_code_and_project_key(spark):
    no_match_cases = dict.fromkeys(
        [None, "GD-IMP-A1-5", " GD-IMP-A1-5#", "x\nGD-IMP-A1-5#", "GD-IMP-5#"]
    )
    assert_expression_results(
        spark, issue.work_code, {"gd-imp-a1-5.2#x": "GD-IMP-A1-5.2"} | no_match_cases
    )
    assert_expression_results(
        spark,
        issue.phase_code,
        {
            None: None,
            "x": None,
            "x-": "",
            "re-open it": "open it",
            "a-b-c": "b",
            "--": "",
        },
    )
    assert_expression_results(
        spark, issue.project_key, {"AB-1-2": "AB", "AB": "AB", "-1": ""}
    )


def test_group_status_uses_default_without_exact_match(spark):
    matched_cases = {
        "Abierta": "BACKLOG",
        "Cerrada": "CERRADA",
        "Pdte. Información": "BLOQUEADA",
    }
    default_cases = dict.fromkeys(
        [None, "cerrada", "Pdte. Informacion", "Pdte. Informacio\u0301n"], "EN_CURSO"
    )
    assert_expression_results(
        spark,
        lambda status: issue.group_status(status, Vocabulary()),
        matched_cases | default_cases,
    )


def test_duration_calendar_and_inclusive_day_counts_differ(spark):
    intervals = [
        (parse_utc("2024-01-01T23:00"), parse_utc("2024-01-02T01:00")),
        (parse_utc("2024-01-01T12:00"), parse_utc("2024-01-01T11:00")),
    ]
    day_count_fns = (
        measures.duration_days,
        measures.calendar_days,
        measures.inclusive_days,
    )
    df = spark.createDataFrame(intervals, "start timestamp, end timestamp")
    result_df = df.select(
        *(fn(col("start"), col("end")).alias(fn.__name__) for fn in day_count_fns)
    )
    assert rows(result_df) == [(-1, 0, 1), (0, 1, 2)]


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        ("double", {1.5: "1.5", float("nan"): "", float("inf"): "", float("-inf"): ""}),
        ("boolean", {True: "TRUE", False: "FALSE"}),
        ("bigint", {-3: "-3"}),
        ("decimal(4,2)", {Decimal("1.50"): "1.50"}),
        ("date", {date(2024, 2, 1): "2024-02-01"}),
        ("timestamp", {parse_utc("2024-02-01T10:20:30.999"): "2024-02-01 10:20:30"}),
        ("array<string>", {("a", "b"): '["a","b"]'}),
        (
            "interval day to second",
            {
                timedelta(days=1, hours=2, minutes=3, seconds=4.9): "1 days 02:03:04",
                timedelta(hours=-1): "-1 days +23:00:00",
                timedelta(microseconds=-1): "-1 days +23:59:59",
                timedelta(days=-2): "-2 days +00:00:00",
                timedelta(0): "0 days 00:00:00",
            },
        ),
    ],
)
def test_format_for_export_converts_values_to_strings(spark, data_type, cases):
    cases = cases | {None: ""}
    df = spark.createDataFrame(
        list(enumerate(cases)), f"place int, `odd.name` {data_type}"
    )
    assert [text for _, text in rows(columns.format_for_export(df))] == list(
        cases.values()
    )


def test_blanks_to_null_preserves_whitespace_and_zero(spark):
    values = [("", [], float("nan"), 0), (" ", [None], 0.0, 0)]
    df = spark.createDataFrame(values, "a string, b array<int>, c double, d int")
    assert rows(columns.blanks_to_null(df)) == [
        (None, None, None, 0),
        (" ", [None], 0.0, 0),
    ]


def test_normalizes_nested_values_to_labels(spark):
    schema = "a struct<id: int, value: string>, b array<array<struct<id: int>>>, c struct<other: int>"
    df = spark.createDataFrame([((1, "v"), [[(1,), None], [(2,)]], (3,))], schema)
    assert rows(columns.normalize_field_values(df, df.columns)) == [
        ("v", "1, 2", '{"other":3}')
    ]


def test_conform_schema_restores_dropped_empty_columns(spark):
    df = spark.createDataFrame(
        [(1, None, None), (2, None, "x")], "id int, `a.b` string, c string"
    )
    pruned_df = columns.drop_empty_columns(df)
    restored_df = columns.conform_schema(
        pruned_df, StructType.fromDDL("c string, `a.b` date, id string")
    )

    assert pruned_df.columns == ["id", "c"]
    assert restored_df.dtypes == [("c", "string"), ("a.b", "date"), ("id", "string")]
    assert rows(restored_df) == [(None, None, "1"), ("x", None, "2")]


def test_deduplicates_column_names_case_insensitively():
    assert columns.deduplicate_column_names(["LOTE", "Lote (2)", "Lote", "x"]) == [
        "LOTE",
        "Lote (2)",
        "Lote (3)",
        "x",
    ]


def test_join_crosstabs_uses_null_safe_left_join(spark):
    left_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, n int")
    right_df = spark.createDataFrame([(None, 5), ("z", 6)], "key string, n int")
    joined_df = crosstab.join_crosstabs({"_1": left_df, "_2": right_df}, ["key"])
    assert (joined_df.columns, rows(joined_df)) == (
        ["key", "n_1", "n_2"],
        [(None, 2, 5), ("a", 1, 0)],
    )


def test_pivot_by_phase_supports_arbitrary_measures(spark):
    tasks = [("P", 1 / 3, "0.75"), ("P", 1 / 3, "0.75"), ("P", 1 / 3, "3 h")]
    tasks += [("Q", -1.5, None), ("Q", float("nan"), "2")]
    df = spark.createDataFrame(
        [("A", "N", True, *task) for task in tasks],
        "SOLUCION string, CENTRO string, is_task boolean, FASE string, share double, typed string",
    )
    pivoted_df = phases.pivot_by_phase(df, ["share", "typed"], ["P", "Q", "R"])
    assert rows(pivoted_df, "measure", "P", "Q", "R") == [
        ("share", 1, -1, 0),
        ("typed", 1, 2, 0),
    ]
