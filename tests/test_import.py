"""Tests for importing workbook tabs with arbitrary headers and aggregating fields of any type."""

import json
import re
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tests import payloads
from tests.checks import assert_same_rows, rows
from tests.exports import make_search_page, make_sheet_rows
from worktally.functions.parsing import coerce_numeric
from worktally.plans import daily, ingest

MINUTES = [
    *make_sheet_rows(
        1, ["TEMA", "", "TEMA"], ["a", None, "b", "c"], [], tab="ACTAS", first_row=4
    ),
    *make_sheet_rows(2, ["tema", "TEMA"], ["d", "e"], tab="ACTAS"),
    *make_sheet_rows(2, ["ONLY"], tab="actas"),
    *make_sheet_rows(3, [], [], tab="VACIA"),
]


def test_imports_selected_tab_with_its_header(spark, export, output):
    cells_df = daily.import_workbooks(
        spark, export(sheet_rows=MINUTES), output=output, workbook=1, tab="ACTAS"
    )

    assert rows(
        cells_df.filter("row_no = 5"), "column_no", "column_name", "cell_text"
    ) == [
        (1, "TEMA", "a"),
        (2, "", ""),
        (3, "TEMA", "b"),
        (4, "", "c"),
    ]
    imported_df = spark.read.parquet(f"{output}/imported_tab")
    assert imported_df.columns == [
        "workbook_id",
        "row_no",
        "TEMA",
        "unnamed",
        "TEMA (2)",
        "unnamed (2)",
    ]
    assert rows(imported_df) == [(1, 5, "a", "", "b", "c"), (1, 6, "", "", "", "")]


def test_aligns_tab_columns_by_name_across_workbooks(spark, export):
    report_df = daily.read_report(spark, export(sheet_rows=MINUTES), tab="ACTAS")
    assert rows(report_df, "workbook_id", "TEMA", "tema (2)") == [
        (1, "", ""),
        (1, "a", ""),
        (2, "e", "d"),
    ]


def test_missing_and_empty_tabs_warn_without_failing(spark, export, caplog):
    export_dir = export(sheet_rows=MINUTES)
    assert set(rows(daily.import_workbooks(spark, export_dir), "tab_name")) == {
        ("ACTAS",)
    }
    assert "1 tabs have no data rows" in caplog.text
    assert rows(daily.import_workbooks(spark, export_dir, tab="Actas")) == []
    assert "Tab Actas is missing from 3 workbooks" in caplog.text


def test_coerce_numeric_handles_any_type_with_optional_truncation(spark):
    values = [(1e7, float("nan"), -2.5, "-2.5", "1e7", True, Decimal("2.75"), [1])]
    df = spark.createDataFrame(values, list("abcdefgh"))

    def coerce_row(truncate: bool) -> tuple:
        columns = (
            coerce_numeric(col(field.name), given=field.dataType, truncate=truncate)
            for field in df.schema
        )
        return tuple(df.select(*columns).first())

    assert coerce_row(False) == (1e7, 0, -2.5, -2.5, 0, 1, 2.75, 0)
    assert coerce_row(True) == (1e7, 0, -2, -2, 0, 1, 2, 0)


def test_field_totals_are_exact_before_truncation(spark, export):
    values_by_project = {
        "A": [
            "2.5",
            '"2.5"',
            "true",
            "false",
            '{"value": "1"}',
            '"3 h"',
            '{"value": 1.0E7}',
            "null",
            '""',
        ],
        "B": ["-2.5"],
        "C": ["0.1"] * 10,
        "D": ["1.0E7", "9223372036844775807"],
        "E": ["9223372036854775808"],
        "F": ["1e300"],
    }
    entries = [
        f'{{"key": "{project}-{number}", "fields": {{"timeestimate": {json_value}}}}}'
        for project, json_values in values_by_project.items()
        for number, json_value in enumerate(json_values)
    ]
    superseded_page = make_search_page(
        1, {"issues": [{"key": "B-0", "fields": {"timeestimate": 99}}]}, search=2
    )
    export_dir = export(
        issue_pages=[
            superseded_page,
            make_search_page(2, f'{{"issues": [{", ".join(entries)}]}}'),
        ]
    )
    assert rows(ingest.field_totals(spark, export_dir).drop("field_name")) == [
        ("A", 5, 2, 7.0, 7),
        ("B", 1, 0, -2.5, -2),
        ("C", 10, 0, 1.0, 1),
        ("D", 2, 0, 2.0**63, 2**63 - 1),
        ("E", 1, 0, 2.0**63, None),
        ("F", 1, 0, 1e300, None),
    ]


@pytest.mark.parametrize("source", ["messy", "sample", "empty"])
def test_field_totals_match_reference(spark, request, source):
    export_dir = request.getfixturevalue(source)
    field_names = payloads.catalog(export_dir)
    groups = defaultdict(lambda: ([], []))
    for key, fields in {
        key: fields for _, _, key, fields in payloads.entries(export_dir)
    }.items():
        for name, value in {
            field_names[field_id]: value
            for field_id, value in fields.items()
            if field_id in field_names
        }.items():
            (numeric, non_numeric), text = groups[
                key.split("-")[0], name
            ], payloads.text_of(value)
            if isinstance(value, (int, float)):
                numeric.append(Fraction(json.dumps(+value)))
            elif re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text or ""):
                numeric.append(Fraction(text))
            elif text:
                non_numeric.append(text)
    totals = [
        (*group_key, len(numeric), len(non_numeric), sum(numeric))
        for group_key, (numeric, non_numeric) in groups.items()
    ]
    expected = [
        (*key_and_counts, float(total), int(total) if abs(total) < 2**63 else None)
        for *key_and_counts, total in totals
    ]
    assert_same_rows(rows(ingest.field_totals(spark, export_dir)), expected)
