"""Tests for writing and reading workbook tabs."""

import csv
from pathlib import Path

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.checks import configured, rows
from tests.exports import make_sheet_rows
from tests.faults import SimulatedCrash
from tests.messy import TEXTS
from worktally.files import Location
from worktally.plans import daily
from worktally.sources.workbook import Tab, Workbook

EDGE_CASE_TEXT = st.text(
    st.sampled_from('"\\,\r\n #\t\x00\ufeffé👍a') | st.characters(codec="utf-8")
)


def read_tab_files(folder: str, tab: str) -> list[list[list[str]]]:
    """Parse a tab's part files with the standard CSV reader and return the rows of each file."""
    files = []
    for path in sorted(Path(folder, tab).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            files.append(list(csv.reader(file)))
    return files


@given(st.lists(EDGE_CASE_TEXT, min_size=20, max_size=50))
@example([*TEXTS, "\\", '\\"', "\r", "\n", "x" * 40_000])
def test_arbitrary_text_round_trips(spark, tmp_path_factory, texts):
    folder = str(tmp_path_factory.mktemp("workbook"))
    df = spark.createDataFrame(
        [(text, n, text) for n, text in enumerate(texts)],
        "first string, n int, last string",
    )
    expected = [(text or "", str(n), text or "") for n, text in enumerate(texts)]

    workbook = Workbook(spark, folder)
    workbook.write(Tab("T", df, ["n"]), Tab("ONE", df.select("first")))

    assert rows(workbook.read("T")) == sorted(expected)
    assert rows(workbook.read("ONE")) == sorted(row[:1] for row in expected)
    assert [
        tuple(line) for file in read_tab_files(folder, "T") for line in file[1:]
    ] == expected


def test_part_files_preserve_row_order_and_each_include_header(spark, output):
    df = spark.range(500).select((-col("id")).alias("rank"), col("id").alias("a.b"))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        Workbook(spark, output).write(Tab("T", df, order_by=["rank"], columns=["a.b"]))

    files = read_tab_files(output, "T")
    assert len(files) > 1 and all(file[0] == ["a.b"] for file in files)
    assert [int(cell) for file in files for (cell,) in file[1:]] == list(
        reversed(range(500))
    )


def test_write_overwrites_tab_and_keeps_previous_version(spark, output):
    workbook = Workbook(spark, output)
    workbook.write(Tab("T", spark.range(50)), Tab("OTHER", spark.range(3)))
    workbook.write(Tab("T", spark.range(0)))

    assert read_tab_files(output, "T") == [[["id"]]]
    assert (workbook.read("T").columns, workbook.read("T").count()) == (["id"], 0)
    assert workbook.read("OTHER").count() == 3
    (previous,) = Path(output, "_previous", "T").iterdir()
    assert Workbook(spark, str(previous.parent)).read(previous.name).count() == 50


def test_failed_write_leaves_all_tabs_unchanged(spark, output):
    workbook = Workbook(spark, output)
    workbook.write(Tab("A", spark.range(1)), Tab("B", spark.range(2)))
    failing_df = spark.range(9).filter(assert_true(col("id") < 5).isNull())
    with pytest.raises(PySparkException):
        workbook.write(Tab("A", spark.range(9)), Tab("B", failing_df))
    assert (workbook.read("A").count(), workbook.read("B").count()) == (1, 2)


def test_missing_tab_reads_as_empty_and_logs_warning(spark, output, caplog):
    df = Workbook(spark, output).read("NONE", ["a", "b"])
    assert (df.columns, df.count()) == (["a", "b"], 0)
    assert Workbook(spark, output).read("NONE").columns == []
    assert "missing or empty" in caplog.text


@pytest.mark.parametrize("name", ["", ".", "..", "a/b", "_previous", "*"])
def test_write_rejects_unsafe_tab_names(spark, output, name):
    with pytest.raises(ValueError, match="dataset name"):
        Workbook(spark, output).write(Tab(name, spark.range(1)))


def test_read_report_resolves_columns_from_each_sheet_header(spark, export, caplog):
    sheet_rows = [
        *make_sheet_rows(
            1, ["TEMA", "DIA", "TEMA"], ["a", "1", "b"], ["c"], tab="ACTAS"
        ),
        *make_sheet_rows(2, ["DIA", "tema"], [None, "d"], tab="ACTAS", first_row=7),
        *make_sheet_rows(3, ["TEMA"], tab="ACTAS"),
        *make_sheet_rows(4, ["TEMA"], ["e"], tab="Actas"),
    ]
    report = daily.read_report(
        spark, export(sheet_rows=sheet_rows), tab="ACTAS", header=["DIA", "TEMA"]
    )

    assert rows(report) == [(1, 2, "1", "a"), (1, 3, "", "c"), (2, 8, "", "")]
    assert "missing from 1 workbooks and has no data rows in 1" in caplog.text


def test_tab_remains_readable_after_crash_between_renames(spark, output, monkeypatch):
    workbook = Workbook(spark, output)
    original_move_to = Location.move_to
    workbook.write(Tab("T", spark.range(1)))

    def crash_on_draft_move(source: Location, target: Location) -> None:
        if "_drafts" in source.path:
            raise SimulatedCrash
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", crash_on_draft_move)
    with pytest.raises(SimulatedCrash):
        workbook.write(Tab("T", spark.range(5)))
    assert rows(workbook.read("T")) == [("0",)]
