"""End-to-end tests for the daily job and its CLI."""

import json
import logging
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from tests.checks import rows
from tests.exports import (
    to_api_issue,
    parse_utc,
    make_comment,
    make_issue,
    make_search_page,
    make_issue_rows,
)
from tests.test_workbook import read_tab_files
from worktally.config import Settings
from worktally.plans import daily, reports

TABS = {
    "REGISTROS": "issue_register",
    "FASES": "phase_matrix",
    "BLOQUEOS": "blocker_report",
    "HBS": "monthly_effort",
    "COMENTARIOS_BLOQUEO": "blocker_comments",
}


def read_tab_csv(output: str, tab: str) -> tuple[list[str], list[list[str]]]:
    files = read_tab_files(output, tab)
    return files[0][0], [row for file in files for row in file[1:]]


def test_missing_page_warns_or_raises_as_configured(spark, export, output, caplog):
    api_issue = to_api_issue(make_issue("A-1", estimate=1800.5, remaining="3 h"))
    export_dir = export(
        issue_pages=[
            make_search_page(1, {"total": 150, "issues": [api_issue]}),
            make_search_page(2, "", start=100, status=502),
        ]
    )

    with pytest.raises(daily.IncompleteExportError):
        daily.daily_reports_from_payloads(
            spark, export_dir, output=output, fail_on_missing_pages=True
        )
    assert not Path(output, "REGISTROS").exists()

    daily.daily_reports_from_payloads(spark, export_dir, output=output)
    header, (row,) = read_tab_csv(output, "REGISTROS")
    assert "1 pages of the searches never arrived" in caplog.text
    assert float(row[header.index("HBS_ESTIMADAS")]) == 1800.5 / 3600
    assert row[header.index("HBS_RESTANTES")] == ""


@pytest.mark.parametrize(
    "settings",
    [
        {"category": "", "as_of": parse_utc("2024-02-10")},
        {"category": "ROLLOUT", "as_of": None},
        {"category": "ROLLOUT", "as_of": datetime(2024, 2, 10)},
        {"category": "ROLLOUT", "as_of": parse_utc("2024-02-10"), "look_back_days": -1},
        {
            "category": "ROLLOUT",
            "as_of": parse_utc("2024-02-10"),
            "exported_at": parse_utc("2024-02-11"),
        },
    ],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Settings(**settings)


def test_reads_json_lines_export(spark, tmp_path):
    tables = {"issues": make_issue_rows(make_issue("A-1", waits_on=["A-2"]))}
    for name, records in tables.items():
        (tmp_path / f"{name}.json").write_text("\n".join(map(json.dumps, records)))
    assert rows(reports.relation_summary(spark, str(tmp_path))) == [
        ("A-1", "Depende de: A-2")
    ]
