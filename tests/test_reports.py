"""Tests for the five reports against hand-calculated results, as of noon on 2024-02-10."""

import logging
from dataclasses import replace

import pytest

from tests.checks import assert_same_rows, rows
from tests.exports import (
    ACTIVE,
    BLOCKED,
    CLOSED,
    MILESTONE,
    OPEN,
    parse_utc,
    make_comment,
    make_issue,
    make_link,
    make_issue_rows,
    write_export,
)
from worktally.config import DEFAULT_SETTINGS, Settings, Vocabulary
from worktally.plans import reports

EFFORT_COLUMNS = (
    "ID",
    "MES",
    "BACKLOG",
    "TOTAL_HBS_RESTANTES",
    "BACKLOG_EST",
    "BLOQUEADA_EST",
    "CERRADA_EST",
)
EXPECTED_SITE_EFFORT = [
    ("AN", "2024-01", 0.0, 0.0, 0.0, 0.0, 10.0),
    ("AN", "2024-02", 20.0, 20.0, 40.0, 0.0, 10.0),
    ("AN", "2024-03", 10.0, 10.0, 20.0, 2.75, 0.0),
]


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    links = [
        make_link("A-1", "relacionada con"),
        make_link("B-1"),
        make_link("A-2", side="inward"),
        make_link("X-9"),
    ]
    issues = make_issue_rows(
        make_issue(
            "A-1", CLOSED, "N", "MC-PRE-X-1#a", "2024-01-22", "2024-02-10", 72000, 0
        ),
        make_issue(
            "A-2",
            OPEN,
            "N",
            "MC-IMP-X-2.1#b",
            "2024-02-01",
            "2024-03-10",
            216000,
            108000,
            created="2024-01-15",
        ),
        make_issue(
            "A-3",
            BLOCKED,
            "N",
            "MC-IMP-X-3#c",
            "2024-03-01",
            "2024-03-01",
            9900,
            issuelinks=links,
        ),
        make_issue(
            "A-4", ACTIVE, "N", "mc-imp-x-4#d", "2024-01-01", "2024-02-09", 36000, 18000
        ),
        make_issue(
            "A-5", OPEN, None, "MC-APS-X-5#e", "2024-02-10", "2024-02-10", 14400, 14400
        ),
        make_issue(
            "A-6",
            OPEN,
            "N",
            "MC-ARR-X-6#f",
            "2024-02-15",
            "2024-02-15",
            3600,
            3600,
            subtype=MILESTONE,
        ),
        make_issue(
            "A-7", CLOSED, "S", "MC-CON-X-7#g", "2024-01-10", "2024-01-05", 7200, 0
        ),
        make_issue("A-8", BLOCKED, "N", "sin codigo", "n/a"),
        make_issue(
            "B-1", CLOSED, None, "externa", created="2024-02-01T00:30:00.000+0100"
        ),
    )
    comments = [
        make_comment(1, "A-3", "2024-01-06T10:00:00", "dos"),
        make_comment(2, "A-3", "2024-01-05T10:00:00", "uno"),
        make_comment(3, "B-1", "2024-01-27T11:59:59", "fuera"),
        make_comment(4, "B-1", "2024-01-27T13:00:00+0100", "justo"),
        make_comment(5, "A-2", "2024-02-09T08:00:00", "ayer"),
        make_comment(5, "A-2", "2024-02-09T08:00:00", "ayer"),
        make_comment(6, "A-3", "pendiente", "sin fecha"),
    ]
    return write_export(
        tmp_path_factory.mktemp("example"), issues=issues, issue_comments=comments
    )


def test_issue_register(spark, example, caplog):
    register = reports.issue_register(
        spark, example, Settings("ROLLOUT", parse_utc("2024-02-10T12:00"))
    )

    assert len(register.columns) == 27
    assert rows(
        register,
        "CLAVE",
        "FASE",
        "CLAVE_MCMI",
        "DIAS",
        "ULTIMO_COMENTARIO",
        "RELACIONES",
    ) == [
        ("A-1", "PRE", "MC-PRE-X-1", 19, None, None),
        ("A-2", "IMP", "MC-IMP-X-2.1", 38, None, None),
        (
            "A-3",
            "IMP",
            "MC-IMP-X-3",
            0,
            "dos",
            "Depende de: B-1, A-2, X-9; relacionada con: A-1",
        ),
        ("A-4", "imp", "MC-IMP-X-4", 39, None, None),
        ("A-5", "APS", "MC-APS-X-5", 0, None, None),
        ("A-6", "ARR", "MC-ARR-X-6", 0, None, None),
        ("A-7", "CON", "MC-CON-X-7", -5, None, None),
        ("A-8", None, None, None, None, None),
    ]
    assert (
        "Skipping 1 comment rows"
        in [r.message for r in caplog.records if r.levelno == logging.WARNING][0]
    )


def test_monthly_effort_keeps_history_clips_open_tasks_and_drops_overdue_tasks(
    spark, example
):
    assert_same_rows(
        rows(reports.monthly_effort(spark, example), *EFFORT_COLUMNS),
        EXPECTED_SITE_EFFORT,
    )


def test_monthly_effort_all_sites_includes_tasks_with_null_site(spark, example):
    null_site_row = ("A", "2024-02", 4.0, 4.0, 4.0, 0.0, 0.0)
    assert_same_rows(
        rows(reports.monthly_effort_all_sites(spark, example), *EFFORT_COLUMNS),
        [null_site_row, *EXPECTED_SITE_EFFORT],
    )


def test_phase_matrix_truncates_hours_and_requires_an_available_task(spark, example):
    (row,) = reports.phase_matrix(spark, example).collect()
    populated_fields = {name: value for name, value in row.asDict().items() if value}
    assert populated_fields == dict(
        ID="AN",
        SOLUCION="A",
        CENTRO="N",
        IMP_DISP=60,
        ARR_DISP=1,
        IMP_BLK=2,
        PRE_CERR=20,
    )


def test_blocker_report_includes_closed_and_cross_project_blockers(spark, example):
    assert rows(
        reports.blocker_report(spark, example),
        "CLAVE",
        "CLAVE_BLOQUEO",
        "INICIO_BLOQUEO",
        "DIAS",
    ) == [
        ("A-3", "A-2", parse_utc("2024-01-15"), 26),
        ("A-3", "B-1", parse_utc("2024-01-31"), 10),
        ("A-8", None, None, None),
    ]


def test_blocker_comments_cutoff_is_inclusive(spark, example):
    assert rows(reports.blocker_comments(spark, example), "CLAVE", "COMENTARIO") == [
        ("A-2", "ayer"),
        ("B-1", "justo"),
    ]


def test_look_back_category_and_as_of_are_configurable(spark, example):
    short_look_back = replace(DEFAULT_SETTINGS, look_back_days=2)
    other_category = replace(DEFAULT_SETTINGS, category="OTRA")
    later_as_of = replace(DEFAULT_SETTINGS, as_of=parse_utc("2024-03-05"))

    assert rows(
        reports.blocker_comments(spark, example, short_look_back), "COMENTARIO"
    ) == [("ayer",)]
    assert rows(reports.issue_register(spark, example, other_category), "CLAVE") == [
        ("B-1",)
    ]
    assert rows(
        reports.monthly_effort(spark, example, later_as_of), "MES", "BACKLOG_EST"
    )[-1] == ("2024-03", 60.0)


def test_reports_support_custom_vocabulary(spark, export):
    vocabulary = Vocabulary(
        ("PLAN", "BUILD"), "New", "Done", "Waiting", "Story", "Gate", "needs"
    )
    story_fields = {"issuetype": {"name": "Story"}}
    folder = export(
        issues=make_issue_rows(
            make_issue(
                "A-1", "New", description="X-PLAN-1", estimate=7200, **story_fields
            ),
            make_issue(
                "A-2",
                "Waiting",
                description="X-BUILD-1",
                estimate=3600,
                issuelinks=[make_link("A-1", "needs")],
                **story_fields,
            ),
        )
    )
    settings = replace(DEFAULT_SETTINGS, vocabulary=vocabulary)

    assert rows(reports.phase_matrix(spark, folder, settings)) == [
        ("AN", "A", "N", 2, 0, 0, 1, 0, 0)
    ]
    assert rows(
        reports.blocker_report(spark, folder, settings), "CLAVE", "CLAVE_BLOQUEO"
    ) == [("A-2", "A-1")]


def test_hours_are_truncated_only_after_an_exact_sum(spark, export):
    tenth_hour_issues = [
        make_issue(f"A-{n}", description="X-IMP-1", estimate=360) for n in range(10)
    ]
    unknown_phase_issue = make_issue(
        "A-99", site="S", description="X-ZZZ-1", estimate=36000
    )
    matrix = reports.phase_matrix(
        spark, export(issues=make_issue_rows(*tenth_hour_issues, unknown_phase_issue))
    )
    assert rows(matrix, "CENTRO", "IMP_DISP") == [("N", 1), ("S", 0)]


def test_deduplication_keeps_latest_record_without_merging_fields(spark, export):
    old_version = make_issue(
        "A-1", BLOCKED, description="old", estimate=3600, waits_on=["A-2"]
    )
    folder = export(
        issues=make_issue_rows(
            old_version, make_issue("A-2"), make_issue("A-1", CLOSED)
        )
    )

    assert rows(
        reports.clean_issues(spark, folder),
        "CLAVE",
        "ESTADO_AGRUPADO",
        "DESCRIPCION",
        "HBS_ESTIMADAS",
    ) == [
        ("A-1", "CERRADA", None, None),
        ("A-2", "BACKLOG", None, None),
    ]
    assert rows(reports.extract_relations(spark, folder)) == []
