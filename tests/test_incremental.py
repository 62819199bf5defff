"""Test that incremental results stay correct across batch splits, late or duplicate data, and interrupted runs."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.checks import rows
from tests.exports import (
    CLOSED,
    OPEN,
    parse_utc,
    make_comment,
    make_delete_event,
    make_issue,
    make_issue_rows,
    update,
)
from worktally.config import DEFAULT_SETTINGS
from worktally.plans import incremental


def task(key: str, site: str, status: str = OPEN, **fields) -> dict:
    return make_issue(
        key, status, site, None, "2024-03-01", "2024-03-10", 36000, 36000, **fields
    )


def list_folders(*path_parts: str) -> list[Path]:
    return sorted(Path(*path_parts).iterdir())


def test_upsert_ignores_stale_updates_to_updated_or_deleted_issues(spark, export):
    updates = [
        update(1, "2024-01-20", make_delete_event("A-1")),
        update(2, "2024-01-20", make_issue("A-2", CLOSED)),
        update(3, "2024-01-19", make_issue("A-1"), received="2024-01-25"),
        update(4, "2024-01-19", make_issue("A-2"), received="2024-01-25"),
        update(5, "2024-01-26", make_delete_event("A-9")),
    ]
    export_dir = export(
        issues=make_issue_rows(make_issue("A-1"), make_issue("A-2"), make_issue("A-3")),
        issue_updates=updates,
    )
    assert rows(
        incremental.issue_upsert(spark, export_dir), "CLAVE", "ESTADO", "update_id"
    ) == [
        ("A-2", CLOSED, 2),
        ("A-3", OPEN, None),
    ]


def test_recomputes_only_sites_with_changed_hours(spark, export, output):
    site_update = update(1, "2024-01-20", task("A-1", "entered"))
    title_update = update(2, "2024-01-20", task("A-2", "retitled", summary="New title"))
    issues = make_issue_rows(
        task("A-1", "left"), task("A-2", "retitled"), task("A-3", "untouched")
    )

    report_df = incremental.incremental_monthly_effort(
        spark,
        export(issues=issues, issue_updates=[site_update, title_update]),
        output=output,
    )

    assert rows(report_df, "CENTRO", "BACKLOG") == [
        ("entered", 10.0),
        ("retitled", 10.0),
        ("untouched", 10.0),
    ]
    latest_refresh_dir = list_folders(output, "incremental_monthly_effort", "report")[
        -1
    ]
    assert set(rows(spark.read.parquet(str(latest_refresh_dir)), "CENTRO")) == {
        ("entered",),
        ("left",),
    }


def test_rejects_resuming_report_with_different_as_of_date(spark, empty, output):
    incremental.incremental_monthly_effort(spark, empty, output=output)
    next_day_settings = replace(DEFAULT_SETTINGS, as_of=parse_utc("2024-02-11"))
    with pytest.raises(ValueError, match="new output folder"):
        incremental.incremental_monthly_effort(
            spark, empty, next_day_settings, output=output
        )


def test_comment_archive_reads_and_writes_only_required_partitions(
    spark, export, output
):
    def get_partition_names(paths) -> set[str]:
        return {Path(path).parent.name for path in paths}

    export_dir = export(
        issue_comments=[
            make_comment(n, "A-1", f"2023-{n:02d}-15") for n in range(1, 13)
        ]
    )
    recent_df = incremental.comment_archive(
        spark, export_dir, output=output, since=parse_utc("2023-11-20")
    )
    assert rows(recent_df, "comment_id") == [(12,)] and get_partition_names(
        recent_df.inputFiles()
    ) == {"part=2023-11", "part=2023-12"}

    export(
        issue_comments=[
            make_comment(13, "A-1", "2023-04-01T00:30:00+0100"),
            make_comment(14, "A-1", "31/01/2024"),
        ]
    )
    incremental.comment_archive(spark, export_dir, output=output)
    assert get_partition_names(
        list_folders(output, "comment_archive", "months")[-1].glob("*/*.parquet")
    ) == {"part=2023-03"}
    quarantined_df = spark.read.parquet(
        str(list_folders(output, "comment_archive", "quarantine")[-1])
    )
    assert rows(quarantined_df, "comment_id", "created") == [(14, "31/01/2024")]
