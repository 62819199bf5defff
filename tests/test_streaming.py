"""Tests that streaming jobs match batch results for incremental, out-of-order and duplicate input across restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests import payloads
from tests.checks import sort_rows, rows
from tests.exports import (
    BLOCKED,
    OPEN,
    parse_utc,
    make_comment,
    make_issue,
    make_issue_rows,
    update,
)
from worktally.streaming import comments, issues
from worktally.streaming.runner import MicroBatchConfig

ONE_FILE_PER_BATCH = MicroBatchConfig(max_batch_bytes=1)
STREAMED_TABLES = ("issue_updates", "issue_comments", "issue_pages")

# The table that each job commits last in a micro-batch.
FINAL_TABLE_BY_JOB = {
    "stream_page_ingest": "issues",
    "stream_issue_upsert": "issues",
    "stream_phase_matrix": "matrix",
    "stream_blocker_report": "report",
    "stream_block_alerts": "alerts",
    "stream_last_comment": "last_comments",
    "stream_blocker_comments": "feed",
    "stream_comment_activity": "windows",
    "stream_comment_sessions": "sessions",
    "stream_block_followups": "followups",
}


def read_committed(spark, *path_parts: str):
    return spark.read.parquet(
        *(str(marker.parent) for marker in Path(*path_parts).glob("*/_COMMITTED"))
    )


def assert_pages_ingested(
    result: DataFrame, rejected_pages: DataFrame, folder: str
) -> None:
    versions = payloads.build_flat_rows(folder, every_response=True)
    latest_by_key = {
        key: (key, response_id, position, *values)
        for response_id, position, key, *values in versions
    }
    failed_responses = [
        row
        for row in payloads.table(folder, "issue_pages")
        if payloads.extract_response_list(row, "issues") is None
    ]
    assert rows(result) == sort_rows(latest_by_key.values())
    assert rows(rejected_pages, "response_id") == sorted(
        (row["response_id"],) for row in failed_responses
    )


def test_running_job_ingests_new_files_until_stopped(spark, export, output):
    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not any(Path(output).glob(f"*/issues/{batch_id:010d}-*/_COMMITTED")):
            assert not future.done(), future.exception()
            assert time.monotonic() < deadline
            time.sleep(0.2)

    folder = export(issue_updates=[update(1, "2024-01-20", make_issue("A-1"))])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            issues.stream_issue_upsert,
            spark,
            folder,
            output=output,
            pace=MicroBatchConfig(every="1 second"),
        )
        try:
            wait_for_batch(1)
            export(issue_updates=[update(2, "2024-01-21", make_issue("A-2"))])
            wait_for_batch(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert rows(future.result(), "CLAVE") == [("A-1",), ("A-2",)]


def test_file_is_ingested_regardless_of_modification_time(spark, export, output):
    folder = export(issue_updates=[update(1, "2024-01-20", make_issue("A-1"))])
    issues.stream_issue_upsert(spark, folder, output=output)

    export(issue_updates=[update(2, "2024-01-14", make_issue("A-2"))])
    one_year_ago = time.time() - 365 * 86_400
    os.utime(
        max(Path(folder, "issue_updates.parquet").iterdir()),
        (one_year_ago, one_year_ago),
    )
    assert rows(issues.stream_issue_upsert(spark, folder, output=output), "CLAVE") == [
        ("A-1",),
        ("A-2",),
    ]


def test_late_comment_merges_two_sessions(spark, export, output):
    def run_sessions_job() -> list[tuple]:
        return rows(
            comments.stream_comment_sessions(spark, folder, output=output).drop("CLAVE")
        )

    folder = export(
        issue_comments=[
            make_comment(1, "A-1", "2024-02-01T10:00:00"),
            make_comment(2, "A-1", "2024-02-01T12:00:00"),
        ]
    )
    assert len(run_sessions_job()) == 2

    export(issue_comments=[make_comment(3, "A-1", "2024-02-01T11:00:00", login="bo")])
    assert run_sessions_job() == [
        (parse_utc("2024-02-01T10:00"), parse_utc("2024-02-01T12:00"), 3, 2)
    ]


def test_late_update_retracts_alert(spark, export, output):
    def run_alerts_job() -> list[tuple]:
        return rows(
            issues.stream_block_alerts(spark, folder, output=output),
            "update_id",
            "alert",
            "state_before",
        )

    folder = export(
        issues=make_issue_rows(make_issue("A-1", OPEN)),
        issue_updates=[update(1, "2024-01-20", make_issue("A-1", BLOCKED))],
    )
    assert run_alerts_job() == [(1, "blocked", "BACKLOG")]

    export(
        issue_updates=[
            update(2, "2024-01-15", make_issue("A-1", BLOCKED), received="2024-01-21")
        ]
    )
    assert run_alerts_job() == [(2, "blocked", "BACKLOG")]


def test_followup_window_bounds_are_inclusive_regardless_of_arrival_order(
    spark, export, output
):
    timestamps = [
        "2024-01-19T23:59:59.999",
        "2024-01-20T00:00:00",
        "2024-01-22T00:00:00",
        "2024-01-22T00:00:00.001",
    ]
    folder = export(
        issue_updates=[update(1, "2024-01-20", make_issue("A-1", BLOCKED))],
        issue_comments=[
            make_comment(n, "A-2", timestamp) for n, timestamp in enumerate(timestamps)
        ],
    )
    assert rows(
        comments.stream_block_followups(spark, folder, output=output), "followup_count"
    ) == [(0,)]

    export(
        issue_updates=[update(2, "2024-01-20", make_issue("A-2", BLOCKED))],
        issue_comments=[
            make_comment(10 + n, "A-1", timestamp)
            for n, timestamp in enumerate(timestamps[2:])
        ],
    )
    followups = comments.stream_block_followups(spark, folder, output=output)
    assert rows(followups, "CLAVE", "followup_count", "first_followup_at") == [
        ("A-1", 1, parse_utc("2024-01-22")),
        ("A-2", 2, parse_utc("2024-01-20")),
    ]
