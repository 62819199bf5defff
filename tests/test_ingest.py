"""Tests for ingesting stored JSON responses. The malformed payloads are synthetic."""

import json
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests import payloads
from tests.checks import sort_rows, rows
from tests.exports import make_search_page, make_thread_response
from worktally.functions import documents
from worktally.plans import audits, ingest

MEMBER_NAMES = st.sampled_from(["name", "value", "id", "Name", "z", "é"])
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
)
JSON_VALUES = st.recursive(
    SCALARS,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(MEMBER_NAMES, inner, max_size=3),
    max_leaves=8,
)


def normalize_json_values(spark, json_strings: list[str]) -> list[str | None]:
    df = spark.createDataFrame(
        [(n, f'{{"v": {text}}}') for n, text in enumerate(json_strings)],
        "n int, text string",
    )
    parsed_df = df.withColumn(
        "v", documents.parse_document(col("text"), "v: variant")["body"]["v"]
    )
    return [
        text
        for _, text in rows(parsed_df.select("n", documents.normalize_value(col("v"))))
    ]


@given(st.lists(JSON_VALUES, min_size=30, max_size=60))
def test_normalizes_arbitrary_json_values(spark, values):
    assert normalize_json_values(spark, [json.dumps(v) for v in values]) == [
        payloads.text_of(v) or None for v in values
    ]


def test_normalizes_deeply_nested_json(spark):
    nested_json = '[{"id": ' * 40 + '"x"' + '}, "y"]' * 40
    assert normalize_json_values(spark, [nested_json]) == ["x" + ", y" * 40]


def test_normalizes_large_nested_array(spark):
    assert normalize_json_values(spark, [json.dumps([[n] for n in range(50_000)])]) == [
        ", ".join(map(str, range(50_000)))
    ]


def test_preserves_original_number_formatting(spark):
    numbers = ["10.0", "1.50", "1e3", "-0", "-0.0", "1E-7", "9" * 45, "3600"]
    json_objects = ['{"b": 1.50, "a": "2.0 \\" 3.0"}']
    assert normalize_json_values(spark, numbers + json_objects) == [
        *numbers,
        '{"a":"2.0 \\" 3.0","b":1.50}',
    ]


@pytest.mark.parametrize("source", ["messy", "sample", "empty"])
def test_flattened_issues_match_reference(spark, request, source):
    export_dir = request.getfixturevalue(source)
    assert rows(ingest.flatten_issue_fields(spark, export_dir)) == sort_rows(
        payloads.build_long_rows(export_dir)
    )
    assert rows(ingest.issues_to_table(spark, export_dir)) == sort_rows(
        payloads.build_flat_rows(export_dir)
    )


@pytest.mark.parametrize("source", ["messy", "sample", "empty"])
def test_wide_table_has_exactly_the_populated_fields(spark, request, source, output):
    export_dir = request.getfixturevalue(source)
    values_by_field = defaultdict(dict)
    for response_id, position, _, name, text in payloads.build_long_rows(export_dir):
        if text is not None:
            values_by_field[name][response_id, position] = text
    entries = payloads.entries(export_dir)
    field_names = sorted(values_by_field)

    profile_df = ingest.drop_empty_columns(spark, export_dir, output=output)
    wide_df = spark.read.parquet(f"{output}/wide_issues")

    assert rows(profile_df) == [
        (
            n,
            len(values_by_field[n]),
            len(set(values_by_field[n].values())),
            len(entries),
        )
        for n in field_names
    ]
    assert [
        column.metadata["field_name"] for column in wide_df.schema.fields[3:]
    ] == field_names
    assert rows(wide_df) == [
        (*entry[:3], *(values_by_field[name].get(entry[:2]) for name in field_names))
        for entry in entries
    ]


def test_quarantines_invalid_pages_with_reason(spark, export, output):
    valid_json = '{"issues": [{"key": "A-1"}]}'
    malformed = [
        valid_json[:-1],
        valid_json + " x",
        valid_json + "}",
        valid_json + ',"seal":1}',
        valid_json.replace('"', "'"),
        "<html>",
        " ",
    ]
    malformed += [
        '{"issues": [], "n": NaN}',
        '{"issues": [], "n": 01.5}',
        '{"issues": [],}',
    ]
    malformed += ['{"issues": [], "s": "\n"}']
    malformed += [
        '{"total": {"a": 1,}, "issues": []}',
        '{"total": [1,], "issues": []}',
        '{"total": x, "issues": []}',
    ]
    cases = [(valid_json, None, "no_status"), (valid_json, 503, "http_503")]
    cases += [(None, 200, "empty_payload"), ("", 200, "empty_payload")]
    cases += [(payload, 200, "malformed_json") for payload in malformed]
    without_issues_list = [
        "{}",
        f"[{valid_json}]",
        "null",
        '{"issues": "[]"}',
        '{"Issues": []}',
    ]
    cases += [(payload, 200, "no_issues_list") for payload in without_issues_list]
    export_dir = export(
        issue_pages=[
            make_search_page(n, payload, status=status)
            for n, (payload, status, _) in enumerate(cases)
        ]
    )

    assert rows(ingest.scan_issue_pages(spark, export_dir, output=output)) == []
    assert rows(
        spark.read.parquet(f"{output}/bad_pages"), "response_id", "payload", "reason"
    ) == [(n, payload, reason) for n, (payload, _, reason) in enumerate(cases)]


def test_raw_issues_preserve_position_and_full_document(spark, export, output):
    fields = {"summary": "", "z": [1.0, {"any": None}], "status": {"name": "Abierta"}}
    pages = [
        make_search_page(1, {"issues": [{"key": "A-0"}]}, start=100),
        make_search_page(
            2,
            {
                "issues": [
                    {"fields": {"summary": "lost"}},
                    7,
                    {"key": "A-1", "fields": fields},
                ]
            },
            start=100,
        ),
        make_search_page(3, None, start=100, status=None),
    ]
    issues_df = ingest.scan_issue_pages(spark, export(issue_pages=pages), output=output)

    assert rows(issues_df) == [(2, 2, 1, 102, "A-1", "", "Abierta", None)]
    assert rows(spark.read.parquet(f"{output}/raw_issues"), "fields") == [
        (json.dumps(fields, separators=(",", ":")),)
    ]
    assert rows(
        spark.read.parquet(f"{output}/keyless_issues"), "page_pos", "TITULO", "reason"
    ) == [
        (0, "lost", "no_key"),
        (1, None, "no_key"),
    ]


def test_duplicate_json_keys_keep_last_value(spark, export):
    fields = (
        '{"summary": "old", "summary": "new", "status": {"name": "a", "name": "b"}}'
    )
    export_dir = export(
        issue_pages=[
            make_search_page(1, f'{{"issues": [{{"key": "A-1", "fields": {fields}}}]}}')
        ]
    )

    assert rows(ingest.issues_to_table(spark, export_dir), "TITULO", "ESTADO") == [
        ("new", "b")
    ]
    assert rows(ingest.flatten_issue_fields(spark, export_dir), "field_value") == [
        ("b",),
        ("new",),
    ]


def test_keeps_valid_comments_despite_invalid_comment_or_later_failed_request(
    spark, export, output
):
    comments = [{"created": "n/a", "body": "x"}, {"created": "2024-02-01", "body": ""}]
    export_dir = export(
        comment_payloads=[
            make_thread_response(1, "A-1", {"comments": comments}),
            make_thread_response(2, "A-1", "", 502),
        ]
    )

    assert rows(
        ingest.scan_comments(spark, export_dir, output=output),
        "comment_pos",
        "COMENTARIO",
    ) == [(1, "")]
    quarantined_df = spark.read.parquet(f"{output}/unreadable_comments")
    assert rows(quarantined_df, "created", "reason") == [("n/a", "unreadable_time")]
    assert rows(
        spark.read.parquet(f"{output}/bad_comment_calls"), "request_id", "reason"
    ) == [(2, "http_502")]


def test_page_audit_requires_empty_page_after_full_last_page(spark, export):
    full_page = {"total": 100, "issues": [{"key": f"A-{n}"} for n in range(100)]}
    pages = [
        make_search_page(1, full_page),
        make_search_page(2, full_page, search=2),
        make_search_page(3, {"total": 100, "issues": []}, search=2, start=100),
    ]
    audit_df = audits.export_page_audit(spark, export(issue_pages=pages))
    assert rows(audit_df, "search_id", "missing_pages", "complete") == [
        (1, 1, False),
        (2, 0, True),
    ]
