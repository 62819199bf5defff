"""Recursive Python reference parser for stored responses, used to validate the Spark jobs."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq

from tests import exports
from worktally.schemas import FIELD_COLUMNS


def table(export_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(export_dir) / f"{name}.parquet").to_pylist()


def extract_response_list(response: dict, key: str) -> list | None:
    """Return the list under `key` in the payload, or None if the response failed or is invalid."""
    try:
        document = json.loads(response["payload"] or "")
    except ValueError:
        return None
    is_valid = (
        response["http_status"] == 200
        and isinstance(document, dict)
        and isinstance(document.get(key), list)
    )
    return document[key] if is_valid else None


def text_of(value: object) -> str | None:
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, list):
        return ", ".join(text for text in map(text_of, value) if text is not None)
    label_keys = [
        key
        for key in ("name", "value", "id")
        if isinstance(value, dict) and key in value
    ]
    if label_keys:
        return text_of(value[label_keys[0]])
    compact_json = json.dumps(
        value, ensure_ascii=False, sort_keys=True, separators=(",", ":")
    )
    # JSON allows either case in an escape such as \u001F; use uppercase to match Spark.
    return re.sub(
        r"(\\u)(\w{4})|\\.",
        lambda m: m[1] + m[2].upper() if m[1] else m[0],
        compact_json,
    )


def entries(
    export_dir: str, every_response: bool = False
) -> list[tuple[int, int, str, dict]]:
    """Return sorted (response ID, position, key, fields) tuples for issues with a valid key."""
    pages = {}
    for response in sorted(
        table(export_dir, "issue_pages"), key=lambda row: row["response_id"]
    ):
        if (issues := extract_response_list(response, "issues")) is not None:
            page_key = (
                response["response_id"]
                if every_response
                else (response["search_id"], response["start_at"])
            )
            pages[page_key] = response["response_id"], issues
    return sorted(
        (
            response_id,
            position,
            issue["key"],
            issue["fields"] if isinstance(issue.get("fields"), dict) else {},
        )
        for response_id, issues in pages.values()
        for position, issue in enumerate(issues)
        if isinstance(issue, dict)
        and isinstance(issue.get("key"), str)
        and issue["key"]
    )


def catalog(export_dir: str) -> dict[str, str]:
    return {
        row["field_id"]: row["field_name"] for row in table(export_dir, "field_catalog")
    }


def build_long_rows(export_dir: str) -> list[tuple]:
    field_names = catalog(export_dir)
    return [
        (*entry, name, text or None)
        for *entry, fields in entries(export_dir)
        for name, text in {
            field_names[key]: text_of(value)
            for key, value in fields.items()
            if key in field_names
        }.items()
    ]


def build_flat_rows(export_dir: str, every_response: bool = False) -> list[tuple]:
    known_field_ids = {*catalog(export_dir), "summary", "status", "issuetype"}
    return [
        (
            *entry,
            *(
                (text_of(fields.get(key)) or None) if key in known_field_ids else None
                for key in FIELD_COLUMNS
            ),
        )
        for *entry, fields in entries(export_dir, every_response)
    ]


def build_export_rows(export_dir: str) -> list[dict]:
    """Convert the fetched issues to rows matching the typed export schema."""

    def cast_field(field_id: str, text: str | None) -> object:
        if exports.ISSUE_FIELDS[field_id] == exports.LONG:
            return (
                int(float(text)) if re.fullmatch(r"-?\d+(\.\d+)?", text or "") else None
            )
        if field_id in ("customfield_16002", "customfield_16301"):
            return [text if field_id == "customfield_16002" else {"value": text}]
        return (
            text
            if exports.ISSUE_FIELDS[field_id] == exports.TEXT
            else {"name": text, "value": text}
        )

    rows = []
    for (_, _, key, *texts), (*_, fields) in zip(
        build_flat_rows(export_dir), entries(export_dir)
    ):
        links = json.loads(
            json.dumps(fields.get("issuelinks")).replace("wardIssue", "ward_issue")
        )
        values = {
            field_id: cast_field(field_id, text)
            for field_id, text in zip(FIELD_COLUMNS, texts)
        }
        rows.append({"issue_key": key, "issuelinks": links} | values)
    return exports.make_issue_rows(*rows)
