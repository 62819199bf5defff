"""Builders for small test exports. All issues, people and comments in the tests are synthetic."""

import json
import os
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from worktally.schemas import FIELD_COLUMNS

OPEN = "Abierta"
ACTIVE = "En progreso"
BLOCKED = "Pdte. Información"
CLOSED = "Cerrada"
TASK = "Tarea general"
MILESTONE = "Hito"
DEPENDS_ON = "Depende de"

TEXT = pa.string()
LONG = pa.int64()
INSTANT = pa.timestamp("us", "UTC")


def _string_fields(*names: str) -> dict:
    return dict.fromkeys(names, TEXT)


NAMED = pa.struct(_string_fields("id", "name"))
OPTION = pa.struct(_string_fields("id", "value"))
PERSON = pa.struct(_string_fields("name", "display_name"))
KEYED = pa.struct(_string_fields("key"))
LINK_TYPE = pa.struct(
    {
        "type": pa.struct(_string_fields("inward", "outward")),
        "inward_issue": KEYED,
        "outward_issue": KEYED,
    }
)
ISSUE_FIELDS = _string_fields(
    *FIELD_COLUMNS, "customfield_10601", "customfield_10602"
) | {
    "status": NAMED,
    "issuetype": NAMED,
    "priority": NAMED,
    "timeoriginalestimate": LONG,
    "timeestimate": LONG,
    "customfield_12001": OPTION,
    "customfield_16000": OPTION,
    "customfield_16002": pa.list_(TEXT),
    "customfield_16100": PERSON,
    "customfield_16301": pa.list_(OPTION),
    "issuelinks": pa.list_(LINK_TYPE),
}
RESPONSE_FIELDS = {"fetched_at": INSTANT, "http_status": pa.int32(), "payload": TEXT}
DELIVERY_FIELDS = {"issue_key": TEXT, "received_at": INSTANT}
SCHEMAS = {
    "issues": {"source_pos": LONG, "issue_key": TEXT} | ISSUE_FIELDS,
    "issue_updates": {"update_id": LONG, "change_type": TEXT, "changed_at": INSTANT}
    | DELIVERY_FIELDS
    | ISSUE_FIELDS,
    "issue_comments": {
        "comment_id": LONG,
        "created": TEXT,
        "author": PERSON,
        "body": TEXT,
    }
    | DELIVERY_FIELDS,
    "issue_pages": {"response_id": LONG, "search_id": LONG, "start_at": LONG}
    | RESPONSE_FIELDS,
    "comment_payloads": {"request_id": LONG, "issue_key": TEXT} | RESPONSE_FIELDS,
    "sheet_rows": {
        "workbook_id": LONG,
        "tab_name": TEXT,
        "row_no": LONG,
        "cells": pa.list_(TEXT),
    },
    "projects": _string_fields("project_key", "project_id", "project_name")
    | {"project_category": pa.struct(_string_fields("name"))},
    "field_catalog": _string_fields("field_id", "field_name"),
    "project_channels": _string_fields("solucion", "codigo_canal"),
    "channel_capacity": _string_fields("codigo_canal", "mes", "hbs_capacidad"),
}


def write_export(export_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given table. By default, project A is in the portfolio and B is not."""
    defaults = {
        "projects": [make_project("A"), make_project("B", "OTRA")],
        "field_catalog": [
            {"field_id": field_id, "field_name": name}
            for field_id, name in FIELD_COLUMNS.items()
        ],
    }
    for name, columns in SCHEMAS.items():
        table_dir = export_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_number = len(list(table_dir.iterdir()))
            temp_file = table_dir / "_draft"
            pq.write_table(
                pa.Table.from_pylist(
                    tables.get(name, defaults.get(name, [])), pa.schema(columns)
                ),
                temp_file,
            )
            # Streaming sources read files in modification time order and must never see a partially written file.
            os.utime(
                temp_file,
                (temp_file.stat().st_atime, temp_file.stat().st_mtime + part_number),
            )
            temp_file.rename(table_dir / f"part-{part_number:03d}.parquet")
    return str(export_dir)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_project(key: str, category: str | None = "ROLLOUT") -> dict:
    return {
        "project_key": key,
        "project_id": f"id-{key}",
        "project_name": key,
        "project_category": {"name": category},
    }


def make_link(target: str, label: str = DEPENDS_ON, side: str = "outward") -> dict:
    return {
        "type": {"inward": "other", "outward": "other"} | {side: label},
        f"{side}_issue": {"key": target},
    }


def make_issue(
    key,
    status=OPEN,
    site="N",
    description=None,
    start=None,
    end=None,
    estimate=None,
    remaining=None,
    *,
    subtype=None,
    waits_on=(),
    **fields,
) -> dict:
    return {
        "issue_key": key,
        "summary": f"Title of {key}",
        "description": description,
        "status": {"name": status},
        "issuetype": {"name": TASK},
        "created": "2024-01-01T00:00:00.000+0000",
        "updated": "2024-01-02T00:00:00.000+0000",
        "timeoriginalestimate": estimate,
        "timeestimate": remaining,
        "customfield_12001": {"value": subtype},
        "customfield_12302": start,
        "customfield_12303": end,
        "customfield_16301": [{"value": site}],
        "issuelinks": [make_link(target) for target in waits_on],
    } | fields


def make_issue_rows(*issues: dict) -> list[dict]:
    """Convert issues to export rows, assigning ``source_pos`` in argument order."""
    return [row | {"source_pos": position} for position, row in enumerate(issues)]


def update(
    update_id: int, changed_at: str, issue_version: dict, received: str | None = None
) -> dict:
    timestamps = {
        "changed_at": parse_utc(changed_at),
        "received_at": parse_utc(received or changed_at),
    }
    return (
        {"update_id": update_id, "change_type": "updated"} | timestamps | issue_version
    )


def make_delete_event(key: str) -> dict:
    return {"issue_key": key, "change_type": "deleted"}


def make_comment(
    comment_id: int,
    key: str,
    created: str | None,
    body: str | None = "",
    login: str | None = "ana",
) -> dict:
    author = login and {"name": login, "display_name": login.title()}
    row = {
        "comment_id": comment_id,
        "issue_key": key,
        "created": created,
        "author": author,
        "body": body,
    }
    return row | {"received_at": parse_utc("2024-02-10")}


def make_response(payload: object, status: int | None = 200) -> dict:
    text = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    return {
        "fetched_at": parse_utc("2024-02-10"),
        "http_status": status,
        "payload": text,
    }


def make_search_page(
    response_id: int,
    payload: object,
    search: int = 1,
    start: int = 0,
    status: int | None = 200,
) -> dict:
    return {
        "response_id": response_id,
        "search_id": search,
        "start_at": start,
    } | make_response(payload, status)


def make_thread_response(
    request_id: int, key: str, payload: object, status: int | None = 200
) -> dict:
    return {"request_id": request_id, "issue_key": key} | make_response(payload, status)


def to_api_issue(row: dict) -> dict:
    """Convert an issue row to the tracker's API format."""
    fields_json = json.dumps(
        {name: value for name, value in row.items() if name in ISSUE_FIELDS}
    )
    for export_name, api_name in {
        "display_name": "displayName",
        "ward_issue": "wardIssue",
    }.items():
        fields_json = fields_json.replace(export_name, api_name)
    return {"key": row["issue_key"], "fields": json.loads(fields_json)}


def make_sheet_rows(
    workbook_id: int, *rows: list, tab: str = "SEGUIMIENTO", first_row: int = 1
) -> list[dict]:
    return [
        {"workbook_id": workbook_id, "tab_name": tab, "row_no": row_no, "cells": cells}
        for row_no, cells in enumerate(rows, first_row)
    ]
