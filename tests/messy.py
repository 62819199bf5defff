"""Generate a randomized export covering the edge cases the schemas allow. All text and malformed payloads are synthetic.

Values are sampled from small pools so that ties, duplicates and boundary cases occur frequently.
"""

import json
import random
from datetime import timedelta

from tests import exports
from tests.exports import (
    ACTIVE,
    BLOCKED,
    CLOSED,
    DEPENDS_ON,
    MILESTONE,
    OPEN,
    TASK,
    parse_utc,
)
from worktally.schemas import FIELD_COLUMNS

KEYS = [
    f"{project}-{n}"
    for project, size in {"A": 90, "AB": 40, "B": 15, "Z": 5}.items()
    for n in range(size)
]
KEYS += ["A", "a-1", "A-1-x", "AB-Ñ"]
ABSENT_KEYS = ["A-900", "A-901", "AB-900", "Q-1"]
TEXTS = [
    None,
    "",
    " ",
    " padded ",
    'a "b", c',
    "D:\\new\\",
    "two\nlines",
    "dos\r\nlíneas\r",
    "👍",
    "#1",
    "null",
    '"',
]
STATUSES = [OPEN, ACTIVE, BLOCKED, CLOSED] * 3 + [
    None,
    "",
    "cerrada",
    "Pdte. Informacio\u0301n",
]
PHASES = ["APS", "RP", "IMP", "IMP", "IMP", "PN3", "imp", "", "ZZZ"]
LABELS = [DEPENDS_ON] * 5 + ["depende de", "Bloquea a", "", "Éste", None]
SECONDS = [None, 0, 1, 1200, 1200, 2700, 3600, 90000, -1800, 10**11]
INVALID_DATES = [None, "", "n/a", "31/01/2024", "2023-02-30", "2024-02"]
INVALID_DATES += [" 2024-02-01", "2024-02-01\n", "2024-02-01 10:00:00"]
DAYS = [
    "2023-01-31",
    "2023-06-15",
    "2023-12-31",
    "2024-01-20",
    "2024-02-09",
    "2024-02-10",
    "2024-02-29",
    "2024-04-01",
]
TIMES_OF_DAY = [
    "",
    "",
    "T00:30:00.000+0100",
    "T23:30:00-02:00",
    "T12:00:00Z",
    "T11:59:59.999999",
]
NUMBERS = ["7", "-2.50", "0", "160", "7,5", "3 h", "#REF!", "", " 4", "1e3", None]
EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    0,
    -7,
    2.5,
    10.0,
    1e-07,
    1e22,
    True,
    False,
    "{}",
    '["x"]',
    [],
    {},
    [None],
    [[], "x", [None]],
    {"name": None, "value": "v"},
    {"value": {"id": 3.0}},
    {"id": [1, {"name": ["deep", [["er"]]]}]},
    {"z": 1.0, "a": {"é": [None, "\n"], "B": True}},
    [{"name": None}, {"total": 1}, 4.0, ""],
]
INVALID_PAYLOADS = [None, "", "<html>down</html>", "[]", "7"]
INVALID_PAYLOADS += ['{"errorMessages":["busy"]}', '{"issues":{},"comments":""}']


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    categories = {
        "A": "ROLLOUT",
        "AB": "ROLLOUT",
        "IDLE": "ROLLOUT",
        "B": "Rollout",
        "C": None,
        "a": "ROLLOUT ",
    }
    field_names = {
        field_id: name.title()
        for field_id, name in FIELD_COLUMNS.items()
        if field_id not in ("status", "resolved")
    }
    field_names |= {
        "x1": "Lote",
        "x2": "LOTE",
        "x3": "Same.name",
        "x4": "Same.name",
        "x5": "Never",
        "issuelinks": "Clave",
    }
    return {
        "issues": exports.make_issue_rows(
            *(
                _issue(rng, key)
                for key in rng.sample(KEYS, len(KEYS)) + rng.choices(KEYS, k=25)
            )
        ),
        "issue_updates": _simulate_redelivery(
            rng, [_random_update(rng, update_id) for update_id in range(260)]
        ),
        "issue_comments": _simulate_redelivery(
            rng, [_random_comment(rng, comment_id) for comment_id in range(700)]
        ),
        "issue_pages": [
            _random_search_page(rng, response_id) for response_id in range(50)
        ],
        "comment_payloads": [
            _random_thread_response(rng, request_id) for request_id in range(150)
        ],
        "sheet_rows": [
            row
            for workbook_id in range(14)
            for row in _random_sheet_rows(rng, workbook_id)
        ],
        "projects": [
            exports.make_project(key, category) for key, category in categories.items()
        ],
        "field_catalog": [
            {"field_id": field_id, "field_name": name}
            for field_id, name in field_names.items()
        ],
        "project_channels": [
            {
                "solucion": rng.choice(["A", "AB", None]),
                "codigo_canal": rng.choice(["K1", "K1", "K2", "", None]),
            }
            for _ in range(9)
        ],
        "channel_capacity": [
            {
                "codigo_canal": rng.choice(["K1", "K2", ""]),
                "mes": rng.choice(DAYS)[:7],
                "hbs_capacidad": hours,
            }
            for hours in rng.choices(NUMBERS, k=40)
        ],
    }


def _simulate_redelivery(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _random_skewed_key(rng: random.Random) -> str:
    return "A-0" if rng.random() < 1 / 3 else rng.choice(KEYS + ABSENT_KEYS * 2)


def _random_timestamp_string(rng: random.Random, days: list[str] = DAYS) -> str | None:
    return (
        rng.choice(INVALID_DATES)
        if rng.random() < 0.12
        else rng.choice(days) + rng.choice(TIMES_OF_DAY)
    )


def _random_boundary_timestamp(rng: random.Random):
    """Return a timestamp at or near one of the time boundaries used by the jobs."""
    boundary = rng.choice(
        [
            "2024-01-13",
            "2024-01-20T12:00",
            "2024-01-27T12:00",
            "2024-01-29T12:00",
            "2024-02-11",
        ]
    )
    hours = rng.choice([-30, -2, -1, 0, 0, 1, 3])
    microseconds = rng.choice([-1, 0, 0, 0, 1])
    return parse_utc(boundary) + timedelta(hours=hours, microseconds=microseconds)


def _issue(rng: random.Random, key: str) -> dict:
    def random_nullable_struct(field_name: str, values: list) -> dict | None:
        return {field_name: rng.choice(values)} if rng.random() < 0.93 else None

    def random_link() -> dict | None:
        nearby_keys = KEYS[max(KEYS.index(key) - 6, 0) :][:9] if key in KEYS else KEYS
        directions = rng.choice(
            [["inward"], ["outward"], ["outward"], ["inward", "outward"], []]
        )
        endpoints = {
            f"{direction}_issue": {
                "key": rng.choice(
                    [*nearby_keys, "A-0", rng.choice(KEYS), "A-900", None]
                )
            }
            for direction in directions
        }
        labels = {"inward": rng.choice(LABELS), "outward": rng.choice(LABELS)}
        return rng.choices([endpoints | {"type": labels}, endpoints, None], [18, 1, 1])[
            0
        ]

    work_code = f"GD-{rng.choice(PHASES)}-A1-{rng.choice(['1#', '1#', '1.2#', '1'])}a-b"
    return {
        "issue_key": key,
        "summary": rng.choice(TEXTS[1:]),
        "description": work_code if rng.random() < 0.85 else rng.choice(TEXTS),
        "status": (
            {"name": BLOCKED}
            if key == "A-0" and rng.random() < 0.6
            else random_nullable_struct("name", STATUSES)
        ),
        "issuetype": {"name": rng.choice([TASK] * 12 + ["Incidencia", None])},
        "priority": random_nullable_struct("name", ["Alta", "Baja", ""]),
        "created": _random_timestamp_string(rng) or "",
        "updated": _random_timestamp_string(rng) or "",
        "resolved": _random_timestamp_string(rng),
        "timeoriginalestimate": rng.choice(SECONDS),
        "timeestimate": rng.choice(SECONDS),
        "customfield_12001": random_nullable_struct(
            "value", [MILESTONE, "hito", "Trabajo", "Trabajo", None]
        ),
        "customfield_12302": _random_timestamp_string(rng, DAYS[:-1]),
        "customfield_12303": _random_timestamp_string(rng, [*DAYS[2:], "2025-03-01"]),
        "customfield_12742": _random_timestamp_string(rng),
        "customfield_16000": random_nullable_struct("value", ["Redes", "Datos"]),
        "customfield_16002": rng.choice(
            [None, [], [None], [""], ["", ""], ["x", None, " y"]]
        ),
        "customfield_16100": random_nullable_struct("name", ["ana", "bo", ""]),
        "customfield_16104": rng.choice(TEXTS),
        "customfield_16301": [
            random_nullable_struct("value", ["N", "N", "BN", "S", " "])
            for _ in range(rng.choices([0, 1, 2], [1, 25, 1])[0])
        ],
        "issuelinks": (
            [random_link() for _ in range(rng.choice([0, 1, 2, 3, 5]))]
            if rng.random() < 0.95
            else None
        ),
    }


def _random_update(rng: random.Random, update_id: int) -> dict:
    key = _random_skewed_key(rng)
    changed_at = _random_boundary_timestamp(rng)
    row = {
        "update_id": update_id,
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(days=rng.choice([0, 0, 6])),
    }
    change_type = rng.choice(
        ["created", "updated", "updated", "updated", "Deleted", "deleted"]
    )
    version = (
        {"issue_key": key}
        if change_type == "deleted" and rng.random() < 0.7
        else _issue(rng, key)
    )
    return row | version | {"change_type": change_type}


def _random_comment(rng: random.Random, comment_id: int) -> dict:
    timestamp = _random_boundary_timestamp(rng).replace(tzinfo=None)
    iso_strings = [
        timestamp.isoformat(),
        timestamp.isoformat() + "Z",
        (timestamp - timedelta(hours=14)).isoformat() + "-1400",
    ]
    first_key, second_key = rng.choices([*KEYS[:12], *KEYS[-6:], "A-900"], k=2)
    body = rng.choice(
        [
            rng.choice(TEXTS),
            f"ver {first_key}, ({second_key}) y {first_key}.",
            f"x{first_key} {second_key}- é{second_key}",
        ]
    )
    created = (
        rng.choice(iso_strings) if rng.random() < 0.8 else _random_timestamp_string(rng)
    )
    row = exports.make_comment(
        comment_id,
        _random_skewed_key(rng),
        created,
        body,
        rng.choice(["ana", "bo", "cy", None]),
    )
    return row | (
        {"author": {"name": rng.choice(["", None])}} if rng.random() < 0.1 else {}
    )


def _random_response(rng: random.Random, document: dict) -> dict:
    payload = json.dumps(
        document, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    invalid_payload = rng.choice(
        [
            rng.choice(INVALID_PAYLOADS),
            payload[:-1],
            payload + "}",
            payload + payload,
            f"[{payload}]",
        ]
    )
    return exports.make_response(
        payload if rng.random() < 0.75 else invalid_payload,
        rng.choices([200, 503, None], [14, 1, 1])[0],
    )


def _random_search_page(rng: random.Random, response_id: int) -> dict:
    def random_entry() -> object:
        issue = exports.to_api_issue(_issue(rng, rng.choice(KEYS[:110])))
        for field_id in rng.sample(
            ["x1", "x2", "x3", "x4", "unlisted", "customfield_16002", "timeestimate"], 4
        ):
            issue["fields"][field_id] = rng.choice(EDGE_CASE_VALUES)
        malformed_entries = [
            None,
            5,
            [issue],
            json.dumps(issue),
            {"key": "A-1"},
            issue | {"fields": [1]},
        ]
        malformed_entries += [issue | {"key": key} for key in (None, "", 12, ["A-1"])]
        return issue if rng.random() < 0.9 else rng.choice(malformed_entries)

    entries = [random_entry() for _ in range(rng.choice([0, 2, 12, 12]))]
    document = {
        "total": rng.choice([len(entries)] * 5 + [100, 230, -1, "9", 2.5, None]),
        "issues": entries,
    }
    page_metadata = {
        "response_id": response_id,
        "search_id": rng.randrange(20),
        "start_at": rng.choice([0, 0, 0, 100, 200, 50]),
    }
    return page_metadata | _random_response(rng, document)


def _random_thread_response(rng: random.Random, request_id: int) -> dict:
    def random_entry() -> object:
        author = rng.choice(
            [{"displayName": "Ana"}, {"displayName": ""}, {"name": "bo"}, None, "cy"]
        )
        full_comment = {
            "created": _random_timestamp_string(rng),
            "author": author,
            "body": rng.choice(TEXTS),
        }
        return rng.choices(
            [full_comment, {"created": "2024-02-01"}, {}, None, 3], [12, 2, 1, 1, 1]
        )[0]

    document = {"comments": [random_entry() for _ in range(rng.randrange(5))]}
    return {
        "request_id": request_id,
        "issue_key": rng.choice(KEYS[:110]),
    } | _random_response(rng, document)


def _random_sheet_rows(rng: random.Random, workbook_id: int) -> list[dict]:
    def random_cell(column_name: str | None) -> str | None:
        key = _random_skewed_key(rng)
        choices = {
            "CLAVE": [key, key, f" {key.lower()} ", f"\t{key}"],
            "FECHA": [_random_timestamp_string(rng)],
            "HORAS": NUMBERS,
        }
        return rng.choice(choices.get(column_name, TEXTS))

    header = rng.sample(
        ["CLAVE", "CLAVE", "FECHA", "REVISOR", "HORAS", "NOTA", "NOTA", "nota", None], 8
    )
    rows = [
        [random_cell(name) for name in header][: rng.choice([0, 3, 8, 8, 8])]
        for _ in range(rng.choice([0, 20, 20]))
    ]
    tab = rng.choice(["SEGUIMIENTO"] * 4 + ["Seguimiento"])
    return exports.make_sheet_rows(
        workbook_id, header, *rows, tab=tab, first_row=rng.choice([1, 5])
    )
