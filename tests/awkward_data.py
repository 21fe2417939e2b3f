"""Generators for small edge-case input tables with many ties, nulls and hot keys.

All data is synthetic, including the phone numbers and the deliberately malformed XML, CSV and
JSON.
"""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from reelmart.sources.schemas import INPUT_SCHEMAS
from tests.support import create_arrow_table

EXTREME_IDS = [None, 0, -5, -(2**63), 2**63 - 1]
INVALID_DATES = [
    None,
    "",
    "1-3-2021",
    "2021-01-31",
    "02-30-2022",
    "01-01-0000",
    "01-01-2022\n",
]
INVALID_DATES += [
    " 01-01-2022",
    "٠١-٠١-٢٠٢٢",
    "02-29-2020",
    "10-10-1582",
    "12-31-2037",
    "01-01-+2022",
]
DEVICES = (
    ["Mobile"] * 5 + ["Computer"] * 3 + ["Tablet", "mobile", " Mobile", "a=b", "", None]
)
LOCATIONS = ["Oslo"] * 6 + ["OSLO", "Öv", "Öv", 'A, "B" & C']
LOCATIONS += ["A  b", "a b", "a\tB", "ｚ", "𝐀", "", None]
SYSTEMS = [
    "Linux",
    "Apple iOS",
    "Apple MacOS",
    "Google Android",
    "Microsoft Windows",
] * 3
SYSTEMS += ["linux", "Plan 9", "", None]
REVIEW_TOKENS = [
    "good"
] * 4 + "GOOD good. goods feel-good égood 𝐀good 🍿good great well loved fine".split()
REVIEW_TOKENS += (
    "not no never The the, n't n’t plot plot cast film ｚ 𝐀 \" \\ , <br/>".split()
)
REVIEW_TOKENS += ["not\N{NO-BREAK SPACE}good"]
WHITESPACE_SEPARATORS = [" "] * 8 + ["  ", "\t", "\n", "\r\n", "\v", "\f"]
STOP_WORDS = ["The", "the", "not", "no", "never", "well", "n't", "n't"]

XML_VALUES = ["Oslo", " Mobile\n", "A &amp; B", "&amp;amp;", "&#214;v"]
XML_VALUES += ["<![CDATA[<a> & b]]>", "a>b"]
XML_VALUES += [
    "",
    " ",
    "x<!-- y -->z",
    "a<b>c</b>d",
    "🍿",
    "a\r\nb",
    "\N{NO-BREAK SPACE}",
    "a]b",
]
MALFORMED_XML_FRAGMENTS = ["a & b", "&nbsp;", "]]>", "\x01", "<", "</log>"]
LOG_ELEMENT_NAMES = ["logDate", "device", "location", "os", "ipAddress", "phoneNumber"]

CSV_CELLS = [
    "1",
    "2",
    "-7",
    "007",
    "",
    '""',
    '"3"',
    "x",
    '"a,b"',
    '"say ""hi"""',
    "a\\",
    "1.5",
] * 2
CSV_CELLS += ["+1", " 1", "1.", "2147483648", str(2**63), str(-(2**63))]
CSV_CELLS += ['"open', 'end"', '"a"b', "é"]


def write_tables(output_dir: Path, seed: int = 0) -> None:
    """Write one Parquet file per input table."""
    rng = Random(seed)
    tables = {
        "raw_reviews": [
            (
                _generate_review_id(rng),
                _generate_account_id(rng),
                generate_review_text(rng),
                _generate_date(rng, 2023, 70),
            )
            for _ in range(400)
        ],
        "raw_logs": [
            (
                _generate_review_id(rng),
                generate_log_document(rng),
                _generate_date(rng, 2023, 60),
            )
            for _ in range(500)
        ],
        "staged_reviews": [
            (
                _generate_account_id(rng),
                rng.choice([0, 0, 1, 1, 1, 2, None]),
                _generate_review_id(rng),
                _generate_date(rng),
            )
            for _ in range(900)
        ],
        "staged_logs": [_generate_staged_log(rng) for _ in range(900)],
        "review_labels": [
            (review_id, rng.choice([0, 1, 1, 2]), review_id % 5 == 0)
            for review_id in range(0, 450, 2)
        ],
        "csv_lines": _generate_csv_lines(rng),
        "uploads": [_generate_upload(rng, upload_id) for upload_id in range(40)],
        "stop_words": [(word,) for word in STOP_WORDS],
        "dataset_files": _build_dataset_files(),
        "schema_files": _build_schema_files(),
        "staged_review_lines": _generate_staged_review_lines(Random(seed)),
        "events": _generate_events(Random(seed)),
    }
    for name, rows in tables.items():
        if name.startswith(
            ("raw", "staged_reviews", "staged_logs", "uploads", "events")
        ):
            rows = rows + rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        pq.write_table(
            create_arrow_table(INPUT_SCHEMAS[name], rows),
            output_dir / f"{name}.parquet",
        )


def generate_review_text(rng: Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice([None, "", " ", "\t\n"])
    text = "".join(
        rng.choice(REVIEW_TOKENS) + rng.choice(WHITESPACE_SEPARATORS)
        for _ in range(rng.randint(1, 14))
    )
    return rng.choice(["", "", " "]) + rng.choice([text, text.rstrip()])


def generate_log_document(rng: Random) -> str | None:
    if rng.random() < 0.06:
        return rng.choice([None, "", " \n", "timed out", "<reviewlog/>"])
    separator = rng.choice(["", "", "\n  "])
    entries = separator.join(
        _generate_log_entry(rng, separator)
        for _ in range(rng.choice([1, 1, 1, 1, 2, 3, 0]))
    )
    root = rng.choice(["reviewlog"] * 20 + ["auditlog", "ReviewLog"])
    declaration = '<?xml version="1.0" encoding="UTF-8"?>'
    prologues = [declaration, declaration, " " + declaration, "\n", "<!-- -->"]
    prefix = rng.choice([""] * 20 + prologues)
    suffix = rng.choice([""] * 20 + ["\n", "x", "<reviewlog/>"])
    document = f"{prefix}<{root}>{separator}{entries}</{root}>{suffix}"
    return document[: rng.randrange(len(document))] if rng.random() < 0.04 else document


def _generate_log_entry(rng: Random, separator: str) -> str:
    defaults = {
        "logDate": "01-15-2023",
        "device": "Mobile",
        "os": rng.choice(["Linux", "Apple iOS"]),
    }
    names = [name for name in LOG_ELEMENT_NAMES if rng.random() < 0.93]
    names += rng.choices(
        ["device", "logdate", "osName", "log"], k=rng.choice([0, 0, 1, 2])
    )
    rng.shuffle(names)

    def generate_element(name: str) -> str:
        pool = rng.choices(
            [[defaults.get(name, "Bergen")], XML_VALUES, MALFORMED_XML_FRAGMENTS],
            [80, 19, 1],
        )[0]
        return (
            f"<{name}/>"
            if rng.random() < 0.03
            else f"<{name}>{rng.choice(pool)}</{name}>"
        )

    start_tag = rng.choice(
        ["<log>"] * 12 + ['<log retry="2">', "<log><!-- <os>Probe</os> -->"]
    )
    return start_tag + separator.join(map(generate_element, names)) + "</log>"


def _generate_review_id(rng: Random) -> int | None:
    return rng.choices([rng.randrange(400), 7, rng.choice(EXTREME_IDS)], [85, 10, 5])[0]


def _generate_account_id(rng: Random) -> int | None:
    return rng.choices([rng.randrange(60), 30, rng.choice(EXTREME_IDS)], [60, 35, 5])[0]


def _generate_date(rng: Random, year: int = 2022, days: int = 430) -> date:
    return date(year, 1, 1) + timedelta(
        rng.choice([rng.randrange(days), rng.randrange(40, 46)])
    )


def _generate_staged_log(rng: Random) -> tuple:
    ingest_date = _generate_date(rng)
    visit_date = rng.choice(
        [ingest_date - timedelta(rng.randint(-1, 6)), date(2022, 3, 15)]
    )
    log_date = (
        rng.choice(INVALID_DATES) if rng.random() < 0.15 else f"{visit_date:%m-%d-%Y}"
    )
    number = rng.randrange(900)
    phone = rng.choice(
        [f"+999-{number}", f"(999) {number}", f"0999{number}", "0-00", "n/a", None]
    )
    values = (rng.choice(pool) for pool in (DEVICES, LOCATIONS, SYSTEMS))
    return (_generate_review_id(rng), log_date, *values, phone, ingest_date)


def _generate_upload(rng: Random, upload_id: int) -> tuple:
    name = rng.choice(["reviews.csv", "logs.csv"] * 3 + ["Reviews.csv", "old/logs.csv"])
    offset = timedelta(
        days=rng.randrange(15), microseconds=rng.choice([-1, 0, 10**10 + upload_id])
    )
    return upload_id, name, datetime(2023, 3, 1) + offset, rng.choice([None, 0, 9])


def _generate_csv_lines(rng: Random) -> list[tuple]:
    headers = {
        "reviews": [
            "cid,review_str,id_review",
            '"id_review",x,cid,review_str',
            "CID,review_str,id_review",
        ],
        "logs": [
            "id_review,log",
            '"log",id_review,',
            "id_review,log",
            "log,log,id_review",
        ],
        "staged_logs": [",,,,,", "1,,,,,,"],
    }
    rows = []
    malformed_headers = ["", 'id_review,log,"a']
    files = [
        (feed, header)
        for feed in headers
        for header in headers[feed] + malformed_headers
    ]
    for file_id, (feed, header) in enumerate(files * 2):
        field_counts = [header.count(",") + 1] * 8 + [0, 1, 8]
        body = [
            ",".join(rng.choices(CSV_CELLS, k=rng.choice(field_counts)))
            for _ in range(file_id * 3)
        ]
        first_line_no = rng.choice([1, 1, 5])
        rows += [
            (file_id, line_no, feed, line)
            for line_no, line in enumerate([header, *body], first_line_no)
        ]
    return rows


def _generate_staged_review_lines(rng: Random) -> list[tuple]:
    cells = CSV_CELLS + ["0", "1"] * 20
    field_counts = [3] * 8 + [0, 2, 4]
    return [
        (line_no % 3, line_no, ",".join(rng.choices(cells, k=rng.choice(field_counts))))
        for line_no in range(300)
    ]


def _generate_events(rng: Random) -> list[tuple]:
    boundaries = [
        datetime(2024, 1, 10, 6, 30),
        datetime(2024, 1, 12, 18, 15),
        datetime(2024, 1, 11),
    ]
    # This timestamp falls in a DST gap in the time zone that some tests use.
    timestamps = [None, datetime(2018, 11, 4, 0, 30)]
    timestamps += [
        boundary + timedelta(microseconds=offset)
        for boundary in boundaries
        for offset in (-1, 0, 10**10)
    ]
    event_types = ["error", "Error", "click", None]
    return [
        (event_id, rng.choice(timestamps), 1, rng.choice(event_types), None, None)
        for event_id in range(100)
    ]


def _build_dataset_files() -> list[tuple]:
    def build_table(name: str | None, schema_path: str, **settings: object) -> dict:
        return {"tableId": name, "tableSchemaPath": schema_path, **settings}

    monthly_partitioning = {
        "partitionType": "MONTH",
        "partitionField": "day",
        "expirationMs": 10**10,
    }
    monthly = build_table("visits", "ok", **monthly_partitioning)
    hourly = build_table(
        "hourly", "cases", partitionType="HOUR", requirePartitionFilter=True
    )
    invalid_tables = [
        build_table(name, name)
        for name in ("lost", "cut", "empty", "twice", "nameless", "exotic")
    ]
    mart = {
        "datasetId": "mart",
        "datasetRegion": "EU",
        "tables": [monthly, build_table("visits", "cut")],
    }
    other_datasets = [
        {
            "datasetId": "mart",
            "tables": [
                build_table("visits", "empty"),
                build_table(None, "ok"),
                *invalid_tables,
            ],
        },
        {
            "datasetId": "desk",
            "tables": [build_table("tags", "ok", clustering=["id", "day"])],
        },
        {
            "tables": [
                build_table("orphan", "ok", clustering=[]),
                build_table("orphan", "ok"),
            ]
        },
        {"datasetId": "bare"},
        {
            "datasetId": "Mart",
            "tables": [build_table(name, "cases") for name in ("ok", "OK", "a-b")],
        },
        {
            "datasetId": "a b",
            "tables": [hourly, build_table("weekly", "ok", partitionType="WEEK")],
        },
    ]
    return [
        ("a", json.dumps([mart], indent=1)),
        ("b", json.dumps(other_datasets)),
        ("not a list", json.dumps(mart)),
        ("cut", json.dumps([mart, mart])[:-40]),
        ("trailing", json.dumps([mart]) + " x"),
        ("single quotes", repr([mart])),
        ("blank", ""),
    ]


def _build_schema_files() -> list[tuple]:
    id_field = {
        "name": "id",
        "type": "INTEGER",
        "mode": "REQUIRED",
        "description": "it's \\ ${the} key",
    }
    day_field = {"name": "day", "type": "DATE", "mode": "required"}
    schemas = {
        "ok": [
            id_field,
            day_field,
            {"name": "all tags", "type": "STRING", "mode": "REPEATED"},
        ],
        "cases": [
            id_field,
            {"name": "ID", "type": "TIMESTAMP"},
            {"name": "token", "type": "FLOAT"},
        ],
        "empty": [],
        "twice": [id_field, id_field],
        "nameless": [id_field, {"type": "DATE"}],
        "exotic": [id_field, {"name": "x", "type": "integer"}],
    }
    return [(path, json.dumps(schema)) for path, schema in schemas.items()] + [
        ("cut", '[{"name": ')
    ]
