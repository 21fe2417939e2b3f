"""Plain Python reference implementations, written for clarity, of logic that SQL cannot express."""

import re
from collections.abc import Iterable
from datetime import date
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import duckdb
import pyarrow.parquet as pq

from reelmart.sources.schemas import INPUT_SCHEMAS
from tests.support import create_arrow_table, open_duckdb, collect_tuples

STAGED_ELEMENTS = ["logDate", "device", "location", "os", "phoneNumber"]


def table(data_dir: str, name: str) -> list[tuple]:
    return collect_tuples(pq.read_table(f"{data_dir}/{name}.parquet"))


def latest(rows: Iterable[tuple]) -> dict[int, tuple]:
    """Return the latest row per non-null id (first field), ordered by ingest date (last field)."""
    sorted_rows = sorted(
        rows, key=lambda row: [(v is not None, v) for v in (row[-1], *row[:-1])]
    )
    return {row[0]: row for row in sorted_rows if row[0] is not None}


def load_stop_words(data_dir: str) -> set[str]:
    return {word.lower() for (word,) in table(data_dir, "stop_words")}


def tokenize(
    text: str | None, stop_words: set[str] | frozenset[str] = frozenset()
) -> list[str]:
    tokens = re.findall(r"[^ \t\n\v\f\r]+", (text or "").lower())
    return [token for token in tokens if token not in stop_words]


def parse_xml_root(document: str | None) -> minidom.Element | None:
    try:
        return minidom.parseString(document or "").documentElement
    except ExpatError:
        return None


def log_entries(document: str | None) -> list[list[tuple[str, str]]]:
    """Parse each log entry into a list of (element name, value) pairs."""
    root = parse_xml_root(document)
    if root is None or root.tagName != "reviewlog":
        return []
    return [
        [
            (element.tagName, _get_text_content(element).strip(" \t\n\r"))
            for element in _get_child_elements(entry)
        ]
        for entry in _get_child_elements(root)
        if entry.tagName == "log"
    ]


def get_first_values(
    entries: list[list[tuple[str, str]]], names: list[str]
) -> list[str | None]:
    first_values = dict(reversed([element for entry in entries for element in entry]))
    return [first_values.get(name) or None for name in names]


def staged_logs(raw_logs: Iterable[tuple]) -> list[tuple]:
    return [
        (review_id, *get_first_values(log_entries(log), STAGED_ELEMENTS), ingest_date)
        for review_id, log, ingest_date in raw_logs
    ]


def staged_reviews(raw_reviews: Iterable[tuple], stop_words: set[str]) -> list[tuple]:
    return [
        (cid, int("good" in tokenize(text, stop_words)), review_id, ingest_date)
        for review_id, cid, text, ingest_date in raw_reviews
    ]


def parse_csv_with_recovery(
    lines: list[str], columns: dict[str, type]
) -> Iterable[tuple]:
    """Yield (start index, line count, values) per record; values is None for a malformed line."""
    header, start = _parse_csv_fields(lines[0]) or [], 1
    while start < len(lines):
        ends = range(start + 1, len(lines) + 1)
        candidates = (
            (end, _parse_csv_fields("\n".join(lines[start:end]))) for end in ends
        )
        end, fields = next(
            (candidate for candidate in candidates if candidate[1]), (None, [])
        )
        values = _cast_fields(header, fields, columns)
        if lines[start]:
            yield start, end - start if values else 1, values
        start = end if values else start + 1


def open_staged_duckdb(
    data_dir: str, end_date: date = date.max
) -> duckdb.DuckDBPyConnection:
    """Open DuckDB with raw rows ingested through ``end_date`` staged into the staging views."""
    connection = open_duckdb(data_dir)
    newly_staged = {
        "staged_logs": staged_logs(table(data_dir, "raw_logs")),
        "staged_reviews": staged_reviews(
            table(data_dir, "raw_reviews"), load_stop_words(data_dir)
        ),
    }
    for name, rows in newly_staged.items():
        staged = table(data_dir, name) + [row for row in rows if row[-1] <= end_date]
        connection.from_arrow(
            create_arrow_table(INPUT_SCHEMAS[name], staged)
        ).create_view(name)
    return connection


def _get_child_elements(node: minidom.Node) -> list[minidom.Element]:
    return [child for child in node.childNodes if child.nodeType == child.ELEMENT_NODE]


def _get_text_content(node: minidom.Node) -> str:
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return "".join(map(_get_text_content, node.childNodes))


def _parse_csv_fields(text: str) -> list[str] | None:
    field_pattern = '("(?:[^"]|"")*+"|[^",]*+),'
    if not re.fullmatch(f"(?:{field_pattern})+", text + ","):
        return None
    raw_fields = re.findall(field_pattern, text + ",")
    return [
        field[1:-1].replace('""', '"') if field.startswith('"') else field
        for field in raw_fields
    ]


def _cast_fields(
    header: list[str], fields: list[str], columns: dict[str, type]
) -> list | None:
    if len(fields) != len(header) or any(header.count(name) != 1 for name in columns):
        return None
    values = []
    for name, column_type in columns.items():
        text = fields[header.index(name)]
        is_int64 = (
            re.fullmatch("-?[0-9]{1,999}", text) and -(2**63) <= int(text) < 2**63
        )
        if column_type is int and text and not is_int64:
            return None
        values.append(column_type(text) if text else None)
    return values
