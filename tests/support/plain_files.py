"""Reading export files one by one with Python's own CSV and JSON parsers, to check the jobs against."""

import csv
import io
import json
from collections.abc import Iterable
from typing import NamedTuple

from tillhouse.sources.export_files import COLUMN_ALIASES, REQUIRED_COLUMNS
from tillhouse.sources.tables import LINE_ITEMS, RECORD_TABLES, SALES


class ParsedFile(NamedTuple):
    source: str
    file_format: str
    status: str
    missing_columns: str | None
    records: list[dict] | None


def _parse_csv_rows(text: str) -> list[list[str]]:
    # A last line of our own is swallowed by a quote that is left open.
    *rows, last = csv.reader(io.StringIO(f"{text}\nend", newline=""))
    rows = [row for row in rows if row]
    if last != ["end"] or any(len(row) > len(rows[0]) for row in rows):
        raise ValueError("malformed CSV")
    return rows


def _parse_json_rows(text: str) -> list[list[str | None]]:
    def cell(value: object) -> str | None:
        return (
            str(value).lower()
            if isinstance(value, bool)
            else value if isinstance(value, str) else None
        )

    objects = json.loads(text, parse_int=str, parse_float=str, parse_constant=str)
    if not isinstance(objects, list) or not all(
        isinstance(item, dict) for item in objects
    ):
        raise ValueError("no array of objects")
    keys = list(dict.fromkeys(key for item in objects for key in item))
    return [keys, *([cell(item.get(key)) for key in keys] for item in objects)]


def read(file: dict) -> ParsedFile:
    """The verdict on a row of ``uploaded_files``, and its records as rows of a raw table."""
    source = SALES if file["kind"] == SALES else LINE_ITEMS
    file_format = "json" if file["file_name"].lower().endswith(".json") else "csv"
    text = file["body"].removeprefix("\ufeff")
    try:
        headers, *rows = (
            (_parse_json_rows if file_format == "json" else _parse_csv_rows)(text)
            if text.strip()
            else [[]]
        )
    except ValueError:
        return ParsedFile(source, file_format, "unreadable", None, None)

    names = [header.strip().lower() for header in headers]
    places = {}
    for column, others in COLUMN_ALIASES[source].items():
        for name in (column, *others):
            if name in names:
                places.setdefault(column, names.index(name))
    records = [
        {column: row[place] for column, place in places.items() if place < len(row)}
        | {
            "export_id": file["file_id"],
            "row_no": row_no,
            "landed_at": file["landed_at"],
        }
        for row_no, row in enumerate(rows, 1)
    ]
    if not records:
        return ParsedFile(source, file_format, "empty", None, records)
    missing = ",".join(sorted(set(REQUIRED_COLUMNS[source]) - set(places)))
    return ParsedFile(
        source,
        file_format,
        "missing_columns" if missing else "ok",
        missing or None,
        records,
    )


def build_record_tables(files: Iterable[dict]) -> dict[str, list[dict]]:
    """The records of the good files as the two raw tables of export records."""
    tables = {name: [] for name in RECORD_TABLES.values()}
    for file in map(read, files):
        if file.status == "ok":
            tables[RECORD_TABLES[file.source]] += file.records
    return tables
