"""Validate and parse CSV and JSON export files, resolving headers per file.

Input DataFrames have one row per file: ``file_id``, ``file_name``, ``kind``, ``landed_at`` and ``body``.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    concat_ws,
    exists,
    get,
    lit,
    lower,
    posexplode_outer,
    size,
    substr,
    transform,
    when,
)

from tillhouse.functions.text import is_not_blank, strip
from tillhouse.operators.frames import alias_columns, evaluate_once
from tillhouse.sources.formats import parse_csv_rows, parse_json_rows
from tillhouse.sources.tables import LINE_ITEMS, SALES, select_source_records

# Canonical columns for each source, with their accepted header aliases in priority order.
COLUMN_ALIASES = {
    SALES: {
        "sale_id": ("id", "saleid"),
        "ts": ("created_at", "timestamp"),
        "location_name": ("location", "store"),
        "order_type": ("order type",),
        "subtotal": (),
        "discount_amount": (),
        "tax_amount": ("tax_total",),
        "total": (),
        "number_of_items": (),
        "staff_id": ("staff", "employee_id", "employeeid"),
        "voided": (),
        "refunded": (),
    },
    LINE_ITEMS: {
        "line_item_id": ("id",),
        "sale_id": ("saleid",),
        "product_id": (),
        "product_name": (),
        "category": (),
        "quantity": ("qty",),
        "unit_price": (),
        "total": ("line_total",),
        "discount": (),
    },
}

# A file is rejected if any of these columns is missing.
REQUIRED_COLUMNS = {
    SALES: ("sale_id", "ts", "location_name"),
    LINE_ITEMS: ("line_item_id", "product_name", "category"),
}

FILE_COLUMNS = (
    "file_id",
    "file_name",
    "source",
    "landed_at",
    "file_format",
    "status",
    "missing_columns",
    "records",
)

_COLUMNS = tuple(COLUMN_ALIASES[SALES] | COLUMN_ALIASES[LINE_ITEMS])
_BYTE_ORDER_MARK = "\ufeff"


def resolve_source(kind: Column) -> Column:
    """Map a file kind to its source. Anything other than sales is treated as line items."""
    return when(kind == SALES, SALES).otherwise(LINE_ITEMS)


def _is_json(file_name: Column) -> Column:
    """True if the file name has a JSON extension. All other files are treated as CSV."""
    return file_name.rlike(r"(?i)\.json\z")


def is_rejected_file() -> Column:
    """True if the row belongs to a non-empty file that failed validation."""
    return ~col("status").isin("ok", "empty")


def _select_by_source(build_expr: Callable[[str], Column]) -> Column:
    return when(col("source") == SALES, build_expr(SALES)).otherwise(
        build_expr(LINE_ITEMS)
    )


def _normalize_header(header: Column) -> Column:
    return lower(strip(header))


def _is_known_header(header: Column) -> Column:
    """True if the header matches a column name or alias of either source."""
    known_headers = {
        name
        for columns in COLUMN_ALIASES.values()
        for column, aliases in columns.items()
        for name in (column, *aliases)
    }
    return _normalize_header(header).isin(sorted(known_headers))


def _parse_rows(text: Column) -> Column:
    return (
        when(~is_not_blank(text), array(array()))
        .when(col("file_format") == "json", parse_json_rows(text, _is_known_header))
        .otherwise(parse_csv_rows(text))
    )


def _resolve_column_indices(headers: Column) -> Column:
    """Return the index of the highest-priority matching header for each canonical column, or null if none matches."""

    def get_header_candidates(source: str) -> Column:
        aliases = COLUMN_ALIASES[source]
        return lit(
            [[name, *aliases[name]] if name in aliases else [] for name in _COLUMNS]
        )

    def find_header_index(candidates: Column) -> Column:
        best_match = get(
            F.filter(candidates, lambda name: array_contains(headers, name)), 0
        )
        return array_position(headers, best_match).cast("int") - 1

    return transform(_select_by_source(get_header_candidates), find_header_index)


def _list_missing_columns(source: str) -> Column:
    missing = [
        when(get("positions", _COLUMNS.index(name)).isNull(), name)
        for name in sorted(REQUIRED_COLUMNS[source])
    ]
    return concat_ws(",", *missing)


@cache
def _validation_steps() -> dict[str, Column]:
    """Return the ordered expressions that derive a file's status from its body. Each may reference earlier ones."""
    body = col("body").cast("string")
    parsed_rows = col("sheet")
    record_count = col("records")
    has_extra_fields = exists(parsed_rows, lambda row: size(row) > size("headers"))
    status = (
        when(record_count == 0, "empty")
        .when(record_count.isNull(), "unreadable")
        .when(col("lacking") != "", "missing_columns")
        .otherwise("ok")
    )
    return {
        "source": resolve_source(col("kind")),
        "file_format": when(_is_json(col("file_name")), "json").otherwise("csv"),
        "text": when(body.startswith(_BYTE_ORDER_MARK), substr(body, lit(2))).otherwise(
            body
        ),
        "sheet": evaluate_once(_parse_rows(col("text"))),
        "headers": evaluate_once(transform(get(parsed_rows, 0), _normalize_header)),
        "positions": evaluate_once(_resolve_column_indices(col("headers"))),
        "records": when(~has_extra_fields, size(parsed_rows) - 1).cast("bigint"),
        "lacking": _select_by_source(_list_missing_columns),
        "status": status,
        "missing_columns": when(col("status") == "missing_columns", col("lacking")),
        "body": when(is_rejected_file(), col("body").cast("binary")),
    }


@cache
def _record_values() -> list[Column]:
    values = {
        name: get("cells", get("positions", index))
        for index, name in enumerate(_COLUMNS)
    }
    return alias_columns({"row_no": col("index").cast("bigint") + 1, **values})


def parse_files(files: DataFrame) -> DataFrame:
    """Return one row per record of each valid file, and one row with a null ``row_no`` for every other file.

    Each row has its file's :data:`FILE_COLUMNS` and the record's raw values under their canonical
    column names. ``status`` is ``ok``, ``empty``, ``missing_columns`` or ``unreadable`` (JSON that is not
    a single array of objects, or CSV with an unclosed quote or a record with more fields than the header).
    Rejected files retain their ``body``. Malformed content never raises an error.
    """
    for name, column in _validation_steps().items():
        files = files.withColumn(name, column)
    records = when(col("status") == "ok", F.slice("sheet", 2, size("sheet")))
    file_cols = (*FILE_COLUMNS, "body")
    exploded = files.select(
        *file_cols, "positions", posexplode_outer(records).alias("index", "cells")
    )
    return exploded.select(*file_cols, *_record_values())


def get_file_statuses(parsed: DataFrame) -> DataFrame:
    """Return the first row of each file in the output of :func:`parse_files`."""
    return parsed.filter(col("row_no").isNull() | (col("row_no") == 1))


def file_records(parsed: DataFrame, source: str) -> DataFrame:
    """Return one source's records from valid files in its raw table schema, using ``file_id`` as ``export_id``."""
    return select_source_records(
        parsed.filter(col("row_no").isNotNull()).withColumnRenamed(
            "file_id", "export_id"
        ),
        source,
    )
