"""Helpers for building raw tables from test records."""

import datetime as dt
import itertools
import uuid
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}

LANDED_AT = dt.datetime(2026, 3, 2, 9)

_numbers = itertools.count(1)


def sale(sale_id: str | None, **overrides) -> dict:
    """Build a raw sale record. By default, arrival order follows creation order."""
    defaults = {
        "ts": "2026-03-01T15:00:00Z",
        "location_name": "Mill",
        "order_type": "Pickup",
        "total": "10",
    }
    return {
        "sale_id": sale_id,
        **defaults,
        "export_id": 1,
        "row_no": next(_numbers),
        "landed_at": LANDED_AT,
        **overrides,
    }


def line(line_item_id: str | None, sale_id: str | None, **overrides) -> dict:
    """Build a raw line item record. By default, arrival order follows creation order."""
    defaults = {
        "product_id": "P1",
        "product_name": "Tea",
        "category": "Drinks",
        "quantity": "1",
        "total": "10",
    }
    metadata = {"export_id": 1, "row_no": next(_numbers), "landed_at": LANDED_AT}
    return {
        "line_item_id": line_item_id,
        "sale_id": sale_id,
        **defaults,
        **metadata,
        **overrides,
    }


def make_upload(file_name: str, body: str, kind: str = "sales", **overrides) -> dict:
    """Build an uploaded file record with a unique id."""
    metadata = {"file_id": next(_numbers), "landed_at": LANDED_AT}
    return {"file_name": file_name, "kind": kind, "body": body, **metadata, **overrides}


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Append the rows to ``data_dir`` as one Parquet file per table. Any other missing raw table is created empty."""
    for name, ddl in SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            schema = pa.schema(
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(","))
            )
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(list(tables.get(name, [])), schema)
            pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def read_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    """Read a raw table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()
