"""Helpers for comparing job output with expected rows or the job's reference SQL."""

import math
from collections import namedtuple
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.plans import sql
from tillhouse.sources.tables import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def _run_sql(
    data_dir: str | Path, relation: str, *columns: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a relation's SQL on the raw tables in DuckDB and return its schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'"
                )
        result = connection.sql(
            f"SELECT {', '.join(columns) or '*'} FROM ({sql.build_statement(relation)})"
        )
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.dtypes
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def query_reference_rows(
    data_dir: str | Path, relation: str, *columns: str
) -> list[tuple]:
    """Run a relation's reference SQL and return named tuples of the given columns (all columns by default)."""
    schema, rows = _run_sql(data_dir, relation, *columns)
    row_type = namedtuple(relation, [name for name, _ in schema])
    return [row_type(*row) for row in rows]


def group_by_key(pairs: Iterable[Sequence]) -> dict[object, list]:
    """Group ``(key, value)`` pairs into a list of values per key."""
    groups = {}
    for key, value in pairs:
        groups.setdefault(key, []).append(value)
    return groups


def _sort_key(row: Sequence) -> tuple:
    non_numeric = [
        repr(value)
        for value in row
        if not isinstance(value, (float, int)) or isinstance(value, bool)
    ]
    numeric = [round(value, 6) for value in row if isinstance(value, (float, int))]
    return non_numeric, numeric


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, (float, int)):
        return math.isclose(found, expected, rel_tol=1e-12, abs_tol=1e-9)
    return found == expected


def assert_rows_equal(
    found: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order. Doubles may differ by floating-point error, but not by a cent."""
    found = sorted(
        map(tuple, found.collect() if isinstance(found, DataFrame) else found),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for found_row, expected_row in zip(found, expected):
        assert len(found_row) == len(expected_row) and all(
            map(_values_match, found_row, expected_row)
        ), f"found {found_row}, expected {expected_row}"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def assert_matches_reference(
    found: DataFrame, data_dir: str | Path, relation: str
) -> None:
    """Assert that the DataFrame's schema and rows match the relation's reference SQL run on ``data_dir``."""
    schema, rows = _run_sql(data_dir, relation)
    assert found.dtypes == schema, f"found {found.dtypes}, expected {schema}"
    assert_rows_equal(found, rows)
