"""Audits of the type coercion and text normalization applied to raw values."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from tillhouse.functions.text import clean_text, is_not_blank
from tillhouse.functions.values import read_count, read_flag, read_number, read_quantity
from tillhouse.operators.rows import RECORD_KEY
from tillhouse.sources.tables import LINE_ITEMS, SALES
from tillhouse.warehouse.cleaning import (
    LINE_AMOUNT_COLUMNS,
    SALE_AMOUNT_COLUMNS,
    SALE_FLAG_COLUMNS,
)

ColumnParser = Callable[[Column], Column]

# Parsers for the columns that default to zero or false when a value cannot be parsed on load.
_PARSERS: dict[str, dict[str, ColumnParser]] = {
    SALES: {
        **dict.fromkeys(SALE_AMOUNT_COLUMNS, read_number),
        "number_of_items": read_count,
        **dict.fromkeys(SALE_FLAG_COLUMNS, read_flag),
    },
    LINE_ITEMS: {
        "quantity": read_quantity,
        **dict.fromkeys(LINE_AMOUNT_COLUMNS, read_number),
    },
}

_ISSUE_TYPES = ("missing", "unreadable", "fractional")


def select_distinct_records(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the record key and given columns, dropping duplicates from exports stored more than once."""
    return df.select(*RECORD_KEY, *columns).distinct()


def _classify_issue(text: Column, parser: ColumnParser) -> Column:
    issue = when(~is_not_blank(text), "missing").when(
        parser(text).isNull(), "unreadable"
    )
    if parser in (read_count, read_quantity):
        return issue.when(read_number(text) % 1 != 0, "fractional")
    return issue


def count_coercion_issues(records: DataFrame, source: str) -> DataFrame:
    """Count missing, unparseable and fractional values per numeric or flag column in a source's accepted records."""

    def count_issues(column: str) -> Column:
        counts = (count_if(col(column) == issue).alias(issue) for issue in _ISSUE_TYPES)
        return struct(
            lit(column).alias("column_name"), count("*").alias("records"), *counts
        )

    parsers = _PARSERS[source]
    issue_cols = [
        _classify_issue(col(column), parser).alias(column)
        for column, parser in parsers.items()
    ]
    return (
        select_distinct_records(records, *issue_cols)
        .agg(array(*map(count_issues, parsers)).alias("tallies"))
        .select(lit(source).alias("source"), inline("tallies"))
    )


def count_spelling_variants(records: DataFrame, *fields: str) -> DataFrame:
    """List each raw spelling in the given columns, with its normalized value and record count."""
    return (
        select_distinct_records(records, *fields)
        .unpivot([], list(fields), "field", "raw_value")
        .filter(col("raw_value").isNotNull())
        .groupBy("field", "raw_value")
        .agg(
            clean_text(col("raw_value")).alias("clean_value"),
            count("*").alias("records"),
        )
    )
