"""Apply a table of saved filters in bulk, regardless of its size.

Each row of ``filters`` has a ``filter_id`` and the fields of a :class:`tillhouse.reports.selection.Selection`,
and matches the same rows as that selection.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    date_add,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillhouse.functions.times import DAYPARTS
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.reports.selection import DEFAULT_DAYS, TICKET_FILTER_COLUMNS

# Filters are broadcast in blocks of about this size (thousands of filters). Each block takes one pass over the data.
BLOCK_BYTES = 4 * 1024**2


def _is_open(column: str) -> Column:
    """Return whether the filter's list is null or empty, meaning it matches all values."""
    return col(column).isNull() | (size(column) == 0)


def _in_date_range(date: Column) -> Column:
    """Return whether the date is within the filter's range, or null if the filter has no dates."""
    return date.between(col("start_date"), coalesce("end_date", "start_date"))


def _join_filters(
    df: DataFrame, filters: DataFrame, conditions: list[Column]
) -> DataFrame:
    """Join each row to every filter that allows its daypart and satisfies ``conditions``.

    Filters are exploded by allowed daypart to provide the join key for a hash join. They are always broadcast,
    because shuffling by daypart would concentrate all rows in three tasks.
    """
    [n_bytes] = filters.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    n_blocks = math.ceil((n_bytes or 1) / BLOCK_BYTES)
    dayparts = when(_is_open("dayparts"), lit(list(DAYPARTS))).otherwise(
        array_distinct("dayparts")
    )
    exploded = filters.withColumn("allowed_daypart", explode(dayparts))
    blocks = (
        exploded.filter(pmod(xxhash64("filter_id"), n_blocks) == block_id)
        for block_id in range(n_blocks)
    )
    join_conditions = [col("daypart").eqNullSafe(col("allowed_daypart")), *conditions]
    return union_all(df.join(broadcast(block), join_conditions) for block in blocks)


def _match_filters(df: DataFrame, filters: DataFrame, categories: Column) -> DataFrame:
    """Join each row to every filter it matches. ``categories`` is an array of the row's categories."""
    conditions = [
        col("start_date").isNull() | _in_date_range(col("date")),
        *(
            _is_open(name) | array_contains(name, col(column))
            for name, column in TICKET_FILTER_COLUMNS.items()
        ),
        _is_open("categories") | arrays_overlap("categories", categories),
    ]
    return _join_filters(df, filters, conditions)


def get_effective_filters(filters: DataFrame, products: DataFrame) -> DataFrame:
    """Return the filters, clearing their category lists if ``products`` is empty."""
    return (
        filters.withColumn("categories", array().cast("array<string>"))
        if products.isEmpty()
        else filters
    )


def week_before(df: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the rows matching each filter's dayparts and its date range shifted back a week, with ``filter_id``."""
    return _join_filters(
        df, filters, [_in_date_range(date_add("date", DEFAULT_DAYS))]
    ).select("filter_id", *df.columns)


def sales_by_filter(
    sales: DataFrame, items: DataFrame, filters: DataFrame
) -> DataFrame:
    """Return one row per filter and matching ticket."""
    # Keep only categories referenced by a filter, which bounds the collected array for even the largest ticket.
    filter_categories = filters.select(
        explode(array_compact("categories")).alias("category")
    )
    matched_items = lookup(items, filter_categories, "category", how="left_semi")
    ticket_categories = matched_items.groupBy("sale_id").agg(
        collect_set("category").alias("held")
    )
    return _match_filters(
        sales.join(ticket_categories, "sale_id", "left"), filters, col("held")
    )


def items_by_filter(
    sales: DataFrame, items: DataFrame, filters: DataFrame
) -> DataFrame:
    """Return one row per filter and matching item. Items without a ticket are excluded."""
    ticket_columns = ("date", *TICKET_FILTER_COLUMNS.values())
    tickets = sales.select("sale_id", *ticket_columns)
    denormalized_items = lookup(
        items.drop(*ticket_columns).dropna(subset="sale_id"), tickets, "sale_id"
    )
    return denormalized_items_by_filter(denormalized_items, filters)


def denormalized_items_by_filter(items: DataFrame, filters: DataFrame) -> DataFrame:
    """Like :func:`items_by_filter`, for items that already include their ticket's columns. Items are not shuffled."""
    return _match_filters(items, filters, array("category"))


def get_category_matched_items(items: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the denormalized items that cause their ticket to match a filter with a category restriction."""
    return denormalized_items_by_filter(
        items, filters.filter(~_is_open("categories"))
    ).select(*items.columns)
