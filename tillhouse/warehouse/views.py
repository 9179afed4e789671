"""The two denormalized views that join the fact tables to their dimensions.

All joins are left joins, so a sale without a store or a line item without a sale is kept with nulls. The views are SQL
templates with table name placeholders, so the same query defines both a DataFrame and a catalog view. ``read`` returns
a table's DataFrame; it is usually a snapshot's ``read`` method.
"""

import datetime as dt
import threading
from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, date_sub, lit

from tillhouse.functions.keys import calendar_key
from tillhouse.functions.times import DEFAULT_ZONE, month_start
from tillhouse.session import run_concurrently
from tillhouse.storage.tables import Snapshot, Table
from tillhouse.warehouse import star

Reader = Callable[[Table], DataFrame]

SALES_VIEW = "sales_enriched"
ITEMS_VIEW = "items_enriched"

_SOURCE_TABLES = (*star.TABLES, star.STORE_TIME_ZONES)

# As in operators.joins, null-safe equality lets adaptive query execution split a skewed join key.
_DATED_SALES_SUBQUERY = f"""(
    SELECT sale.*, ts_local, date, hour, day_of_week, daypart
    FROM {{fact_sales}} AS sale
    LEFT JOIN {{store_clocks}} AS clock ON clock.store_key <=> sale.store_key
    LEFT JOIN {{dim_calendar}} AS calendar
        ON calendar.calendar_key <=> sale.calendar_key AND calendar.tz <=> coalesce(clock.tz, '{DEFAULT_ZONE}'))"""
_STORE_JOIN = (
    "LEFT JOIN {dim_location} AS store ON store.location_id <=> sale.location_id"
)
_CASHIER_JOIN = (
    "LEFT JOIN {dim_staff} AS cashier ON cashier.staff_key <=> sale.staff_key"
)

_ITEM_COLUMNS = """
    line_item_id, line.sale_id, line.product_key, quantity, unit_price, line.total, discount,
    sale.location_id, order_type, voided, refunded, store.location_name, store.tz, ts_local, date, hour, daypart,
    product_id, product_name, category"""
# Join sales to the calendar first so that a large calendar does not force a shuffle of line items. Join descriptive
# attributes last to keep both fact tables narrow. Line items with a null sale_id get a unique join key, as they would
# otherwise all go to one task. That key never matches, since no ID starts with a space.
_ITEMS_FROM_CLAUSE = f"""{{fact_line_items}} AS line
    LEFT JOIN {_DATED_SALES_SUBQUERY} AS sale ON sale.sale_id <=> coalesce(line.sale_id, ' ' || line_item_id)
    LEFT JOIN {{dim_product}} AS product ON product.product_key <=> line.product_key {_STORE_JOIN}"""

_QUERIES = {
    SALES_VIEW: f"""
    SELECT sale_id, sale.calendar_key, sale.location_id, sale.staff_key, order_type, subtotal, discount_amount,
           tax_amount, total, number_of_items, voided, refunded, discount_rate,
           store.location_name, store.tz, ts_local, date, hour, day_of_week, daypart, staff_id
    FROM {_DATED_SALES_SUBQUERY} AS sale {_STORE_JOIN} {_CASHIER_JOIN}""",
    ITEMS_VIEW: f"SELECT {_ITEM_COLUMNS} FROM {_ITEMS_FROM_CLAUSE}",
}

_PUBLISH_LOCK = threading.Lock()


def _build_view(query: str, read: Reader) -> DataFrame:
    tables = {
        table.name: read(table)
        for table in _SOURCE_TABLES
        if f"{{{table.name}}}" in query
    }
    return tables[star.FACT_SALES.name].sparkSession.sql(query, **tables)


def build_sales_view(read: Reader) -> DataFrame:
    """Join each sale to its store, cashier and local calendar, using the time zone of the store named on the sale."""
    return _build_view(_QUERIES[SALES_VIEW], read)


def build_items_view(read: Reader, with_cashier: bool = False) -> DataFrame:
    """Join each line item to its product's latest attributes and its sale's flags, store and local calendar.

    ``with_cashier`` adds the sale's ``staff_id``.
    """
    query = (
        f"SELECT {_ITEM_COLUMNS}, staff_id FROM {_ITEMS_FROM_CLAUSE} {_CASHIER_JOIN}"
        if with_cashier
        else _QUERIES[ITEMS_VIEW]
    )
    return _build_view(query, read)


def with_date_pruning(
    read: Reader, start_date: dt.date, end_date: dt.date, days_before: int = 0
) -> Reader:
    """Wrap ``read`` to prune sales and monthly partitions that cannot fall in the date range or its lookback window."""
    # Pad the bounds to cover any time zone; UTC offsets are always less than a day.
    bounds = date_sub(lit(start_date), days_before + 1), date_add(lit(end_date), 2)
    partition_filter = col(star.FACT_SALES.partition_by).between(
        *map(month_start, bounds)
    )
    row_filter = col("calendar_key").between(
        *(calendar_key(day.cast("timestamp_ntz")) for day in bounds)
    )
    return lambda table: (
        read(table).filter(partition_filter & row_filter)
        if table is star.FACT_SALES
        else read(table)
    )


def _build_view_queries(snapshot: Snapshot, show_staff_ids: bool) -> dict[str, str]:
    subqueries = {table.name: f"({snapshot.as_sql(table)})" for table in _SOURCE_TABLES}
    queries = {name: query.format(**subqueries) for name, query in _QUERIES.items()}
    if not show_staff_ids:
        queries[SALES_VIEW] = f"SELECT * EXCEPT (staff_id) FROM ({queries[SALES_VIEW]})"
    return queries


def build_view_statements(snapshot: Snapshot, show_staff_ids: bool = True) -> list[str]:
    """Return standalone Spark SQL DDL that defines both views without this library or a shared catalog."""
    queries = _build_view_queries(snapshot, show_staff_ids)
    table_ddl = [
        statement
        for table in _SOURCE_TABLES
        for statement in snapshot.definition(table)
    ]
    return [
        *table_ddl,
        *(
            f"CREATE OR REPLACE VIEW {name} AS {query}"
            for name, query in queries.items()
        ),
    ]


def publish_views(
    snapshot: Snapshot, show_staff_ids: bool = True
) -> dict[str, DataFrame]:
    """Publish both views over ``snapshot`` in the session's current database and return their DataFrames by name.

    The views are visible to every session that shares the catalog and, with a metastore, to every application. If
    ``show_staff_ids`` is false, cashiers are identified only by their pseudonymous key.
    """
    spark, read = snapshot.spark, cache(snapshot.read)
    sales = build_sales_view(read)
    views = {
        SALES_VIEW: sales if show_staff_ids else sales.drop("staff_id"),
        ITEMS_VIEW: build_items_view(read),
    }

    def create_or_alter_view(name: str, query: str) -> None:
        # CREATE OR REPLACE would drop the view first, so a concurrent reader might find it missing.
        spark.sql(
            f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
        )

    with _PUBLISH_LOCK:
        run_concurrently(
            spark,
            [
                partial(create_or_alter_view, *view)
                for view in _build_view_queries(snapshot, show_staff_ids).items()
            ],
        )
    return views
