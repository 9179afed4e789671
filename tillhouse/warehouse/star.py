"""Star schema definitions (four dimensions, two fact tables) and the transformations that populate them.

Dimensions are built from all accepted records, including superseded ones, so their rows never need to
be retracted. Stored rows carry lineage columns alongside their published columns, which lets batches be
merged in any order.

The ``*_rows`` functions return one row per key, or one per key and batch when batch columns are passed
in ``by``. Fact records are cleaned before deduplication so that the shuffle moves keys and numbers
instead of raw text.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col

from tillhouse.functions import keys
from tillhouse.functions.text import clean_text
from tillhouse.functions.times import month_start
from tillhouse.operators.rows import ARRIVAL_ORDER, get_latest_records, latest_first
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import LINEAGE_SCHEMA
from tillhouse.storage.tables import Table
from tillhouse.warehouse import cleaning


def _earliest_first() -> list[Column]:
    return [asc("ts_local")]


DIM_LOCATION = Table(
    "dim_location",
    f"location_id INT, location_name STRING, tz STRING, {LINEAGE_SCHEMA}",
    key=("location_id",),
    precedence=latest_first,
)
DIM_STAFF = Table(
    "dim_staff",
    f"staff_key STRING, staff_id STRING, {LINEAGE_SCHEMA}",
    key=("staff_key",),
    precedence=latest_first,
)
DIM_PRODUCT = Table(
    "dim_product",
    f"product_key STRING, product_id STRING, product_name STRING, category STRING, {LINEAGE_SCHEMA}",
    key=("product_key",),
    precedence=latest_first,
)
DIM_CALENDAR = Table(
    "dim_calendar",
    "calendar_key BIGINT, tz STRING, ts_local TIMESTAMP_NTZ, date DATE, hour INT, day_of_week STRING, daypart STRING",
    key=("calendar_key", "tz"),
    precedence=_earliest_first,
)
FACT_SALES = Table(
    "fact_sales",
    f"""sale_id STRING, calendar_key BIGINT, location_id INT, staff_key STRING, order_type STRING, subtotal DOUBLE,
        discount_amount DOUBLE, tax_amount DOUBLE, total DOUBLE, number_of_items INT, voided BOOLEAN,
        refunded BOOLEAN, discount_rate DOUBLE, store_key BIGINT, {LINEAGE_SCHEMA}, utc_month DATE""",
    key=("sale_id",),
    precedence=latest_first,
    partition_by="utc_month",
    bucketed=True,
)
FACT_LINE_ITEMS = Table(
    "fact_line_items",
    f"""line_item_id STRING, sale_id STRING, product_key STRING, quantity INT, unit_price DOUBLE, total DOUBLE,
        discount DOUBLE, {LINEAGE_SCHEMA}""",
    key=("line_item_id",),
    precedence=latest_first,
    bucketed=True,
)
# Time zone per store name, including names whose ID now maps to another name. Used to join sales to the calendar.
STORE_TIME_ZONES = Table(
    "store_clocks",
    f"store_key BIGINT, location_name STRING, tz STRING, {LINEAGE_SCHEMA}",
    key=("store_key",),
    precedence=latest_first,
)

DIMENSIONS = (DIM_LOCATION, DIM_STAFF, DIM_PRODUCT, DIM_CALENDAR)
FACTS = (FACT_SALES, FACT_LINE_ITEMS)
TABLES = DIMENSIONS + FACTS


def get_published_columns(table: Table) -> list[str]:
    """Return a table's columns, excluding those used only for merging, partitioning and time zone lookup."""
    return [
        name
        for name in table.columns
        if name not in (*ARRIVAL_ORDER, table.partition_by, "store_key")
    ]


def _get_latest_variants(raw_sales: DataFrame, column: str, *by: str) -> DataFrame:
    """Return the cleaned value and latest arrival for each distinct raw value of ``column``."""
    # Only a variant's last row in each export can be its latest, so pre-aggregate to those rows without a sort.
    per_export = cleaning.accepted_sales(raw_sales).groupBy(
        column, *by, "landed_at", "export_id"
    )
    variants = get_latest_records(
        per_export.agg(F.max("row_no").alias("row_no")), column, *by
    )
    return variants.select(
        clean_text(col(column)).alias(column), *ARRIVAL_ORDER, *by
    ).filter(col(column).isNotNull())


def _build_store_rows(
    raw_sales: DataFrame, zones: DataFrame, key: str, key_expr: Column, *by: str
) -> DataFrame:
    stores = _get_latest_variants(raw_sales, "location_name", *by)
    return cleaning.with_time_zone(
        get_latest_records(stores.withColumn(key, key_expr), key, *by), zones
    )


def location_rows(raw_sales: DataFrame, zones: DataFrame, *by: str) -> DataFrame:
    """Return each store ID with its latest name and that name's time zone."""
    return _build_store_rows(
        raw_sales, zones, "location_id", keys.location_id(col("location_name")), *by
    )


def clock_rows(raw_sales: DataFrame, zones: DataFrame, *by: str) -> DataFrame:
    """Return each store name with its time zone."""
    return _build_store_rows(
        raw_sales, zones, "store_key", keys.store_key(col("location_name")), *by
    )


def staff_rows(raw_sales: DataFrame, *by: str) -> DataFrame:
    """Return each staff key with its latest staff ID, ignoring sales without a cashier."""
    cashiers = _get_latest_variants(raw_sales, "staff_id", *by)
    return get_latest_records(
        cashiers.withColumn("staff_key", keys.staff_key(col("staff_id"))),
        "staff_key",
        *by,
    )


def build_product_rows(raw_lines: DataFrame, *by: str) -> DataFrame:
    """Return each product key with the ID, name and category from its latest record."""
    products = cleaning.get_latest_product_variants(raw_lines, *by)
    return get_latest_records(
        products.withColumn("product_key", keys.product_key(col("product_id"))),
        "product_key",
        *by,
    )


def calendar_rows(raw_sales: DataFrame, zones: DataFrame, *by: str) -> DataFrame:
    """Return one row per UTC minute and time zone that has sales, with the local time of the earliest sale."""
    sales = cleaning.accepted_sales(raw_sales).withColumn(
        "location_name", clean_text(col("location_name"))
    )
    minutes = (
        cleaning.with_time_zone(sales, zones)
        .groupBy(keys.calendar_key(col("ts_utc")).alias("calendar_key"), "tz", *by)
        .agg(F.min("ts_utc").alias("ts_utc"))
    )
    return cleaning.with_calendar(minutes)


def sale_rows(raw_sales: DataFrame, *by: str) -> DataFrame:
    """Return the latest record for each sale with its dimension keys."""
    records = cleaning.clean_sale_values(
        cleaning.accepted_sales(raw_sales)
    ).withColumns(
        {
            "calendar_key": keys.calendar_key(col("ts_utc")),
            "location_id": keys.location_id(col("location_name")),
            "store_key": keys.store_key(col("location_name")),
            "staff_key": keys.staff_key(col("staff_id")),
            "utc_month": month_start("ts_utc"),
        }
    )
    return get_latest_records(records, "sale_id", *by)


def build_line_rows(raw_lines: DataFrame, *by: str) -> DataFrame:
    """Return the latest record for each line item with its product key."""
    records = cleaning.clean_line_values(cleaning.accepted_lines(raw_lines))
    return get_latest_records(
        records.withColumn("product_key", keys.product_key(col("product_id"))),
        "line_item_id",
        *by,
    )


def build_sale_tables(
    raw_sales: DataFrame, zones: DataFrame, *by: str
) -> dict[Table, DataFrame]:
    """Build rows for the tables derived from sale records.

    The query plans are built concurrently, since planning a small batch takes about as long as running it.
    """
    builders = {
        FACT_SALES: partial(sale_rows, raw_sales, *by),
        DIM_CALENDAR: partial(calendar_rows, raw_sales, zones, *by),
        DIM_LOCATION: partial(location_rows, raw_sales, zones, *by),
        DIM_STAFF: partial(staff_rows, raw_sales, *by),
        STORE_TIME_ZONES: partial(clock_rows, raw_sales, zones, *by),
    }
    return dict(
        zip(builders, run_concurrently(raw_sales.sparkSession, builders.values()))
    )


def line_tables(raw_lines: DataFrame, *by: str) -> dict[Table, DataFrame]:
    """Build rows for the two tables derived from line item records."""
    return {
        FACT_LINE_ITEMS: build_line_rows(raw_lines, *by),
        DIM_PRODUCT: build_product_rows(raw_lines, *by),
    }
