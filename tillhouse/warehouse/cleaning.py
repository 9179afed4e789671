"""Validation, cleaning and deduplication of raw export records.

A sale record is *accepted* if it has an id and a parseable timestamp; a line record only needs an id.
The *current* sale or line is the last accepted record to arrive for its id, and fully replaces earlier
versions. Deduplication runs before cleaning, so resent records are cheap to process, and
column pruning lets Spark skip reading and cleaning columns that the caller does not use.

Every job uses the same few hundred expressions, so they are cached per process.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, struct, when, xxhash64

from tillhouse.functions import money, times
from tillhouse.functions.text import (
    clean_id,
    clean_id_or_empty,
    clean_text,
    is_not_blank,
)
from tillhouse.functions.values import (
    is_set,
    zero_if_null,
    read_count,
    read_number,
    read_quantity,
)
from tillhouse.operators.frames import evaluate_once, repartition_small_scan
from tillhouse.operators.rows import ARRIVAL_ORDER, RECORD_KEY, get_latest_records
from tillhouse.sources.tables import ID_COLUMNS, LINE_ITEMS, SALES

SALE_TEXT_COLUMNS = (
    "location_name",
    "order_type",
    "tender",
    "customer_type",
    "promo_code",
)
SALE_AMOUNT_COLUMNS = ("subtotal", "discount_amount", "tax_amount", "total")
SALE_FLAG_COLUMNS = ("voided", "refunded")
TAX_COLUMNS = ("tax_excise", "tax_local", "tax_state")
PRODUCT_COLUMNS = ("product_id", "product_name", "category")
LINE_AMOUNT_COLUMNS = ("unit_price", "total", "discount")


@cache
def _record_id_expr(source: str) -> Column:
    return clean_id_or_empty(col(ID_COLUMNS[source]))


@cache
def _utc_timestamp_expr() -> Column:
    return times.read_instant(col("ts"))


@cache
def _sale_cleaning_exprs() -> dict[str, Column]:
    return {
        **{name: clean_text(col(name)) for name in SALE_TEXT_COLUMNS},
        **{
            name: zero_if_null(read_number(col(name)))
            for name in SALE_AMOUNT_COLUMNS + TAX_COLUMNS
        },
        **{name: is_set(col(name)) for name in SALE_FLAG_COLUMNS},
        "staff_id": clean_id(col("staff_id")),
        "number_of_items": zero_if_null(read_count(col("number_of_items"))),
    }


@cache
def _sale_metric_exprs() -> dict[str, Column]:
    return {
        "total": money.signed_total(col("total"), col("refunded")),
        "discount_rate": money.discount_rate(col("discount_amount"), col("subtotal")),
    }


@cache
def _product_cleaning_exprs() -> dict[str, Column]:
    product_id = col("product_id")
    name = col("product_name")
    return {
        "product_id": clean_id_or_empty(
            when(is_not_blank(product_id), product_id).otherwise(name)
        ),
        "product_name": clean_text(name),
        "category": clean_text(col("category")),
    }


@cache
def _line_cleaning_exprs() -> dict[str, Column]:
    return {
        **_product_cleaning_exprs(),
        **{name: zero_if_null(read_number(col(name))) for name in LINE_AMOUNT_COLUMNS},
        "sale_id": clean_id(col("sale_id")),
        "quantity": zero_if_null(read_quantity(col("quantity"))),
        "unit_cost": read_number(col("unit_cost")),
    }


@cache
def _calendar_exprs() -> dict[str, Column]:
    return times.calendar_columns(col("ts_local"))


def repartition_by_id(raw: DataFrame, source: str) -> DataFrame:
    """Repartition a small raw scan across cores by record id, so deduplication needs no further shuffle."""
    return repartition_small_scan(raw, _record_id_expr(source))


def _filter_and_clean_ids(raw: DataFrame, source: str) -> DataFrame:
    return raw.filter(is_not_blank(col(ID_COLUMNS[source]))).withColumn(
        ID_COLUMNS[source], _record_id_expr(source)
    )


def _with_utc_timestamp(raw: DataFrame) -> DataFrame:
    return (
        raw
        if "ts_utc" in raw.columns
        else raw.withColumn("ts_utc", evaluate_once(_utc_timestamp_expr()))
    )


def accepted_sales(raw: DataFrame) -> DataFrame:
    """Return accepted sale records with a cleaned ``sale_id`` and ``ts_utc``. Other columns are left raw."""
    return _with_utc_timestamp(_filter_and_clean_ids(raw, SALES)).filter(
        col("ts_utc").isNotNull()
    )


def accepted_lines(raw: DataFrame) -> DataFrame:
    """Return accepted line records with a cleaned ``line_item_id``. Other columns are left raw."""
    return _filter_and_clean_ids(raw, LINE_ITEMS)


def rejection_reason(source: str, is_timed: bool = False) -> Column:
    """Return a raw record's rejection reason, or null if accepted. Set ``is_timed`` if ``ts_utc`` already exists."""
    reason = when(~is_not_blank(col(ID_COLUMNS[source])), "missing_id")
    if source == SALES:
        ts_utc = col("ts_utc") if is_timed else _utc_timestamp_expr()
        return reason.when(~is_not_blank(col("ts")), "missing_time").when(
            ts_utc.isNull(), "bad_time"
        )
    return reason


def get_rejected_records(raw: DataFrame, source: str) -> DataFrame:
    """Return deduplicated rejected records with their raw values and a ``reason`` column."""
    return (
        raw.withColumn("reason", rejection_reason(source))
        .dropna(subset="reason")
        .dropDuplicates(list(RECORD_KEY))
    )


def validate_records(raw: DataFrame, source: str, *columns: str) -> DataFrame:
    """Validate and project raw records so that a load can stage them once for all target tables.

    Selects ``columns``, replacing ``ts`` with ``ts_utc``. Functions in this module accept the result as raw input.
    ``rejected`` is a struct of the full record and its ``reason`` for rejected records, and null otherwise.
    """
    records = _with_utc_timestamp(raw) if source == SALES else raw
    reason = rejection_reason(source, is_timed=True)
    rejected = when(reason.isNotNull(), struct(*raw.columns, reason.alias("reason")))
    return records.select(
        *("ts_utc" if name == "ts" else name for name in columns),
        rejected.alias("rejected")
    )


def _apply_cleaning_exprs(rows: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    return rows.withColumns(
        {name: exprs[name] for name in rows.columns if name in exprs}
    )


def clean_sale_values(rows: DataFrame) -> DataFrame:
    """Clean sale columns except id and timestamp. Invalid numbers become 0, invalid flags false, refunds negative."""
    return _apply_cleaning_exprs(rows, _sale_cleaning_exprs()).withColumns(
        _sale_metric_exprs()
    )


def clean_product(rows: DataFrame) -> DataFrame:
    """Clean the product id, name and category. The id falls back to the name, then to an empty string."""
    return rows.withColumns(_product_cleaning_exprs())


def clean_line_values(rows: DataFrame) -> DataFrame:
    """Clean line item columns except the id. Invalid numbers become 0, or null for ``unit_cost``."""
    return _apply_cleaning_exprs(rows, _line_cleaning_exprs())


def clean_sales(raw: DataFrame) -> DataFrame:
    """Clean all sale records, including those that fail validation."""
    return clean_sale_values(
        raw.withColumns(
            {"sale_id": clean_id(col("sale_id")), "ts_utc": _utc_timestamp_expr()}
        )
    )


def typed_lines(raw: DataFrame) -> DataFrame:
    """Clean all line records, including those that fail validation."""
    return clean_line_values(
        raw.withColumn("line_item_id", clean_id(col("line_item_id")))
    )


def get_current_sales(raw: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest accepted record, cleaned, for each ``sale_id`` and any ``extra_keys``."""
    return clean_sale_values(
        get_latest_records(accepted_sales(raw), "sale_id", *extra_keys)
    )


def get_current_lines(raw: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest accepted record, cleaned, for each ``line_item_id`` and any ``extra_keys``."""
    return clean_line_values(
        get_latest_records(accepted_lines(raw), "line_item_id", *extra_keys)
    )


def get_latest_product_variants(raw: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest record, cleaned, for each raw combination of product id and name.

    These always include each product's latest record, and leave far fewer rows to clean than the full set of lines.
    """
    # Names often share a prefix. Sorting by a hash first avoids most string comparisons.
    hashed = accepted_lines(raw).withColumn(
        "spelling", xxhash64("product_id", "product_name")
    )
    latest_variants = get_latest_records(
        hashed, "spelling", "product_id", "product_name", *extra_keys
    )
    return clean_product(
        latest_variants.select(*PRODUCT_COLUMNS, *ARRIVAL_ORDER, *extra_keys)
    )


def get_current_products(raw: DataFrame) -> DataFrame:
    """Return each product with the name and category from its latest accepted line record, even if null."""
    return get_latest_records(get_latest_product_variants(raw), "product_id")


def with_time_zone(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``tz``, the time zone of ``location_name``. Unlisted stores and invalid zone names get the default."""
    valid_zones = zones.filter(times.is_zone(col("tz")))
    joined = rows.join(
        valid_zones, lower("location_name") == col("location_key"), "left"
    ).drop("location_key")
    return joined.fillna({"tz": times.DEFAULT_ZONE})


def with_calendar(rows: DataFrame) -> DataFrame:
    """Add ``ts_local``, ``date``, ``hour``, ``day_of_week`` and ``daypart`` from ``ts_utc`` and ``tz``."""
    return rows.withColumn(
        "ts_local", evaluate_once(times.to_local_time(col("ts_utc"), col("tz")))
    ).withColumns(_calendar_exprs())


def with_store_local_time(sales: DataFrame, zones: DataFrame) -> DataFrame:
    """Add each sale's time zone and store-local calendar columns."""
    return with_calendar(with_time_zone(sales, zones))
