"""Timeliness checks for sales: arrival delays, implausible timestamps and missing dates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    lag,
    lit,
    make_dt_interval,
    when,
)

from tillhouse.operators.rows import ARRIVAL_ORDER, get_first_per_key
from tillhouse.reports.activity import filter_known_stores, compute_sales_mix

# Maximum days from sale to arrival for each delay bucket. Longer delays are classified as "later".
DELAY_BUCKETS = {
    "before_sale": 0,
    "within_a_day": 1,
    "within_a_week": 7,
    "within_30_days": 30,
}

# A sale dated more than this many days before its export is attributed to a till clock reset.
CLOCK_RESET_DAYS = 365


def _arrived_within(days: int) -> Column:
    return col("landed_at") <= col("ts_utc") + make_dt_interval(days=lit(days))


def summarize_arrival_delays(records: DataFrame) -> DataFrame:
    """Aggregate tickets and net sales by store and ``delay`` bucket, using each ticket's first record.

    Tickets affected by a till clock reset are classified as ``clock_reset`` rather than late.
    """
    bucket_cases = (
        when(_arrived_within(days), name) for name, days in DELAY_BUCKETS.items()
    )
    delay = coalesce(*bucket_cases, _invalid_time_reason(), lit("later"))
    first_records = get_first_per_key(
        records, ["sale_id"], [asc(name) for name in ARRIVAL_ORDER]
    )
    return compute_sales_mix(
        first_records.withColumn("delay", delay), "delay", "location_name"
    )


def _invalid_time_reason() -> Column:
    is_after_arrival = col("ts_utc") > col("landed_at")
    return when(is_after_arrival, "after_arrival").when(
        ~_arrived_within(CLOCK_RESET_DAYS), "clock_reset"
    )


def filter_plausible_times(sales: DataFrame) -> DataFrame:
    """Exclude sales that are dated after their export arrived or are affected by a clock reset."""
    return sales.filter(_invalid_time_reason().isNull())


def find_implausible_times(sales: DataFrame) -> DataFrame:
    """Find tickets dated after their export arrived or more than a year before it, with the ``reason``."""
    with_reason = sales.select(
        "sale_id",
        "location_name",
        "ts_utc",
        "landed_at",
        _invalid_time_reason().alias("reason"),
    )
    return with_reason.filter(col("reason").isNotNull())


def find_trading_gaps(sales: DataFrame) -> DataFrame:
    """Find local date ranges with no sales between each store's first and last sale, ignoring implausible timestamps."""
    previous_date = lag("date").over(
        Window.partitionBy("location_name").orderBy("date")
    )
    return (
        filter_known_stores(filter_plausible_times(sales))
        .select("location_name", "date")
        .distinct()
        .select(
            "location_name",
            date_add(previous_date, 1).alias("first_missing"),
            date_sub("date", 1).alias("last_missing"),
            (datediff("date", previous_date) - 1).alias("days"),
        )
        .filter(col("days") > 0)
    )
