"""Warehouse maintenance: table compaction and restatement after store time zone corrections."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    posexplode,
    struct,
    timestamp_seconds,
    when,
)

from tillhouse.functions.measures import null_if_voided
from tillhouse.functions.money import cents_sum
from tillhouse.functions.times import DEFAULT_ZONE, to_utc_ntz
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.session import run_concurrently
from tillhouse.storage.tables import Snapshot, Table, TableSet
from tillhouse.warehouse import cleaning, star, views

_STORE_DAYPART_KEY = ("location_name", "date", "daypart")


def compact_warehouse(
    warehouse: TableSet, num_buckets: int | None = None, others: Sequence[Table] = ()
) -> None:
    """Compact the star schema tables and ``others`` in one commit without changing any rows.

    ``num_buckets`` sets a new bucket count for the bucketed tables. Keys are unique, so the buckets are not skewed.
    """
    with warehouse.transaction() as transaction:
        tables = filter(
            transaction.exists, (*star.TABLES, star.STORE_TIME_ZONES, *others)
        )
        tasks = [
            partial(transaction.compact, table, num_buckets if table.bucketed else None)
            for table in tables
        ]
        run_concurrently(warehouse.spark, tasks)


def _rebuild_calendar(
    snapshot: Snapshot, raw_sales: DataFrame, zones: DataFrame
) -> DataFrame:
    """Rebuild the calendar from ``raw_sales``. Minutes found only in stored sales use the start of the minute."""
    store_zones = snapshot.read(star.STORE_TIME_ZONES).select("store_key", "tz")
    existing_sales = lookup(
        snapshot.read(star.FACT_SALES), store_zones, "store_key", how="left"
    ).fillna({"tz": DEFAULT_ZONE})
    key = star.DIM_CALENDAR.key
    minutes = union_all(
        [
            star.calendar_rows(raw_sales, zones).select(*key, "ts_utc"),
            existing_sales.select(*key),
        ]
    )
    earliest_ts = coalesce(
        F.min("ts_utc"), to_utc_ntz(timestamp_seconds(col("calendar_key") * 60))
    )
    return cleaning.with_calendar(
        minutes.groupBy(*key).agg(earliest_ts.alias("ts_utc"))
    )


def restate_time_zones(
    warehouse: TableSet, raw_sales: DataFrame, zones: DataFrame
) -> None:
    """Apply new time zones to all history in one commit, without rewriting fact tables, and publish the views.

    ``raw_sales`` holds the previously loaded records. They supply the calendar's second-level precision and the minutes
    that contain only superseded sales. Without them, every sale still gets its new local time at minute precision.
    """
    with warehouse.transaction() as transaction:
        for table in (star.DIM_LOCATION, star.STORE_TIME_ZONES):
            transaction.overwrite(
                table,
                cleaning.with_time_zone(transaction.read(table).drop("tz"), zones),
            )
        transaction.overwrite(
            star.DIM_CALENDAR, _rebuild_calendar(transaction, raw_sales, zones)
        )
    views.publish_views(transaction)


def diff_restated_sales(before: Snapshot, after: Snapshot) -> DataFrame:
    """Compare net sales for each store, date and daypart that :func:`restate_time_zones` moved sales into or out of."""
    group_key = struct(*_STORE_DAYPART_KEY)
    before_df = views.build_sales_view(before.read).select(
        "sale_id", group_key.alias("old")
    )
    after_df = views.build_sales_view(after.read).select(
        "sale_id", group_key.alias("new"), "total", "voided"
    )
    has_moved = col("old") != col("new")
    is_new = col("is_new") == 1

    def sum_net_sales(condition: Column) -> Column:
        return cents_sum(when(condition, null_if_voided("total")))

    return (
        before_df.join(after_df, "sale_id")
        .select("*", posexplode(array("old", "new")).alias("is_new", "cell"))
        .groupBy(*(f"cell.{name}" for name in _STORE_DAYPART_KEY))
        .agg(
            count_if(has_moved & is_new).alias("tickets_in"),
            count_if(has_moved & ~is_new).alias("tickets_out"),
            sum_net_sales(~is_new).alias("net_sales_before"),
            sum_net_sales(is_new).alias("net_sales_after"),
        )
        .filter("tickets_in + tickets_out > 0")
    )
