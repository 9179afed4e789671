"""Streaming tables derived from sale records only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.measures import is_discounted, null_if_voided
from tillhouse.functions.money import cents_sum
from tillhouse.reports.activity import filter_known_stores
from tillhouse.reports.exceptions import spike_alerts
from tillhouse.reports.trends import STORE_DAY_KEY
from tillhouse.sources.tables import SALES
from tillhouse.storage.tables import Table, Transaction
from tillhouse.streaming import state
from tillhouse.streaming.state import accumulate, merge_timed_sales, refresh_report
from tillhouse.warehouse import star
from tillhouse.warehouse.cleaning import repartition_by_id
from tillhouse.warehouse.loading import build_quarantine_rows

DAILY_SUMS = Table(
    "daily_sums",
    f"location_name STRING, date DATE, tickets BIGINT, {state.RUNNING_AMOUNT_SCHEMA}",
    key=(*STORE_DAY_KEY, "scale"),
)
DAILY_COUNTS = Table(
    "daily_counts",
    "location_name STRING, date DATE, tickets BIGINT, voids BIGINT, refunds BIGINT",
    key=STORE_DAY_KEY,
)
DAILY_SALES = Table(
    "daily_sales",
    "location_name STRING, date DATE, tickets BIGINT, net_sales DOUBLE, aov DOUBLE",
    key=STORE_DAY_KEY,
)
HOURLY_THROUGHPUT = Table(
    "hourly_throughput",
    "location_name STRING, date DATE, hour INT, tickets BIGINT, voids BIGINT, discounts BIGINT",
    key=(*STORE_DAY_KEY, "hour"),
)
SPIKE_ALERTS = Table(
    "spike_alerts",
    "location_name STRING, date DATE, metric STRING, tickets BIGINT, flagged BIGINT, rate DOUBLE, median_rate DOUBLE",
    key=(*STORE_DAY_KEY, "metric"),
)
TABLES = (
    state.TIMED_SALES,
    DAILY_SUMS,
    DAILY_COUNTS,
    DAILY_SALES,
    HOURLY_THROUGHPUT,
    SPIKE_ALERTS,
)


def update_sales_fact(transaction: Transaction, batch: DataFrame) -> None:
    """Upsert sale records into the warehouse's sales fact table."""
    transaction.upsert_all(
        {
            star.FACT_SALES: star.sale_rows(repartition_by_id(batch, SALES)),
            **build_quarantine_rows(batch, SALES),
        }
    )


def _merge_and_get_amount_deltas(
    transaction: Transaction, batch: DataFrame, zones: DataFrame
) -> DataFrame:
    """Upsert sale records and return each ticket's old and new versions with their contributions to store totals."""
    return filter_known_stores(
        merge_timed_sales(transaction, batch, zones)
    ).withColumns(
        {
            "tickets": lit(1),
            "voids": col("voided").cast("int"),
            "refunds": col("refunded").cast("int"),
            "discounts": is_discounted().cast("int"),
            **state.as_running_amount(null_if_voided("total")),
        }
    )


def _aggregate_daily_sales(sums: DataFrame) -> DataFrame:
    agg_exprs = F.sum("tickets").alias("tickets"), cents_sum(
        state.running_amount_to_dollars()
    ).alias("net_sales")
    return (
        sums.groupBy(*STORE_DAY_KEY)
        .agg(*agg_exprs)
        .withColumn("aov", col("net_sales") / col("tickets"))
    )


def update_daily_sales(
    transaction: Transaction, batch: DataFrame, zones: DataFrame
) -> None:
    """Incrementally update :data:`DAILY_SALES`."""
    daily_changes = accumulate(
        transaction, DAILY_SUMS, _merge_and_get_amount_deltas(transaction, batch, zones)
    )
    refresh_report(
        transaction,
        DAILY_SALES,
        daily_changes.select(*STORE_DAY_KEY),
        _aggregate_daily_sales,
        DAILY_SUMS,
    )


def update_hourly_throughput(
    transaction: Transaction, batch: DataFrame, zones: DataFrame
) -> None:
    """Incrementally update :data:`HOURLY_THROUGHPUT`."""
    accumulate(
        transaction,
        HOURLY_THROUGHPUT,
        _merge_and_get_amount_deltas(transaction, batch, zones),
    )


def update_spike_alerts(
    transaction: Transaction, batch: DataFrame, zones: DataFrame
) -> None:
    """Recompute :data:`SPIKE_ALERTS` for all days of each affected store, since one day can shift its median."""
    daily_changes = accumulate(
        transaction,
        DAILY_COUNTS,
        _merge_and_get_amount_deltas(transaction, batch, zones),
    )
    refresh_report(
        transaction,
        SPIKE_ALERTS,
        daily_changes.select("location_name"),
        spike_alerts,
        DAILY_COUNTS,
    )
