"""Sales trend reports. Windows run over one row per store and day or week, so the date range bounds partition size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping_id, unix_date, when

from tillhouse.functions import measures
from tillhouse.functions.money import cents, cents_sum, exact_sum
from tillhouse.functions.times import month_start, week_start
from tillhouse.functions.values import zero_if_null, percent_change
from tillhouse.reports import kpis
from tillhouse.reports.activity import filter_known_stores
from tillhouse.storage.tables import Table

STORE_DAY_KEY = ("location_name", "date")

STORE_DAILY_KPIS = Table(
    "store_daily_kpis",
    """location_name STRING, date DATE, tickets BIGINT, net_sales DOUBLE, aov DOUBLE, items_per_ticket DOUBLE,
       discount_rate DOUBLE, net_prev DOUBLE, pct_change DOUBLE, net_sales_7d DOUBLE""",
    key=STORE_DAY_KEY,
)

CUBE_DIMENSIONS = ("month", "location_name", "order_type", "daypart")


def _store_window_sum(amount_col: str, date_col: str, start: int, end: int) -> Column:
    """Sum an amount per store from ``start`` to ``end`` calendar days after the row's date; null if no rows match."""
    return F.sum(amount_col).over(
        Window.partitionBy("location_name")
        .orderBy(unix_date(date_col))
        .rangeBetween(start, end)
    )


def daily_kpis(sales: DataFrame, line_items: DataFrame) -> DataFrame:
    """Build :data:`STORE_DAILY_KPIS`: KPIs per store and day, net sales a week earlier and a rolling 7-day total."""
    return (
        kpis.aggregate_tickets(
            kpis.with_units(filter_known_stores(sales), line_items), *STORE_DAY_KEY
        )
        .withColumns({name: cents(name) for name in kpis.AMOUNT_COLUMNS})
        .withColumn(
            "net_prev", zero_if_null(_store_window_sum("net_sales", "date", -7, -7))
        )
        .withColumn(
            "net_sales_7d", cents(_store_window_sum("net_sales", "date", -6, 0))
        )
        .withColumns(kpis.kpi_expressions())
        .select(*STORE_DAILY_KPIS.columns)
    )


def cube(sales: DataFrame) -> DataFrame:
    """Aggregate sales over all subsets of :data:`CUBE_DIMENSIONS`. ``rolled_up`` is a bitmask of omitted dimensions.

    Tickets are pre-aggregated at the finest grain, so the cube's 16x row expansion applies only to the aggregates.
    """
    count_cols = ("tickets", "voids", "refunds")
    amount_cols = ("net_sales", "subtotal", "discount_amount")
    pre_aggregated = (
        sales.withColumns(
            {
                "month": month_start("date"),
                "net_sales": measures.null_if_voided("total"),
            }
        )
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            measures.tickets(),
            measures.count_voids(),
            measures.count_refunds(),
            *(exact_sum(name).alias(name) for name in amount_cols),
        )
    )
    totals = pre_aggregated.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *(F.sum(name).alias(name) for name in count_cols),
        *(cents_sum(name).alias(name) for name in amount_cols),
    )
    return totals.select("rolled_up", *CUBE_DIMENSIONS, *count_cols, *amount_cols)


def comparable_growth(sales: DataFrame) -> DataFrame:
    """Compute chain-wide weekly net sales, and same-store growth for stores that also traded the previous week."""
    return (
        filter_known_stores(sales)
        .groupBy("location_name", week_start("date").alias("week_start"))
        .agg(exact_sum(measures.null_if_voided("total")).alias("net"))
        .withColumn("previous", _store_window_sum("net", "week_start", -7, -7))
        .groupBy("week_start")
        .agg(
            count("*").alias("stores"),
            cents_sum("net").alias("net_sales"),
            count("previous").alias("comparable_stores"),
            cents_sum(when(col("previous").isNotNull(), col("net"))).alias(
                "comparable_net"
            ),
            cents_sum("previous").alias("comparable_prev"),
        )
        .withColumn(
            "pct_change", percent_change(col("comparable_net"), col("comparable_prev"))
        )
    )
