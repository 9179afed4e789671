"""Checkout activity reports: throughput and sales mix."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    weekday,
)

from tillhouse.functions import measures
from tillhouse.functions.times import weekday_name
from tillhouse.functions.values import zero_if_null

THROUGHPUT_METRICS = ("tickets", "voids", "discounts")

HOURS_PER_WEEK = 7 * 24


def filter_known_stores(sales: DataFrame) -> DataFrame:
    """Keep the sales with a non-null ``location_name``."""
    return sales.filter(col("location_name").isNotNull())


def tickets_by_order_type(sales: DataFrame) -> DataFrame:
    """Count tickets per non-null order type."""
    return (
        sales.filter(col("order_type").isNotNull())
        .groupBy("order_type")
        .agg(measures.tickets())
    )


def compute_sales_mix(sales: DataFrame, label_col: str, *group_cols: str) -> DataFrame:
    """Compute tickets, net sales and ticket share per ``label_col`` value in each group. Null labels become ``Unknown``."""
    totals = (
        sales.fillna({label_col: "Unknown"})
        .groupBy(*group_cols, label_col)
        .agg(measures.tickets(), measures.net_sales())
    )
    return totals.withColumn(
        "ticket_share",
        col("tickets") / F.sum("tickets").over(Window.partitionBy(*group_cols)),
    )


def compute_throughput(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Count total, voided and discounted tickets per group."""
    return sales.groupBy(*group_cols).agg(
        measures.tickets(), measures.count_voids(), measures.count_discounts()
    )


def hourly_counts(sales: DataFrame) -> DataFrame:
    """Apply :func:`compute_throughput` per local hour and unpivot to one row per hour and ``metric``."""
    return compute_throughput(sales, "hour").unpivot(
        "hour", THROUGHPUT_METRICS, "metric", "count"
    )


def weekly_heatmap(sales: DataFrame) -> DataFrame:
    """Apply :func:`compute_throughput` per store and hour of the week, including hours with no sales."""
    with_hour_of_week = filter_known_stores(sales).withColumn(
        "slot", weekday("date") * 24 + col("hour")
    )
    metrics_by_hour = map_from_entries(
        collect_list(struct("slot", struct(*THROUGHPUT_METRICS)))
    )
    hour_of_week = col("slot")
    metrics = col("week")[hour_of_week]
    return (
        compute_throughput(with_hour_of_week, "location_name", "slot")
        .groupBy("location_name")
        .agg(metrics_by_hour.alias("week"), F.sum("tickets").alias("store_tickets"))
        .withColumn("slot", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))))
        .select(
            "location_name",
            weekday_name((hour_of_week / 24).cast("int")).alias("day_of_week"),
            (hour_of_week % 24).alias("hour"),
            *(zero_if_null(metrics[name]).alias(name) for name in THROUGHPUT_METRICS),
            (metrics["voids"] / metrics["tickets"]).alias("void_rate"),
            (zero_if_null(metrics["tickets"]) / col("store_tickets")).alias(
                "ticket_share"
            ),
        )
    )
