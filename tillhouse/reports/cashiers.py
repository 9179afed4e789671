"""Cashier metrics compared with store baselines. Cashiers are identified only by their pseudonymous key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, try_divide

from tillhouse.functions import keys, measures
from tillhouse.functions.chance import binomial_tail
from tillhouse.operators.frames import (
    alias_columns,
    evaluate_once,
    with_global_aggregates,
)
from tillhouse.operators.joins import lookup
from tillhouse.reports.activity import filter_known_stores
from tillhouse.reports.exceptions import METRICS
from tillhouse.storage.scratch import materialize

# Family-wise error rate: the probability of falsely flagging any cashier in the chain as an outlier.
SIGNIFICANCE_LEVEL = 0.05

_CASHIER_KEY = ("location_name", "staff_key")


def _aggregate_with_store_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales per known store and cashier, adding ``store_tickets``, ``store_voids`` and ``store_refunds``."""
    cashiers = materialize(
        filter_known_stores(sales)
        .groupBy("location_name", keys.staff_key(col("staff_id")).alias("staff_key"))
        .agg(
            measures.tickets(),
            measures.net_sales(),
            measures.count_voids(),
            measures.count_refunds(),
            measures.count_discounts(),
        )
    )
    store_totals = [
        F.sum(name).alias(f"store_{name}") for name in ("tickets", "voids", "refunds")
    ]
    return lookup(
        cashiers, cashiers.groupBy("location_name").agg(*store_totals), "location_name"
    )


def build_scorecard(sales: DataFrame) -> DataFrame:
    """Compute metrics per store and cashier, alongside the store's void and refund rates."""
    tickets = col("tickets")
    store_tickets = col("store_tickets")
    rates = {
        "aov": col("net_sales") / tickets,
        "void_rate": col("voids") / tickets,
        "refund_rate": col("refunds") / tickets,
        "discounted_share": col("discounts") / tickets,
        "store_void_rate": col("store_voids") / store_tickets,
        "store_refund_rate": col("store_refunds") / store_tickets,
    }
    return _aggregate_with_store_totals(sales).select(
        *_CASHIER_KEY, "tickets", "net_sales", *alias_columns(rates)
    )


def find_outliers(
    sales: DataFrame, significance_level: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Find cashiers whose void or refund rate is significantly higher than that of their colleagues.

    ``p_value`` comes from a one-sided exact binomial test against the store's rate. A Bonferroni correction is
    applied across all cashiers and both metrics. An outlier must have at least two flagged tickets.
    """
    tickets = col("tickets")
    store_tickets = col("store_tickets")
    flagged = col("flagged")

    def build_metric_counts(metric: str) -> Column:
        cashier_count = col(f"{metric}s").alias("flagged")
        store_count = col(f"store_{metric}s").alias("store_flagged")
        return struct(lit(metric).alias("metric"), cashier_count, store_count)

    rates = {
        "rate": flagged / tickets,
        "others_rate": try_divide(
            col("store_flagged") - flagged, store_tickets - tickets
        ),
    }
    return (
        with_global_aggregates(
            _aggregate_with_store_totals(sales), tests=len(METRICS) * count("*")
        )
        .select("*", inline(array(*map(build_metric_counts, METRICS))))
        .withColumns(rates)
        .filter((flagged > 1) & (col("rate") > col("others_rate")))
        .withColumn(
            "p_value",
            evaluate_once(
                binomial_tail(flagged, tickets, col("store_flagged") / store_tickets)
            ),
        )
        .filter(col("p_value") * col("tests") < significance_level)
        .select(*_CASHIER_KEY, "metric", "tickets", "flagged", *rates, "p_value")
    )
