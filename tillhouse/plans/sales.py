"""Ticket-level jobs: tenders, hourly activity, cashiers, promotions, taxes and trends."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.inputs import Exports
from tillhouse.reports import (
    activity,
    cashiers,
    compliance,
    discounts,
    estimates,
    trends,
)
from tillhouse.storage.tables import TableSet


def tender_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per order type, used as a proxy because not every export includes the tender."""
    return activity.tickets_by_order_type(Exports(spark, data_dir).sales)


def payment_mix_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tickets and net sales by store and actual tender, such as cash or debit."""
    return activity.compute_sales_mix(
        activity.filter_known_stores(Exports(spark, data_dir).sales),
        "tender",
        "location_name",
    )


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets, voids and discounts by local hour, in long format for charting."""
    return activity.hourly_counts(Exports(spark, data_dir).local_sales)


def store_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput by store, weekday and hour to help schedule staffing and training."""
    return activity.weekly_heatmap(Exports(spark, data_dir).local_sales)


def cashier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, voids, refunds and discounts per pseudonymized cashier, with store rates for comparison."""
    return cashiers.build_scorecard(Exports(spark, data_dir).sales)


def aov_promo_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average order value of tickets with and without a discount."""
    return discounts.promo_split(Exports(spark, data_dir).sales)


def top_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten promotions by total discount."""
    return discounts.rank_promotions_by_discount(Exports(spark, data_dir).sales)


def tickets_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize adult-use, medical and other tickets per store and day."""
    return activity.compute_sales_mix(
        Exports(spark, data_dir).local_sales, "customer_type", "location_name", "date"
    )


def tax_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum excise, local and state tax per store and day."""
    return compliance.daily_taxes(Exports(spark, data_dir).local_sales)


def issues_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tickets that need review: negative totals, unreconciled amounts and refunds without line items."""
    exports = Exports(spark, data_dir)
    return compliance.issues(exports.local_sales, exports.lines)


def compliance_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each store's monthly regulatory summary: tickets by customer class, taxes by type and issue counts."""
    exports = Exports(spark, data_dir)
    return compliance.monthly_summary(exports.local_sales, exports.lines)


def store_daily_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish KPIs per store and day, with the previous week's value and a seven-day rolling total."""
    exports = Exports(spark, data_dir)
    daily_kpis = trends.daily_kpis(exports.local_sales, exports.lines)
    return TableSet(spark, output_dir).publish(trends.STORE_DAILY_KPIS, daily_kpis)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over month, store, order type and daypart, including all subtotals."""
    return trends.cube(Exports(spark, data_dir).local_sales)


def comparable_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chain's week-over-week same-store growth, excluding openings and closings."""
    return trends.comparable_growth(Exports(spark, data_dir).local_sales)


def approx_ticket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tickets per store and week, with totals, without deduplicating the exports."""
    return estimates.weekly_ticket_counts(Exports(spark, data_dir).local_records)


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of ticket value per store and chain-wide."""
    return estimates.ticket_quantiles(Exports(spark, data_dir).sales)
