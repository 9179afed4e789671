"""The eleven headline KPIs, including the week-over-week comparison.

Tickets are scanned once and pre-aggregated by date, store, order type and daypart. Both the
selected period and the prior period are derived from those aggregates.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, lit, when

from tillhouse.functions import measures
from tillhouse.functions.money import cents_sum, exact_sum
from tillhouse.functions.values import zero_if_null, percent_change, safe_divide
from tillhouse.operators.frames import alias_columns, union_all
from tillhouse.operators.joins import lookup
from tillhouse.reports import saved_filters
from tillhouse.reports.selection import default_selection
from tillhouse.storage.scratch import materialize, materialize_all

# Prior-week sales are included only if their value in each of these columns also occurs in the selected sales.
LIKE_FOR_LIKE_KEY = ("location_name", "order_type", "daypart")

# The ticket columns required for the KPIs, and the additive measures stored in the aggregates.
TICKET_VALUE_COLUMNS = (
    "total",
    "subtotal",
    "discount_amount",
    "discount_rate",
    "number_of_items",
    "voided",
    "refunded",
)
COUNT_COLUMNS = ("tickets", "discounts", "voids", "refunds", "stated_units", "units")
AMOUNT_COLUMNS = ("net_sales", "promo_net", "plain_net", "subtotal", "discount_amount")


def with_units(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``units``, the summed quantity of each ticket's lines."""
    return sales.join(
        lines.groupBy("sale_id").agg(F.sum("quantity").alias("units")),
        "sale_id",
        "left",
    )


def _aggregate_measures(grouped: GroupedData, *extra_aggs: Column) -> DataFrame:
    net_total = measures.null_if_voided("total")
    is_discounted = measures.is_discounted()
    return grouped.agg(
        measures.tickets(),
        measures.count_discounts(),
        measures.count_voids(),
        measures.count_refunds(),
        zero_if_null(F.sum(measures.null_if_voided("number_of_items"))).alias(
            "stated_units"
        ),
        zero_if_null(F.sum("units")).alias("units"),
        exact_sum(net_total).alias("net_sales"),
        exact_sum(when(is_discounted, net_total)).alias("promo_net"),
        exact_sum(when(~is_discounted, net_total)).alias("plain_net"),
        exact_sum("subtotal").alias("subtotal"),
        exact_sum("discount_amount").alias("discount_amount"),
        *extra_aggs,
    )


def aggregate_tickets(sales: DataFrame, *by: str) -> DataFrame:
    """Compute :data:`COUNT_COLUMNS` and unrounded :data:`AMOUNT_COLUMNS` per group. Requires a ``units`` column."""
    return _aggregate_measures(sales.groupBy(*by))


def aggregate_net_sales(sales: DataFrame) -> DataFrame:
    """Sum unrounded net sales by date and :data:`LIKE_FOR_LIKE_KEY`. The prior period needs no other measure."""
    return sales.groupBy("date", *LIKE_FOR_LIKE_KEY).agg(
        exact_sum(measures.null_if_voided("total")).alias("net_sales")
    )


def kpi_expressions() -> dict[str, Column]:
    """Return the KPI expressions over rounded sums and ``net_prev``.

    If line quantities sum to zero, ``items_per_ticket`` falls back to the item count recorded on the tickets.
    """
    net_sales = col("net_sales")
    tickets = col("tickets")
    units = col("units")
    return {
        "net_sales": net_sales,
        "net_prev": col("net_prev"),
        "pct_change": percent_change(net_sales, col("net_prev")),
        "tickets": tickets,
        "aov": net_sales / tickets,
        "items_per_ticket": when(units == 0, col("stated_units")).otherwise(units)
        / tickets,
        "discount_rate": safe_divide("discount_amount", "subtotal"),
        "aov_promo": safe_divide("promo_net", "discounts"),
        "aov_no_promo": safe_divide("plain_net", tickets - col("discounts")),
        "void_rate": col("voids") / tickets,
        "refund_rate": col("refunds") / tickets,
    }


def _combine_comparable_periods(
    selected_period: DataFrame, prior_period: DataFrame, by: str
) -> DataFrame:
    """Union the selected period's aggregates with each group's like-for-like prior net sales, as ``net_prev``."""
    for column in LIKE_FOR_LIKE_KEY:
        if column != by:
            prior_period = lookup(
                prior_period,
                selected_period.select(by, column).distinct(),
                by,
                column,
                how="left_semi",
            )
    return union_all(
        [selected_period, prior_period.select(by, col("net_sales").alias("net_prev"))]
    )


def compute_headline_kpis(
    selected_period: DataFrame, units: DataFrame, prior_period: DataFrame
) -> DataFrame:
    """Compute the KPIs for each ``filter_id`` in ``selected_period``, using its ``units`` and prior-week aggregates."""
    partial_aggs = union_all(
        [
            _combine_comparable_periods(selected_period, prior_period, "filter_id"),
            units.select("filter_id", "units"),
        ]
    )
    totals = partial_aggs.groupBy("filter_id").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        *(cents_sum(name).alias(name) for name in (*AMOUNT_COLUMNS, "net_prev")),
    )
    return totals.select("filter_id", *alias_columns(kpi_expressions()))


def aggregate_tickets_by_filter(sales: DataFrame) -> DataFrame:
    """Apply :func:`aggregate_tickets` to each filter's selected tickets.

    ``units`` is zero here because it depends on the filter and is summed separately from the items.
    """
    return aggregate_tickets(
        sales.withColumn("units", lit(0)), "filter_id", *LIKE_FOR_LIKE_KEY
    )


def aggregate_tickets_with_hourly(sales: DataFrame) -> DataFrame:
    """Compute :func:`aggregate_tickets_by_filter` plus aggregates by filter, date and hour in a single pass.

    Hourly rows are flagged with ``is_hour``. Separate grouping sets are used because grouping by all the
    columns at once would produce nearly one row per ticket.
    """
    grouping_sets = [["filter_id", *LIKE_FOR_LIKE_KEY], ["filter_id", "date", "hour"]]
    grouped = sales.withColumn("units", lit(0)).groupingSets(
        grouping_sets, "filter_id", *LIKE_FOR_LIKE_KEY, "date", "hour"
    )
    return _aggregate_measures(grouped, (grouping("hour") == 0).alias("is_hour"))


def _sum_units(items: DataFrame) -> DataFrame:
    return items.groupBy("filter_id").agg(F.sum("quantity").alias("units"))


def compute_default_kpis(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the KPIs for the dashboard's default selection. Only lines of the selected tickets are aggregated."""
    # A correction can change a ticket's date, so apply the date filter to the current sales, not the source records.
    sales = materialize(
        sales.select(
            lit(0).alias("filter_id"),
            "sale_id",
            "date",
            *LIKE_FOR_LIKE_KEY,
            *TICKET_VALUE_COLUMNS,
        )
    )
    selection = default_selection(sales)
    selected_sales = materialize(selection.restrict(sales))
    selected_lines = lines.select("sale_id", "quantity").join(
        selected_sales.select("sale_id", "filter_id"), "sale_id"
    )
    prior_period = aggregate_net_sales(selection.week_before(sales)).withColumn(
        "filter_id", lit(0)
    )
    return compute_headline_kpis(
        aggregate_tickets_by_filter(selected_sales),
        _sum_units(selected_lines),
        prior_period,
    ).drop("filter_id")


def compute_kpis_by_filter(
    sales: DataFrame, items: DataFrame, filters: DataFrame
) -> DataFrame:
    """Compute the KPIs for each saved filter that matches at least one sale."""
    sales, items = materialize_all(
        sales.select(
            "sale_id", "date", "staff_id", *LIKE_FOR_LIKE_KEY, *TICKET_VALUE_COLUMNS
        ),
        items.select("sale_id", "category", "quantity"),
    )
    selected_period, units, prior_period = materialize_all(
        aggregate_tickets_by_filter(
            saved_filters.sales_by_filter(sales, items, filters)
        ),
        _sum_units(saved_filters.items_by_filter(sales, items, filters)),
        saved_filters.week_before(aggregate_net_sales(sales), filters),
    )
    return compute_headline_kpis(selected_period, units, prior_period)


def same_store_comparison(sales: DataFrame) -> DataFrame:
    """Compare each store's net sales over the latest seven days of data with its like-for-like prior-week sales."""
    daily_net_sales = materialize(aggregate_net_sales(sales))
    selection = default_selection(daily_net_sales)
    selected_period = selection.restrict(daily_net_sales).dropna(
        subset=["location_name", "order_type"]
    )
    return (
        _combine_comparable_periods(
            selected_period, selection.week_before(daily_net_sales), "location_name"
        )
        .groupBy("location_name")
        .agg(
            cents_sum("net_sales").alias("net_sales"),
            cents_sum("net_prev").alias("net_prev"),
        )
        .withColumn("pct_change", percent_change(col("net_sales"), col("net_prev")))
    )
