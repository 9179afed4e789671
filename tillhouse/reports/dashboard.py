"""Build all panels of the manager dashboard from a single warehouse snapshot."""

import datetime as dt
from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from tillhouse.functions.money import exact_sum
from tillhouse.operators.frames import union_all
from tillhouse.reports import activity, exceptions, kpis, products, saved_filters
from tillhouse.reports.selection import (
    DEFAULT_DAYS,
    DEFAULT_NON_NULL_COLUMNS,
    Selection,
    default_selection,
)
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import Stage
from tillhouse.storage.tables import Table, TableSet
from tillhouse.warehouse import star, views

PANELS = Table(
    "dashboard_panels",
    "panel STRING, item STRING, metric STRING, value DOUBLE",
    key=("panel", "item", "metric"),
)
SAVED_PANELS = Table(
    "saved_filter_panels",
    f"filter_id BIGINT, {PANELS.ddl}",
    key=("filter_id", *PANELS.key),
)


def _unpivot_panel(name: str, report: DataFrame, item: Sequence[str]) -> DataFrame:
    """Unpivot a per-filter report to long format. The ``item`` columns identify a row; all others are metrics."""
    label = (
        concat_ws("|", *(col(column).cast("string") for column in item))
        if item
        else lit("all")
    )
    metrics = [
        col(column).cast("double").alias(column)
        for column in report.drop("filter_id", *item).columns
    ]
    return report.unpivot(
        ["filter_id", lit(name).alias("panel"), label.alias("item")],
        metrics,
        "metric",
        "value",
    )


def _build_panels(
    sales: DataFrame, items: DataFrame, prior_period: DataFrame, stage: Stage
) -> DataFrame:
    """Build all panels for each ``filter_id``. The selected sales and items are each scanned once and pre-aggregated."""
    item_measures = exact_sum("total").alias("total"), F.sum("quantity").alias(
        "quantity"
    )
    aggregates = [
        kpis.aggregate_tickets_with_hourly(sales),
        items.groupBy("filter_id", "voided", *products.LABEL_COLUMNS).agg(
            *item_measures
        ),
        prior_period,
    ]
    ticket_aggs, items, prior_period = run_concurrently(
        sales.sparkSession, [partial(stage, df) for df in aggregates]
    )

    def sum_by(by: str, *columns: str) -> DataFrame:
        return (
            ticket_aggs.dropna(subset=by)
            .groupBy("filter_id", by)
            .agg(*(F.sum(name).alias(name) for name in columns))
        )

    headline_kpis = kpis.compute_headline_kpis(
        ticket_aggs.filter("NOT is_hour"),
        items.withColumnRenamed("quantity", "units"),
        prior_period,
    )
    daily_exceptions = exceptions.flag_spikes(
        sum_by("date", "tickets", "voids", "refunds"), "filter_id"
    )
    movers = products.rank_movers(items.filter(~col("voided")), by=["filter_id"])
    return union_all(
        [
            _unpivot_panel("kpi", headline_kpis, item=[]),
            _unpivot_panel(
                "tender_mix", sum_by("order_type", "tickets"), item=["order_type"]
            ),
            _unpivot_panel(
                "exceptions",
                daily_exceptions.drop("void_median", "refund_median"),
                item=["date"],
            ),
            _unpivot_panel(
                "hourly", sum_by("hour", *activity.THROUGHPUT_METRICS), item=["hour"]
            ),
            _unpivot_panel("movers", movers, item=["rank", *products.LABEL_COLUMNS]),
        ]
    )


def load_default_selection(read: views.Reader) -> Selection:
    """Load the warehouse's default selection.

    The latest monthly partitions are almost always sufficient, so a full scan is only a fallback.
    """
    latest_month = (
        read(star.FACT_SALES).agg(F.max(star.FACT_SALES.partition_by)).first()[0]
    )
    if latest_month:
        read_recent = views.with_date_pruning(
            read, latest_month, dt.date.max, days_before=2 * DEFAULT_DAYS
        )
        selection = default_selection(views.build_sales_view(read_recent))
        if (
            selection.known == DEFAULT_NON_NULL_COLUMNS
            and selection.dates
            and selection.end_date >= latest_month
        ):
            return selection
    return default_selection(views.build_sales_view(read))


def refresh(
    warehouse: TableSet, display: TableSet, selection: Selection | None = None
) -> DataFrame:
    """Compute the panels for the given or default selection and overwrite :data:`PANELS` in ``display``.

    The sales fact table is pruned to the monthly partitions that the selection needs. A missing or
    empty warehouse produces no rows.
    """
    read = cache(warehouse.snapshot().read)
    selection = selection or load_default_selection(read)
    if selection.dates:
        read = views.with_date_pruning(read, *selection.dates, days_before=DEFAULT_DAYS)
    all_sales = views.build_sales_view(read)
    panel_inputs = (
        *selection.apply(all_sales, views.build_items_view(read)),
        kpis.aggregate_net_sales(selection.week_before(all_sales)),
    )
    with display.transaction() as transaction:
        panels = _build_panels(
            *(df.withColumn("filter_id", lit(0)) for df in panel_inputs),
            transaction.stage,
        )
        transaction.overwrite(PANELS, panels)
    return transaction.read(PANELS)


def refresh_saved(
    warehouse: TableSet, display: TableSet, filters: DataFrame
) -> DataFrame:
    """Compute the panels for all saved filters in one pass and overwrite :data:`SAVED_PANELS` in ``display``."""
    read = cache(warehouse.snapshot().read)
    filters = saved_filters.get_effective_filters(filters, read(star.DIM_PRODUCT))
    ticket_columns = ("sale_id", "date", "staff_id", *kpis.LIKE_FOR_LIKE_KEY)
    # ``voided`` is null only for lines with no matching ticket.
    matched_items = views.build_items_view(read, with_cashier=True).dropna(
        subset="voided"
    )
    projections = [
        views.build_sales_view(read).select(
            *ticket_columns, "hour", *kpis.TICKET_VALUE_COLUMNS
        ),
        matched_items.select(
            *ticket_columns, "voided", "total", "quantity", *products.LABEL_COLUMNS
        ),
    ]
    with display.transaction() as transaction:
        sales, items = run_concurrently(
            warehouse.spark, [partial(transaction.stage, df) for df in projections]
        )
        panels = _build_panels(
            saved_filters.sales_by_filter(
                sales, saved_filters.get_category_matched_items(items, filters), filters
            ),
            saved_filters.denormalized_items_by_filter(items, filters),
            saved_filters.week_before(kpis.aggregate_net_sales(sales), filters),
            transaction.stage,
        )
        transaction.overwrite(SAVED_PANELS, panels)
    return transaction.read(SAVED_PANELS)
