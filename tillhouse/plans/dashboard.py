"""Jobs that build the manager dashboard's filters, KPIs and panels."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.inputs import Exports
from tillhouse.reports import dashboard, kpis, saved_filters, selection
from tillhouse.sources.tables import read_lookup
from tillhouse.storage.tables import TableSet
from tillhouse.warehouse import batches


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted filter options for store, order type, daypart, cashier and category."""
    exports = Exports(spark, data_dir)
    referenced_products = exports.products.join(
        exports.lines.select("product_id").distinct(), "product_id", "left_semi"
    )
    return selection.options(exports.local_sales, referenced_products)


def default_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales date range and its last seven days, the dashboard's default window."""
    return selection.get_date_range(Exports(spark, data_dir).local_sales)


def filter_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets that match each saved filter."""
    exports = Exports(spark, data_dir)
    filtered = saved_filters.sales_by_filter(
        exports.local_sales, exports.items, exports.filters
    )
    return filtered.select(
        "filter_id",
        "sale_id",
        "date",
        *selection.TICKET_FILTER_COLUMNS.values(),
        "total",
        "voided"
    )


def filter_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items of each saved filter's matching tickets, limited to the filter's categories."""
    exports = Exports(spark, data_dir)
    filtered = saved_filters.items_by_filter(
        exports.local_sales, exports.items, exports.filters
    )
    return filtered.select(
        "filter_id", "line_item_id", "sale_id", "category", "quantity", "total"
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eleven KPIs for the last seven days of sales, with a week-over-week comparison."""
    exports = Exports(spark, data_dir)
    return kpis.compute_default_kpis(exports.local_sales, exports.lines)


def kpis_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eleven KPIs for all saved filters at once."""
    exports = Exports(spark, data_dir)
    return kpis.compute_kpis_by_filter(
        exports.local_sales, exports.items, exports.filters
    )


def same_store_prev_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's net sales for the last seven days of data with the same days a week earlier."""
    return kpis.same_store_comparison(Exports(spark, data_dir).local_sales)


def manager_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load the warehouse, then save and return every panel for the default filter."""
    exports = Exports(spark, data_dir)
    warehouse = TableSet(spark, output_dir)
    batches.load_new_days(warehouse, *exports.loadable, exports.zones)
    return dashboard.refresh(warehouse, display=warehouse)


def dashboard_by_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load the warehouse, then save and return every panel for every saved filter."""
    exports = Exports(spark, data_dir)
    warehouse = TableSet(spark, output_dir)
    batches.load_new_days(warehouse, *exports.loadable, exports.zones)
    return dashboard.refresh_saved(
        warehouse, warehouse, read_lookup(spark, data_dir, "saved_filters")
    )
