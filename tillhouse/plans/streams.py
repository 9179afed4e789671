"""Streaming jobs that process all available exports and then return the stored result.

A rerun with the same ``output_dir`` processes only the files that arrived since the previous run.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.inputs import Exports
from tillhouse.sources import landing
from tillhouse.sources.tables import stream_records, stream_table
from tillhouse.storage.tables import Snapshot, TableSet
from tillhouse.streaming import sales, tickets
from tillhouse.streaming.files import watch_landing
from tillhouse.streaming.runner import BatchLoader, load_available_now
from tillhouse.warehouse import star, views


def _run_sales_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None, load: BatchLoader
) -> Snapshot:
    return load_available_now(
        stream_table(spark, data_dir, "sale_exports"), TableSet(spark, output_dir), load
    )


def _run_local_sales_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None, load: Callable
) -> Snapshot:
    return _run_sales_stream(
        spark, data_dir, output_dir, partial(load, zones=Exports(spark, data_dir).zones)
    )


def _run_combined_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None, load: BatchLoader
) -> Snapshot:
    return load_available_now(
        stream_records(spark, data_dir), TableSet(spark, output_dir), load
    )


def stream_landing_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream uploads from a landing folder into the warehouse and return the items view."""
    exports = Exports(spark, data_dir)
    warehouse = TableSet(spark, output_dir)
    landing_dir = f"{warehouse.root}/landing"
    landing.land_uploads(exports.table("uploaded_files"), landing_dir)
    with landing.listing_in_bulk(spark):
        watch_landing(warehouse, landing_dir, exports.zones).awaitTermination()
    return views.build_items_view(warehouse.snapshot().read)


def stream_upsert_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert into the sales fact table, handling late, duplicate and corrected records."""
    snapshot = _run_sales_stream(spark, data_dir, output_dir, sales.update_sales_fact)
    return snapshot.read(star.FACT_SALES).select(
        *star.get_published_columns(star.FACT_SALES)
    )


def stream_store_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain tickets and net sales per store and day. A correction retracts the earlier record's contribution."""
    return _run_local_sales_stream(
        spark, data_dir, output_dir, sales.update_daily_sales
    ).read(sales.DAILY_SALES)


def stream_hourly_throughput(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain ticket, void and discount counts per store and local hour of sale."""
    return _run_local_sales_stream(
        spark, data_dir, output_dir, sales.update_hourly_throughput
    ).read(sales.HOURLY_THROUGHPUT)


def stream_exception_spikes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on daily exception rates above twice the store's median, retracting alerts that later records invalidate."""
    return _run_local_sales_stream(
        spark, data_dir, output_dir, sales.update_spike_alerts
    ).read(sales.SPIKE_ALERTS)


def stream_ticket_baskets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one row per ticket, whether its sale or its line items arrive first."""
    return _run_combined_stream(
        spark, data_dir, output_dir, tickets.update_ticket_baskets
    ).read(tickets.TICKET_BASKETS)


def stream_open_issues(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track open compliance issues, closing each when a correction or the missing line items arrive."""
    return _run_combined_stream(
        spark, data_dir, output_dir, tickets.update_open_issues
    ).read(tickets.OPEN_ISSUES)


def stream_top_movers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each store's top ten products as sales, line items, voids and renames arrive."""
    return _run_combined_stream(
        spark, data_dir, output_dir, tickets.update_top_movers
    ).read(tickets.TOP_MOVERS)
