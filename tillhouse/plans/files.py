"""Jobs that validate, read, load and write export files."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import repartition_small_scan
from tillhouse.plans.inputs import Exports
from tillhouse.sources import landing
from tillhouse.sources.export_files import (
    COLUMN_ALIASES,
    file_records,
    is_rejected_file,
    parse_files,
)
from tillhouse.sources.extracts import export_trailing_period
from tillhouse.sources.tables import LINE_ITEMS, SALES
from tillhouse.storage.scratch import materialize, resolve_output_folder
from tillhouse.storage.tables import TableSet
from tillhouse.warehouse import cleaning, file_loading
from tillhouse.warehouse.views import ITEMS_VIEW, SALES_VIEW, publish_views


def validate_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each uploaded file's format and columns, and quarantine invalid files so they do not block a load."""
    uploads = repartition_small_scan(
        Exports(spark, data_dir).table("uploaded_files"), "file_id"
    )
    results = materialize(file_loading.inspect_files(uploads))
    with TableSet(spark, output_dir).transaction() as transaction:
        transaction.put(file_loading.REJECTED_FILES, results.filter(is_rejected_file()))
    return results.select(
        "file_id",
        "file_format",
        "status",
        "missing_columns",
        "records",
        "rejected_records",
    )


def _load_uploaded_records(
    spark: SparkSession, data_dir: str, source: str
) -> DataFrame:
    files = landing.read_files(
        spark, **{source: [f"{Exports(spark, data_dir).land_uploads()}/{source}"]}
    )
    return file_records(parse_files(files), source).withColumnRenamed(
        "export_id", "file_id"
    )


def read_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from valid sales files, typed and cleaned, with normalized column names."""
    columns = ["ts_utc" if name == "ts" else name for name in COLUMN_ALIASES[SALES]]
    return cleaning.clean_sales(_load_uploaded_records(spark, data_dir, SALES)).select(
        "file_id", "row_no", *columns
    )


def read_line_item_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from valid line-item files, typed and cleaned, with normalized column names."""
    records = cleaning.typed_lines(_load_uploaded_records(spark, data_dir, LINE_ITEMS))
    return records.select("file_id", "row_no", *COLUMN_ALIASES[LINE_ITEMS])


def load_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploaded CSV and JSON files into the warehouse, publish its views and return the sales view."""
    exports = Exports(spark, data_dir)
    warehouse = TableSet(spark, output_dir)
    landing_dir = exports.land_uploads()
    file_loading.load_files(
        warehouse,
        [f"{landing_dir}/{SALES}"],
        [f"{landing_dir}/{LINE_ITEMS}"],
        exports.zones,
    )
    return publish_views(warehouse.snapshot())[SALES_VIEW]


def load_store_pulls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the fetch runs in which no pull failed, publish the views and return the item view.

    The ``fetch_runs`` warehouse table records which runs were skipped and why.
    """
    exports = Exports(spark, data_dir)
    warehouse = TableSet(spark, output_dir)
    file_loading.load_pulls(warehouse, exports.land_pulls(), exports.zones)
    return publish_views(warehouse.snapshot())[ITEMS_VIEW]


def trailing_window_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each store's last 30 days of sales (CSV) and line items (JSON), and return the sales with line counts."""
    exports = Exports(spark, data_dir)
    return export_trailing_period(
        exports.sales,
        exports.lines,
        resolve_output_folder(spark, "extract", output_dir),
    )
