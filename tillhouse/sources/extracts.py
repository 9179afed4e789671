"""Write recent sales and their line items as export files, partitioned by store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    count,
    format_string,
    lit,
    pmod,
    struct,
    to_json,
    translate,
    xxhash64,
)

from tillhouse.functions.keys import folder_name
from tillhouse.functions.times import export_start
from tillhouse.functions.values import zero_if_null
from tillhouse.operators.joins import lookup
from tillhouse.session import run_concurrently
from tillhouse.sources.export_files import COLUMN_ALIASES
from tillhouse.sources.landing import save_files
from tillhouse.sources.tables import LINE_ITEMS, SALES
from tillhouse.storage.folders import Folder
from tillhouse.storage.scratch import materialize

# Stores with more records than this are split into multiple files, each small enough to re-ingest as one export.
RECORDS_PER_FILE = 20_000


def _write_csv(sales: DataFrame, output_dir: str, records_per_file: int) -> None:
    ts = concat(translate(col("ts_utc").cast("string"), " ", "T"), lit("Z"))
    # Rebalancing writes one file for a small store while still splitting a large store across tasks.
    output_df = (
        sales.withColumn("ts", ts)
        .select("store", *COLUMN_ALIASES[SALES])
        .hint("rebalance", "store")
    )
    output_df.write.partitionBy("store").option(
        "maxRecordsPerFile", records_per_file
    ).csv(output_dir, header=True, escape='"')


def _write_json(line_items: DataFrame, output_dir: str, records_per_file: int) -> None:
    """Write one JSON array of objects per file, hash-partitioning each store's line items into as many files as needed."""
    file_counts = line_items.groupBy("store").agg(
        ceil(count("*") / records_per_file).alias("files")
    )
    relative_path = format_string("store=%s/part-%05d.json", "store", "part")
    body = to_json(
        collect_list(struct(*COLUMN_ALIASES[LINE_ITEMS])), {"ignoreNullFields": "false"}
    )
    files = (
        lookup(line_items, file_counts, "store")
        .groupBy("store", pmod(xxhash64("line_item_id"), "files").alias("part"))
        .agg(body.alias("body"))
    )
    save_files(
        files.select(relative_path.alias("name"), "body"),
        Folder(line_items.sparkSession, output_dir),
    )


def export_trailing_period(
    sales: DataFrame,
    line_items: DataFrame,
    output_dir: str,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Export the 30 days up to the latest sale, and return the exported sales with their line item counts.

    Sales are written to ``<output_dir>/sales/store=<store>/`` as CSV with a header, and their line items to
    ``<output_dir>/line_items/store=<store>/`` as JSON. ``output_dir`` must be new or empty.
    """
    if Folder(sales.sparkSession, output_dir).names():
        raise FileExistsError(f"{output_dir} is not empty")
    sales_snapshot = materialize(
        sales.select(
            *("ts_utc" if name == "ts" else name for name in COLUMN_ALIASES[SALES])
        )
    )
    end_ts = lit(sales_snapshot.agg(F.max("ts_utc").cast("string")).first()[0]).cast(
        "timestamp_ntz"
    )
    store = folder_name(col("location_name"))
    recent_sales = sales_snapshot.filter(
        col("ts_utc") >= export_start(end_ts)
    ).withColumn("store", store)
    recent_line_items = materialize(
        lookup(
            line_items.select(*COLUMN_ALIASES[LINE_ITEMS]),
            recent_sales.select("sale_id", "store"),
            "sale_id",
        )
    )
    run_concurrently(
        sales.sparkSession,
        [
            lambda: _write_csv(recent_sales, f"{output_dir}/{SALES}", records_per_file),
            lambda: _write_json(
                recent_line_items, f"{output_dir}/{LINE_ITEMS}", records_per_file
            ),
        ],
    )
    sales_with_counts = recent_sales.join(
        recent_line_items.groupBy("sale_id").count(), "sale_id", "left"
    )
    return sales_with_counts.select(
        "sale_id",
        "location_name",
        "ts_utc",
        "total",
        zero_if_null("count").alias("line_count"),
    )
