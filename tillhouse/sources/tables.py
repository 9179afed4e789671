"""Schemas and readers for the raw tables in a data folder. Each is ``<name>.parquet``, either a file or a folder."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import StructType

from tillhouse.operators.frames import union_all
from tillhouse.storage.folders import Folder

# The two sources of export records, with the table and the id column of each.
SALES = "sales"
LINE_ITEMS = "line_items"
RECORD_TABLES = {SALES: "sale_exports", LINE_ITEMS: "line_item_exports"}
ID_COLUMNS = {SALES: "sale_id", LINE_ITEMS: "line_item_id"}

LINEAGE_SCHEMA = "export_id BIGINT, row_no BIGINT, landed_at TIMESTAMP_NTZ"

_SALE_RECORD_SCHEMA = f"""
    sale_id STRING, ts STRING, location_name STRING, order_type STRING, subtotal STRING,
    discount_amount STRING, tax_amount STRING, total STRING, number_of_items STRING, staff_id STRING,
    voided STRING, refunded STRING, tender STRING, customer_type STRING, promo_code STRING,
    tax_excise STRING, tax_local STRING, tax_state STRING, {LINEAGE_SCHEMA}"""

SCHEMAS = {
    "sale_exports": _SALE_RECORD_SCHEMA,
    "trial_sale_exports": _SALE_RECORD_SCHEMA,
    "promotion_periods": """
        period_id BIGINT, promo_code STRING, location_name STRING, start_date DATE, end_date DATE, percent_off INT,
        channel STRING""",
    "line_item_exports": f"""
        line_item_id STRING, sale_id STRING, product_id STRING, product_name STRING, category STRING,
        quantity STRING, unit_price STRING, total STRING, discount STRING, unit_cost STRING, {LINEAGE_SCHEMA}""",
    "uploaded_files": "file_id BIGINT, file_name STRING, kind STRING, landed_at TIMESTAMP_NTZ, body STRING",
    "store_pulls": """
        pull_id BIGINT, run_id BIGINT, store_name STRING, endpoint STRING, pulled_at TIMESTAMP_NTZ,
        http_status INT, body STRING""",
    "spike_reviews": """
        review_id BIGINT, location_name STRING, business_date DATE, confirmed BOOLEAN, reviewed_at TIMESTAMP_NTZ""",
    "store_zones": "location_key STRING, tz STRING",
    "saved_filters": """
        filter_id BIGINT, start_date DATE, end_date DATE, locations ARRAY<STRING>, order_types ARRAY<STRING>,
        dayparts ARRAY<STRING>, categories ARRAY<STRING>, staff ARRAY<STRING>""",
}

# A lookup table is broadcast only if its size on disk is at most this many bytes.
BROADCAST_THRESHOLD_BYTES = 4 * 1024**2

# A stream processes a backlog in micro-batches of about this many bytes.
MAX_BYTES_PER_TRIGGER = 64 * 1024**3

# By default a file stream ignores files a week older than the newest it has seen. Exports can arrive later than that.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


@cache
def column_names(name: str) -> tuple[str, ...]:
    """Return a raw table's column names in schema order."""
    return tuple(StructType.fromDDL(SCHEMAS[name]).names)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_lookup(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw lookup table, adding a broadcast hint if it is within :data:`BROADCAST_THRESHOLD_BYTES`."""
    df = read_table(spark, data_dir, name)
    return (
        broadcast(df)
        if Folder(spark, data_dir).size(f"{name}.parquet") <= BROADCAST_THRESHOLD_BYTES
        else df
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream a raw table's existing and newly arriving files."""
    # The braces turn the path into a glob. The file source would treat a plain path as a folder.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxBytesPerTrigger=max_bytes_per_trigger, **MAX_FILE_AGE_OPTIONS
    )
    return reader.parquet(pattern)


def stream_records(
    spark: SparkSession,
    data_dir: str,
    max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Union both export record tables into one stream, tagging each row with its ``source``."""
    return union_all(
        stream_table(spark, data_dir, name, max_bytes_per_trigger).withColumn(
            "source", lit(source)
        )
        for source, name in RECORD_TABLES.items()
    )


def select_source_records(records: DataFrame, source: str) -> DataFrame:
    """Select the rows of one ``source`` in its raw table schema, filling missing columns with null."""
    columns = column_names(RECORD_TABLES[source])
    missing_cols = {
        name: lit(None).cast("string")
        for name in columns
        if name not in records.columns
    }
    return (
        records.filter(col("source") == source)
        .withColumns(missing_cols)
        .selectExpr(*columns)
    )
