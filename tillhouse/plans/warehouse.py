"""Jobs that clean export records and build individual tables or the full star schema."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import RECORD_KEY, deduplicate_records
from tillhouse.plans.inputs import Exports
from tillhouse.sources.export_files import COLUMN_ALIASES
from tillhouse.sources.tables import ID_COLUMNS, LINE_ITEMS, SALES
from tillhouse.storage.scratch import (
    materialize,
    materialize_all,
    create_scratch_folder,
)
from tillhouse.storage.tables import Snapshot, Table, TableSet
from tillhouse.warehouse import batches, cleaning, loading, star, upkeep, views


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize text, cast values and add local calendar columns to accepted sale records, including superseded ones."""
    exports = Exports(spark, data_dir)
    records = cleaning.with_store_local_time(
        cleaning.clean_sale_values(deduplicate_records(exports.accepted_sales)),
        exports.zones,
    )
    label_cols = ("sale_id", "location_name", "order_type", "staff_id", "tender")
    value_cols = (
        *cleaning.SALE_AMOUNT_COLUMNS,
        "number_of_items",
        *cleaning.SALE_FLAG_COLUMNS,
        "discount_rate",
    )
    calendar_cols = (
        "ts_utc",
        "tz",
        "ts_local",
        "date",
        "hour",
        "day_of_week",
        "daypart",
    )
    return records.select(*RECORD_KEY, *label_cols, *value_cols, *calendar_cols)


def clean_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize text, cast numbers and resolve product ids for accepted line records, including superseded ones."""
    records = deduplicate_records(Exports(spark, data_dir).accepted_lines)
    return cleaning.clean_line_values(records).select(
        *RECORD_KEY, *COLUMN_ALIASES[LINE_ITEMS], "unit_cost"
    )


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine raw records that lack an id or a parseable timestamp, and return their origin and rejection reason."""
    exports = Exports(spark, data_dir)
    tables = TableSet(spark, output_dir)
    rejected = loading.build_quarantine_rows(exports.table("sale_exports"), SALES)
    rejected |= loading.build_quarantine_rows(
        exports.table("line_item_exports"), LINE_ITEMS
    )
    with tables.transaction() as transaction:
        transaction.upsert_all(rejected)

    def read_quarantined(source: str, raw_ts: Column) -> DataFrame:
        raw_id = col(ID_COLUMNS[source])
        columns = (
            lit(source).alias("source"),
            *RECORD_KEY,
            "reason",
            raw_id.alias("raw_id"),
            raw_ts.alias("raw_ts"),
        )
        return transaction.read(loading.QUARANTINE_TABLES[source]).select(*columns)

    return read_quarantined(SALES, col("ts")).union(
        read_quarantined(LINE_ITEMS, lit(None))
    )


def _publish_table(table: Table, rows: DataFrame, output_dir: str | None) -> DataFrame:
    return (
        TableSet(rows.sparkSession, output_dir)
        .publish(table, rows)
        .select(*star.get_published_columns(table))
    )


def dim_location(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the location dimension, with each store's time zone and an id derived only from its name."""
    exports = Exports(spark, data_dir)
    return _publish_table(
        star.DIM_LOCATION,
        star.location_rows(exports.records(SALES), exports.zones),
        output_dir,
    )


def dim_staff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the staff dimension, with a stable pseudonym for each cashier."""
    return _publish_table(
        star.DIM_STAFF,
        star.staff_rows(Exports(spark, data_dir).records(SALES)),
        output_dir,
    )


def dim_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the product dimension, with each product's latest name and category."""
    return _publish_table(
        star.DIM_PRODUCT,
        star.build_product_rows(Exports(spark, data_dir).records(LINE_ITEMS)),
        output_dir,
    )


def dim_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the calendar dimension: local time attributes for each UTC minute and time zone with a sale."""
    exports = Exports(spark, data_dir)
    return _publish_table(
        star.DIM_CALENDAR,
        star.calendar_rows(exports.records(SALES), exports.zones),
        output_dir,
    )


def fact_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the sales fact table: the latest cleaned record per ticket, with its dimension keys."""
    return _publish_table(
        star.FACT_SALES, star.sale_rows(Exports(spark, data_dir).raw_sales), output_dir
    )


def fact_line_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the line-item fact table: the latest cleaned record per line, with its product key."""
    return _publish_table(
        star.FACT_LINE_ITEMS,
        star.build_line_rows(Exports(spark, data_dir).raw_lines),
        output_dir,
    )


def _make_dataframe_reader(rows: Mapping[Table, DataFrame]) -> views.Reader:
    """Return a table reader backed by DataFrames. Dimensions are materialized first so their size is known."""
    rows = {table: df.select(*table.columns) for table, df in rows.items()}
    dimensions = [table for table in rows if table not in star.FACTS]
    materialized = materialize_all(*(rows[table] for table in dimensions))
    return {**rows, **dict(zip(dimensions, materialized))}.__getitem__


def _build_sale_tables(exports: Exports) -> dict[Table, DataFrame]:
    staged = loading.stage_records(
        exports.records(SALES), SALES, lambda df: materialize(df.drop("rejected"))
    )
    return star.build_sale_tables(staged, exports.zones)


def sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each ticket with its store, local calendar and cashier, directly from the exports."""
    return views.build_sales_view(
        _make_dataframe_reader(_build_sale_tables(Exports(spark, data_dir)))
    )


def items_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each line with its product and its ticket's flags, store and local calendar, directly from the exports."""
    exports = Exports(spark, data_dir)
    rows = _build_sale_tables(exports) | star.line_tables(exports.raw_lines)
    del rows[star.DIM_STAFF]
    return views.build_items_view(_make_dataframe_reader(rows))


def build_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the full warehouse in one commit and return its control totals (row counts and amounts)."""
    exports = Exports(spark, data_dir)
    warehouse = TableSet(spark, output_dir)
    loading.load_records(warehouse, *exports.loadable, exports.zones)
    return loading.compute_control_totals(warehouse.snapshot())


def publish_warehouse_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the earlier months, then the last month, and publish the views after each load.

    Return row counts and sums per view, store and date, as read by a new session after each load.
    """
    exports = Exports(spark, data_dir)
    warehouse = TableSet(spark, output_dir)
    sales, lines = exports.loadable
    loads = zip(
        batches.split_off_last_month(sales, lines),
        batches.split_off_last_month(lines, sales),
    )
    totals_paths = []
    for load_no, load in enumerate(loads, 1):
        loading.load_records(warehouse, *load, exports.zones)
        views.publish_views(warehouse.snapshot())
        totals = loading.compute_published_totals(
            spark.newSession(), spark.catalog.currentDatabase()
        )
        path = f"{create_scratch_folder(spark)}/figures"
        totals.select(lit(load_no).alias("load_no"), "*").write.parquet(path)
        totals_paths.append(path)
    return spark.read.parquet(*totals_paths)


def rezone_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the time zone table to a warehouse built without one, and report changes to sale dates and dayparts."""
    exports = Exports(spark, data_dir)
    warehouse = TableSet(spark, output_dir)
    if not warehouse.snapshot().exists(star.FACT_SALES):
        loading.load_records(warehouse, *exports.loadable, exports.zones.limit(0))
    before = warehouse.snapshot()
    upkeep.restate_time_zones(warehouse, exports.records(SALES), exports.zones)
    return upkeep.diff_restated_sales(before, warehouse.snapshot())


def incremental_warehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exports incrementally by arrival month and return the log of inserts and updates per month.

    A rerun with the same ``output_dir`` loads only the months that are incomplete or have received new rows.
    """
    exports = Exports(spark, data_dir)
    warehouse = TableSet(spark, output_dir)
    batches.load_by_month(warehouse, *exports.loadable, exports.zones)
    snapshot = warehouse.snapshot()
    views.publish_views(snapshot)
    return snapshot.read(batches.LOAD_LOG)


def _merge_last_month(
    raw: DataFrame,
    fact: Table,
    build_tables: Callable[[DataFrame], Mapping[Table, DataFrame]],
    output_dir: str | None,
) -> tuple[Snapshot, DataFrame]:
    """Load the earlier months, upsert the last in a second commit, and tag each fact row with its ``action``."""
    tables = TableSet(raw.sparkSession, output_dir)
    earlier_months, last_month = batches.split_off_last_month(raw)
    with tables.transaction() as transaction:
        transaction.upsert_all(build_tables(earlier_months))
    with tables.transaction() as transaction:
        actions = materialize(
            loading.classify_upsert_actions(
                fact, transaction.upsert_all(build_tables(last_month))[fact]
            )
        )
    return transaction, transaction.read(fact).join(
        actions, list(fact.key), "left"
    ).fillna({"action": "kept"})


def upsert_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the last month's sales into the fact table built from earlier months, and report each row's action."""
    fact = star.FACT_SALES
    raw = Exports(spark, data_dir).raw_sales
    _, merged = _merge_last_month(
        raw, fact, lambda batch: {fact: star.sale_rows(batch)}, output_dir
    )
    return merged.select(*star.get_published_columns(fact), "action")


def upsert_line_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the last month's lines into the fact and product tables in one commit, and report each line's action."""
    fact = star.FACT_LINE_ITEMS
    snapshot, merged = _merge_last_month(
        Exports(spark, data_dir).raw_lines, fact, star.line_tables, output_dir
    )
    enriched = lookup(
        merged, snapshot.read(star.DIM_PRODUCT), "product_key", how="left"
    )
    return enriched.select(
        *star.get_published_columns(fact), "product_name", "category", "action"
    )
