"""Upsert raw export records into the warehouse."""

from collections.abc import Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, isnull, lit, when

from tillhouse.functions.money import cents_sum
from tillhouse.functions.values import zero_if_null
from tillhouse.operators.frames import union_all
from tillhouse.operators.rows import ARRIVAL_ORDER, RECORD_KEY
from tillhouse.session import run_concurrently
from tillhouse.sources.export_files import COLUMN_ALIASES
from tillhouse.sources.tables import LINE_ITEMS, RECORD_TABLES, SALES, SCHEMAS
from tillhouse.storage.scratch import Stage
from tillhouse.storage.tables import Snapshot, Table, TableSet
from tillhouse.warehouse import cleaning, star
from tillhouse.warehouse.views import ITEMS_VIEW, SALES_VIEW, publish_views

# One quarantine table per source, holding all raw columns of each rejected record and the rejection reason.
QUARANTINE_TABLES = {
    source: Table(
        f"rejected_{source}", f"{SCHEMAS[name]}, reason STRING", key=RECORD_KEY
    )
    for source, name in RECORD_TABLES.items()
}


class KeyConstraintError(RuntimeError):
    """Raised when rows about to be published have a null or duplicate key."""


def build_quarantine_rows(raw_df: DataFrame, source: str) -> dict[Table, DataFrame]:
    """Return the rejected records in ``raw_df``, keyed by the source's quarantine table."""
    return {QUARANTINE_TABLES[source]: cleaning.get_rejected_records(raw_df, source)}


def stage_records(raw_df: DataFrame, source: str, stage: Stage, *by: str) -> DataFrame:
    """Read and validate raw records once, staging the columns that the warehouse tables need."""
    return cleaning.repartition_by_id(
        stage(
            cleaning.validate_records(
                raw_df, source, *COLUMN_ALIASES[source], *ARRIVAL_ORDER, *by
            )
        ),
        source,
    )


def build_warehouse_rows(
    raw_sales: DataFrame, raw_lines: DataFrame, zones: DataFrame, stage: Stage, *by: str
) -> dict[Table, DataFrame]:
    """Build rows for each star schema table and both quarantine tables from raw records."""

    def build_source_rows(raw_df: DataFrame, source: str) -> dict[Table, DataFrame]:
        staged_df = stage_records(raw_df, source, stage, *by)
        table_rows = (
            star.build_sale_tables(staged_df, zones, *by)
            if source == SALES
            else star.line_tables(staged_df, *by)
        )
        rejected_df = (
            staged_df.dropna(subset="rejected")
            .select("rejected.*")
            .dropDuplicates(list(RECORD_KEY))
        )
        return {**table_rows, QUARANTINE_TABLES[source]: rejected_df}

    tasks = [
        partial(build_source_rows, raw_lines, LINE_ITEMS),
        partial(build_source_rows, raw_sales, SALES),
    ]
    return reduce(or_, run_concurrently(zones.sparkSession, tasks))


def check_keys(table_rows: Mapping[Table, DataFrame]) -> None:
    """Raise :class:`KeyConstraintError` if any table has a null or duplicate key.

    Each table is grouped by its own key, which avoids a shuffle for bucketed tables.
    """

    def find_key_violations(table: Table) -> DataFrame:
        key = array(*(col(name).cast("string") for name in table.key))
        key_counts = table_rows[table].groupBy(*table.key).agg(count("*").alias("rows"))
        violations = key_counts.filter(
            reduce(or_, map(isnull, table.key), col("rows") > 1)
        )
        return violations.select(
            lit(table.name).alias("table"), key.alias("key"), "rows"
        )

    if (
        violation := union_all(map(find_key_violations, table_rows))
        .orderBy("table", "key")
        .first()
    ):
        raise KeyConstraintError(
            f"{violation.table} has {violation.rows} row(s) with key {violation.key}"
        )


def load_records(
    warehouse: TableSet, raw_sales: DataFrame, raw_lines: DataFrame, zones: DataFrame
) -> None:
    """Upsert raw records in one commit. Nothing is published if any written key is null or duplicated."""
    with warehouse.transaction() as transaction:
        changes = transaction.upsert_all(
            build_warehouse_rows(raw_sales, raw_lines, zones, transaction.stage)
        )
        check_keys({table: changes[table].filter("sign = 1") for table in star.TABLES})


def classify_upsert_actions(table: Table, change_df: DataFrame) -> DataFrame:
    """Return each upserted key with its ``action``: ``replaced`` if it already existed, otherwise ``inserted``."""
    return change_df.groupBy(*table.key).agg(
        when(F.min("sign") <= 0, "replaced").otherwise("inserted").alias("action")
    )


def count_changes(spark: SparkSession, changes: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the keys an upsert ``inserted`` and ``replaced`` per table. Unchanged matches count as replaced."""
    # Add a placeholder row with a null sign per table so that tables with no changes still appear in the result.
    table_names = spark.tvf.explode(lit([table.name for table in changes])).toDF(
        "table_name"
    )
    signs = [
        change_df.select(lit(table.name).alias("table_name"), "sign")
        for table, change_df in changes.items()
    ]
    return (
        union_all([table_names, *signs])
        .groupBy("table_name")
        .agg(
            zero_if_null(F.sum("sign")).alias("inserted"),
            count_if(col("sign") <= 0).alias("replaced"),
        )
    )


def compute_control_totals(snapshot: Snapshot) -> DataFrame:
    """Publish the views and return the row count and sum of ``total`` for every table and view."""
    dfs_by_name = {
        table.name: snapshot.read(table) for table in star.TABLES
    } | publish_views(snapshot)
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            (
                cents_sum("total")
                if "total" in df.columns
                else lit(None).cast("double")
            ).alias("total_amount"),
        )
        for name, df in dfs_by_name.items()
    )


def compute_published_totals(spark: SparkSession, database: str) -> DataFrame:
    """Query each published view via ``spark`` for its row count, voided count and summed ``total`` by store and date."""
    return union_all(
        spark.sql(f"SELECT location_name, date, voided, total FROM {database}.{name}")
        .groupBy(lit(name).alias("view_name"), "location_name", "date")
        .agg(
            count("*").alias("row_count"),
            count_if("voided").alias("voided_rows"),
            cents_sum("total").alias("total_amount"),
        )
        for name in (SALES_VIEW, ITEMS_VIEW)
    )
