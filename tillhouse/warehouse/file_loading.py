"""Load export files into the warehouse from manager uploads and vendor fetch runs."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, struct, to_date, when

from tillhouse.operators.frames import coalesce_large_scan
from tillhouse.operators.joins import lookup
from tillhouse.sources import landing
from tillhouse.sources.export_files import (
    FILE_COLUMNS,
    file_records,
    get_file_statuses,
    is_rejected_file,
    parse_files,
)
from tillhouse.sources.tables import LINE_ITEMS, SALES
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import Table, TableSet, Transaction
from tillhouse.warehouse.cleaning import rejection_reason
from tillhouse.warehouse.loading import count_changes, build_warehouse_rows

REJECTED_FILES = Table(
    "refused_files",
    """file_id BIGINT, file_name STRING, source STRING, landed_at TIMESTAMP_NTZ, status STRING,
       missing_columns STRING, body BINARY""",
    key=("file_id",),
)

# One row per fetch run. A skipped run records its first failed pull and the failure reason.
FETCH_RUNS = Table(
    "fetch_runs",
    "run_id BIGINT, loaded BOOLEAN, failed_pull_id BIGINT, reason STRING",
    key=("run_id",),
)


def inspect_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its status, plus its rejected record count if valid or its body if rejected."""
    reason = when(col("source") == SALES, rejection_reason(SALES)).otherwise(
        rejection_reason(LINE_ITEMS)
    )
    rejected_count = when(col("status") == "ok", count(reason))
    return (
        parse_files(files)
        .groupBy(*FILE_COLUMNS, "body")
        .agg(rejected_count.alias("rejected_records"))
    )


def _stage_parsed_files(transaction: Transaction, files: DataFrame) -> DataFrame:
    """Parse and stage files for reuse in later passes, rebalancing partitions to avoid skew from uneven file sizes."""
    return transaction.stage(parse_files(coalesce_large_scan(files)).hint("rebalance"))


def _merge_parsed_files(
    transaction: Transaction,
    parsed_df: DataFrame,
    loadable_df: DataFrame,
    zones: DataFrame,
) -> dict[Table, DataFrame]:
    """Quarantine the rejected files in ``parsed_df`` and upsert the records in ``loadable_df``."""
    sales = file_records(loadable_df, SALES)
    lines = file_records(loadable_df, LINE_ITEMS)
    table_rows = build_warehouse_rows(sales, lines, zones, transaction.stage)
    return transaction.upsert_all(
        {
            **table_rows,
            REJECTED_FILES: parsed_df.filter(is_rejected_file()).dropDuplicates(
                ["file_id"]
            ),
        }
    )


def merge_files(
    transaction: Transaction, files: DataFrame, zones: DataFrame
) -> dict[Table, DataFrame]:
    """Upsert export files into the star schema, quarantine invalid files and records, and return changes by table."""
    parsed_df = _stage_parsed_files(transaction, files)
    return _merge_parsed_files(transaction, parsed_df, parsed_df, zones)


def load_files(
    warehouse: TableSet,
    sales_paths: Sequence[str],
    line_item_paths: Sequence[str],
    zones: DataFrame,
) -> DataFrame:
    """Load sales and line item files, directories or glob patterns in one commit and return change counts per table.

    Either list may be empty. The load is idempotent: reloading the same files changes no rows.
    """
    with warehouse.transaction() as transaction:
        changes = merge_files(
            transaction,
            landing.read_files(warehouse.spark, sales_paths, line_item_paths),
            zones,
        )
        return materialize(count_changes(warehouse.spark, changes))


def validate_fetch_runs(pull_log: DataFrame, file_statuses: DataFrame) -> DataFrame:
    """Build :data:`FETCH_RUNS` rows, marking a run as loaded if every pull returned a valid or empty file."""
    http_status = col("http_status")
    status = col("status")
    reason = (
        when(http_status.isNull(), "no_answer")
        .when(http_status != 200, concat(lit("http_"), http_status))
        .when(status.isNull() & col("has_body"), "missing_file")
        .when(is_rejected_file(), status)
    )
    failure = when(
        reason.isNotNull(),
        struct(col("pull_id").alias("failed_pull_id"), reason.alias("reason")),
    )
    pulls = pull_log.join(
        file_statuses.select(col("file_id").alias("pull_id"), status), "pull_id", "left"
    )
    runs = pulls.groupBy("run_id").agg(F.min(failure).alias("failure"))
    return runs.select("run_id", col("failure").isNull().alias("loaded"), "failure.*")


def load_pulls(warehouse: TableSet, landing_dir: str, zones: DataFrame) -> None:
    """Load unprocessed fetch runs from a landing directory in one commit. Each run is loaded in full or skipped."""
    spark = warehouse.spark
    with warehouse.transaction() as transaction:
        # The log is written after its files, so list it first to avoid seeing a pull before its file exists.
        pull_log = landing.read_pull_log(spark, landing_dir)
        new_pulls = lookup(
            pull_log, transaction.read(FETCH_RUNS), "run_id", how="left_anti"
        )
        start_date = (
            new_pulls.agg(to_date(F.min("pulled_at"))).first()[0] or dt.date.max
        )
        parsed_df = _stage_parsed_files(
            transaction, landing.read_landing(spark, landing_dir, since=start_date)
        )
        runs = transaction.put(
            FETCH_RUNS, validate_fetch_runs(new_pulls, get_file_statuses(parsed_df))
        )
        valid_pulls = lookup(
            new_pulls, runs.filter("loaded"), "run_id", how="left_semi"
        )
        loadable_df = lookup(
            parsed_df,
            valid_pulls.select(col("pull_id").alias("file_id")),
            "file_id",
            how="left_semi",
        )
        _merge_parsed_files(transaction, parsed_df, loadable_df, zones)
