"""Incremental loading, batched by arrival time.

Each commit records a fingerprint for every batch it loaded: the record count and an order-independent checksum of
the records' lineage keys. A batch is reloaded when its fingerprint changes, so late-arriving rows are never lost.
"""

import datetime as dt
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    greatest,
    lit,
    pmod,
    to_date,
    when,
    xxhash64,
)

from tillhouse.functions.times import month_start
from tillhouse.operators.frames import union_all
from tillhouse.operators.rows import RECORD_KEY
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import staging
from tillhouse.storage.tables import WRITE_LOCK_PATH, Snapshot, Table, TableSet
from tillhouse.warehouse import loading, star

LOAD_LOG = Table(
    "load_log",
    "batch_month DATE, table_name STRING, inserted BIGINT, replaced BIGINT, rows_after BIGINT",
    key=("batch_month", "table_name"),
)


def _arrival_period(period: str) -> Column:
    return month_start("landed_at") if period == "month" else to_date("landed_at")


def _find_pending_periods(
    snapshot: Snapshot, period: str, *raw_sources: DataFrame
) -> dict[dt.date, dict[str, str]]:
    """Return the fingerprint of each new or changed arrival period (``"month"`` or ``"day"``), oldest first."""
    record_hashes = union_all(
        records.select(
            _arrival_period(period).alias("start"),
            pmod(xxhash64(lit(source_index), *RECORD_KEY), 2**20).alias("mark"),
        )
        for source_index, records in enumerate(raw_sources)
    )
    totals = sorted(
        record_hashes.groupBy("start").agg(F.count("*"), F.sum("mark")).collect()
    )
    fingerprints = {
        start: {f"{period} {start}": f"{count}:{checksum}"}
        for start, count, checksum in totals
    }
    return {
        start: fingerprint
        for start, fingerprint in fingerprints.items()
        if not fingerprint.items() <= snapshot.loaded.items()
    }


def _filter_by_arrival_period(
    raw: DataFrame, period: str, start_dates: list[dt.date]
) -> DataFrame:
    # The first predicate is logically redundant, but it can be pushed down to the scan.
    return raw.filter(
        (col("landed_at") >= lit(start_dates[0]).cast("timestamp_ntz"))
        & _arrival_period(period).isin(start_dates)
    )


def split_off_last_month(
    raw: DataFrame, *other_sources: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``raw`` into (earlier months, latest month), using the latest arrival month across all inputs."""
    arrivals = union_all(
        records.select("landed_at") for records in (raw, *other_sources)
    )
    cutoff = lit(arrivals.agg(month_start(F.max("landed_at"))).first()[0]).cast(
        "timestamp_ntz"
    )
    return raw.filter(col("landed_at") < cutoff), raw.filter(col("landed_at") >= cutoff)


def _extend_load_log(
    log: DataFrame, month: dt.date, changes: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add a month's entries to the load log. The log has only six rows per month and is kept in a single file.

    When a month is reloaded, keys inserted by its earlier load still count as inserted rather than replaced.
    """
    entries = loading.count_changes(
        log.sparkSession, {table: changes[table] for table in star.TABLES}
    )
    adjusted_replaced = when(col("batch_month") == month, -col("inserted")).otherwise(
        col("replaced")
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("batch_month")
    return (
        union_all(
            [
                log.withColumn("replaced", adjusted_replaced),
                entries.withColumn("batch_month", lit(month)),
            ]
        )
        .coalesce(1)
        .groupBy(*LOAD_LOG.key)
        .agg(
            F.sum("inserted").alias("inserted"),
            greatest(F.sum("replaced"), lit(0)).alias("replaced"),
        )
        .withColumn("rows_after", F.sum("inserted").over(cumulative_window))
    )


def load_by_month(
    warehouse: TableSet, raw_sales: DataFrame, raw_lines: DataFrame, zones: DataFrame
) -> None:
    """Load and log each new or changed arrival month, oldest first, with one commit per month.

    An interrupted load resumes at the first uncommitted month. Reloading an unchanged month is a no-op.
    """
    snapshot = warehouse.snapshot()
    months = _find_pending_periods(snapshot, "month", raw_sales, raw_lines)
    if not months:
        return
    batch_seq_expr = array_position(lit(list(months)), _arrival_period("month")).cast(
        "int"
    )
    sales, lines = (
        _filter_by_arrival_period(raw, "month", list(months)).withColumn(
            WRITE_LOCK_PATH, batch_seq_expr
        )
        for raw in (raw_sales, raw_lines)
    )
    with staging(warehouse.spark) as stage:
        # Clean and diff the backlog in one pass, then stage it sorted by month so each batch reads only its own rows.
        rows_by_table = loading.build_warehouse_rows(
            sales, lines, zones, stage, WRITE_LOCK_PATH
        )

        def stage_changes(table: Table) -> DataFrame:
            return stage(
                snapshot.compare(
                    table, rows_by_table[table], stage
                ).sortWithinPartitions(WRITE_LOCK_PATH)
            )

        backlog = dict(
            zip(
                rows_by_table,
                run_concurrently(
                    warehouse.spark,
                    [partial(stage_changes, table) for table in rows_by_table],
                ),
            )
        )
        for batch_seq, (month, fingerprint) in enumerate(months.items(), 1):
            batch = {
                table: staged.filter(col(WRITE_LOCK_PATH) == batch_seq)
                for table, staged in backlog.items()
            }
            with warehouse.transaction() as transaction:
                if transaction.version != snapshot.version + batch_seq - 1:
                    raise FileExistsError(
                        f"another writer has committed to {warehouse.root} during the load"
                    )
                changes = transaction.upsert_all(batch, compared=True)
                transaction.overwrite(
                    LOAD_LOG,
                    _extend_load_log(transaction.read(LOAD_LOG), month, changes),
                )
                transaction.loaded |= fingerprint


def load_new_days(
    warehouse: TableSet, raw_sales: DataFrame, raw_lines: DataFrame, zones: DataFrame
) -> None:
    """Load all new or changed arrival days in a single commit. Does nothing if the warehouse is up to date."""
    days = _find_pending_periods(warehouse.snapshot(), "day", raw_sales, raw_lines)
    if not days:
        return
    sales, lines = (
        _filter_by_arrival_period(raw, "day", list(days))
        for raw in (raw_sales, raw_lines)
    )
    with warehouse.transaction() as transaction:
        transaction.upsert_all(
            loading.build_warehouse_rows(sales, lines, zones, transaction.stage)
        )
        for fingerprint in days.values():
            transaction.loaded |= fingerprint
