"""Ranking, running total and lag operators that never sort a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from tillhouse.operators.joins import lookup
from tillhouse.storage.scratch import materialize

SortOrder = Sequence[Column | str]

# A key with more rows than this is range-partitioned instead of being sorted by a single task.
HOT_KEY_ROWS = 100_000


def get_top_n(
    rows: DataFrame, order: SortOrder, n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows per group, or overall, with their ``rank``. Each task shuffles only its local top rows."""
    if not by:
        rows = rows.orderBy(*order).limit(n)
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= n)


def _with_range_id(rows: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    """Range-partition the rows and add the partition ID as ``_range``.

    Range boundaries are sampled, so the result is materialized to keep them consistent across later reads.
    """
    return materialize(
        rows.repartitionByRange(*by, *order).withColumn("_range", spark_partition_id())
    )


def with_running_totals(
    rows: DataFrame, order: SortOrder, by: Sequence[str] = (), **amounts: Column
) -> DataFrame:
    """Add each amount's cumulative sum as ``running_<name>`` and its group total as ``all_<name>``.

    Each range partition is summed independently, then offset by the totals of the preceding ranges. Only
    those totals, one row per range, are ever combined in a single task.
    """
    partitioned = _with_range_id(rows, by, order)
    range_keys = (*by, "_range")
    group_window = Window.partitionBy(*by)
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    aggs, running_totals = [], {}
    for name, amount in amounts.items():
        range_total = F.sum(amount)
        offset = F.sum(range_total).over(group_window.orderBy("_range")) - range_total
        aggs += [
            offset.alias(f"running_{name}"),
            F.sum(range_total).over(group_window).alias(f"all_{name}"),
        ]
        running_totals[f"running_{name}"] = col(f"running_{name}") + F.sum(amount).over(
            running_window
        )
    return (
        lookup(partitioned, partitioned.groupBy(*range_keys).agg(*aggs), *range_keys)
        .withColumns(running_totals)
        .drop("_range")
    )


def with_running_totals_of_few(
    rows: DataFrame, order: SortOrder, **amounts: Column
) -> DataFrame:
    """Compute :func:`with_running_totals` with one unpartitioned window. Use only when the row count is bounded."""
    running_window = Window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    windows = {
        "running": running_window,
        "all": running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return rows.withColumns(
        {
            f"{prefix}_{name}": F.sum(amounts[name]).over(window)
            for name in amounts
            for prefix, window in windows.items()
        }
    )


def with_previous(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    value_col: str,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add ``previous``: the struct column ``value_col`` lagged by one row within each key, in ascending order.

    Rows that tie on the sort order must be exact duplicates. Only the first is kept.
    """
    sort_key = struct(*order)

    def lag_and_deduplicate(
        df: DataFrame, by: Sequence[str], default: Column
    ) -> DataFrame:
        window = Window.partitionBy(*by).orderBy(*order)
        lag_columns = {
            "previous": coalesce(lag(value_col).over(window), default),
            "_is_copy": lag(sort_key).over(window).eqNullSafe(sort_key),
        }
        return (
            df.withColumns(lag_columns)
            .filter(~col("_is_copy"))
            .select(*rows.columns, "previous")
        )

    hot_keys = materialize(
        rows.groupBy(key).count().filter(col("count") > hot_key_rows).select(key)
    )
    if hot_keys.isEmpty():
        return lag_and_deduplicate(rows, [key], lit(None))

    partitioned = _with_range_id(
        lookup(rows, hot_keys, key, how="left_semi").distinct(), [key], order
    )
    previous_range_last = lag(max_by(value_col, sort_key)).over(
        Window.partitionBy(key).orderBy("_range")
    )
    boundaries = partitioned.groupBy(key, "_range").agg(
        previous_range_last.alias("_carried")
    )
    hot_key_df = lag_and_deduplicate(
        lookup(partitioned, boundaries, key, "_range"), [key, "_range"], col("_carried")
    )
    return lag_and_deduplicate(
        lookup(rows, hot_keys, key, how="left_anti"), [key], lit(None)
    ).unionByName(hot_key_df)
