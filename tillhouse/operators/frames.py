"""Helpers for building, combining and partitioning DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode
from pyspark.sql.types import StructType

# Maximum input splits for a scan to count as small, and maximum cores per split when repartitioning it.
SMALL_SCAN_SPLITS = 4
CORES_PER_SPLIT = 16

# Target tasks per core when coalescing a scan of many small files, and the splits per task above which more are used.
TASKS_PER_CORE = 3
SPLITS_PER_TASK = 64


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression for ``withColumn`` so that it is evaluated once per row.

    Spark inlines an ordinary column's expression into every filter and lambda that uses it. It
    does not inline through a generator, and this one yields exactly one row per input row.
    """
    return explode(array(expr))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def with_global_aggregates(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates to each row. The input is scanned twice, so materialize it first."""
    return df.withColumns(
        {name: df.agg(agg_expr).scalar() for name, agg_expr in aggregates.items()}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer see that it is empty and prune dependent operators."""
    return spark.createDataFrame([], schema).limit(0)


def repartition_small_scan(df: DataFrame, key: Column | str) -> DataFrame:
    """Repartition a scan by ``key`` if it has too few splits to use the available cores.

    Larger scans are returned unchanged, so a hot key sends at most a few splits' worth of data to one task.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.select().rdd.getNumPartitions()
    if 0 < num_splits <= min(SMALL_SCAN_SPLITS, num_cores // 2):
        return df.repartition(min(num_cores, num_splits * CORES_PER_SPLIT), key)
    return df


def coalesce_large_scan(df: DataFrame) -> DataFrame:
    """Coalesce a scan that has far more splits than cores, so that each task reads many splits.

    Spark packs only a few dozen files into a split however small they are, so task startup outweighs the read cost.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.select().rdd.getNumPartitions()
    return df.coalesce(max(num_cores * TASKS_PER_CORE, num_splits // SPLITS_PER_TASK))
