"""Connected components using alternating large-star and small-star operations.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is roughly logarithmic in the length of the longest path. Each step is a ``min`` per node and
a many-to-one join, so a node's adjacency list is never collected.

Each edge is a row holding its ``high`` and ``low`` endpoints.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tillhouse.operators.joins import lookup, hint_shuffle_join
from tillhouse.storage.scratch import materialize, staging


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return hint_shuffle_join(edges.groupBy("high").agg(F.min("low").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest lower neighbour, if it has one."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, "low", how="left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's edge to its smallest neighbour, and reconnect its other lower neighbours to that one."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = lookup(edges, _get_min_neighbours(edges), "high")
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every high endpoint has degree one, making every low endpoint its component's smallest node."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        bool_or(col("end") == "high").alias("is_high"), count("*").alias("edges")
    )
    return nodes.filter(col("is_high") & (col("edges") > 1)).isEmpty()


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component."""
    oriented_edges = df.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    with staging(df.sparkSession) as stage:
        edges = stage(oriented_edges.filter(col("low") < col("high")).distinct())
        while not _has_converged(edges):
            edges = stage(_small_star(_large_star(edges)))
        return materialize(edges.toDF("node", "root"))
