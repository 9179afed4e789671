"""Frequent itemset mining that extends itemsets by one item per iteration.

Based on Agarwal et al., "A Tree Projection Algorithm for Generation of Frequent Item Sets" (2001).
A *projection* is a row holding a frequent itemset (``prefix``), the subsequent items of a group that
are frequent extensions of it (``rest``), and the number of such groups (``groups``).

Spark's FP-growth is not used because it recurses once per item in a group, so a single very large
group crashes the job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    concat,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.pairs import find_frequent_items
from tillhouse.storage.scratch import materialize, staging


def _merge_projections(projections: DataFrame) -> DataFrame:
    """Drop projections that cannot yield a new itemset, and merge duplicates by summing their counts."""
    extendable = projections.filter(size("rest") > 1)
    return extendable.groupBy("prefix", "rest").agg(F.sum("groups").alias("groups"))


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Emit one projection per item in ``rest``, appending it to the prefix and keeping the items after it."""
    return projections.select("*", posexplode("rest").alias("place", "item")).select(
        concat("prefix", array("item")).alias("prefix"),
        F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
        "groups",
    )


def _find_frequent_extensions(projections: DataFrame, minimum: int) -> DataFrame:
    """Find and materialize each ``item`` that extends a prefix to a frequent itemset."""
    candidates = projections.select("prefix", explode("rest").alias("item"), "groups")
    support_counts = candidates.groupBy("prefix", "item").agg(
        F.sum("groups").alias("groups")
    )
    return materialize(support_counts.filter(col("groups") >= minimum))


def _prune_projections(projections: DataFrame, extensions: DataFrame) -> DataFrame:
    """Filter each ``rest`` array to the frequent extensions of its prefix."""
    allowed = extensions.groupBy("prefix").agg(collect_list("item").alias("allowed"))
    matched = lookup(projections.filter(size("rest") > 1), allowed, "prefix")
    return matched.withColumn("rest", sort_array(array_intersect("allowed", "rest")))


def find_frequent_itemsets(group_items: DataFrame, minimum: int) -> DataFrame:
    """Return the sorted ``items`` and support count (``groups``) of every frequent itemset of size two or more.

    Expects materialized, distinct rows of ``group`` and ``item``. Infrequent items are removed before groups
    are collected, so no array is longer than the row count divided by ``minimum``.
    """
    projections = _merge_projections(
        lookup(
            group_items,
            find_frequent_items(group_items, minimum),
            "item",
            how="left_semi",
        )
        .groupBy("group")
        .agg(sort_array(collect_list("item")).alias("rest"))
        .withColumns({"prefix": F.slice("rest", 1, 0), "groups": lit(1)})
    )
    extensions = []
    with staging(group_items.sparkSession) as stage:
        projections = stage(projections)
        while not extensions or not projections.isEmpty():
            extended = _extend_prefixes(projections)
            extensions.append(_find_frequent_extensions(extended, minimum))
            projections = stage(
                _merge_projections(_prune_projections(extended, extensions[-1]))
            )
    return union_all(extensions).select(
        concat("prefix", array("item")).alias("items"), "groups"
    )
