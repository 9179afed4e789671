"""Exact co-occurrence counts for item pairs that meet a minimum support.

Enumerating a group's pairs is quadratic in its size, so three optimizations limit the cost:

* Items below the minimum support cannot be part of a frequent pair and are filtered out.
* Each item skips its ``minimum - 1`` largest oversized groups. A frequent pair still co-occurs in
  some other group, and the skipped groups are then checked for that pair alone. This is the prefix
  filter of Bayardo et al., "Scaling Up All Pairs Similarity Search" (2007).
* The rest of each oversized group is split into bounded-size tiles that are distributed across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import get_top_n
from tillhouse.storage.scratch import materialize

# A group with more items than this is oversized.
TILE_ITEMS = 128

_PAIR = ("item_a", "item_b")


def _count_pairs_by_tile(group_items: DataFrame) -> DataFrame:
    """Count pairs by tile. Each group's items are hashed into ``parts`` buckets, and a tile holds one or two buckets."""
    tiles = (
        group_items.withColumn("part", pmod(xxhash64("item"), "parts").cast("int"))
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .groupBy(
            "group",
            least("part", "other").alias("first"),
            greatest("part", "other").alias("last"),
        )
        .agg(sort_array(collect_list(struct("item", "part"))).alias("items"))
    )
    return (
        tiles.select("first", "last", "items", posexplode("items").alias("place", "a"))
        .withColumn("b", explode(F.slice("items", col("place") + 2, size("items"))))
        .filter((col("first") == col("last")) | (col("a.part") != col("b.part")))
        .groupBy(col("a.item").alias("item_a"), col("b.item").alias("item_b"))
        .agg(count("*").alias("shared"))
    )


def _add_skipped_counts(
    pairs: DataFrame, skipped: DataFrame, group_items: DataFrame, minimum: int
) -> DataFrame:
    """Add to each pair's count the groups that contain both items but were skipped for either one."""
    skipped_groups = skipped.groupBy("item").agg(collect_list("group"))
    for side in "ab":
        pairs = lookup(
            pairs,
            skipped_groups.toDF(f"item_{side}", f"skipped_{side}"),
            f"item_{side}",
            how="left",
        )
    skipped_a, skipped_b = (coalesce(f"skipped_{side}", array()) for side in "ab")

    def to_join_keys(groups: Column, item_col: str) -> Column:
        return transform(
            groups,
            lambda group: struct(group.alias("group"), col(item_col).alias("item")),
        )

    candidates = (
        pairs.withColumn(
            "open",
            concat(
                to_join_keys(skipped_a, "item_b"),
                to_join_keys(array_except(skipped_b, skipped_a), "item_a"),
            ),
        )
        .filter(col("shared") + size("open") >= minimum)
        .select(*_PAIR, "shared", inline_outer("open"))
    )
    joined = lookup(
        candidates,
        group_items.withColumn("found", lit(True)),
        "group",
        "item",
        how="left",
    )
    return joined.groupBy(*_PAIR).agg(
        (F.max("shared") + count("found")).alias("shared")
    )


def _count_pairs(group_items: DataFrame, minimum: int, tile_items: int) -> DataFrame:
    """Count ``shared`` groups for every pair with at least ``minimum``. May also return pairs below that threshold."""
    oversized = materialize(
        group_items.groupBy("group").count().filter(col("count") > tile_items)
    )
    if oversized.isEmpty():
        return _count_pairs_by_tile(group_items.withColumn("parts", lit(1)))

    small_group_items = lookup(
        group_items, oversized, "group", how="left_anti"
    ).withColumn("parts", lit(1))
    large_group_items = materialize(lookup(group_items, oversized, "group"))
    skipped = get_top_n(
        large_group_items, [desc("count"), "group"], minimum - 1, by=["item"]
    ).select("group", "item")
    remaining = lookup(
        large_group_items.drop("count"), skipped, "group", "item", how="left_anti"
    )
    bucket_counts = remaining.groupBy("group").agg(
        ceil(count("*") / tile_items).cast("int").alias("parts")
    )
    pairs = _count_pairs_by_tile(
        small_group_items.unionByName(lookup(remaining, bucket_counts, "group"))
    )
    return _add_skipped_counts(pairs, skipped, large_group_items, minimum)


def find_frequent_items(group_items: DataFrame, minimum: int) -> DataFrame:
    """Find and materialize the items in at least ``minimum`` groups, with their support count as ``groups``."""
    return materialize(
        group_items.groupBy("item")
        .agg(count("*").alias("groups"))
        .filter(col("groups") >= minimum)
    )


def find_frequent_pairs(
    group_items: DataFrame, minimum: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Find the item pairs that co-occur in at least ``minimum`` groups.

    Expects materialized, distinct rows of ``group`` and ``item``. Returns ``item_a`` and ``item_b`` in sorted order,
    their co-occurrence count as ``shared``, and each item's support count as ``groups_a`` and ``groups_b``.
    """
    frequent_items = find_frequent_items(group_items, minimum)
    pairs = _count_pairs(
        lookup(group_items, frequent_items, "item", how="left_semi"),
        minimum,
        tile_items,
    )
    pairs = pairs.filter(col("shared") >= minimum)
    for side in "ab":
        pairs = lookup(
            pairs, frequent_items.toDF(f"item_{side}", f"groups_{side}"), f"item_{side}"
        )
    return pairs
