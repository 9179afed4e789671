"""Market basket analysis. A basket is the set of products on a non-voided ticket."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, count_distinct, size

from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.pairs import find_frequent_pairs
from tillhouse.storage.scratch import materialize

# Minimum basket count for pairs and sets. Sets also need a support of at least 1 / INVERSE_MIN_SUPPORT.
MIN_BASKETS = 5
INVERSE_MIN_SUPPORT = 1000


def _get_basket_items(sold_lines: DataFrame) -> DataFrame:
    """Materialize one row per basket (``group``) and product (``item``)."""
    return materialize(
        sold_lines.select(
            col("sale_id").alias("group"), col("product_id").alias("item")
        ).distinct()
    )


def find_product_pairs(
    sold_lines: DataFrame, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Find frequent product pairs, with basket counts and ``lift`` (observed over expected co-occurrence)."""
    basket_items = _get_basket_items(sold_lines)
    basket_count = basket_items.agg(count_distinct("group")).scalar().cast("double")
    lift = (
        col("shared")
        * basket_count
        / (col("groups_a").cast("double") * col("groups_b"))
    )
    pairs = find_frequent_pairs(basket_items, min_baskets).select(
        "item_a", "item_b", "shared", "groups_a", "groups_b", lift
    )
    return pairs.toDF(
        "product_a", "product_b", "baskets", "baskets_a", "baskets_b", "lift"
    )


def find_product_sets(
    sold_lines: DataFrame,
    min_baskets: int = MIN_BASKETS,
    inverse_min_support: int = INVERSE_MIN_SUPPORT,
) -> DataFrame:
    """Find all frequent itemsets of two or more products, with their ``support`` (share of all baskets).

    The number of frequent products is at most ``inverse_min_support`` times the mean basket size,
    which bounds the work for even the largest basket.
    """
    basket_items = _get_basket_items(sold_lines)
    basket_count = basket_items.select("group").distinct().count()
    return find_frequent_itemsets(
        basket_items, max(min_baskets, math.ceil(basket_count / inverse_min_support))
    ).select(
        array_join("items", "|").alias("products"),
        size("items").alias("set_size"),
        col("groups").alias("baskets"),
        (col("groups") / basket_count).alias("support"),
    )
