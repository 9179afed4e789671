"""Test the generic operators against brute force, with hot keys and thresholds low enough to cover every code path."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc

from tests.support.comparing import assert_rows_equal
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import repartition_small_scan
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import get_top_n, with_previous, with_running_totals
from tillhouse.operators.pairs import find_frequent_pairs


@pytest.fixture(autouse=True)
def several_ranges(configured):
    """Disable AQE partition coalescing so the small test data spans multiple partitions."""
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_lookup_join_is_null_safe(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), (None, 3), ("", 4), ("b", 5)], "key STRING, number INT"
    )
    lookup_df = spark.createDataFrame(
        [("a", "first"), (None, "none")], "key STRING, label STRING"
    )
    expected = [
        ("a", 1, "first"),
        ("a", 2, "first"),
        (None, 3, "none"),
        ("", 4, None),
        ("b", 5, None),
    ]
    assert_rows_equal(lookup(df, lookup_df, "key", how="left"), expected)


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(0, 100, numPartitions=5)
    assert repartition_small_scan(df, "id") is df


def test_top_n_ranks_per_group_or_globally(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 5), ("a", 3), (None, 4)], "shop STRING, amount INT"
    )
    assert_rows_equal(
        get_top_n(df, [desc("amount")], 2, by=["shop"]),
        [("a", 5, 1), ("a", 3, 2), (None, 4, 1)],
    )
    assert_rows_equal(get_top_n(df, [desc("amount")], 2), [("a", 5, 1), (None, 4, 2)])


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), i, rng.randint(-9, 9))
        for i in range(2000)
    ]
    expected = []
    for shop in ("hot", "cold", None):
        shop_rows = [row for row in reversed(rows) if row[0] == shop]
        running_totals = list(
            itertools.accumulate(amount for _, _, amount in shop_rows)
        )
        expected += [
            (*row, running_total, running_totals[-1])
            for row, running_total in zip(shop_rows, running_totals)
        ]
    df = spark.createDataFrame(rows, "shop STRING, place INT, amount INT")
    assert_rows_equal(
        with_running_totals(df, [desc("place")], by=["shop"], amount=col("amount")),
        expected,
    )


@pytest.mark.parametrize("crowded_rows", [50, 10_000])
def test_with_previous_skips_duplicates(spark, crowded_rows):
    counts = {"hot": 600, "cold": 3, "lone": 1}
    rows = [
        (key, i, (f"{key}{i}",)) for key, count in counts.items() for i in range(count)
    ]
    df = spark.createDataFrame(
        rows + rows[::3], "key STRING, place INT, value STRUCT<text STRING>"
    )
    expected = [
        (key, i, value, (f"{key}{i - 1}",) if i else None) for key, i, value in rows
    ]
    actual = with_previous(df, "key", ["place"], "value", crowded_rows).collect()
    assert sorted(actual, key=lambda row: row[:2]) == sorted(expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((node, 400) for node in range(300, 400)),
        (500, 500),
    ]
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(120)]
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    actual_df = connected_components(
        spark.createDataFrame(edges, "a INT, b INT"), "a", "b"
    )
    assert_rows_equal(
        actual_df,
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )


@pytest.mark.parametrize(("minimum", "tile_items"), [(3, 100), (3, 4), (1, 4)])
def test_frequent_pairs_are_exact_with_and_without_oversized_groups(
    spark, minimum, tile_items
):
    rng = random.Random(4)
    groups = [
        sorted(rng.sample(range(40), size))
        for size in [40, 35, 30, 20, 20, 9, 6] + [1, 2, 3, 4] * 15
    ]
    item_counts = Counter(item for group in groups for item in group)
    pair_counts = Counter(
        pair for group in groups for pair in itertools.combinations(group, 2)
    )
    members = [
        (group_id, item) for group_id, group in enumerate(groups) for item in group
    ]
    actual_df = find_frequent_pairs(
        spark.createDataFrame(members, "group INT, item INT"), minimum, tile_items
    )
    assert_rows_equal(
        actual_df,
        [
            (a, b, count, item_counts[a], item_counts[b])
            for (a, b), count in pair_counts.items()
            if count >= minimum
        ],
    )


def test_frequent_itemsets_handle_group_with_thousands_of_frequent_items(spark):
    bundle = range(5)
    members = [("giant", item) for item in range(2000)] + [
        ("bundle", item) for item in bundle
    ]
    members += [(f"alone {item}", item) for item in range(2000)]
    actual_df = find_frequent_itemsets(
        spark.createDataFrame(members, "group STRING, item INT"), minimum=2
    )
    assert_rows_equal(
        actual_df,
        [
            (list(items), 2)
            for size in range(2, 6)
            for items in itertools.combinations(bundle, size)
        ],
    )
