"""Tests comparing approximate aggregates with exact values, and frequent itemsets with brute-force results."""

import itertools

import pytest

from tests.support.comparing import query_reference_rows
from tillhouse.plans import products, sales


@pytest.fixture(params=["large", "odd", "empty"])
def data(request, supplied, odd_dir, empty_dir):
    return {"large": str(supplied / "sf0.1"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def test_category_reach_is_within_three_percent(spark, data):
    reference_rows = query_reference_rows(data, "exact_category_reach")
    expected = {
        category: pytest.approx(counts, rel=0.03)
        for category, *counts in reference_rows
    }
    assert {
        category: counts
        for category, *counts in products.approx_category_reach(spark, data).collect()
    } == expected
