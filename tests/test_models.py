"""Test the ML jobs for accuracy on holdout days and for data leakage."""

import bisect
import datetime as dt
import math
import random
import statistics

import pytest

from tests.support import odd_data
from tests.support.comparing import assert_rows_equal, query_reference_rows
from tests.support.tables import line, sale, write_tables
from tillhouse.plans import learning


@pytest.fixture
def large_dir(supplied):
    return str(supplied / "sf0.1")


def auc(predictions):
    """Compute ROC AUC, the probability that a positive outscores a negative, from (label, score) pairs."""
    positives, negatives = (
        [score for label, score in sorted(predictions) if label is target]
        for target in (True, False)
    )
    u_statistic = (
        sum(
            bisect.bisect_left(negatives, score) + bisect.bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return u_statistic / (len(positives) * len(negatives))


def get_max_date(data_dir):
    return query_reference_rows(data_dir, "default_window")[0].max_date


def with_recent_sales_changed(odd_dir, output_dir, days, **overrides):
    """Write the edge-case dataset, overriding raw values on current sale records from the last `days` days."""
    recent_row_numbers = {
        row.row_no
        for row in query_reference_rows(odd_dir, "aged_sales")
        if row.age < days
    }
    tables = odd_data.generate_raw_tables()
    tables["sale_exports"] = [
        row | overrides if row["row_no"] in recent_row_numbers else row
        for row in tables["sale_exports"]
    ]
    return write_tables(output_dir, **tables)


def test_stores_with_the_same_profile_share_a_segment(spark, tmp_path):
    hours = {"A": 14, "B": 20, "C": 14, "D": 20}
    sales = [
        sale(store, location_name=store, ts=f"2026-03-01T{hour}:00Z")
        for store, hour in hours.items()
    ]
    segments_df = learning.store_traffic_segments(
        spark, write_tables(tmp_path, sale_exports=sales)
    )
    assert_rows_equal(
        segments_df.drop("tickets", "peak_hour"),
        [("A", 1, 0), ("B", 2, 0), ("C", 1, 0), ("D", 2, 0)],
    )


def test_uplift_recovers_true_effect_when_naive_estimate_is_confounded(spark, tmp_path):
    rng, sales, true_effect = random.Random(8), [], 5
    for store, baseline_total, promo_rate in (("Dear", 200, 0.6), ("Cheap", 40, 0.1)):
        for i in range(1500):
            promo_code = "spring" if rng.random() < promo_rate else None
            total = (
                baseline_total + rng.gauss(0, 8) + (true_effect if promo_code else 0)
            )
            sales.append(
                sale(
                    f"{store}{i}",
                    location_name=store,
                    promo_code=promo_code,
                    total=f"{total:.2f}",
                )
            )
    sales.append(sale("void", promo_code="spring", total="9999", voided="y"))
    sales.append(sale("lone", promo_code="rare", location_name=None))
    lines = [line(row["sale_id"], row["sale_id"]) for row in sales[::2]]
    data_dir = write_tables(
        tmp_path, sale_exports=sales + sales[:100], line_item_exports=lines
    )
    rare, spring = sorted(learning.promotion_uplift(spark, data_dir).collect())
    assert spring.uplift_per_redemption == pytest.approx(true_effect, abs=1)
    assert (
        spring.uplift_low
        < true_effect * spring.redemptions
        < spring.uplift_high
        < spring.naive_uplift / 5
    )
    assert rare.redemptions == 1 and rare.uplift == rare.naive_uplift


@pytest.mark.parametrize(
    "job",
    [
        learning.void_risk_model,
        learning.spike_incident_model,
        learning.forecast_store_sales,
        learning.store_traffic_segments,
        learning.promotion_uplift,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "job", [learning.void_risk_model, learning.spike_incident_model]
)
def test_first_day_is_scored_without_training_history(spark, tmp_path, job):
    [row] = job(spark, write_tables(tmp_path, sale_exports=[sale("s1")])).collect()
    assert 0 < row[-1] < 0.5
