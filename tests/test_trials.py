"""Tests for promotion trials, using a hand-calculated example and the known effects in the supplied dataset."""

import datetime as dt

import pytest

from tests.support.comparing import group_by_key
from tests.support.tables import sale, write_tables
from tillhouse.plans.learning import promotion_trial_effects

LANDED_AT = dt.datetime(2026, 4, 1)


def make_daily_sales(store, *tickets_by_day):
    """Build the given number of $10 sales for each consecutive day, starting on 1 March."""
    return [
        sale(
            f"{store}-{day}-{index}",
            location_name=store,
            ts=f"2026-03-{day:02d}T17:00:00Z",
            landed_at=LANDED_AT,
        )
        for day, ticket_count in enumerate(tickets_by_day, 1)
        for index in range(ticket_count)
    ]


def make_promo_periods(*entries):
    return [
        {
            "period_id": period_id,
            "promo_code": code,
            "location_name": store,
            "start_date": start and dt.date(2026, 3, start),
            "end_date": end and dt.date(2026, 3, end),
        }
        for period_id, (code, store, start, end) in enumerate(entries)
    ]


def test_chain_wide_spike_is_not_attributed_to_promotion(spark, tmp_path):
    # Traffic doubles in all stores on day 2. Mill is twice the size of Quay, so its baseline is 8 and 4 tickets.
    sales = (
        make_daily_sales("Quay", 2, 4, 2, 2, 2)
        + make_daily_sales("Mill", 4, 18, 0, 9, 4)
        + make_daily_sales("New", 0, 7, 7)
    )
    sales += [
        sale("reset", ts="1970-01-02", landed_at=LANDED_AT),
        sale("lost", location_name=None),
        *sales[:9],
    ]
    periods = make_promo_periods(
        ("radio", " MILL", 2, 3),
        ("RADIO ", "mill", 2, 4),
        ("flyer", "Mill", 4, 4),
        ("opening", "New", 1, None),
        ("reversed", "Quay", 3, 1),
        ("undated", "Quay", None, 3),
        (" ", "Quay", 1, 5),
    )
    data_dir = write_tables(
        tmp_path, trial_sale_exports=sales, promotion_periods=periods
    )
    flyer, opening, radio = sorted(promotion_trial_effects(spark, data_dir).collect())
    assert (radio.stores, radio.store_days, radio.tickets, radio.net_sales) == (
        1,
        2,
        18,
        180,
    )
    estimates = (
        radio.expected_tickets,
        radio.visit_lift,
        radio.expected_net_sales,
        radio.uplift,
    )
    assert estimates == pytest.approx((12, 0.5, 120, 60), rel=1e-3)
    assert [
        (row.promo_code, row.store_days, row.uplift) for row in (flyer, opening)
    ] == [
        ("Flyer", 0, None),
        ("Opening", 0, None),
    ]


def test_recovers_known_lift_per_channel(spark, supplied):
    true_lifts = {
        "Till Only": 0,
        "Window Sign": 0.1,
        "Text Message": 0.25,
        "Radio": 0.5,
    }
    effects = (
        promotion_trial_effects(spark, str(supplied / "sf0.1"))
        .filter("store_days > 0")
        .collect()
    )
    estimated_lifts = {
        channel: sum(row.tickets for row in rows)
        / sum(row.expected_tickets for row in rows)
        - 1
        for channel, rows in group_by_key((row.channel, row) for row in effects).items()
    }
    assert estimated_lifts == pytest.approx(true_lifts, abs=0.06)
    assert sum(
        row.visit_lift_low < true_lifts[row.channel] < row.visit_lift_high
        for row in effects
    ) >= 0.8 * len(effects)


def test_returns_no_rows_without_promotion_periods(spark, empty_dir):
    assert promotion_trial_effects(spark, empty_dir).collect() == []
