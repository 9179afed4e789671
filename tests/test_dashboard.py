"""End-to-end CLI tests from two export files to the manager dashboard, checked against hand-calculated values."""

import dataclasses
import json

import pytest

from tests.support.comparing import assert_rows_equal
from tests.support.tables import line, sale, write_tables
from tillhouse import cli
from tillhouse.plans import dashboard, warehouse
from tillhouse.plans.inputs import Exports
from tillhouse.reports import products
from tillhouse.reports.dashboard import refresh
from tillhouse.sources.export_files import COLUMN_ALIASES
from tillhouse.storage.tables import TableSet

# Two days of data for two stores: three sales (one refunded) and their four line items.
SALE_COLUMNS = COLUMN_ALIASES["sales"]
LINE_COLUMNS = COLUMN_ALIASES["line_items"]
SALES = [
    (
        "S001",
        "2025-09-01T10:15:00Z",
        "Columbus",
        "Pickup",
        100,
        10,
        7,
        97,
        3,
        "A001",
        False,
        False,
    ),
    (
        "S002",
        "2025-09-01T14:30:00Z",
        "Cincinnati",
        "Delivery",
        80,
        0,
        6,
        86,
        2,
        "A002",
        False,
        False,
    ),
    (
        "S003",
        "2025-09-02T18:45:00Z",
        "Columbus",
        "Pickup",
        50,
        5,
        3,
        48,
        1,
        "A001",
        False,
        True,
    ),
]
LINE_ITEMS = [
    ("LI001", "S001", "P001", "Flower A", "Flower", 2, 30, 60, 0),
    ("LI002", "S001", "P002", "Edible B", "Edible", 1, 40, 40, 10),
    ("LI003", "S002", "P001", "Flower A", "Flower", 1, 30, 30, 0),
    ("LI004", "S003", "P003", "Concentrate C", "Concentrate", 1, 50, 50, 5),
]


@pytest.fixture(scope="module")
def command(spark, tmp_path_factory):
    """Provide a function that runs a CLI command and returns its output as a DataFrame."""

    def run_command(*args):
        output_path = tmp_path_factory.mktemp("result") / "rows"
        cli.main([*map(str, args), "--save", str(output_path)])
        return spark.read.parquet(str(output_path))

    return run_command


@pytest.fixture(scope="module")
def shop(command, tmp_path_factory):
    """Build a warehouse with three sales from a CSV file and four line items from a late-arriving JSON file."""
    base_dir = tmp_path_factory.mktemp("shop")
    (base_dir / "sales.csv").write_text(
        "\n".join(",".join(map(str, row)) for row in [SALE_COLUMNS, *SALES])
    )
    load_summary_df = command(
        "load", "--warehouse", base_dir / "warehouse", "--sales", base_dir / "sales.csv"
    )
    assert_rows_equal(
        load_summary_df.filter("table_name LIKE 'fact%'"),
        [("fact_sales", 3, 0), ("fact_line_items", 0, 0)],
    )
    (base_dir / "landing/line_items").mkdir(parents=True)
    (base_dir / "landing/line_items/today.json").write_text(
        json.dumps([dict(zip(LINE_COLUMNS, row)) for row in LINE_ITEMS])
    )
    assert command(
        "watch",
        "--warehouse",
        base_dir / "warehouse",
        "--landing",
        base_dir / "landing",
    ).isEmpty()
    totals_df = command("totals", "--warehouse", base_dir / "warehouse")
    assert_rows_equal(
        totals_df.filter("table_name LIKE '%enriched'"),
        [("sales_enriched", 3, 135), ("items_enriched", 4, 180)],
    )
    return base_dir / "warehouse"


def panel(dashboard_df, panel_name):
    metrics_by_item = {}
    for row in dashboard_df.filter(dashboard_df.panel == panel_name).collect():
        metrics_by_item.setdefault(row.item, {})[row.metric] = row.value
    return metrics_by_item


def test_sales_view_has_local_times_and_stable_keys(command, shop):
    query = """SELECT sale_id, string(ts_local), day_of_week, daypart, calendar_key, location_id, staff_key, total,
                      discount_rate FROM sales_enriched"""
    expected = [
        (
            "S001",
            "2025-09-01 06:15:00",
            "Monday",
            "open-noon",
            29278695,
            507111213,
            "c7d1b283cf",
            97,
            0.1,
        ),
        (
            "S002",
            "2025-09-01 10:30:00",
            "Monday",
            "open-noon",
            29278950,
            711065672,
            "8159e60b64",
            86,
            0,
        ),
        (
            "S003",
            "2025-09-02 14:45:00",
            "Tuesday",
            "noon-5",
            29280645,
            507111213,
            "c7d1b283cf",
            -48,
            0.1,
        ),
    ]
    assert_rows_equal(command("sql", "--warehouse", shop, query), expected)


def test_default_dashboard_matches_expected_metrics(command, shop):
    dashboard_df = command("dashboard", "--warehouse", shop)
    assert panel(dashboard_df, "kpi")["all"] == {
        "net_sales": 135,
        "net_prev": 0,
        "pct_change": None,
        "tickets": 3,
        "aov": 45,
        "items_per_ticket": 5 / 3,
        "discount_rate": 15 / 230,
        "aov_promo": 24.5,
        "aov_no_promo": 86,
        "void_rate": 0,
        "refund_rate": 1 / 3,
    }
    assert panel(dashboard_df, "tender_mix") == {
        "Delivery": {"tickets": 1},
        "Pickup": {"tickets": 2},
    }
    assert panel(dashboard_df, "movers") == {
        "1|Flower A|Flower": {"net_sales": 90, "quantity": 3},
        "2|Concentrate C|Concentrate": {"net_sales": 50, "quantity": 1},
        "3|Edible B|Edible": {"net_sales": 40, "quantity": 1},
    }
    assert {
        hour: counts["discounts"]
        for hour, counts in panel(dashboard_df, "hourly").items()
    } == {"6": 1, "10": 0, "14": 1}
    # A rate of exactly twice the median is not flagged as a spike.
    refunds = {
        date: (metrics["refund_rate"], metrics["refund_spike"])
        for date, metrics in panel(dashboard_df, "exceptions").items()
    }
    assert refunds == {"2025-09-01": (0, 0), "2025-09-02": (1, 0)}


def test_category_filter_keeps_ticket_totals_but_counts_only_matching_items(
    command, shop
):
    dashboard_df = command(
        "dashboard",
        "--warehouse",
        shop,
        "--dates",
        "2025-09-01..2025-09-02",
        "--category",
        "Flower",
    )
    kpis = panel(dashboard_df, "kpi")["all"]
    assert (kpis["net_sales"], kpis["items_per_ticket"]) == (183, 1.5)


def test_missing_warehouse_returns_empty_panels(spark, tmp_path):
    assert (
        refresh(
            TableSet(spark, tmp_path / "missing"), TableSet(spark, tmp_path / "display")
        ).collect()
        == []
    )


def test_excludes_null_store_sales_even_if_known_store_has_only_old_sales(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        sale_exports=[sale("old", ts="2025-01-01"), sale("new", location_name=None)],
    )
    assert dashboard.manager_dashboard(spark, data_dir).collect() == []


def test_movers_can_include_voided_tickets(spark, tmp_path):
    sales = [sale("s1"), sale("s2", voided="y")]
    lines = [line("l1", "s1"), line("l2", "s2"), line("l3", "nobody")]
    exports = Exports(
        spark, write_tables(tmp_path, sale_exports=sales, line_item_exports=lines)
    )
    sold_lines_df = products.sold_lines(
        exports.items, exports.sales, include_voided=True
    )
    assert_rows_equal(
        products.rank_movers(sold_lines_df), [(1, "Tea", "Drinks", 20, 2)]
    )


def test_time_zone_file_determines_local_hour(command, tmp_path):
    (tmp_path / "zones.csv").write_text(
        "location_key,tz\nQuay,Europe/Paris\nquay,Europe/Paris\n"
    )
    (tmp_path / "sales.csv").write_text(
        "id,ts,store\ns1,2026-03-01 12:00,quay\ns2,2026-03-01 12:00,mill\n"
    )
    warehouse_args = "--warehouse", tmp_path / "warehouse"
    command(
        "load",
        *warehouse_args,
        "--sales",
        tmp_path / "sales.csv",
        "--zones",
        tmp_path / "zones.csv"
    )
    assert_rows_equal(
        command(
            "sql", *warehouse_args, "SELECT location_name, hour FROM sales_enriched"
        ),
        [("Quay", 13), ("Mill", 7)],
    )
