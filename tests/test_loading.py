"""Test interrupted loads, repeated loads and key constraint violations."""

import datetime as dt
import re

import pytest

from tests.support.comparing import assert_rows_equal
from tests.support.running import create_isolated_session
from tests.support.tables import line, sale, write_tables
from tillhouse.plans import dashboard
from tillhouse.plans import warehouse as jobs
from tillhouse.plans.inputs import Exports
from tillhouse.reports.dashboard import PANELS
from tillhouse.storage.tables import Snapshot, TableSet
from tillhouse.warehouse import loading, star, views


def test_incremental_load_includes_late_arriving_rows_for_loaded_month(spark, tmp_path):
    def load(**arrivals):
        sales = [
            sale(sale_id, landed_at=dt.datetime(2026, *month_day))
            for sale_id, month_day in arrivals.items()
        ]
        data_dir = write_tables(tmp_path / "data", sale_exports=sales)
        return jobs.incremental_warehouse_load(
            spark, data_dir, tmp_path / "warehouse"
        ).filter("table_name = 'fact_sales'")

    load(s1=(3, 2))
    log_df = load(s2=(3, 20), s3=(4, 2), s1=(4, 3)).selectExpr(
        "month(batch_month)", "inserted", "replaced", "rows_after"
    )
    assert_rows_equal(log_df, [(3, 2, 0, 2), (4, 1, 1, 3)])
    assert_rows_equal(
        spark.newSession().sql("SELECT sale_id FROM sales_enriched"),
        [("S1",), ("S2",), ("S3",)],
    )


def test_multi_month_backlog_looks_up_each_stored_table_once(
    spark, tmp_path, monkeypatch
):
    def load(*months):
        sales = [
            sale(sale_id, landed_at=dt.datetime(2026, month, 2))
            for month in months
            for sale_id in ("s0", f"s{month}")
        ]
        data_dir = write_tables(tmp_path / "data", sale_exports=sales)
        return jobs.incremental_warehouse_load(
            spark, data_dir, tmp_path / "warehouse"
        ).filter("table_name = 'fact_sales'")

    load(3)
    queried_tables, original_find = [], Snapshot.find
    monkeypatch.setattr(
        Snapshot,
        "find",
        lambda *args: queried_tables.append(args[1]) or original_find(*args),
    )
    log_df = load(4, 5).selectExpr(
        "month(batch_month)", "inserted", "replaced", "rows_after"
    )
    assert_rows_equal(log_df, [(3, 2, 0, 2), (4, 1, 1, 3), (5, 1, 1, 4)])
    assert queried_tables.count(star.FACT_SALES) == 1


def test_dashboard_loads_only_changed_days(spark, tmp_path):
    def refresh_dashboard(*sales):
        data_dir = write_tables(tmp_path / "data", sale_exports=sales)
        panels_df = dashboard.manager_dashboard(spark, data_dir, tmp_path / "warehouse")
        return (
            panels_df.filter("panel = 'tender_mix'").first().value,
            TableSet(spark, tmp_path / "warehouse").snapshot(),
        )

    (_, before), (ticket_count, after) = (
        refresh_dashboard(sale("s1")),
        refresh_dashboard(),
    )
    assert (
        ticket_count,
        [name for name in after.parts if after.parts[name] != before.parts[name]],
    ) == (1, [PANELS.name])
    assert refresh_dashboard(sale("s2"))[0] == 2


def test_view_ddl_creates_views_in_empty_catalog(spark, tmp_path):
    for total in ("10", "12"):
        data_dir = write_tables(
            tmp_path / "data", sale_exports=[sale("s1", total=total), sale(f"s{total}")]
        )
        exports = Exports(spark, data_dir)
        warehouse = TableSet(spark, tmp_path / "o'dell's shop")
        loading.load_records(
            warehouse, exports.raw_sales, exports.raw_lines, exports.zones
        )
    statements = views.build_view_statements(warehouse.snapshot())
    for name in re.findall(r"IF NOT EXISTS (\S+)", " ".join(statements)):
        spark.sql(f"DROP TABLE {name}")
    reader_session = create_isolated_session(spark)
    for statement in statements:
        reader_session.sql(statement)
    assert_rows_equal(
        reader_session.sql(
            "SELECT count(*), sum(total), min(hour) FROM sales_enriched"
        ),
        [(3, 32, 10)],
    )


def test_duplicate_key_aborts_build_without_committing(spark, tmp_path, monkeypatch):
    sales = [sale("s1", staff_id="e1")]
    lines = [line("l1", "s1")]
    data_dir = write_tables(
        tmp_path / "data", sale_exports=sales, line_item_exports=lines
    )
    original_staff_rows = star.staff_rows
    monkeypatch.setattr(
        star,
        "staff_rows",
        lambda raw_df: original_staff_rows(raw_df).union(original_staff_rows(raw_df)),
    )
    with pytest.raises(loading.KeyConstraintError, match="dim_staff has 2"):
        jobs.build_star_schema(spark, data_dir, tmp_path / "warehouse")
    assert TableSet(spark, tmp_path / "warehouse").snapshot().version == 0


def test_check_keys_rejects_null_key(spark):
    with pytest.raises(loading.KeyConstraintError, match="dim_calendar"):
        loading.check_keys(
            {
                star.DIM_CALENDAR: spark.createDataFrame(
                    [(1, None)], "calendar_key BIGINT, tz STRING"
                )
            }
        )


def test_views_can_hide_staff_ids(spark, tmp_path):
    views.publish_views(TableSet(spark, tmp_path).snapshot(), show_staff_ids=False)
    assert {"staff_id", "staff_key"} & set(spark.table(views.SALES_VIEW).columns) == {
        "staff_key"
    }
