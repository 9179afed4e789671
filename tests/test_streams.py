"""Streaming tables converge to the same state regardless of arrival order, micro-batch boundaries and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from tests.support.comparing import assert_rows_equal
from tests.support.tables import line, sale, make_upload, write_tables
from tillhouse.plans import streams
from tillhouse.plans.inputs import Exports
from tillhouse.sources import landing
from tillhouse.sources.tables import stream_records
from tillhouse.storage.tables import TableSet, Transaction
from tillhouse.streaming import tickets
from tillhouse.streaming.files import watch_landing
from tillhouse.streaming.runner import (
    load_available_now,
    start_stream_load,
    with_staging,
)
from tillhouse.warehouse import file_loading, views

RECORD_STREAMS = [
    streams.stream_upsert_sales,
    streams.stream_store_daily_sales,
    streams.stream_hourly_throughput,
    streams.stream_exception_spikes,
    streams.stream_ticket_baskets,
    streams.stream_open_issues,
    streams.stream_top_movers,
]


def test_issue_closes_when_line_item_arrives_and_reopens_when_reassigned(
    spark, tmp_path
):
    def load_and_get_issues(**records):
        data_dir = write_tables(tmp_path / "data", **records)
        return [
            row.issue
            for row in streams.stream_open_issues(
                spark, data_dir, tmp_path / "live"
            ).collect()
        ]

    assert load_and_get_issues(
        sale_exports=[sale("s1", subtotal="10", refunded="y")]
    ) == ["orphan_refund"]
    assert load_and_get_issues(line_item_exports=[line("l1", "S1")]) == []
    assert load_and_get_issues(line_item_exports=[line("l1", "s2")]) == [
        "orphan_refund"
    ]


@pytest.mark.parametrize(
    "job", [streams.stream_store_daily_sales, streams.stream_top_movers]
)
def test_correcting_extreme_amount_leaves_no_rounding_error(spark, tmp_path, job):
    def load_and_get_net_sales(totals):
        sales = [sale(sale_id, total=total) for sale_id, total in totals.items()]
        lines = [
            line(sale_id, sale_id, total=total) for sale_id, total in totals.items()
        ]
        data_dir = write_tables(
            tmp_path / "data", sale_exports=sales, line_item_exports=lines
        )
        return job(spark, data_dir, tmp_path / "live").first().net_sales

    assert load_and_get_net_sales({"s1": "10.07", "s2": "4e18"}) == 4e18
    assert load_and_get_net_sales({"s2": "4.18"}) == 14.25
    assert load_and_get_net_sales(
        {"s1": "12345678.91", "s2": "4e18", "s3": "-1e300"}
    ) == pytest.approx(-1e300)
    assert load_and_get_net_sales({"s2": "4.18", "s3": "0"}) == 12345683.09


def test_stream_reads_each_input_row_once(spark, tmp_path):
    sales = [sale(f"s{n}") for n in range(30)]
    lines = [line(f"l{n}", f"s{n % 30}") for n in range(70)]
    records = stream_records(
        spark,
        write_tables(tmp_path / "data", sale_exports=sales, line_item_exports=lines),
    )
    query = start_stream_load(
        records,
        TableSet(spark, tmp_path / "live"),
        with_staging(tickets.update_top_movers),
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 100


def test_batch_replay_after_crash_is_idempotent(spark, tmp_path, monkeypatch):
    data_dir = tmp_path / "data"
    live_tables = TableSet(spark, tmp_path / "live")

    def load_top_movers():
        return load_available_now(
            stream_records(spark, str(data_dir)), live_tables, tickets.update_top_movers
        ).read(tickets.TOP_MOVERS)

    def commit_then_crash(transaction, commit=Transaction.commit):
        commit(transaction)
        raise InterruptedError

    sales = [sale("s1"), sale("s2"), sale("s3", location_name="Quay")]
    write_tables(
        data_dir,
        sale_exports=sales,
        line_item_exports=[line(f"l{n}", f"s{n}") for n in (1, 2, 3)],
    )
    assert_rows_equal(
        load_top_movers(),
        [("Mill", 1, "Tea", "Drinks", 20, 2), ("Quay", 1, "Tea", "Drinks", 10, 1)],
    )

    late_void = sale("s2", voided="y")
    product_rename = line("l4", "s1", product_name="chai", total="1")
    write_tables(data_dir, sale_exports=[late_void], line_item_exports=[product_rename])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "commit", commit_then_crash)
        load_top_movers()
    assert_rows_equal(
        load_top_movers(),
        [("Mill", 1, "Chai", "Drinks", 11, 2), ("Quay", 1, "Chai", "Drinks", 10, 1)],
    )
    assert live_tables.snapshot().version == 3


def test_landed_files_load_once_and_line_item_joins_late_arriving_sale(spark, tmp_path):
    warehouse = TableSet(spark, tmp_path / "warehouse")
    landing_dir = str(tmp_path / "landing")

    def load_and_get_items(*files):
        exports = Exports(
            spark,
            write_tables(tmp_path / str(files[0]["file_id"]), uploaded_files=files),
        )
        landing.land_uploads(exports.table("uploaded_files"), landing_dir)
        watch_landing(warehouse, landing_dir, exports.zones).awaitTermination()
        return spark.table(views.ITEMS_VIEW).select("line_item_id", "location_name")

    older, newer = (
        make_upload("sales.csv", f"id,ts,store\ns1,2026-03-01,{store}")
        for store in ("mill", "quay")
    )
    lines = make_upload(
        "lines.csv", "id,saleid,product_name,category\nl1,s1,tea,drinks", "line_items"
    )
    assert_rows_equal(
        load_and_get_items(lines, make_upload("broken.json", "[")), [("L1", None)]
    )
    assert_rows_equal(load_and_get_items(newer), [("L1", "Quay")])
    assert_rows_equal(load_and_get_items(older), [("L1", "Quay")])
    assert_rows_equal(
        warehouse.snapshot().read(file_loading.REJECTED_FILES).select("file_name"),
        [("broken.json",)],
    )
