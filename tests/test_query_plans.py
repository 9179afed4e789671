"""Check Spark's physical plans for the optimizations that keep the jobs fast at scale."""

import datetime as dt
import re

import pytest
from pyspark import TaskContext

from tests.support.comparing import assert_rows_equal
from tests.support.tables import line, sale, make_upload, write_tables
from tillhouse.models import uplift
from tillhouse.plans import dashboard, learning, products, sales, streams, warehouse
from tillhouse.plans.inputs import Exports
from tillhouse.reports import saved_filters
from tillhouse.sources.tables import read_table
from tillhouse.storage import scratch
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import TableSet
from tillhouse.streaming.state import CURRENT_LINES, CURRENT_SALES
from tillhouse.streaming.tickets import TICKET_BASKETS
from tillhouse.warehouse import cleaning, loading, star, views

# Settings that make Spark plan the small test data as if it were large.
LARGE_DATA_CONF = {
    "spark.sql.files.maxPartitionBytes": "4k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_report_prunes_unused_columns(spark, ordinary_dir, plan_of):
    [schema] = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(sales.tender_mix(spark, ordinary_dir))
    )
    assert set(re.findall(r"(\w+):", schema)) == {
        "sale_id",
        "ts",
        "order_type",
        "export_id",
        "row_no",
        "landed_at",
    }


def test_duplicates_are_dropped_before_single_shuffle(spark, ordinary_dir, plan_of):
    plan = plan_of(
        cleaning.get_current_sales(read_table(spark, ordinary_dir, "sale_exports"))
    )
    nodes = re.findall(r"\(\d+\) (Exchange|WindowGroupLimit)", plan)
    assert nodes == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]


def test_skewed_ticket_join_is_split_across_tasks(spark, tmp_path, configured, plan_of):
    lineage_exprs = (
        "1L AS export_id",
        "id AS row_no",
        "TIMESTAMP_NTZ '2026-03-02' AS landed_at",
    )
    item_exprs = "'Tea' AS product_name", "'Drinks' AS category", "string(id) AS total"
    ids_df = spark.range(0, 60_000, numPartitions=8)
    tickets_df = ids_df.selectExpr(
        "string(id) AS sale_id", "'2026-03-01' AS ts", *lineage_exprs
    )
    tickets_df.write.parquet(f"{tmp_path}/sale_exports.parquet")
    skewed_key_expr = "string(IF(id < 50000, 0, id)) AS sale_id"
    lines_df = ids_df.selectExpr(
        "string(id) AS line_item_id", skewed_key_expr, *item_exprs, *lineage_exprs
    )
    lines_df.write.parquet(f"{tmp_path}/line_item_exports.parquet")
    configured(
        LARGE_DATA_CONF
        | {
            "spark.sql.files.maxPartitionBytes": "1m",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    movers_df = products.top_movers(spark, str(tmp_path))
    assert [row.net_sales for row in movers_df.collect()] == [sum(range(60_000))]
    assert "skew=true" in plan_of(movers_df)


def test_date_range_prunes_fact_sales_month_partitions(
    spark, ordinary_dir, tmp_path, plan_of
):
    warehouse.fact_sales(spark, ordinary_dir, tmp_path)
    week = dt.date(2026, 1, 5), dt.date(2026, 1, 11)
    read = views.with_date_pruning(
        TableSet(spark, tmp_path).snapshot().read, *week, days_before=7
    )
    assert re.search(
        r"PartitionFilters: .*utc_month#\d+ >= 2025-12-01.*<= 2026-01-01",
        plan_of(views.build_sales_view(read)),
    )


def walk_plan(plan):
    """Yield each plan node with the names of its ancestors. The plan must be built with AQE disabled."""
    yield plan, []
    for i in range(plan.children().size()):
        yield from (
            (node, [*ancestors, plan.nodeName()])
            for node, ancestors in walk_plan(plan.children().apply(i))
        )


def get_file_scans(df, path_fragment):
    """Run the query and return its Parquet scans of matching paths, each with its ancestor names, nearest first."""
    df.collect()
    nodes = walk_plan(df._jdf.queryExecution().executedPlan())
    scans = [
        (node, ancestors)
        for node, ancestors in nodes
        if node.nodeName().startswith("Scan parquet")
    ]
    return [
        (scan, ancestors)
        for scan, ancestors in scans
        if path_fragment in scan.relation().location().rootPaths().toString()
    ]


def test_single_ticket_lookup_avoids_full_scan_of_streaming_state(
    spark, ordinary_dir, tmp_path, configured
):
    streams.stream_ticket_baskets(spark, ordinary_dir, tmp_path)
    snapshot = TableSet(spark, tmp_path).snapshot()
    single_line_tickets_df = snapshot.read(TICKET_BASKETS).filter(
        "has_sale AND line_count = 1"
    )
    key_df = materialize(single_line_tickets_df.select("sale_id").limit(1))
    configured({"spark.sql.adaptive.enabled": "false"})
    for table in (CURRENT_SALES, CURRENT_LINES, TICKET_BASKETS):
        matched_df = snapshot.find(table, key_df)
        rows_read = sum(
            scan.metrics().apply("numOutputRows").value()
            for scan, _ in get_file_scans(matched_df, table.name)
        )
        assert (
            matched_df.count() == 1 and 0 < rows_read < snapshot.read(table).count() / 3
        )


def test_build_reads_each_raw_table_once(spark, ordinary_dir):
    exports = Exports(spark, ordinary_dir)
    staged_dfs = []
    inputs = exports.raw_sales, exports.raw_lines, exports.zones
    tables = loading.build_warehouse_rows(
        *inputs, lambda df: staged_dfs.append(df) or materialize(df)
    )
    assert sorted(
        file.rpartition("/")[2] for df in staged_dfs for file in df.inputFiles()
    ) == [
        "line_item_exports.parquet",
        "sale_exports.parquet",
    ]
    assert not any(
        "_exports" in file for df in tables.values() for file in df.inputFiles()
    )


@pytest.mark.parametrize(
    "job", [dashboard.kpi_summary, sales.issues_list, sales.compliance_panel]
)
def test_lines_are_filtered_by_ticket_before_aggregation(
    spark, ordinary_dir, configured, job
):
    configured({"spark.sql.adaptive.enabled": "false"})
    [(_, ancestors)] = get_file_scans(job(spark, ordinary_dir), "line_item_exports")
    assert "Join" in next(
        node for node in ancestors if "Join" in node or "Aggregate" in node
    )


def test_lines_are_not_joined_to_calendar_dimension(spark, tmp_path, configured):
    data_dir = write_tables(
        tmp_path / "data",
        sale_exports=[sale("s1")],
        line_item_exports=[line("l1", "s1")],
    )
    exports = Exports(spark, data_dir)
    tables = TableSet(spark, tmp_path / "warehouse")
    loading.load_records(tables, *exports.loadable, exports.zones)
    configured({"spark.sql.adaptive.enabled": "false"})
    items_df = views.build_items_view(tables.snapshot().read)
    [(_, ancestors)] = get_file_scans(items_df, star.FACT_LINE_ITEMS.name)
    assert sum("Join" in node for node in ancestors) == len(
        ["ticket", "store", "product"]
    )
    assert [(row.date, row.hour) for row in items_df.collect()] == [
        (dt.date(2026, 3, 1), 10)
    ]


def test_staff_dimension_hash_aggregates_sales_before_any_sort(
    spark, ordinary_dir, configured
):
    configured({"spark.sql.adaptive.enabled": "false"})
    [(_, ancestors)] = get_file_scans(
        star.staff_rows(read_table(spark, ordinary_dir, "sale_exports")), "sale_exports"
    )
    assert (
        next(node for node in ancestors if "Sort" in node or "Aggregate" in node)
        == "HashAggregate"
    )


def test_redemptions_of_different_stores_never_share_a_join_key(
    spark, tmp_path, monkeypatch
):
    join_inputs, original_lookup = [], uplift.lookup
    monkeypatch.setattr(
        uplift,
        "lookup",
        lambda *args, **kwargs: join_inputs.append(args[0])
        or original_lookup(*args, **kwargs),
    )
    tickets = [
        sale(f"f{store}", location_name=f"Mill {store}", total=str(store))
        for store in range(9)
    ]
    tickets += [
        sale(f"r{store}", location_name=f"Mill {store}", promo_code="Spring")
        for store in range(9)
    ]
    effects_df = learning.promotion_uplift(
        spark, write_tables(tmp_path, sale_exports=tickets)
    )
    assert_rows_equal(
        effects_df.select("redemptions", "expected_net_sales", "uplift"),
        [(9, 36.0, 54.0)],
    )
    assert {
        row["count"]
        for df in join_inputs
        for row in df.groupBy("stratum").count().collect()
    } == {1}


def test_saved_filter_panels_join_lines_once_and_stage_small_aggregates(
    spark, tmp_path, monkeypatch, plan_of
):
    tickets = [
        sale(
            f"s{store}-{hour}",
            location_name=f"Mill {store}",
            ts=f"2026-03-01T{hour}:00:00Z",
        )
        for store in range(6)
        for hour in range(12, 17)
    ]
    tables = {
        "line_item_exports": [line("l1", "s0-12"), line("l2", "unknown")],
        "saved_filters": [{"filter_id": 1}],
    }
    data_dir = write_tables(tmp_path, sale_exports=tickets, **tables)
    aggregate_row_counts = []
    item_plans = []
    original_write = scratch.write_parquet

    def write_and_record(df, path, *args):
        original_write(df, path, *args)
        if "tickets" in df.columns:
            aggregate_row_counts.append(spark.read.parquet(path).count())
        elif {"filter_id", "quantity"} <= set(df.columns):
            item_plans.append(plan_of(df))

    monkeypatch.setattr(scratch, "write_parquet", write_and_record)
    kpi_df = dashboard.dashboard_by_filter(spark, data_dir).filter(
        "panel = 'kpi' AND metric LIKE '%ticket%'"
    )
    assert_rows_equal(
        kpi_df.select("metric", "value"),
        [("tickets", 30.0), ("items_per_ticket", 1 / 30)],
    )
    assert aggregate_row_counts == [6 + 5]
    assert ["sale_id" in plan for plan in item_plans] == [False]


def test_fact_line_items_shuffles_product_key_instead_of_name(
    spark, ordinary_dir, plan_of
):
    lines_df = star.build_line_rows(
        read_table(spark, ordinary_dir, "line_item_exports")
    )
    [shuffle_input] = re.findall(
        r"\) Exchange\nInput.*", plan_of(lines_df.select(star.FACT_LINE_ITEMS.columns))
    )
    assert "product_key" in shuffle_input and "product_name" not in shuffle_input


@pytest.mark.parametrize("job", [warehouse.clean_sales, warehouse.clean_line_items])
def test_only_duplicate_records_are_sorted(spark, odd_dir, configured, job):
    configured({"spark.sql.adaptive.enabled": "false"})
    scans = get_file_scans(job(spark, odd_dir), "_exports")
    first_nodes = {
        next(node for node in ancestors if "Join" in node or "Sort" in node)
        for _, ancestors in scans
    }
    assert first_nodes == {"BroadcastHashJoin"}


def test_deduplication_does_not_broadcast_above_threshold(
    spark, tmp_path, monkeypatch, plan_of
):
    monkeypatch.setattr("tillhouse.operators.rows.FEW_ORIGINS", 0)
    data_dir = write_tables(
        tmp_path, line_item_exports=[line("l1", "s1")] * 3 + [line("l2", "s1")]
    )
    lines_df = warehouse.clean_line_items(spark, data_dir)
    assert "Broadcast" not in plan_of(lines_df)
    assert_rows_equal(lines_df.select("line_item_id"), [("L1",), ("L2",)])


def test_small_uploads_do_not_create_one_task_per_file(spark, tmp_path, configured):
    sc = spark.sparkContext
    file_count = 120 + 4 * sc.defaultParallelism
    bodies = [
        f"line_item_id,product_name,category\nl{i},Tea,Drinks"
        for i in range(file_count)
    ]
    data_dir = write_tables(
        tmp_path,
        uploaded_files=[
            make_upload("lines.csv", body, "line_items") for body in bodies
        ],
    )
    listing_parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    configured(
        {"spark.sql.files.openCostInBytes": "128m", listing_parallelism_key: "10000"}
    )

    def get_next_stage_id():
        return sc.parallelize([0], 1).map(lambda _: TaskContext.get().stageId()).first()

    first_stage_id = get_next_stage_id()
    assert streams.stream_landing_files(spark, data_dir).count() == file_count
    stages = map(
        sc.statusTracker().getStageInfo, range(first_stage_id, get_next_stage_id())
    )
    assert max(stage.numTasks for stage in stages if stage) < file_count
