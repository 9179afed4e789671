"""Command-line interface for loading exports into a warehouse, querying it and running built-in jobs."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from tillhouse.operators.frames import create_empty_df
from tillhouse.plans import (
    audits,
    dashboard,
    exceptions,
    files,
    learning,
    products,
    sales,
    streams,
    warehouse,
)
from tillhouse.reports.dashboard import load_default_selection, refresh
from tillhouse.reports.selection import Selection
from tillhouse.session import build_session
from tillhouse.sources.tables import SCHEMAS, read_table
from tillhouse.storage.tables import TableSet
from tillhouse.streaming import sales as live_sales
from tillhouse.streaming import tickets as live_tickets
from tillhouse.streaming.files import watch_landing
from tillhouse.warehouse import file_loading, star, views
from tillhouse.warehouse.loading import compute_control_totals
from tillhouse.warehouse.upkeep import (
    compact_warehouse,
    diff_restated_sales,
    restate_time_zones,
)

# Maps each repeatable dashboard option to the Selection field it populates.
_LIST_OPTIONS = {
    "--store": "locations",
    "--order-type": "order_types",
    "--daypart": "dayparts",
    "--category": "categories",
    "--cashier": "staff",
}


def get_builtin_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in :mod:`tillhouse.plans`, keyed by name."""
    return {
        name: job
        for module in (
            files,
            warehouse,
            audits,
            dashboard,
            sales,
            products,
            exceptions,
            learning,
            streams,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _read_time_zones(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the time zone lookup table, deduplicated by store so that joins cannot double-count sales."""
    if not path:
        return create_empty_df(spark, SCHEMAS["store_zones"])
    zones_df = (
        spark.read.csv(path, header=True)
        if path.lower().endswith(".csv")
        else spark.read.parquet(path)
    )
    return zones_df.groupBy(lower("location_key").alias("location_key")).agg(
        F.min("tz").alias("tz")
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV and JSON export files into a warehouse and report the rows loaded per table."""
    tables = TableSet(spark, args.warehouse)
    counts_df = file_loading.load_files(
        tables, args.sales, args.items, _read_time_zones(spark, args.zones)
    )
    views.publish_views(tables.snapshot())
    return counts_df.orderBy("table_name")


def _load_pulls(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load new fetch runs from a landing directory into a warehouse and report which were skipped and why."""
    tables = TableSet(spark, args.warehouse)
    file_loading.load_pulls(tables, args.landing, _read_time_zones(spark, args.zones))
    views.publish_views(tables.snapshot())
    return (
        tables.snapshot()
        .read(file_loading.FETCH_RUNS)
        .orderBy("run_id", ascending=False)
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load files into a warehouse as they arrive in a landing directory and list the rejected files."""
    tables = TableSet(spark, args.warehouse)
    watch_landing(
        tables, args.landing, _read_time_zones(spark, args.zones), args.every
    ).awaitTermination()
    return (
        tables.snapshot()
        .read(file_loading.REJECTED_FILES)
        .drop("body")
        .orderBy("landed_at", ascending=False)
    )


def _totals(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute row counts and control totals for a warehouse's tables and views."""
    return compute_control_totals(TableSet(spark, args.warehouse).snapshot())


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact the tables of a warehouse or stream and list the directories that are no longer needed."""
    tables = TableSet(spark, args.warehouse)
    compact_warehouse(
        tables, args.buckets, others=(*live_sales.TABLES, *live_tickets.TABLES)
    )
    if tables.snapshot().exists(star.DIM_CALENDAR):
        views.publish_views(tables.snapshot())
    return spark.createDataFrame(
        [(folder,) for folder in tables.unused_folders()], "unused_folder STRING"
    )


def _rezone(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Restate a warehouse's full history with a new time zone table and list the dates and dayparts that change."""
    if not args.zones:
        raise SystemExit("rezone needs --zones")
    tables = TableSet(spark, args.warehouse)
    previous_snapshot = tables.snapshot()
    raw_sales_df = (
        read_table(spark, args.data, "sale_exports")
        if args.data
        else create_empty_df(spark, SCHEMAS["sale_exports"])
    )
    restate_time_zones(tables, raw_sales_df, _read_time_zones(spark, args.zones))
    return diff_restated_sales(previous_snapshot, tables.snapshot()).orderBy(
        "location_name", "date", "daypart"
    )


def _views(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Generate the SQL statements that define a warehouse's two views, for use without this library."""
    statements = views.build_view_statements(TableSet(spark, args.warehouse).snapshot())
    return spark.createDataFrame(
        enumerate(" ".join(text.splitlines()) for text in statements),
        "step INT, sql STRING",
    )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute the manager dashboard panels. The date range defaults to the last seven days of sales."""
    tables = TableSet(spark, args.warehouse)
    selection = (
        Selection(*args.dates)
        if args.dates
        else load_default_selection(tables.snapshot().read)
    )
    selection = replace(
        selection, **{name: getattr(args, name) for name in _LIST_OPTIONS.values()}
    )
    return refresh(tables, TableSet(spark, args.display), selection).orderBy(
        "panel", "item", "metric"
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query against a warehouse's sales_enriched and items_enriched views."""
    views.publish_views(TableSet(spark, args.warehouse).snapshot())
    return spark.sql(args.query)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in job on a directory of raw tables."""
    job_kwargs = {"output_dir": args.output} if "output" in args else {}
    return args.job(spark, args.data, **job_kwargs)


def _paths(text: str) -> list[str]:
    return [path for path in text.split(",") if path]


def _dates(text: str) -> list[dt.date]:
    return [dt.date.fromisoformat(date) for date in text.split("..", 1)]


def _build_parser() -> argparse.ArgumentParser:
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--rows", type=int, default=200, help="how many rows of the result to print"
    )
    output_options.add_argument(
        "--save",
        metavar="DIR",
        help="write the whole result to this new folder as Parquet instead",
    )
    warehouse_options = argparse.ArgumentParser(
        add_help=False, parents=[output_options]
    )
    warehouse_options.add_argument("--warehouse", required=True, metavar="DIR")
    load_options = argparse.ArgumentParser(add_help=False, parents=[warehouse_options])
    load_options.add_argument(
        "--zones",
        metavar="FILE",
        help="CSV or Parquet with location_key (the store) and tz",
    )

    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[options], help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    load_parser = add_command("load", _load, load_options)
    for option in ("--sales", "--items"):
        load_parser.add_argument(
            option,
            type=_paths,
            action="extend",
            default=[],
            metavar="A,B",
            help="files or folders",
        )
    add_command("load-pulls", _load_pulls, load_options).add_argument(
        "--landing", required=True, metavar="DIR"
    )
    watch_parser = add_command("watch", _watch, load_options)
    watch_parser.add_argument(
        "--landing",
        required=True,
        metavar="DIR",
        help="holds the folders sales and line_items",
    )
    watch_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; without it, stop once caught up",
    )
    add_command("totals", _totals, warehouse_options)
    compact_parser = add_command("compact", _compact, warehouse_options)
    compact_parser.add_argument(
        "--buckets",
        type=int,
        help="from now on, keep each large table in this many buckets",
    )
    rezone_parser = add_command("rezone", _rezone, load_options)
    rezone_parser.add_argument(
        "--data",
        metavar="DIR",
        help="the loaded raw tables; without them local times lose seconds",
    )
    add_command("views", _views, warehouse_options)
    dashboard_parser = add_command("dashboard", _dashboard, warehouse_options)
    dashboard_parser.add_argument(
        "--dates",
        type=_dates,
        metavar="FIRST..LAST",
        help="local dates as YYYY-MM-DD, or one alone",
    )
    dashboard_parser.add_argument(
        "--display", metavar="DIR", help="where to store the panels"
    )
    for option, name in _LIST_OPTIONS.items():
        dashboard_parser.add_argument(
            option,
            dest=name,
            action="append",
            default=[],
            metavar="VALUE",
            help="can be repeated",
        )
    add_command("sql", _sql, warehouse_options).add_argument("query")

    job_subparsers = subparsers.add_parser("run", help=_run.__doc__).add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in get_builtin_jobs().items():
        job_parser = job_subparsers.add_parser(
            name,
            parents=[output_options],
            help=job.__doc__.splitlines()[0],
            description=job.__doc__,
        )
        job_parser.add_argument(
            "--data", required=True, metavar="DIR", help="the folder of raw tables"
        )
        if "output_dir" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "--output",
                metavar="DIR",
                help="where the job keeps its tables, models or files",
            )
        job_parser.set_defaults(action=_run, job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print or save its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    result_df = args.action(build_session(), args)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=False)
