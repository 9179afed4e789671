"""Streaming tables that join sales to line items regardless of arrival order. Batches contain both record types."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.operators.joins import lookup
from tillhouse.quality.completeness import ticket_baskets
from tillhouse.reports import compliance, products
from tillhouse.reports.activity import filter_known_stores
from tillhouse.storage.tables import Snapshot, Table, Transaction
from tillhouse.streaming import state
from tillhouse.streaming.state import CURRENT_LINES, CURRENT_PRODUCTS, CURRENT_SALES
from tillhouse.warehouse.cleaning import PRODUCT_COLUMNS

TICKET_BASKETS = Table(
    "ticket_baskets",
    """sale_id STRING, has_sale BOOLEAN, location_name STRING, total DOUBLE, voided BOOLEAN, line_count BIGINT,
       quantity BIGINT, line_total DOUBLE""",
    key=("sale_id",),
    bucketed=True,
)
OPEN_ISSUES = Table(
    "open_issues",
    "issue STRING, sale_id STRING, location_name STRING, amount DOUBLE",
    key=("issue", "sale_id"),
    searched_by=("sale_id",),
)
STORE_PRODUCTS = Table(
    "store_products",
    f"location_name STRING, product_id STRING, lines BIGINT, quantity BIGINT, {state.RUNNING_AMOUNT_SCHEMA}",
    key=("location_name", "product_id", "scale"),
)
TOP_MOVERS = Table(
    "top_movers",
    "location_name STRING, rank INT, product_name STRING, category STRING, net_sales DOUBLE, quantity BIGINT",
    key=("location_name", "rank"),
)
TABLES = (
    CURRENT_SALES,
    CURRENT_LINES,
    CURRENT_PRODUCTS,
    TICKET_BASKETS,
    OPEN_ISSUES,
    STORE_PRODUCTS,
    TOP_MOVERS,
)


def _refresh_ticket_report(
    transaction: Transaction, batch: DataFrame, table: Table, build_report: Callable
) -> None:
    changes = state.merge_tickets(transaction, batch)
    affected_sale_ids = (
        changes[CURRENT_SALES]
        .select("sale_id")
        .union(changes[CURRENT_LINES].select("sale_id"))
        .dropna()
    )
    state.refresh_report(
        transaction,
        table,
        affected_sale_ids,
        build_report,
        CURRENT_SALES,
        CURRENT_LINES,
    )


def update_ticket_baskets(transaction: Transaction, batch: DataFrame) -> None:
    """Incrementally update :data:`TICKET_BASKETS`."""
    _refresh_ticket_report(transaction, batch, TICKET_BASKETS, ticket_baskets)


def update_open_issues(transaction: Transaction, batch: DataFrame) -> None:
    """Incrementally update :data:`OPEN_ISSUES`."""
    find_issues = partial(
        compliance.issues, sale_columns=["location_name"], stage=transaction.stage
    )
    _refresh_ticket_report(transaction, batch, OPEN_ISSUES, find_issues)


def _compute_product_sales_deltas(
    before: Snapshot, after: Snapshot, changes: Mapping[Table, DataFrame]
) -> DataFrame:
    """Compute a batch's signed changes to sales per store and product.

    Joins changed lines to the post-batch sales, and pre-batch lines to the changed sales.
    The union of the two is exactly the delta of the join.
    """
    sales_after = after.find(
        CURRENT_SALES, changes[CURRENT_LINES].select("sale_id").dropna()
    )
    lines_before = before.find(CURRENT_LINES, changes[CURRENT_SALES].select("sale_id"))
    line_deltas = products.sold_lines(
        changes[CURRENT_LINES], filter_known_stores(sales_after), "location_name"
    )
    sale_deltas = products.sold_lines(
        lines_before,
        filter_known_stores(changes[CURRENT_SALES]),
        "location_name",
        "sign",
    )
    return line_deltas.unionByName(sale_deltas).withColumns(
        {"lines": lit(1), **state.as_running_amount(col("total"))}
    )


def update_top_movers(transaction: Transaction, batch: DataFrame) -> None:
    """Incrementally update :data:`TOP_MOVERS`.

    A store's ranking depends on its full history, so per-product running totals are adjusted rather than recomputed.
    """
    changes = state.merge_tickets(transaction, batch, with_products=True)
    changed_totals = state.accumulate(
        transaction,
        STORE_PRODUCTS,
        _compute_product_sales_deltas(transaction.before, transaction, changes),
    )

    def rank_products(totals: DataFrame) -> DataFrame:
        catalogue = transaction.read(CURRENT_PRODUCTS)
        labelled = products.with_labels(
            totals.withColumn("total", state.running_amount_to_dollars()), catalogue
        )
        return products.rank_movers(labelled, by=["location_name"])

    label_changes = (
        changes[CURRENT_PRODUCTS]
        .groupBy(*PRODUCT_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
    )
    relabelled = lookup(
        transaction.read(STORE_PRODUCTS),
        label_changes.filter("sign < 0"),
        "product_id",
        how="left_semi",
    )
    affected_stores = changed_totals.select("location_name").union(
        relabelled.select("location_name")
    )
    state.refresh_report(
        transaction, TOP_MOVERS, affected_stores, rank_products, STORE_PRODUCTS
    )
