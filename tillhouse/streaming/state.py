"""State tables for streaming reports, and helpers that propagate their changes by running sum or partial refresh."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, log10, when

from tillhouse.functions.values import zero_if_null
from tillhouse.operators.rows import latest_first
from tillhouse.sources.tables import (
    LINE_ITEMS,
    LINEAGE_SCHEMA,
    SALES,
    select_source_records,
)
from tillhouse.storage.tables import Table, Transaction
from tillhouse.warehouse import cleaning
from tillhouse.warehouse.loading import build_quarantine_rows

# Columns for a running monetary sum. ``scale`` is part of the containing table's key.
RUNNING_AMOUNT_SCHEMA = "amount DECIMAL(38, 8), scale INT"

TIMED_SALES = Table(
    "timed_sales",
    f"""sale_id STRING, location_name STRING, date DATE, hour INT, total DOUBLE, discount_rate DOUBLE,
        voided BOOLEAN, refunded BOOLEAN, {LINEAGE_SCHEMA}""",
    key=("sale_id",),
    precedence=latest_first,
    bucketed=True,
)
CURRENT_SALES = Table(
    "current_sales",
    f"""sale_id STRING, location_name STRING, subtotal DOUBLE, discount_amount DOUBLE, tax_amount DOUBLE,
        total DOUBLE, voided BOOLEAN, refunded BOOLEAN, {LINEAGE_SCHEMA}""",
    key=("sale_id",),
    precedence=latest_first,
    bucketed=True,
)
CURRENT_LINES = Table(
    "current_lines",
    f"line_item_id STRING, sale_id STRING, product_id STRING, quantity INT, total DOUBLE, {LINEAGE_SCHEMA}",
    key=("line_item_id",),
    precedence=latest_first,
    bucketed=True,
    searched_by=("sale_id",),
)
CURRENT_PRODUCTS = Table(
    "current_products",
    f"product_id STRING, product_name STRING, category STRING, {LINEAGE_SCHEMA}",
    key=("product_id",),
    precedence=latest_first,
)


def merge_timed_sales(
    transaction: Transaction, batch: DataFrame, zones: DataFrame
) -> DataFrame:
    """Upsert sale records into :data:`TIMED_SALES` and return the old and new versions of the affected tickets."""
    raw = cleaning.repartition_by_id(batch, SALES)
    sales = cleaning.with_store_local_time(cleaning.get_current_sales(raw), zones)
    return transaction.upsert_all(
        {TIMED_SALES: sales, **build_quarantine_rows(batch, SALES)}
    )[TIMED_SALES]


def merge_tickets(
    transaction: Transaction, batch: DataFrame, with_products: bool = False
) -> dict[Table, DataFrame]:
    """Upsert a batch of sales and line items into the state tables and return each table's change set."""
    sales, lines = (
        cleaning.repartition_by_id(select_source_records(batch, source), source)
        for source in (SALES, LINE_ITEMS)
    )
    rows_by_table = {
        CURRENT_LINES: cleaning.get_current_lines(lines),
        CURRENT_SALES: cleaning.get_current_sales(sales),
    }
    if with_products:
        rows_by_table[CURRENT_PRODUCTS] = cleaning.get_current_products(lines)
    changes = transaction.upsert_all(
        {
            **rows_by_table,
            **build_quarantine_rows(sales, SALES),
            **build_quarantine_rows(lines, LINE_ITEMS),
        }
    )
    return {table: changes[table].filter("sign != 0") for table in rows_by_table}


def as_running_amount(dollars: Column) -> dict[str, Column]:
    """Encode any double as a decimal ``amount`` in units of ``10 ** scale``, for :func:`accumulate`.

    Decimal addition and subtraction are exact, so a running sum depends only on its current rows. Even an outlier, such
    as a barcode scanned as a price, leaves no rounding error once corrected. The scale is 0 below 1e15.
    """
    scale = greatest(floor(log10(F.abs(dollars))) - 14, lit(0)).cast("int")
    return {
        "scale": scale,
        "amount": zero_if_null(dollars / F.pow(lit(10), scale)).cast("decimal(24, 8)"),
    }


def running_amount_to_dollars() -> Column:
    """Convert the :data:`RUNNING_AMOUNT_SCHEMA` columns back to a double."""
    return col("amount").cast("double") * F.pow(lit(10), "scale")


def accumulate(transaction: Transaction, table: Table, amounts: DataFrame) -> DataFrame:
    """Add or retract amounts in a table of exact running sums according to their ``sign``, and return the change set.

    The table's first non-key column must be a count. A row is deleted when its count drops to 0.
    """
    sum_columns = [name for name in table.columns if name not in table.key]
    sign = col("sign")
    has_positive_count = col(sum_columns[0]) > 0

    def sum_by_key(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*table.key).agg(
            *(F.sum(name).alias(name) for name in sum_columns)
        )

    signed_exprs = {
        name: when(sign > 0, col(name)).otherwise(-col(name).cast(table.types[name]))
        for name in sum_columns
    }
    deltas = sum_by_key(amounts.filter(sign != 0).withColumns(signed_exprs))
    if not transaction.exists(table):
        return transaction.put(table, deltas.filter(has_positive_count))
    deltas = transaction.stage(deltas)
    keys = deltas.select(*table.key)
    return transaction.replace(
        table,
        keys,
        sum_by_key(transaction.find(table, keys).unionByName(deltas)).filter(
            has_positive_count
        ),
    )


def refresh_report(
    transaction: Transaction,
    table: Table,
    affected_keys: DataFrame,
    build_report: Callable[..., DataFrame],
    *inputs: Table,
) -> None:
    """Recompute the report from the input rows matching ``affected_keys`` and replace that part of the table."""
    if not transaction.exists(table):
        transaction.put(table, build_report(*map(transaction.read, inputs)))
        return
    scope = transaction.stage(affected_keys.distinct())
    transaction.replace(
        table,
        scope,
        build_report(*(transaction.find(source, scope) for source in inputs)),
    )
