"""Product performance reports: top and bottom sellers, margins and Pareto (80/20) analysis.

Lines are aggregated by product before the catalogue join, so best sellers do not skew it. Each line
contributes its own pre-discount total, even if its ticket was refunded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    desc,
    get,
    lit,
    map_from_entries,
    nullifzero,
    rint,
    struct,
    when,
)

from tillhouse.functions.money import cents_sum, exact_sum
from tillhouse.functions.times import week_start
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import (
    get_top_n,
    with_running_totals,
    with_running_totals_of_few,
)
from tillhouse.reports.activity import filter_known_stores
from tillhouse.storage.scratch import materialize

TOP_COUNT = 10
PARETO_PERCENT = 80

LABEL_COLUMNS = ("product_name", "category")


def sold_lines(
    lines: DataFrame, sales: DataFrame, *sale_columns: str, include_voided: bool = False
) -> DataFrame:
    """Return the lines with a matching ticket, adding its ``sale_columns``. Excludes voided tickets by default."""
    tickets = sales if include_voided else sales.filter(~col("voided"))
    return lookup(
        lines.dropna(subset="sale_id"),
        tickets.select("sale_id", *sale_columns),
        "sale_id",
    )


def with_labels(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the latest product name and category to each row."""
    return lookup(
        df.drop(*LABEL_COLUMNS),
        products.select("product_id", *LABEL_COLUMNS),
        "product_id",
    )


def product_totals(sold_items: DataFrame, products: DataFrame, *by: str) -> DataFrame:
    """Sum the unrounded ``total`` and the ``quantity`` per group and product, and add the product labels."""
    totals = sold_items.groupBy(*by, "product_id").agg(
        exact_sum("total").alias("total"), F.sum("quantity").alias("quantity")
    )
    return with_labels(totals, products)


def _aggregate_by_label(items: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        items.dropna(subset=list(LABEL_COLUMNS))
        .groupBy(*by, *LABEL_COLUMNS)
        .agg(cents_sum("total").alias("net_sales"), F.sum("quantity").alias("quantity"))
    )


def _rank_by_net_sales(
    totals: DataFrame, by: Sequence[str], top_n: int, weakest: bool = False
) -> DataFrame:
    sort_order = asc("net_sales") if weakest else desc("net_sales")
    return get_top_n(totals, [sort_order, *LABEL_COLUMNS], top_n, by).select(
        *by, "rank", *LABEL_COLUMNS, "net_sales", "quantity"
    )


def rank_movers(
    items: DataFrame,
    by: Sequence[str] = (),
    top_n: int = TOP_COUNT,
    weakest: bool = False,
) -> DataFrame:
    """Return each group's top (product name, category) pairs by net sales, or the bottom ones if ``weakest`` is set.

    Accepts sold items or their :func:`product_totals`. Rows with a null name or category are excluded.
    Ties are broken by name and category.
    """
    return _rank_by_net_sales(_aggregate_by_label(items, by), by, top_n, weakest)


def weekly_movers(
    lines: DataFrame, sales: DataFrame, products: DataFrame, top_n: int = TOP_COUNT
) -> DataFrame:
    """Return the top sellers per store and week with their prior-week rank, even if it was outside the top N.

    The prior rank is computed by counting the products ahead of each top seller, avoiding a full sort per store and week.
    """
    by = ("location_name", "week_start")
    sold_items = sold_lines(
        lines,
        filter_known_stores(sales).withColumn("week_start", week_start("date")),
        *by
    )
    totals = materialize(
        _aggregate_by_label(product_totals(sold_items, products, *by), by)
    )
    top_sellers = materialize(_rank_by_net_sales(totals, by, top_n))

    sort_key = struct((-col("net_sales")).alias("lead"), *LABEL_COLUMNS)
    prior_week = totals.withColumns(
        {"week_start": date_add("week_start", 7), "standing": sort_key}
    )
    sort_key_by_rank = map_from_entries(collect_list(struct("rank", "standing")))
    prior_sort_keys = (
        lookup(prior_week, top_sellers, *by, *LABEL_COLUMNS)
        .groupBy(*by)
        .agg(sort_key_by_rank.alias("targets"))
    )
    rank_exprs = [
        count_if(col("standing") <= col("targets")[rank])
        for rank in range(1, top_n + 1)
    ]
    prior_ranks = (
        lookup(prior_week, prior_sort_keys, *by)
        .groupBy(*by)
        .agg(array(*rank_exprs).alias("places"))
    )
    prev_rank = nullifzero(get("places", col("rank") - 1).cast("int"))
    return (
        lookup(top_sellers, prior_ranks, *by, how="left")
        .withColumn("prev_rank", prev_rank)
        .drop("places")
    )


def margin_movers(
    sold_items: DataFrame, products: DataFrame, top_n: int = TOP_COUNT
) -> DataFrame:
    """Return the top products by dollar margin on lines with a unit cost, and the share of lines that have one."""
    per_product = sold_items.groupBy("product_id").agg(
        exact_sum("total").alias("total"),
        exact_sum(col("total") - col("unit_cost") * col("quantity")).alias("margin"),
        count("unit_cost").alias("costed"),
        count("*").alias("lines"),
    )
    totals = (
        with_labels(per_product, products)
        .dropna(subset=list(LABEL_COLUMNS))
        .groupBy(*LABEL_COLUMNS)
        .agg(
            cents_sum("margin").alias("margin"),
            cents_sum("total").alias("net_sales"),
            (F.sum("costed") / F.sum("lines")).alias("cost_coverage"),
        )
        .filter(col("cost_coverage") > 0)
    )
    return get_top_n(totals, [desc("margin"), *LABEL_COLUMNS], top_n).select(
        "rank", *totals.columns
    )


def pareto(totals: DataFrame, tiebreaker: str, few: bool = False) -> DataFrame:
    """Add ``rank``, ``share``, ``running_share`` and ``in_top_80``, ordering by net sales and then ``tiebreaker``.

    The row that crosses the Pareto threshold counts as ``in_top_80``. Shares are null unless the grand total is
    positive. Set ``few`` for inputs known to be small, to rank them in a single task.
    """
    add_running_totals = with_running_totals_of_few if few else with_running_totals
    # Whole cents sum without floating-point error, which matters when a row starts exactly at the threshold.
    row_cents = rint(col("net_sales") * 100)
    running_cents = col("running_cents")
    total_cents = col("all_cents")
    return add_running_totals(
        totals, [desc("net_sales"), tiebreaker], count=lit(1), cents=row_cents
    ).withColumns(
        {
            "rank": col("running_count"),
            "share": when(total_cents > 0, row_cents / total_cents),
            "running_share": when(total_cents > 0, running_cents / total_cents),
            "in_top_80": (total_cents > 0)
            & (100 * (running_cents - row_cents) < PARETO_PERCENT * total_cents),
        }
    )


def category_pareto(items: DataFrame) -> DataFrame:
    """Apply :func:`pareto` to non-null categories. Accepts sold items or their :func:`product_totals`."""
    totals = (
        items.filter(col("category").isNotNull())
        .groupBy("category")
        .agg(cents_sum("total").alias("net_sales"))
    )
    ranked = pareto(totals, "category", few=True)
    return ranked.select(
        "category",
        col("rank").cast("int"),
        "net_sales",
        "share",
        "running_share",
        "in_top_80",
    )


def product_pareto(sold_items: DataFrame, products: DataFrame) -> DataFrame:
    """Apply :func:`pareto` to products across the whole catalogue."""
    totals = sold_items.groupBy("product_id").agg(cents_sum("total").alias("net_sales"))
    ranked = pareto(with_labels(totals, products).drop("category"), "product_id")
    return ranked.select(
        "product_id", "product_name", "rank", "net_sales", "running_share", "in_top_80"
    )
