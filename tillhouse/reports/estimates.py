"""Fast approximate metrics from mergeable sketches, for queries that tolerate a small error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    percentile_approx,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.functions.times import week_start
from tillhouse.operators.frames import with_global_aggregates
from tillhouse.reports.activity import filter_known_stores
from tillhouse.storage.scratch import materialize

# Each HyperLogLog (HLL) sketch uses 2**SKETCH_BITS buckets, for a standard error of about 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

HEAVY_HITTER_PERCENT = 1


def _estimate_distinct(sketch_column: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_column)).alias(
        f"approx_{sketch_column}"
    )


def weekly_ticket_counts(sale_records: DataFrame) -> DataFrame:
    """Estimate distinct tickets per store and week, per store, per week and overall. A null key means "all".

    Duplicates do not affect an HLL sketch, so the records need no deduplication and sale IDs are never shuffled.
    """
    return (
        filter_known_stores(sale_records)
        .groupBy("location_name", week_start("date").alias("week_start"))
        .agg(hll_sketch_agg("sale_id", SKETCH_BITS).alias("tickets"))
        .cube("location_name", "week_start")
        .agg(_estimate_distinct("tickets"))
    )


def category_reach(line_records: DataFrame) -> DataFrame:
    """Estimate distinct tickets and products per category, and the share of all tickets containing that category."""
    # HLL sketches ignore the empty string, which is a valid product ID here, so hash the IDs first.
    sketches = line_records.groupBy("category").agg(
        hll_sketch_agg("sale_id", SKETCH_BITS).alias("tickets"),
        hll_sketch_agg(xxhash64("product_id"), SKETCH_BITS).alias("products"),
    )
    is_total = grouping_id() == 1
    counts = sketches.rollup("category").agg(
        _estimate_distinct("tickets"),
        _estimate_distinct("products"),
        is_total.alias("is_total"),
    )
    all_tickets = F.max(when(col("is_total"), col("approx_tickets")))
    reach = try_divide(least("approx_tickets", "all_tickets"), "all_tickets")
    return (
        with_global_aggregates(materialize(counts), all_tickets=all_tickets)
        .filter(col("category").isNotNull())
        .select("category", "approx_tickets", "approx_products", reach.alias("reach"))
    )


def ticket_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the :data:`QUANTILES` of completed ticket totals per store and chain-wide (null ``location_name``)."""
    quantiles = percentile_approx("total", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        filter_known_stores(sales)
        .filter(~col("voided") & ~col("refunded"))
        .rollup("location_name")
        .agg(
            count("*").alias("sale_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitters(
    lines: DataFrame, min_percent: float = HEAVY_HITTER_PERCENT
) -> DataFrame:
    """Return the products that appear on at least ``min_percent`` percent of all lines.

    The counts are exact. They are aggregated map-side and are cheap compared with resolving the current
    lines, so a sketch would bring no benefit.
    """
    counts = materialize(
        lines.groupBy("product_id").agg(count("*").alias("approx_lines"))
    )
    counts_with_total = with_global_aggregates(
        counts, total_lines=F.sum("approx_lines")
    )
    return counts_with_total.filter(
        100 * col("approx_lines") >= min_percent * col("total_lines")
    )
