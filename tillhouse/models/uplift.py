"""Estimate the change in net sales per ticket caused by redeeming a promotion.

A direct comparison of tickets with and without a promotion is confounded: codes target particular stores,
months, channels and product categories. Each redemption is therefore matched to full-price control
tickets with the same covariates. If there are too few controls, covariates are dropped one at a time.

The estimate assumes that the customer would have visited anyway. Incremental visits cannot be
identified from point-of-sale data unless some stores are held out of the promotion.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    max_by,
    sequence,
    sqrt,
    to_json,
    try_divide,
    when,
)

from tillhouse.functions import measures
from tillhouse.functions.money import cents, cents_sum
from tillhouse.functions.times import month_start
from tillhouse.functions.values import zero_if_null
from tillhouse.operators.frames import alias_columns
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import get_first_per_key
from tillhouse.storage.scratch import materialize

# Matching covariates, most important first. Matching is relaxed by dropping them from the end.
COVARIATES = (
    "location_name",
    "main_category",
    "month",
    "order_type",
    "customer_type",
    "daypart",
)

# Minimum number of full-price tickets for a stratum to serve as a control group.
MIN_CONTROLS = 20

# Half-width of a 95% confidence interval, in standard errors.
Z_SCORE_95 = 1.96

_SUM_COLUMNS = ("tickets", "net", "squares", "discount")


def _aggregate_by_covariates(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate completed tickets by promotion and covariates. Full-price tickets have a null ``promo_code``.

    A ticket's main category is the category of its highest-priced item.
    """
    highest_priced_items = get_first_per_key(
        items, ["sale_id"], [desc("unit_price"), desc("category")]
    )
    completed = sales.filter(~col("voided") & ~col("refunded"))
    return (
        completed.filter(col("promo_code").isNotNull() | ~measures.is_discounted())
        .join(
            highest_priced_items.select(
                "sale_id", col("category").alias("main_category")
            ),
            "sale_id",
            "left",
        )
        .withColumn("month", month_start("date"))
        .groupBy("promo_code", *COVARIATES)
        .agg(
            measures.tickets(),
            F.sum("total").alias("net"),
            F.sum(col("total") ** 2).alias("squares"),
            F.sum("discount_amount").alias("discount"),
        )
    )


def _stratum_key() -> Column:
    """Build a stratum key from a row's first ``depth`` covariates."""
    covariates = array(*(col(name).cast("string") for name in COVARIATES))
    return to_json(F.slice(covariates, 1, col("depth")))


def _explode_strata(cells: DataFrame) -> DataFrame:
    """Explode each cell into one row per ``stratum``: its first covariate, its first two, and so on."""
    with_depth = cells.withColumn(
        "depth", explode(sequence(lit(1), lit(len(COVARIATES))))
    )
    return with_depth.withColumn("stratum", _stratum_key())


def _match_controls(
    redeemed: DataFrame, full_price: DataFrame, min_controls: int
) -> DataFrame:
    """Aggregate each promotion by its most specific eligible stratum, with the mean and variance of its ``controls``.

    Cells with no eligible stratum fall back to all full-price tickets. Those global statistics use scalar subqueries,
    since a join would send every cell to one task.
    """
    tickets, net = F.sum("tickets"), F.sum("net")
    variance = try_divide(F.sum("squares") - net**2 / tickets, tickets - 1)
    control_stats = {"controls": tickets, "usual": net / tickets, "variance": variance}
    strata = (
        _explode_strata(full_price)
        .groupBy("stratum")
        .agg(*alias_columns(control_stats))
    )
    eligible_strata = materialize(strata.filter(col("controls") >= min_controls))

    depth = when(col("controls").isNotNull(), col("depth"))
    best_matches = (
        lookup(_explode_strata(redeemed), eligible_strata, "stratum", how="left")
        .groupBy("promo_code", *COVARIATES, *_SUM_COLUMNS)
        .agg(
            zero_if_null(F.max(depth)).alias("depth"),
            *(max_by(name, depth).alias(name) for name in control_stats)
        )
    )
    stats_with_fallback = {
        name: when(col("depth") > 0, col(name)).otherwise(full_price.agg(stat).scalar())
        for name, stat in control_stats.items()
    }
    return (
        best_matches.withColumns({"stratum": _stratum_key(), **stats_with_fallback})
        .groupBy("promo_code", "stratum", *control_stats)
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )


def estimate_promotion_effects(
    sales: DataFrame, items: DataFrame, min_controls: int = MIN_CONTROLS
) -> DataFrame:
    """Return each promotion's net sales, the net sales expected from matched controls, and the difference.

    ``uplift_low`` and ``uplift_high`` bound the 95% confidence interval for ``uplift``. ``naive_uplift`` uses the
    mean of all full-price tickets as its baseline instead. The estimates are null if there are no full-price tickets.
    """
    cells = materialize(_aggregate_by_covariates(sales, items))
    redeemed = cells.filter(col("promo_code").isNotNull())
    full_price = cells.filter(col("promo_code").isNull())
    tickets = col("tickets")
    net = col("net")
    control_mean = col("usual")
    global_mean = full_price.agg(F.sum(net) / F.sum(tickets)).scalar()

    uplift = F.sum(net - tickets * control_mean)
    # Both the redeemed tickets and the control means contribute sampling variance.
    treated_var = F.sum(
        col("squares") - 2 * control_mean * net + tickets * control_mean**2
    ) - uplift**2 / F.sum(tickets)
    control_var = F.sum(tickets**2 * col("variance") / col("controls"))
    margin = Z_SCORE_95 * sqrt(F.abs(treated_var + control_var))
    return (
        _match_controls(redeemed, full_price, min_controls)
        .groupBy("promo_code")
        .agg(
            F.sum(tickets).alias("redemptions"),
            cents_sum("discount").alias("total_discount"),
            cents_sum(net).alias("net_sales"),
            cents(F.sum(tickets * control_mean)).alias("expected_net_sales"),
            cents(uplift).alias("uplift"),
            cents(uplift - margin).alias("uplift_low"),
            cents(uplift + margin).alias("uplift_high"),
            cents(uplift / F.sum(tickets)).alias("uplift_per_redemption"),
        )
        .withColumn(
            "naive_uplift", cents(col("net_sales") - col("redemptions") * global_mean)
        )
    )
