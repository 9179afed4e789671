"""Reports on the cost and distribution of discounts and promotions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.functions import measures
from tillhouse.functions.money import cents_sum
from tillhouse.functions.times import week_start
from tillhouse.functions.values import safe_divide
from tillhouse.operators.ordering import get_top_n
from tillhouse.reports.products import TOP_COUNT, sold_lines


def promo_split(sales: DataFrame) -> DataFrame:
    """Compare ticket count, net sales and average order value for tickets with and without a discount.

    Returns two rows, or none if there are no sales.
    """

    def aggregate_segment(name: str, condition: Column) -> Column:
        net_sales = cents_sum(when(condition, measures.null_if_voided("total")))
        return struct(
            lit(name).alias("promo"),
            count_if(condition).alias("tickets"),
            net_sales.alias("net_sales"),
        )

    segments = array(
        aggregate_segment("With Promo", measures.is_discounted()),
        aggregate_segment("Without Promo", ~measures.is_discounted()),
    )
    return (
        sales.agg(segments.alias("sides"), measures.tickets())
        .filter(col("tickets") > 0)
        .select(inline("sides"))
        .withColumn("aov", safe_divide("net_sales", "tickets"))
    )


def rank_promotions_by_discount(sales: DataFrame, top_n: int = TOP_COUNT) -> DataFrame:
    """Return the top promotion codes by total discount, excluding voided tickets."""
    total_discount = cents_sum("discount_amount")
    promotions = (
        sales.filter(~col("voided") & col("promo_code").isNotNull())
        .groupBy("promo_code")
        .agg(
            total_discount.alias("total_discount"),
            count("*").alias("redemptions"),
            cents_sum("total").alias("net_sales"),
            safe_divide(total_discount, cents_sum("subtotal")).alias("discount_rate"),
        )
    )
    return get_top_n(promotions, [desc("total_discount"), "promo_code"], top_n).select(
        "rank", *promotions.columns
    )


def weekly_category_discounts(items: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate line counts, ticket counts, gross sales and discounts by local week and non-null category."""
    sales_with_week = sales.withColumn("week_start", week_start("date"))
    return (
        sold_lines(
            items.filter(col("category").isNotNull()), sales_with_week, "week_start"
        )
        .groupBy("week_start", "category")
        .agg(
            count("*").alias("line_count"),
            count_if(col("discount") > 0).alias("discounted_lines"),
            count_distinct("sale_id").alias("tickets"),
            cents_sum("total").alias("gross_sales"),
            cents_sum("discount").alias("discount"),
        )
        .withColumn("discount_rate", safe_divide("discount", "gross_sales"))
    )
