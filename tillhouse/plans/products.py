"""Line-item jobs: product sales, margins and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.inputs import Exports
from tillhouse.reports import baskets, discounts, estimates, products
from tillhouse.warehouse import cleaning


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by net sales, excluding voided tickets."""
    exports = Exports(spark, data_dir)
    return products.rank_movers(
        products.product_totals(exports.sold_lines, exports.products)
    )


def bottom_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom ten products by net sales, among those with at least one sale."""
    exports = Exports(spark, data_dir)
    return products.rank_movers(
        products.product_totals(exports.sold_lines, exports.products), weakest=True
    )


def store_weekly_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per store and week, with their previous week's rank."""
    exports = Exports(spark, data_dir)
    return products.weekly_movers(exports.lines, exports.local_sales, exports.products)


def top_margin_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by margin dollars, where costs are known."""
    exports = Exports(spark, data_dir)
    return products.margin_movers(exports.sold_lines, exports.products)


def category_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of sales and flag those that make up the first 80 percent."""
    exports = Exports(spark, data_dir)
    return products.category_pareto(
        products.product_totals(exports.sold_lines, exports.products)
    )


def product_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full catalogue by sales and flag the products that make up the first 80 percent."""
    exports = Exports(spark, data_dir)
    return products.product_pareto(exports.sold_lines, exports.products)


def category_discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discount depth per category and week."""
    exports = Exports(spark, data_dir)
    return discounts.weekly_category_discounts(exports.items, exports.local_sales)


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur on at least five tickets, with their lift."""
    return baskets.find_product_pairs(Exports(spark, data_dir).sold_lines)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bundle candidates: product sets with at least five tickets and 0.1 percent support."""
    return baskets.find_product_sets(Exports(spark, data_dir).sold_lines)


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tickets and products per category without deduplicating the exports."""
    return estimates.category_reach(
        cleaning.clean_line_values(Exports(spark, data_dir).accepted_lines)
    )


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that appear on at least one percent of all line items."""
    return estimates.find_heavy_hitters(Exports(spark, data_dir).lines)
