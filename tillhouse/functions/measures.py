"""Aggregates over cleaned sales, shared by all reports and aliased to their standard column names.

Voided sales count as tickets but contribute no revenue. Refund totals are already negative.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if, when

from tillhouse.functions.money import cents_sum


def is_discounted() -> Column:
    """Return true for sales with a discount."""
    return col("discount_rate") > 0


def null_if_voided(column: str) -> Column:
    """Return the column's value, or null for voided sales."""
    return when(~col("voided"), col(column))


def tickets() -> Column:
    """Count all sales, including voided ones."""
    return count("*").alias("tickets")


def count_voids() -> Column:
    """Count voided sales."""
    return count_if("voided").alias("voids")


def count_refunds() -> Column:
    """Count refunded sales."""
    return count_if("refunded").alias("refunds")


def count_discounts() -> Column:
    """Count discounted sales, including voided ones."""
    return count_if(is_discounted()).alias("discounts")


def net_sales() -> Column:
    """Sum the totals of non-voided sales and round to cents."""
    return cents_sum(null_if_voided("total")).alias("net_sales")
