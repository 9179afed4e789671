"""Compliance reports: taxes, customer types and ticket-level rule violations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    when,
)

from tillhouse.functions.measures import null_if_voided
from tillhouse.functions.money import cents, cents_sum, exact_sum, exceeds_one_cent
from tillhouse.functions.times import month_start
from tillhouse.operators.frames import alias_columns, union_all
from tillhouse.storage.scratch import Stage, materialize
from tillhouse.warehouse.cleaning import TAX_COLUMNS

# The two customer types required for regulatory reporting.
ADULT_USE = "Adult-Use"
MEDICAL = "Medical"

_TAXES = ("tax_amount", *TAX_COLUMNS)


def _ticket_issue_amounts() -> dict[str, Column]:
    """Map each issue detectable from the ticket alone to its amount, which is null if the ticket passes the check."""
    total = col("total")
    discrepancy = (
        col("subtotal") - col("discount_amount") + col("tax_amount") - F.abs(total)
    )
    return {
        "negative_total": when((total < 0) & ~col("refunded"), total),
        "tax_math": when(exceeds_one_cent(discrepancy), cents(discrepancy)),
    }


def _find_refunds_without_lines(refunds: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the materialized refunds that have no line items.

    Lines are first semi-joined to the refunds, which avoids a shuffle when there are few refunds.
    """
    matched_ids = (
        lines.select("sale_id")
        .join(refunds.select("sale_id"), "sale_id", "left_semi")
        .distinct()
    )
    return refunds.join(matched_ids, "sale_id", "left_anti")


def issues(
    sales: DataFrame,
    lines: DataFrame,
    sale_columns: Sequence[str] = ("location_name", "date"),
    stage: Stage = materialize,
) -> DataFrame:
    """Return one row per ticket and issue, with the ticket's ``sale_columns``. Includes voided tickets."""
    issue_amounts = {
        **_ticket_issue_amounts(),
        "orphan_refund": when(col("refunded"), col("total")),
    }
    issue_map = map_from_arrays(
        lit(list(issue_amounts)), array(*issue_amounts.values())
    )
    exploded = sales.select(
        "sale_id", *sale_columns, explode(issue_map).alias("issue", "amount")
    )
    candidates = stage(exploded.dropna(subset="amount"))
    is_refund = col("issue") == "orphan_refund"
    violations = candidates.filter(~is_refund).unionByName(
        _find_refunds_without_lines(candidates.filter(is_refund), lines)
    )
    return violations.select("issue", "sale_id", *sale_columns, "amount")


def daily_taxes(sales: DataFrame) -> DataFrame:
    """Aggregate taxes by store and day, with refunded and unallocated amounts. Excludes voided tickets."""
    tax = col("tax_amount")
    return (
        sales.filter(~col("voided"))
        .groupBy("location_name", "date")
        .agg(
            *(cents_sum(name).alias(name) for name in _TAXES),
            cents_sum(when(col("refunded"), tax)).alias("refunded_tax"),
            cents_sum(tax - sum(map(col, TAX_COLUMNS))).alias("unallocated_tax"),
        )
    )


def monthly_summary(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Summarize ticket counts by customer type, taxes and issue counts per store and local month.

    Sales are aggregated in a single pass that keeps a separate row per refund. Only those rows are joined to the lines.
    """
    issue_amounts = _ticket_issue_amounts()
    adult_use, medical = (
        count_if(col("customer_type") == name) for name in (ADULT_USE, MEDICAL)
    )
    ticket_counts = {
        "adult_use_tickets": adult_use,
        "medical_tickets": medical,
        "other_tickets": count("*") - adult_use - medical,
    }
    tax_sums = {name: exact_sum(null_if_voided(name)) for name in _TAXES}
    issue_counts = {
        "negative_totals": count(issue_amounts["negative_total"]),
        "tax_math_issues": count(issue_amounts["tax_math"]),
    }
    refund_sale_id = when(col("refunded"), col("sale_id")).alias("sale_id")
    grouped = sales.groupBy(
        "location_name", month_start("date").alias("month"), refund_sale_id
    )
    partial_aggs = materialize(
        grouped.agg(*alias_columns({**ticket_counts, **tax_sums, **issue_counts}))
    )
    orphan_refunds = _find_refunds_without_lines(
        partial_aggs.select("location_name", "month", "sale_id").dropna(
            subset="sale_id"
        ),
        lines,
    )
    return (
        union_all([partial_aggs.drop("sale_id"), orphan_refunds])
        .groupBy("location_name", "month")
        .agg(
            *(F.sum(name).alias(name) for name in ticket_counts),
            *(cents_sum(name).alias(name) for name in _TAXES),
            *(F.sum(name).alias(name) for name in issue_counts),
            count("sale_id").alias("orphan_refunds"),
        )
    )
