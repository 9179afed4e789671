"""Corrections and restatements caused by later exports. All functions expect every accepted sale record, cleaned."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    expr,
    lead,
    struct,
    to_date,
    when,
)

from tillhouse.functions.measures import null_if_voided
from tillhouse.functions.money import cents, cents_sum
from tillhouse.operators.ordering import with_previous
from tillhouse.operators.rows import ARRIVAL_ORDER, RECORD_KEY, get_latest_records

# Export fields tracked for changes, in the order they appear in ``changed_fields``.
TRACKED_FIELDS = (
    "ts",
    "location_name",
    "order_type",
    "subtotal",
    "discount_amount",
    "tax_amount",
    "total",
    "number_of_items",
    "staff_id",
    "voided",
    "refunded",
)

# Daily totals are first reported at this UTC hour on the following day.
REPORT_HOUR = 12


def find_corrections(records: DataFrame) -> DataFrame:
    """Find records that differ from the previous version of their ticket, with the change in net sales."""
    current = col("fields")
    previous = col("previous")

    def net_sales(fields: Column) -> Column:
        return when(fields["voided"], 0.0).otherwise(fields["total"])

    utc_records = records.withColumn("ts", col("ts_utc"))
    versions = utc_records.select(
        "sale_id", *ARRIVAL_ORDER, struct(*TRACKED_FIELDS).alias("fields")
    )
    changed_fields = concat_ws(
        ",",
        *(
            when(~current[name].eqNullSafe(previous[name]), name)
            for name in TRACKED_FIELDS
        ),
    )
    return (
        with_previous(versions, "sale_id", ARRIVAL_ORDER, "fields")
        .filter(current != previous)
        .select(
            *RECORD_KEY,
            "sale_id",
            "landed_at",
            changed_fields.alias("changed_fields"),
            cents(net_sales(current) - net_sales(previous)).alias("net_change"),
        )
    )


def compute_restatements(records: DataFrame) -> DataFrame:
    """Compare first-reported and current tickets and net sales per store and day. Requires a ``date`` column.

    Only the latest of a ticket's records between two report cutoffs can be reported. Deduplicating
    to that record leaves at most one per ticket and day, however often the ticket was resent.
    """
    date = col("date")
    replaced_on = col("replaced_on")
    first_report_date = to_date(
        col("landed_at") - expr(f"INTERVAL {REPORT_HOUR} HOURS 1 MICROSECOND")
    )
    report_filters = {
        "first": (col("known_from") <= date)
        & (replaced_on.isNull() | (date < replaced_on)),
        "final": replaced_on.isNull(),
    }
    aggregates = []
    for report, condition in report_filters.items():
        aggregates.append(count_if(condition).alias(f"{report}_tickets"))
        aggregates.append(
            cents_sum(when(condition, null_if_voided("total"))).alias(
                f"{report}_net_sales"
            )
        )
    return (
        get_latest_records(
            records.withColumn("known_from", first_report_date), "sale_id", "known_from"
        )
        .withColumn(
            "replaced_on",
            lead("known_from").over(
                Window.partitionBy("sale_id").orderBy("known_from")
            ),
        )
        .filter(
            col("location_name").isNotNull()
            & (report_filters["first"] | report_filters["final"])
        )
        .groupBy("location_name", "date")
        .agg(*aggregates)
        .withColumn(
            "restatement", cents(col("final_net_sales") - col("first_net_sales"))
        )
    )
