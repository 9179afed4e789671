"""Filter sales and their items by a manager's dashboard selection.

A category filter matches whole tickets that have at least one item in that category, but keeps only
the items in the category. An empty list matches all values, including nulls.
"""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, greatest, lit

from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import with_running_totals

DEFAULT_DAYS = 7

# The dashboard selects every value of these columns by default, which excludes sales where they are null.
DEFAULT_NON_NULL_COLUMNS = ("location_name", "order_type")

# Maps each ticket-level selection field to the column it filters.
TICKET_FILTER_COLUMNS = {
    "locations": "location_name",
    "order_types": "order_type",
    "dayparts": "daypart",
    "staff": "staff_id",
}


@dataclass(frozen=True)
class Selection:
    """Filter criteria for the dashboard.

    The date range is inclusive; a start date alone selects that single day. Columns in ``known`` must be non-null.
    """

    start_date: dt.date | None = None
    end_date: dt.date | None = None
    locations: Sequence[str] = ()
    order_types: Sequence[str] = ()
    dayparts: Sequence[str] = ()
    categories: Sequence[str] = ()
    staff: Sequence[str] = ()
    known: Sequence[str] = ()

    @property
    def dates(self) -> tuple[dt.date, dt.date] | None:
        """The first and last selected dates, or None if there is no date filter."""
        return (
            (self.start_date, self.end_date or self.start_date)
            if self.start_date
            else None
        )

    def restrict(self, df: DataFrame) -> DataFrame:
        """Apply all filters except categories. These are simple predicates that Spark pushes down to the scan."""
        if self.dates:
            df = df.filter(col("date").between(*self.dates))
        for name, column in TICKET_FILTER_COLUMNS.items():
            if allowed_values := getattr(self, name):
                df = df.filter(col(column).isin(list(allowed_values)))
        for column in self.known:
            df = df.filter(col(column).isNotNull())
        return df

    def week_before(self, df: DataFrame) -> DataFrame:
        """Return the rows in the selected date range shifted back a week, or no rows if there is no date filter."""
        if not self.dates:
            return df.limit(0)
        return df.filter(
            col("date").between(
                *(date_sub(lit(date), DEFAULT_DAYS) for date in self.dates)
            )
        )

    def apply(self, sales: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the filtered sales and items views. The category filter is ignored if ``items`` is empty."""
        sales = self.restrict(sales)
        if self.categories and not items.isEmpty():
            items = items.filter(col("category").isin(list(self.categories)))
            sales = sales.join(
                items.select("sale_id").distinct(), "sale_id", "left_semi"
            )
        # Items already include their ticket's flags, store, order type and time. Only the staff filter needs a join.
        items = replace(self, staff=()).restrict(
            items.filter(col("voided").isNotNull())
        )
        if self.staff:
            items = lookup(items, sales.select("sale_id"), "sale_id", how="left_semi")
        return sales, items


def _date_range_columns() -> list[Column]:
    min_date, max_date = F.min("date"), F.max("date")
    start_date = greatest(min_date, date_sub(max_date, DEFAULT_DAYS - 1))
    return [
        min_date.alias("min_date"),
        max_date.alias("max_date"),
        start_date.alias("start_date"),
        max_date.alias("end_date"),
    ]


def get_date_range(sales: DataFrame) -> DataFrame:
    """Return the earliest and latest local sale dates and the default date range, or no rows if there are no sales."""
    return sales.agg(*_date_range_columns()).filter(col("max_date").isNotNull())


def default_selection(sales: DataFrame) -> Selection:
    """Return the dashboard's initial selection: the last seven days, with all available stores and order types."""
    stats = sales.agg(
        *_date_range_columns(),
        *(count(name).alias(name) for name in DEFAULT_NON_NULL_COLUMNS),
    ).first()
    return Selection(
        stats.start_date,
        stats.end_date,
        known=tuple(name for name in DEFAULT_NON_NULL_COLUMNS if stats[name]),
    )


def options(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Return the distinct non-null values for each selection ``field``, numbered in sort order."""
    fields = list(TICKET_FILTER_COLUMNS.values())
    values = sales.unpivot([], fields, "field", "value").union(
        items.unpivot([], "category", "field", "value")
    )
    distinct_values = values.filter(col("value").isNotNull()).distinct()
    numbered = with_running_totals(
        distinct_values, ["value"], by=["field"], count=lit(1)
    )
    return numbered.select("field", "value", col("running_count").alias("position"))
