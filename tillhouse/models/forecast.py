"""Forecast each store's tickets and net sales one week ahead.

The ticket forecast is the store's recent weekly volume times its day-of-week share. The net sales
forecast multiplies that by the average ticket value. Both the share and the ticket value are shrunk
toward the chain-wide values, with stronger shrinkage for smaller stores.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    date_sub,
    explode,
    flatten,
    floor,
    inline,
    lit,
    sequence,
    size,
    struct,
    when,
)

from tillhouse.functions import measures
from tillhouse.functions.values import zero_if_null
from tillhouse.models.evaluation import with_age
from tillhouse.operators.joins import lookup
from tillhouse.reports.activity import filter_known_stores
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import Table

# Lookback windows for estimating weekly volume (level) and day-of-week seasonality (shape).
LEVEL_WEEKS = 4
SHAPE_WEEKS = 12

# Weight of the chain-wide prior, as a pseudo-count of store tickets.
CHAIN_WEIGHT = 300

# Treat a store as closed on a weekday if it had no sales then despite at least this many expected tickets.
# The same threshold, applied to all of last week, marks the store as permanently closed.
CLOSED_AFTER_TICKETS = 5

FORECAST_ERRORS = Table(
    "forecast_errors",
    "figure STRING, store_days BIGINT, forecast_error DOUBLE, last_week_error DOUBLE",
    key=("figure",),
)

_METRICS = ("tickets", "net_sales")


def _aggregate_weekday_history(sales: DataFrame) -> DataFrame:
    """Return actuals and same-weekday totals from earlier weeks for each active store and holdout date."""
    weeks_ago = col("week")

    def sum_over_weeks(metric: str, first_week: int, last_week: int) -> Column:
        return zero_if_null(
            F.sum(when(weeks_ago.between(first_week, last_week), col(metric)))
        )

    store_days = materialize(
        sales.groupBy("location_name", "date").agg(
            measures.tickets(), measures.net_sales()
        )
    )
    store_days = filter_known_stores(with_age(store_days)).withColumn(
        "week", (col("age") / 7).cast("int")
    )
    max_date = date_add("date", "age")
    holdout_dates = (
        store_days.filter(weeks_ago.between(1, LEVEL_WEEKS))
        .select(
            "location_name",
            explode(sequence(date_sub(max_date, 6), max_date)).alias("date"),
        )
        .distinct()
    )
    aligned_history = store_days.filter(weeks_ago <= SHAPE_WEEKS).withColumn(
        "date", date_add("date", 7 * weeks_ago)
    )
    return (
        holdout_dates.join(aligned_history, ["location_name", "date"], "left")
        .groupBy("location_name", "date")
        .agg(
            *(sum_over_weeks(metric, 0, 0).alias(metric) for metric in _METRICS),
            *(
                sum_over_weeks(metric, 1, 1).alias(f"last_week_{metric}")
                for metric in _METRICS
            ),
            *(
                sum_over_weeks(metric, 1, SHAPE_WEEKS).alias(f"shape_{metric}")
                for metric in _METRICS
            ),
            sum_over_weeks("tickets", 1, LEVEL_WEEKS).alias("level_tickets"),
            collect_set(when(weeks_ago.between(1, LEVEL_WEEKS), weeks_ago)).alias(
                "weeks_open"
            ),
        )
    )


def _compute_chain_seasonality(weekday_history: DataFrame) -> DataFrame:
    """Return each holdout date's share of chain-wide weekly tickets, along with the chain's average ticket value."""
    tickets = F.sum("shape_tickets")
    net_sales = F.sum("shape_net_sales")
    week_window = Window.partitionBy()
    return weekday_history.groupBy("date").agg(
        (tickets / F.sum(tickets).over(week_window)).alias("chain_share"),
        (F.sum(net_sales).over(week_window) / F.sum(tickets).over(week_window)).alias(
            "chain_value"
        ),
    )


def backtest(sales: DataFrame) -> DataFrame:
    """Forecast the last seven days of sales from earlier data, for every store active in the preceding weeks.

    Returns the actuals, ``forecast_tickets``, ``forecast_net_sales`` and the previous week's actuals.
    """
    store_window = Window.partitionBy("location_name")
    chain_share = col("chain_share")
    weekday_tickets = col("shape_tickets")
    total_tickets = F.sum(weekday_tickets).over(store_window)
    weeks_open = size(
        array_distinct(flatten(collect_list("weeks_open").over(store_window)))
    )
    weekly_volume = F.sum("level_tickets").over(store_window) / weeks_open
    weekday_share = (weekday_tickets + CHAIN_WEIGHT * chain_share) / (
        total_tickets + CHAIN_WEIGHT
    )
    avg_ticket_value = (
        F.sum("shape_net_sales").over(store_window) + CHAIN_WEIGHT * col("chain_value")
    ) / (total_tickets + CHAIN_WEIGHT)

    is_closed_on_weekday = (weekday_tickets == 0) & (
        total_tickets * chain_share >= CLOSED_AFTER_TICKETS
    )
    is_permanently_closed = (F.sum("last_week_tickets").over(store_window) == 0) & (
        weekly_volume >= CLOSED_AFTER_TICKETS
    )
    # The median minimizes absolute error, and for a Poisson count it is approximately floor(mean + 1/3).
    forecast_tickets = when(
        is_closed_on_weekday | is_permanently_closed, 0.0
    ).otherwise(floor(weekly_volume * weekday_share + 1 / 3))

    weekday_history = materialize(_aggregate_weekday_history(sales))
    return lookup(
        weekday_history, _compute_chain_seasonality(weekday_history), "date"
    ).select(
        "location_name",
        "date",
        *_METRICS,
        forecast_tickets.alias("forecast_tickets"),
        F.round(forecast_tickets * avg_ticket_value, 2).alias("forecast_net_sales"),
        *(f"last_week_{metric}" for metric in _METRICS),
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return :data:`FORECAST_ERRORS` rows comparing backtest MAE with a seasonal naive (previous week) baseline."""

    def build_error_struct(metric: str) -> Column:
        mae_columns = (
            avg(F.abs(col(f"{method}_{metric}") - col(metric))).alias(f"{method}_error")
            for method in ("forecast", "last_week")
        )
        return struct(
            lit(metric).alias("figure"), count("*").alias("store_days"), *mae_columns
        )

    return forecasts.agg(
        array(*map(build_error_struct, _METRICS)).alias("rows")
    ).select(inline("rows"))
