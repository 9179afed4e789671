"""Detect days with unusually high void or refund rates.

Sales are first aggregated to daily grain. All window functions run over the daily rows, so window size is
bounded by the number of days rather than by sales volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    median,
    percentile,
    size,
    sqrt,
    struct,
    unix_date,
    when,
)

from tillhouse.functions import measures
from tillhouse.operators.frames import alias_columns
from tillhouse.reports.activity import filter_known_stores

METRICS = ("void", "refund")

# A rate is a spike if it exceeds this multiple of the median. Differences below the tolerance are ignored.
SPIKE_MULTIPLIER = 2
RATE_TOLERANCE = 1e-12

# Lookback window for trailing alerts, and the minimum number of days with sales it must contain.
HISTORY_DAYS = 28
MIN_HISTORY_DAYS = 7

# Baselines exclude days whose count is more than this many standard deviations above the expected count.
OUTLIER_DEVIATIONS = 3
COUNT_TOLERANCE = 1e-9

_SERIES_KEY = ("location_name", "metric")


def is_spike(
    rate_column: str, median_column: str, multiplier: Column | float = SPIKE_MULTIPLIER
) -> Column:
    """Return whether the rate is strictly greater than ``multiplier`` times the median."""
    return col(rate_column) - multiplier * col(median_column) >= RATE_TOLERANCE


def daily_counts(sales: DataFrame, *by: str) -> DataFrame:
    """Count tickets, voids and refunds per group and local date."""
    return sales.groupBy(*by, "date").agg(
        measures.tickets(), measures.count_voids(), measures.count_refunds()
    )


def store_days(sales: DataFrame) -> DataFrame:
    """Compute :func:`daily_counts` for each known store."""
    return daily_counts(filter_known_stores(sales), "location_name")


def flag_spikes(
    days: DataFrame, *by: str, multiplier: float = SPIKE_MULTIPLIER
) -> DataFrame:
    """Add daily void and refund rates, spike flags and each group's median rates."""
    window = Window.partitionBy(*by)
    rates = {f"{metric}_rate": col(f"{metric}s") / col("tickets") for metric in METRICS}
    medians = {
        f"{metric}_median": median(f"{metric}_rate").over(window) for metric in METRICS
    }
    spike_flags = {
        f"{metric}_spike": is_spike(f"{metric}_rate", f"{metric}_median", multiplier)
        for metric in METRICS
    }
    return (
        days.withColumns(rates)
        .withColumns(medians)
        .select(*days.columns, *rates, *alias_columns(spike_flags), *medians)
    )


def chain_exceptions(
    sales: DataFrame, multiplier: float = SPIKE_MULTIPLIER
) -> DataFrame:
    """Compute daily counts, rates and spike flags across all stores."""
    return flag_spikes(daily_counts(sales), multiplier=multiplier).drop(
        *(f"{metric}_median" for metric in METRICS)
    )


def _unpivot_metrics(days: DataFrame) -> DataFrame:
    """Unpivot to one row per store, date and ``metric``, with the ``flagged`` ticket count and its ``rate``."""
    counts = [col(f"{metric}s").alias(metric) for metric in METRICS]
    unpivoted = days.unpivot(
        ["location_name", "date", "tickets"], counts, "metric", "flagged"
    )
    return unpivoted.withColumn("rate", col("flagged") / col("tickets"))


def spike_alerts(days: DataFrame) -> DataFrame:
    """Return one row per store, date and metric that spikes relative to the store's median over all days."""
    rates_with_median = _unpivot_metrics(days).withColumn(
        "median_rate", median("rate").over(Window.partitionBy(*_SERIES_KEY))
    )
    return rates_with_median.filter(is_spike("rate", "median_rate"))


def trailing_alerts(days: DataFrame) -> DataFrame:
    """Return one row per store, date and metric that spikes relative to the median of the preceding weeks."""
    trailing_window = (
        Window.partitionBy(*_SERIES_KEY)
        .orderBy(unix_date("date"))
        .rangeBetween(-HISTORY_DAYS, -1)
    )
    rates_with_median = _unpivot_metrics(days).select(
        "location_name",
        "date",
        "metric",
        "rate",
        percentile("rate", 0.5).over(trailing_window).alias("median_rate"),
        F.count("*").over(trailing_window).cast("int").alias("history_days"),
    )
    return rates_with_median.filter(
        (col("history_days") >= MIN_HISTORY_DAYS) & is_spike("rate", "median_rate")
    )


def _pooled_rate(days: Column) -> Column:
    def sum_array(counts: Column) -> Column:
        return aggregate(counts, lit(0.0), lambda acc, count: acc + count)

    return sum_array(days["flagged"]) / sum_array(days["tickets"])


def _build_trim_state(
    retained_days: Column, passes: Column, converged: Column
) -> Column:
    """Build the trimming state: retained days, pooled rate, count of passes that dropped days, and convergence flag."""
    return struct(
        *alias_columns(
            {
                "kept": retained_days,
                "rate": _pooled_rate(retained_days),
                "passes": passes,
                "settled": converged,
            }
        )
    )


def _trim_outliers(state: Column, _day: Column) -> Column:
    def is_inlier(day: Column) -> Column:
        expected = day["tickets"] * state["rate"]
        upper_bound = expected + OUTLIER_DEVIATIONS * sqrt(
            expected * (1 - state["rate"])
        )
        return day["flagged"] - upper_bound <= COUNT_TOLERANCE

    retained_days = F.filter(state["kept"], is_inlier)
    dropped_any = size(retained_days) < size(state["kept"])
    next_state = _build_trim_state(
        retained_days, state["passes"] + dropped_any.cast("int"), ~dropped_any
    )
    return when(state["settled"], state).otherwise(next_state)


def spike_free_baselines(days: DataFrame) -> DataFrame:
    """Compute each store's baseline void and refund rates by iteratively removing outlier days until none remain.

    The number of passes is bounded by the number of days, so trimming runs as a fold over each store's days
    and needs only one shuffle regardless of how many passes it takes.
    """
    history = col("history")
    final_state = col("final")
    return (
        _unpivot_metrics(days)
        .groupBy(*_SERIES_KEY)
        .agg(collect_list(struct("tickets", "flagged")).alias("history"))
        .withColumn(
            "final",
            aggregate(
                history, _build_trim_state(history, lit(0), lit(False)), _trim_outliers
            ),
        )
        .select(
            *_SERIES_KEY,
            _pooled_rate(history).alias("raw_rate"),
            final_state["rate"].alias("baseline_rate"),
            size(history).cast("bigint").alias("days"),
            (size(history) - size(final_state["kept"]))
            .cast("bigint")
            .alias("spike_days"),
            final_state["passes"].alias("rounds"),
        )
    )
