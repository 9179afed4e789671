"""Jobs that fit models on historical data. Models and their holdout metrics are saved to ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import forecast, incidents, segments, trials, uplift, void_risk
from tillhouse.plans.inputs import Exports
from tillhouse.reports import exceptions
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import TableSet


def tune_spike_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate candidate median multipliers for the spike threshold against managers' labels, and flag the best."""
    exports = Exports(spark, data_dir)
    return incidents.tune_multiplier(
        exceptions.store_days(exports.local_sales), exports.table("spike_reviews")
    )


def spike_incident_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the incident probability of each store-day in the last four weeks, training on earlier review labels."""
    exports = Exports(spark, data_dir)
    daily_counts = exceptions.daily_counts(exports.local_sales, "location_name")
    return incidents.score_recent_days(
        daily_counts, exports.table("spike_reviews"), TableSet(spark, output_dir)
    )


def void_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the void probability of each ticket in the last four weeks, to help target staff training."""
    return void_risk.score_recent_sales(
        Exports(spark, data_dir).local_sales, TableSet(spark, output_dir)
    )


def forecast_store_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each store's last seven days from the preceding weeks, as a better baseline than last week alone."""
    forecasts = materialize(forecast.backtest(Exports(spark, data_dir).local_sales))
    TableSet(spark, output_dir).publish(
        forecast.FORECAST_ERRORS, forecast.compute_forecast_errors(forecasts)
    )
    return forecasts.drop("last_week_tickets", "last_week_net_sales")


def store_traffic_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into three segments by intraday traffic, so they can share staffing and training plans."""
    return segments.segment_stores(Exports(spark, data_dir).local_sales)


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each promotion's net sales uplift, positive or negative, against matched full-price tickets."""
    exports = Exports(spark, data_dir)
    return uplift.estimate_promotion_effects(exports.local_sales, exports.items)


def promotion_trial_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each trial promotion's incremental visits and net sales against control stores and days."""
    exports = Exports(spark, data_dir)
    return trials.estimate_trial_effects(
        exports.trial_sales, exports.table("promotion_periods")
    )
