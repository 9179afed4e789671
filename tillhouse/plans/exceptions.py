"""Jobs that flag days with unusually many voids or refunds."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.inputs import Exports
from tillhouse.reports import cashiers, exceptions


def _load_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return exceptions.store_days(Exports(spark, data_dir).local_sales)


def daily_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chain-wide daily void and refund rates, flagging days above twice the median."""
    return exceptions.chain_exceptions(Exports(spark, data_dir).local_sales)


def store_daily_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily void and refund rates per store, flagging spikes relative to that store's median."""
    return exceptions.flag_spikes(_load_store_days(spark, data_dir), "location_name")


def trailing_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes against each store's trailing four-week baseline, so that later sales never change an alert."""
    return exceptions.trailing_alerts(_load_store_days(spark, data_dir))


def spike_free_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's baseline void and refund rates, excluding spike days."""
    return exceptions.spike_free_baselines(_load_store_days(spark, data_dir))


def cashier_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cashiers whose void or refund rate exceeds their peers' by a statistically significant margin."""
    return cashiers.find_outliers(Exports(spark, data_dir).sales)
