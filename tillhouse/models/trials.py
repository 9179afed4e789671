"""Estimate a promotion's effect on visits and net sales when only some stores ran it.

The baseline for a store day is a store level times a date index, both fitted on control days (store days with no
promotion). The index captures weekdays, holidays and trends, while the level captures store size. Their product is the
counterfactual for a promotion day, so actual minus expected is a difference-in-differences estimate. Unlike a
ticket-level comparison, it includes the incremental visits driven by the promotion.

Sales are first aggregated to store days. All later steps are aggregations and many-to-one joins on those rows.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from tillhouse.functions import measures
from tillhouse.functions.money import cents
from tillhouse.functions.text import clean_text
from tillhouse.models.uplift import Z_SCORE_95
from tillhouse.operators.frames import alias_columns
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import get_first_per_key
from tillhouse.quality.timeliness import filter_plausible_times
from tillhouse.reports.activity import filter_known_stores
from tillhouse.reports.trends import STORE_DAY_KEY
from tillhouse.storage.scratch import Stage, materialize, staging

logger = logging.getLogger(__name__)

MEASURES = ("tickets", "net_sales")

# Store levels and date indexes are fitted alternately until no index's relative change exceeds this tolerance.
TOLERANCE = 1e-4
MAX_ITERATIONS = 100

_STORE = ("measure", "location_name")
_DATE = ("measure", "date")
_TRIAL = ("measure", "promo_code")


def get_valid_periods(periods: DataFrame) -> DataFrame:
    """Clean promotion periods and keep those covering at least one date. A null ``end_date`` means still active."""
    cleaned_periods = periods.withColumns(
        {name: clean_text(col(name)) for name in ("promo_code", "location_name")}
    )
    non_null_periods = cleaned_periods.dropna(
        subset=["promo_code", "location_name", "start_date"]
    )
    return non_null_periods.filter(
        col("start_date") <= coalesce("end_date", "start_date")
    )


def _build_store_days(daily_totals: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the ``actual`` value of each ``measure`` for every date from a store's first sale to its last.

    Days without sales are zero-filled. ``promo_code`` is null on control days. Days with several promotions are dropped.
    """
    date_ranges = daily_totals.groupBy("location_name").agg(
        sequence(F.min("date"), F.max("date")).alias("dates")
    )
    date_spine = date_ranges.select("location_name", explode("dates").alias("date"))
    promo_days = lookup(date_spine, periods, "location_name").filter(
        "date BETWEEN start_date AND coalesce(end_date, date)"
    )
    has_multiple_promos = F.min("promo_code") != F.max("promo_code")
    promo_codes = promo_days.groupBy(*STORE_DAY_KEY).agg(
        F.min("promo_code").alias("promo_code"), has_multiple_promos.alias("is_shared")
    )
    store_days = date_spine.join(daily_totals, list(STORE_DAY_KEY), "left").join(
        promo_codes, list(STORE_DAY_KEY), "left"
    )
    value_columns = [
        coalesce(col(name).cast("double"), lit(0.0)).alias(name) for name in MEASURES
    ]
    return store_days.filter("is_shared IS NOT TRUE").unpivot(
        [*STORE_DAY_KEY, "promo_code"], value_columns, "measure", "actual"
    )


def _with_expected_values(
    store_days: DataFrame, tolerance: float, stage: Stage
) -> DataFrame:
    """Add the ``expected`` baseline and the control totals used to fit its factors, dropping days with no baseline."""
    control_days = store_days.filter(col("promo_code").isNull())
    actual_total = F.sum("actual")

    def fit_factor(
        df: DataFrame, group_keys: tuple[str, str], factor: str, fixed_factor: str
    ) -> DataFrame:
        fitted = df.groupBy(*group_keys).agg(
            try_divide(actual_total, F.sum(fixed_factor)).alias(factor),
            actual_total.alias(f"{factor}_basis"),
        )
        return fitted.filter(col(factor) > 0)

    def fit_store_levels(date_indexes: DataFrame) -> DataFrame:
        return fit_factor(
            lookup(control_days, date_indexes, *_DATE), _STORE, "level", "index"
        )

    date_indexes = stage(
        control_days.select(*_DATE).distinct().withColumn("index", lit(1.0))
    )
    for _ in range(MAX_ITERATIONS):
        previous_indexes = date_indexes.select(*_DATE, col("index").alias("earlier"))
        date_indexes = stage(
            fit_factor(
                lookup(control_days, fit_store_levels(date_indexes), *_STORE),
                _DATE,
                "index",
                "level",
            )
        )
        if (
            lookup(date_indexes, previous_indexes, *_DATE)
            .filter(F.abs(col("index") / col("earlier") - 1) > tolerance)
            .isEmpty()
        ):
            break
    else:
        logger.warning(
            "the indexes still move after %d turns: the stores share too few ordinary days",
            MAX_ITERATIONS,
        )
    fitted = lookup(
        lookup(store_days, fit_store_levels(date_indexes), *_STORE),
        date_indexes,
        *_DATE,
    )
    return fitted.withColumn("expected", col("level") * col("index"))


def _compare_to_expected(store_days: DataFrame) -> DataFrame:
    """Sum ``actual`` and ``expected`` per promotion and measure, with the ``margin`` of error of their difference."""
    actual = col("actual")
    expected = col("expected")
    promo_days = store_days.filter(col("promo_code").isNotNull())
    control_days = store_days.filter(col("promo_code").isNull())
    # Quasi-Poisson assumption: the variance of a sum is its magnitude times this dispersion factor.
    dispersion = control_days.groupBy("measure").agg(
        (F.sum((actual - expected) ** 2) / F.sum(expected)).alias("scatter")
    )

    def estimate_factor_variance(key: str, factor: str) -> DataFrame:
        """Estimate the unscaled variance from a level or index, whose error is shared by all days that use it."""
        contributions = promo_days.groupBy(*_TRIAL, key).agg(
            (F.sum(expected) ** 2 / F.max(f"{factor}_basis")).alias("share")
        )
        return contributions.groupBy(*_TRIAL).agg(
            F.sum("share").alias(f"{factor}_doubt")
        )

    promo_totals = promo_days.groupBy(*_TRIAL).agg(
        count_distinct("location_name").alias("stores"),
        count("*").alias("store_days"),
        F.sum(actual).alias("actual"),
        F.sum(expected).alias("expected"),
    )
    factor_variances = estimate_factor_variance("location_name", "level").join(
        estimate_factor_variance("date", "index"), list(_TRIAL)
    )
    variance = col("scatter") * (
        F.abs(actual) + (actual / expected) ** 2 * expr("level_doubt + index_doubt")
    )
    margin = Z_SCORE_95 * sqrt(variance)
    return (
        promo_totals.join(factor_variances, list(_TRIAL))
        .join(dispersion, "measure")
        .withColumn("margin", margin)
    )


def estimate_trial_effects(
    sales: DataFrame, periods: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compare actual tickets and net sales with the baseline for each promotion that has a valid period.

    ``visit_lift`` is the relative increase in tickets and ``uplift`` is incremental net sales. The ``_low`` and
    ``_high`` columns give 95% confidence intervals, assuming a store's days are independent. ``channel`` and
    ``percent_off`` come from the promotion's latest period record.

    ``store_days`` counts the days used in the estimate: those with no other promotion, where both the store and the
    date have control sales. If there are none, the estimates are null. Sales with no store or no plausible timestamp
    are ignored, and duplicate or overlapping periods of the same promotion count once.
    """

    def get_measure_value(measure: str, value: Column) -> Column:
        return F.max(when(col("measure") == measure, value))

    periods = get_valid_periods(periods)
    actual = col("actual")
    expected = col("expected")
    margin = col("margin")
    effect_by_suffix = {
        "": actual - expected,
        "_low": actual - expected - margin,
        "_high": actual - expected + margin,
    }
    metrics = {
        "stores": get_measure_value("tickets", col("stores")),
        "store_days": get_measure_value("tickets", col("store_days")),
        "tickets": get_measure_value("tickets", actual).cast("long"),
        "expected_tickets": F.round(get_measure_value("tickets", expected), 2),
        **{
            f"visit_lift{suffix}": F.round(
                get_measure_value("tickets", effect / expected), 6
            )
            for suffix, effect in effect_by_suffix.items()
        },
        "net_sales": cents(get_measure_value("net_sales", actual)),
        "expected_net_sales": cents(get_measure_value("net_sales", expected)),
        **{
            f"uplift{suffix}": cents(get_measure_value("net_sales", effect))
            for suffix, effect in effect_by_suffix.items()
        },
    }
    latest_periods = get_first_per_key(periods, ["promo_code"], [desc("period_id")])
    promotions = latest_periods.select("promo_code", "channel", "percent_off")
    with staging(sales.sparkSession) as stage:
        daily_totals = stage(
            filter_known_stores(filter_plausible_times(sales))
            .groupBy(*STORE_DAY_KEY)
            .agg(measures.tickets(), measures.net_sales())
        )
        store_days = stage(
            _with_expected_values(
                stage(_build_store_days(daily_totals, periods)), tolerance, stage
            )
        )
        effects = (
            _compare_to_expected(store_days)
            .groupBy("promo_code")
            .agg(*alias_columns(metrics))
        )
        return materialize(
            promotions.join(effects, "promo_code", "left").fillna(
                0, ["stores", "store_days"]
            )
        )
