"""Predict the probability that a ticket is voided, using features known at the time of sale.

The odds of a void are a product of one effect per factor. An effect is the smoothed ratio of a value's observed voids
to those expected from the preceding factors, so a cashier's effect controls for store, hour and discount.
The model is a table with one row per factor value, and scoring is a join. The table grows with the chain, and no two
cashiers ever share an effect.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint

from tillhouse.functions import measures
from tillhouse.models.evaluation import MODELS, evaluate_scores, split_train_test
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.storage.scratch import Stage, materialize
from tillhouse.storage.tables import Table, TableSet

MODEL_NAME = "void_risk"

EFFECTS = Table(
    "void_risk_effects",
    "factor STRING, value STRING, effect DOUBLE",
    key=("factor", "value"),
)

# Factors in fitting order. The first is constant across tickets and acts as the intercept.
FACTORS = ("chain", "order_type", "discount_band", "hour", "location_name", "staff_id")

# Pseudo-count of voids that shrinks every effect toward 1 (no effect), so a new cashier starts as average.
PRIOR_STRENGTH = 8

# The odds of a void without any history.
_PRIOR_ODDS = 0.05


def with_features(sales: DataFrame) -> DataFrame:
    """Add ``discount_band``, the discount rate in rounded tenths, and cast all :data:`FACTORS` to strings."""
    sales = sales.withColumns(
        {
            "chain": lit("all"),
            "discount_band": rint(col("discount_rate") * 10).cast("int"),
        }
    )
    return sales.withColumns({factor: col(factor).cast("string") for factor in FACTORS})


def _void_probability() -> Column:
    return col("odds") / (1 + col("odds"))


def _apply_factor_effect(df: DataFrame, effects: DataFrame, factor: str) -> DataFrame:
    factor_effects = effects.filter(col("factor") == factor).select(
        col("value").alias(factor), "effect"
    )
    odds = col("odds") * coalesce("effect", lit(1.0))
    return (
        lookup(df, factor_effects, factor, how="left")
        .withColumn("odds", odds)
        .drop("effect")
    )


def train(sales: DataFrame, stage: Stage) -> DataFrame:
    """Fit and return the :data:`EFFECTS` rows. Tickets are pre-aggregated so passes do not scale with sales volume."""
    counts = stage(
        sales.groupBy(*FACTORS).agg(
            measures.tickets(), measures.count_voids(), lit(_PRIOR_ODDS).alias("odds")
        )
    )
    effect = (F.sum("voids") + PRIOR_STRENGTH) / (
        F.sum(col("tickets") * _void_probability()) + PRIOR_STRENGTH
    )
    effects = []
    for factor in FACTORS:
        grouped = counts.groupBy(
            lit(factor).alias("factor"), col(factor).alias("value")
        )
        effects.append(stage(grouped.agg(effect.alias("effect"))))
        counts = _apply_factor_effect(counts, effects[-1], factor)
    return union_all(effects)


def with_void_risk(sales: DataFrame, effects: DataFrame) -> DataFrame:
    """Add ``void_risk`` to sales that have the :data:`FACTORS` columns. Values unseen in training have no effect."""
    sales = sales.withColumn("odds", lit(_PRIOR_ODDS))
    for factor in FACTORS:
        sales = _apply_factor_effect(sales, effects, factor)
    return sales.withColumn("void_risk", _void_probability()).drop("odds")


def score_recent_sales(sales: DataFrame, tables: TableSet) -> DataFrame:
    """Train on earlier sales, score recent ones with ``void_risk``, and save the model and its holdout metrics."""
    with tables.transaction() as transaction:
        features = transaction.stage(
            with_features(sales).select("sale_id", "date", "voided", *FACTORS)
        )
        train_df, test_df = split_train_test(features)
        effects = transaction.overwrite(EFFECTS, train(train_df, transaction.stage))
        scored = materialize(
            with_void_risk(test_df, effects).select("sale_id", "voided", "void_risk")
        )
        model_metadata = {"name": lit(MODEL_NAME), "path": lit(EFFECTS.name)}
        transaction.put(
            MODELS,
            evaluate_scores(scored, "void_risk", "voided").withColumns(model_metadata),
        )
    return scored
