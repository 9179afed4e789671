"""Classify daily void and refund activity as incidents, using manager reviews as labels."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    row_number,
    sqrt,
)

from tillhouse.functions.text import clean_text
from tillhouse.functions.values import safe_divide
from tillhouse.models.evaluation import (
    evaluate_scores,
    split_train_test,
    save_model,
    with_score,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.rows import get_first_per_key
from tillhouse.reports.activity import filter_known_stores
from tillhouse.reports.exceptions import flag_spikes, is_spike
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import TableSet

MODEL_NAME = "spike_incidents"

# Search grid for the spike rule's median multiplier: 1 to 10 in steps of 0.5.
MULTIPLIERS = [step / 2 for step in range(2, 21)]

_STORE_DAY = ["location_name", "date"]
_FEATURES = ["void_excess", "refund_excess", "worst_excess"]

# One synthetic negative and one positive, added to every training set as a prior. They dominate with few or no labels.
_PRIOR_ROWS_SQL = "VALUES (0D, 0D, 0D, 0D), (4D, 4D, 4D, 1D)"


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``confirmed`` verdict for each store day."""
    decided_reviews = reviews.filter(col("confirmed").isNotNull()).withColumns(
        {
            "location_name": clean_text(col("location_name")),
            "date": col("business_date"),
        }
    )
    latest_reviews = get_first_per_key(
        decided_reviews, _STORE_DAY, [desc("reviewed_at"), desc("review_id")]
    )
    return latest_reviews.select(*_STORE_DAY, "confirmed")


def tune_multiplier(store_days: DataFrame, reviews: DataFrame) -> DataFrame:
    """Evaluate the spike rule against review verdicts for each of :data:`MULTIPLIERS` and flag the best F1 score."""
    multiplier = col("multiplier")
    confirmed = col("confirmed")
    true_positives = col("hits")
    flagged = is_spike("void_rate", "void_median", multiplier) | is_spike(
        "refund_rate", "refund_median", multiplier
    )
    labelled_days = flag_spikes(store_days, "location_name").join(
        get_latest_verdicts(reviews), _STORE_DAY
    )
    trials = labelled_days.withColumn("multiplier", explode(lit(MULTIPLIERS)))
    # Ensure every multiplier has an output row, even when there are no labelled days.
    multiplier_grid = store_days.sparkSession.tvf.explode(lit(MULTIPLIERS)).toDF(
        "multiplier"
    )
    return (
        union_all([trials, multiplier_grid])
        .groupBy(multiplier)
        .agg(
            count_if(flagged & confirmed).alias("hits"),
            count_if(flagged & ~confirmed).alias("false_alarms"),
            count_if(~flagged & confirmed).alias("misses"),
        )
        .withColumn(
            "f1",
            safe_divide(
                2 * true_positives,
                2 * true_positives + col("false_alarms") + col("misses"),
            ),
        )
        .withColumn(
            "is_best", row_number().over(Window.orderBy(desc("f1"), multiplier)) == 1
        )
    )


def with_features(store_days: DataFrame) -> DataFrame:
    """Add z-scores, floored at zero, of each day's void and refund rates relative to the store's other days.

    Rates are compared after a variance-stabilizing arcsine transform. Two voids in five tickets therefore
    score lower than twenty in fifty, and large stores do not dominate small ones.
    """
    store_window = Window.partitionBy("location_name")
    tickets = col("tickets")

    def compute_z_score(count: Column) -> Column:
        baseline_rate = (F.sum(count).over(store_window) - count + 0.5) / (
            F.sum(tickets).over(store_window) - tickets + 10
        )
        deviation = asin(sqrt(count / (tickets + 1))) - asin(sqrt(baseline_rate))
        return greatest(lit(0.0), 2 * sqrt(tickets) * deviation)

    features = store_days.withColumns(
        {
            "void_excess": compute_z_score(col("voids")),
            "refund_excess": compute_z_score(col("refunds")),
        }
    )
    return features.withColumn("worst_excess", greatest("void_excess", "refund_excess"))


def train(labelled_days: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts ``confirmed`` from the columns added by :func:`with_features`."""
    examples = labelled_days.select(
        *_FEATURES, col("confirmed").cast("double").alias("label")
    ).dropna(subset="label")
    stages = [
        VectorAssembler(inputCols=_FEATURES, outputCol="features"),
        LogisticRegression(regParam=0.01, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        examples.union(labelled_days.sparkSession.sql(_PRIOR_ROWS_SQL))
    )


def score_recent_days(
    store_days: DataFrame, reviews: DataFrame, tables: TableSet
) -> DataFrame:
    """Train on earlier verdicts, score recent store days, and save the model with its holdout metrics."""
    train_df, test_df = split_train_test(
        materialize(
            with_features(store_days).join(
                get_latest_verdicts(reviews), _STORE_DAY, "left"
            )
        )
    )
    model = train(train_df)
    predictions = with_score(model, filter_known_stores(test_df), "score")
    save_model(
        tables, MODEL_NAME, model, evaluate_scores(predictions, "score", "confirmed")
    )
    return predictions.select(*_STORE_DAY, "tickets", "voids", "refunds", "score")
