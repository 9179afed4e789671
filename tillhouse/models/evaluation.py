"""Time-based train/test splitting, classifier evaluation, and persistence of models with their holdout metrics."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit, try_divide

from tillhouse.functions.values import zero_if_null
from tillhouse.operators.ordering import with_running_totals
from tillhouse.session import run_concurrently
from tillhouse.storage.tables import Table, TableSet

# Length of the holdout window, which ends at the latest sale. Classifiers train only on earlier days.
RECENT_DAYS = 28

# Registry of the latest model per name. ``auc`` is the probability that a positive outranks a negative (ties: 0.5).
MODELS = Table(
    "models",
    "name STRING, path STRING, cases BIGINT, true_cases BIGINT, mean_score DOUBLE, auc DOUBLE, brier DOUBLE",
    key=("name",),
)


def with_age(df: DataFrame) -> DataFrame:
    """Add ``age``, the number of days from each row's ``date`` to the latest date. Expects materialized input."""
    max_date = df.agg(F.max("date")).first()[0]
    return df.withColumn("age", datediff(lit(max_date).cast("date"), "date"))


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a materialized DataFrame by date into an earlier training set and a recent test set."""
    df_with_age = with_age(df)
    is_recent = col("age") < RECENT_DAYS
    return df_with_age.filter(~is_recent), df_with_age.filter(is_recent)


def with_score(model: PipelineModel, df: DataFrame, score_column: str) -> DataFrame:
    """Add the model's positive-class probability as ``score_column``."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(score_column)
    )


def evaluate_scores(
    predictions: DataFrame, score_column: str, label_column: str
) -> DataFrame:
    """Return one row of the :data:`MODELS` evaluation metrics, ignoring unlabelled rows."""
    score, label, positives, negatives = map(
        col, (score_column, label_column, "hits", "others")
    )
    total_count = F.sum(positives + negatives)
    class_counts = count_if(label).alias("hits"), count_if(~label).alias("others")
    cumulative_counts = with_running_totals(
        predictions.filter(label.isNotNull()).groupBy(score).agg(*class_counts),
        [score],
        others=negatives,
    )
    negatives_below = col("running_others") - negatives / 2
    return cumulative_counts.agg(
        zero_if_null(total_count).alias("cases"),
        zero_if_null(F.sum(positives)).alias("true_cases"),
        (F.sum(score * (positives + negatives)) / total_count).alias("mean_score"),
        try_divide(
            F.sum(positives * negatives_below),
            F.sum(positives).cast("double") * F.sum(negatives),
        ).alias("auc"),
        (
            F.sum(positives * (1 - score) ** 2 + negatives * score**2) / total_count
        ).alias("brier"),
    )


def save_model(
    tables: TableSet, name: str, model: PipelineModel, metrics: DataFrame
) -> None:
    """Save a model to a new folder and register it as the latest version of ``name``. Older versions are retained."""
    path = f"_models/{name}-{uuid.uuid4().hex}"
    entry = metrics.withColumns({"name": lit(name), "path": lit(path)})
    with tables.transaction() as transaction:
        writes = [
            lambda: model.save(f"{tables.root}/{path}"),
            lambda: transaction.put(MODELS, entry),
        ]
        run_concurrently(tables.spark, writes)


def load_model(tables: TableSet, name: str) -> PipelineModel:
    """Load the latest model registered under ``name``."""
    entry = tables.snapshot().read(MODELS).filter(col("name") == name).first()
    if entry is None:
        raise LookupError(f"no model named {name} under {tables.root}")
    return PipelineModel.load(f"{tables.root}/{entry.path}")
