"""Operators for deduplicating rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tillhouse.operators.joins import lookup, hint_shuffle_join
from tillhouse.storage.scratch import materialize

# The columns that identify an export record, and the columns that order records by arrival.
RECORD_KEY = ("export_id", "row_no")
ARRIVAL_ORDER = ("landed_at", *RECORD_KEY)

# Maximum number of record keys to broadcast. They compress so well that file size is a poor estimate of memory use.
FEW_ORIGINS = 500_000


def latest_first() -> list[Column]:
    """Return sort expressions that order records by arrival, latest first."""
    return [desc(name) for name in ARRIVAL_ORDER]


def get_first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key in the given sort order.

    Spark applies the limit of one row per key in every map task before the shuffle, so a hot key
    shuffles at most one row per task. Columns that the caller never uses are pruned.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def get_latest_records(records: DataFrame, *key: str) -> DataFrame:
    """Return the latest record for each key, by arrival order."""
    return get_first_per_key(records, key, latest_first())


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate export records by record key. Keys are counted first so that only duplicated records are sorted."""
    duplicate_keys = materialize(
        records.groupBy(*RECORD_KEY).count().filter("count > 1").select(*RECORD_KEY)
    )
    if duplicate_keys.count() > FEW_ORIGINS:
        duplicate_keys = hint_shuffle_join(duplicate_keys)
    unique, duplicates = (
        lookup(records, duplicate_keys, *RECORD_KEY, how=how)
        for how in ("left_anti", "left_semi")
    )
    return unique.unionByName(get_latest_records(duplicates, *RECORD_KEY))
