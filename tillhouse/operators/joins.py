"""Skew-tolerant many-to-one joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def lookup(
    rows: DataFrame, table: DataFrame, *key: str, how: str = "inner"
) -> DataFrame:
    """Join possibly skewed rows to a lookup table with few rows per join key, using null-safe equality.

    No join hint is set: Spark broadcasts the table if it is small enough. Otherwise it shuffles both sides,
    and adaptive query execution (AQE) splits skewed partitions across tasks. AQE only does so when both
    sides are shuffled for the join itself. The null-safe comparison forces that shuffle, even for a table
    that was just deduplicated and so is already partitioned by the join key.
    """
    key_aliases = {name: f"_found_{name}" for name in key}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def hint_shuffle_join(table: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side is broadcast.

    Spark estimates the size of a join input from its files. It ignores compression and the rows added by
    ``explode``, so a broadcast can be a hundred times larger than estimated.
    """
    return table.hint("merge")
