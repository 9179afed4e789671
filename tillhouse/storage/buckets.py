"""Parquet folders bucketed by a key, so that joins on that key avoid shuffling them.

Spark only tracks bucketing metadata for catalog tables, so each folder is registered as an
external table with a name derived from its path.
"""

import hashlib
import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_REGISTRATION_LOCK = threading.Lock()


def get_default_num_buckets(spark: SparkSession) -> int:
    """Return the shuffle partition count if explicitly set, or else the default parallelism, capped at ``maxBuckets``."""
    num_buckets = (
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    return min(
        int(num_buckets), int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


@dataclass(frozen=True)
class BucketedFolder:
    """The location, bucketing and partitioning of a Parquet folder."""

    path: str
    key: Sequence[str]
    buckets: int
    partition_by: str | None = None

    @property
    def name(self) -> str:
        """The folder's table name in the catalog."""
        return f"default.tillhouse_{hashlib.sha1(self.path.encode()).hexdigest()}"

    def write(self, df: DataFrame, options: Mapping[str, str]) -> None:
        """Write the DataFrame as one sorted file per bucket and partition. The folder must not exist yet."""
        writer = (
            df.repartition(self.buckets, *self.key)
            .write.bucketBy(self.buckets, *self.key)
            .sortBy(*self.key)
        )
        writer.saveAsTable(
            self.name,
            format="parquet",
            partitionBy=self.partition_by,
            path=self.path,
            **options,
        )

    def definition(self, schema: StructType) -> list[str]:
        """Return the DDL statements that register the folder as an external table."""
        key = ", ".join(self.key)
        location = self.path.replace("'", r"\'")
        partition_clause = (
            f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
        )
        create_sql = f"""CREATE TABLE IF NOT EXISTS {self.name} ({schema.toDDL()}) USING parquet {partition_clause}
                     CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS LOCATION '{location}'"""
        return (
            [create_sql, f"ALTER TABLE {self.name} RECOVER PARTITIONS"]
            if self.partition_by
            else [create_sql]
        )

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the table, registering it in the session's catalog first if needed."""
        # A table appears empty until its partitions are recovered, so block other threads until then.
        with _REGISTRATION_LOCK:
            if not spark.catalog.tableExists(self.name):
                for statement in self.definition(schema):
                    spark.sql(statement)
        return spark.table(self.name)
