"""Store intermediate results in the cluster's shared checkpoint folder, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import run_concurrently
from tillhouse.storage.folders import TemporaryFolder

Stage = Callable[..., DataFrame]


def get_shared_root(spark: SparkSession) -> str:
    """This library's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tillhouse"


def resolve_output_folder(
    spark: SparkSession, label: str, chosen: str | None = None
) -> str:
    """Return a job's output folder: ``chosen`` if provided, otherwise a unique path in shared storage."""
    return (
        str(chosen)
        if chosen
        else f"{get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder in shared storage that is deleted when the application exits, and return its URI."""
    folder = TemporaryFolder(spark, get_shared_root(spark))
    folder.create()
    folder.remove_on_exit()
    return folder.uri


def write_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None, **options: str
) -> None:
    """Write a DataFrame as Parquet. The path must not exist yet."""
    if partition_by:
        # Rebalancing keeps the file count per partition low while still splitting a large partition across tasks.
        rows.hint("rebalance", partition_by).write.options(**options).partitionBy(
            partition_by
        ).parquet(path)
    else:
        rows.write.options(**options).parquet(path)


def _materialize_to_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    write_parquet(rows, path, partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and store it as Parquet until the application exits.

    This truncates the lineage like a checkpoint. Unlike a checkpoint, the copy is columnar and has
    size statistics, so Spark broadcasts it in a join exactly when it is small enough.
    """
    return _materialize_to_parquet(
        rows, f"{create_scratch_folder(rows.sparkSession)}/rows"
    )


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on several DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like :func:`materialize` whose output is deleted when the context exits."""
    folder = TemporaryFolder(spark, get_shared_root(spark))

    def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        return _materialize_to_parquet(
            rows, f"{folder.uri}/{uuid.uuid4().hex}", partition_by
        )

    try:
        yield stage
    finally:
        folder.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark clean up shuffle files when each query ends, instead of waiting for garbage collection.

    Use this for pipelines that materialize every step, so that only one step's shuffle files are on disk at a time.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)
