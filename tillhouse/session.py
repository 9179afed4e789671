"""Spark session setup, with default settings tuned for this library's jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Performance tuning only. Results do not depend on these settings, ANSI mode or the session time zone.
SETTINGS = {
    # Split skewed join partitions across multiple tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Exports arrive as many small files, and cleaning them costs more than opening them.
    "spark.sql.files.openCostInBytes": "1m",
    # A file stream re-lists every file in a micro-batch, by default with one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "100",
    # Loads and streams run the same plans repeatedly, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No session adds its own classes, and per-session class loaders would force every stream to recompile its code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Scheduled jobs run unattended, so skip the UI and debugging overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs do not leave executors idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
