"""Helpers for running small jobs concurrently, since query planning dominates their runtime."""

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from tillhouse.cli import get_builtin_jobs

MAX_CONCURRENT_JOBS = 6


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with its own database so other tests cannot overwrite its views."""
    session = spark.newSession()
    database_name = f"test_{uuid.uuid4().hex}"
    session.sql(f"CREATE DATABASE {database_name}")
    session.catalog.setCurrentDatabase(database_name)
    return session


def run_job(spark: SparkSession, job_name: str, data_dir: str) -> DataFrame:
    """Run a job by name, using an isolated session if concurrent jobs could interfere with it."""
    reads_views_by_name = job_name == "publish_warehouse_views"
    return get_builtin_jobs()[job_name](
        create_isolated_session(spark) if reads_views_by_name else spark, data_dir
    )


@contextmanager
def started_ahead(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` with the parameters of each selected test using the requesting fixture; yield futures by test name."""
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    try:
        yield {
            item.name: pool.submit(check, **item.callspec.params)
            for item in selected_tests
        }
    finally:
        pool.shutdown(cancel_futures=True)
