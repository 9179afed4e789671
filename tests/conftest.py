import os
from pathlib import Path

import pytest

from tests.support import odd_data
from tests.support.tables import write_tables
from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a session time zone far from every store's, so that logic that depends on it fails the tests.
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def configure(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield configure
    configure(original_settings)


@pytest.fixture(scope="session")
def supplied():
    """The folder that holds the data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def ordinary_dir(supplied):
    return str(supplied / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **odd_data.generate_raw_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
