"""Shared fixtures: the Spark session, the sample tables and the edge-case tables."""

import os
from pathlib import Path

import pytest

from quotemart.session import local_session
from quotemart.storage.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import plans_of_large_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        # The tests run many short jobs, which the optimising JIT compiler only slows down.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "3",
        # Use a large, fractional-hour UTC offset to expose any dependence on the time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = local_session(settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples) -> str:
    """Return a sample directory with enough assets to measure model accuracy."""
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def any_dir(request) -> str:
    """Run a test against both the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.sandbox(spark)


@pytest.fixture
def as_if_large(spark):
    with plans_of_large_tables(spark):
        yield
