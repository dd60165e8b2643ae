"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playtally.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import settings, write_data_set


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a SparkSession in a time zone with daylight saving to expose any time zone dependence."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate production-sized tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small data set with nulls, duplicates, ties and malformed text. Tests must not modify it."""
    return write_data_set(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a data set in which every table exists but is empty."""
    return write_data_set(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """Return the path to six months of telemetry for about 800 players."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(data_root: Path) -> str:
    """Return the path to six months of telemetry for about 8,000 players, enough to evaluate estimates and models."""
    return str(data_root / "sf0.1")
