"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_fleet import make_edge_case_tables
from tests.support import SMALL_SLICE_CONF, spark_conf, write_tables
from wattledger.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone far from both UTC and the fleet's, since results must not depend on it."""
    session = build_session(
        "local[4]",
        {
            # Without its native library, Hadoop spawns a process for every file it writes.
            "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=VFORK",
            "spark.driver.memory": "4g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    with spark_conf(spark, SMALL_SLICE_CONF):
        yield
