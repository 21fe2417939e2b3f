"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from reelmart.session import build_session
from tests import awkward_data
from tests.support import MANY_PARTITIONS_CONF, create_df, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the sample data directory for the medium scale factor (sf0.01)."""
    if "TEST_DATA_DIR" not in os.environ:
        message = "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with ties, nulls, hot keys and unusual text."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_data.write_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def scattered(spark) -> Iterator[None]:
    """Simulate large-scale execution by using many partitions and disabling broadcast joins."""
    with settings(spark, MANY_PARTITIONS_CONF):
        yield


@pytest.fixture(params=["sample", "awkward"])
def any_data_dir(request) -> str:
    """Run a test on the sample data, then on the edge-case data with many partitions."""
    if request.param == "sample":
        return request.getfixturevalue("data_dir")
    request.getfixturevalue("scattered")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture
def stop_words(spark) -> DataFrame:
    return create_df(spark, "stop_words", [("The",), ("the",), ("not",), ("well",)])
