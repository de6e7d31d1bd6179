"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tallyhouse.session import SHARED_DIR_CONFIG_KEY, build_session
from tests.awkward_data import write_edge_case_copy

_SPARK_CONF = {
    # Use multiple partitions even for tiny inputs so groups are split as they would be on a cluster.
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    # Results must not depend on the session time zone.
    "spark.sql.session.timeZone": "America/Los_Angeles",
    # Disable codegen: compilation takes longer than execution on tables this small.
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[8]", {**_SPARK_CONF, "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(SHARED_DIR_CONFIG_KEY, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the data folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory):
    """Create a data directory with orphaned rows, unknown codes, edge case strings and hot keys."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_copy(str(data_root / "sf0.01"), data_dir)
    return str(data_dir)
