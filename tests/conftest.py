"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests import odd_data
from txnrisk.runtime import session_builder

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("txnrisk-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    """Data directory with 5,000 labelled transactions, enough to measure model accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Data directory with 500 labelled transactions and the other tables, with edge-case rows injected."""
    data_dir = tmp_path_factory.mktemp("odd")
    odd_data.build_edge_case_dataset(
        Path(os.environ["TEST_DATA_DIR"], "sf0.001"), data_dir
    )
    return str(data_dir)
