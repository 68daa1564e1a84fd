"""Shared fixtures for the Spark session and sample data."""

import os
from pathlib import Path

import pytest

from coverbook.session import build_session

pytest.register_assert_rewrite("tests.helpers")

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # DST skips midnight once a year in this zone, which exposes time-zone-dependent results.
    "spark.sql.session.timeZone": "America/Santiago",
    # The remaining settings are tuned for many short, concurrent queries.
    "spark.buffer.pageSize": "1m",
    "spark.shuffle.sort.bypassMergeThreshold": "0",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=1g",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("coverbook-tests", "local[*]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic dataset of about 25,000 policies."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def input_dir(tmp_path):
    return str(tmp_path / "input")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
