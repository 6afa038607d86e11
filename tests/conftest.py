"""Shared fixtures: a local Spark session and directories of input tables."""

import os

import pytest

from cityreach.operators.skew import BROADCAST_ROWS
from cityreach.session import session_builder
from tests.odd_tables import edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.buffer.pageSize", "1m")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def limit_broadcasts(spark):
    """Set the broadcast row threshold for one test. A threshold of 0 forces large-table plans on small tables."""
    yield lambda max_rows: spark.conf.set(BROADCAST_ROWS, max_rows)
    spark.conf.unset(BROADCAST_ROWS)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing for one test so it can inspect how rows are distributed across tasks."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, False)
    yield
    spark.conf.unset(config_key)


@pytest.fixture(scope="session")
def sample_dir():
    """Generated tables small enough for brute-force reference implementations."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir():
    """Generated tables with enough labels to evaluate a model."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Handwritten edge-case tables with ties, boundary values, duplicates and malformed values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **edge_case_tables())


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def make_tables(spark, tmp_path_factory):
    """Return a factory that writes rows as input tables in a new directory. Unspecified tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)
