"""Shared Spark session and data directory fixtures."""

import os
from pathlib import Path

import pytest

from starlex.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_SCALE_CONF, new_session, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a local session with a large UTC offset to expose time-zone-dependent code."""
    session = build_session(
        "starlex-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def big_spark(spark):
    return new_session(spark, LARGE_SCALE_CONF)


@pytest.fixture(params=["spark", "big_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
