"""Shared fixtures for Spark sessions and data directories."""

import os
from pathlib import Path

import pytest

from tillroll.session import build_session
from tillroll.settings import BROADCAST_LIMIT_BYTES, MAX_REGULAR_BASKET_LINES
from tillroll.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tillroll-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that forces the large-data code paths: no broadcast joins and a low bulk basket threshold."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_BYTES.key, "0")
    session.conf.set(MAX_REGULAR_BASKET_LINES.key, "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the sample tables (about 24,000 transactions)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))
