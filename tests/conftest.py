"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from starsift.session import build_session
from tests.odd_rows import write_shop_with_edge_cases


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Test queries are too short to benefit from the optimising JIT compiler (C2).
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_shop(data_root):
    """Return the path to a dataset large enough for statistical assertions."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_shop(data_root, tmp_path_factory):
    """Write a copy of the smallest dataset with edge-case rows added to every table."""
    return write_shop_with_edge_cases(
        data_root / "sf0.001", tmp_path_factory.mktemp("odd_shop")
    )
