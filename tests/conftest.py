"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample market datasets."""

import os

import pytest

from marketloom import Warehouse, get_session
from tests import odd_rows


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    # Allow one retry per task to mimic a cluster.
    return get_session("local[*,2]", settings)


@pytest.fixture
def setting(spark):
    """Override Spark session config for the duration of one test."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), buckets=3)


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_market():
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def sample_market():
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_market():
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def odd_market(tmp_path_factory):
    return odd_rows.write_market_tables(
        tmp_path_factory.mktemp("odd"), odd_rows.build_tables()
    )


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory):
    return odd_rows.write_market_tables(
        tmp_path_factory.mktemp("empty"),
        [(spec, []) for spec, _ in odd_rows.build_tables()],
    )
