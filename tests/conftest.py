"""Shared fixtures for the Spark session and the sample data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from pricewright.runtime import SizeThreshold
from pricewright.session import session_builder
from tests.odd_tables import make_edge_case_tables, write_tables


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Directory of sample tables with two configured series."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Directory of sample tables with twenty configured series."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small tables that cover edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture
def set_limit(spark: SparkSession) -> Iterator[Callable[[SizeThreshold, int], None]]:
    """Lower a size threshold for one test, so small inputs exercise the large-data code path."""
    overridden_keys = []

    def override(threshold: SizeThreshold, value: int) -> None:
        overridden_keys.append(threshold.setting)
        spark.conf.set(threshold.setting, str(value))

    yield override
    for key in overridden_keys:
        spark.conf.unset(key)
