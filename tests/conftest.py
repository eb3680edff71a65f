"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from contextlib import ExitStack
from functools import partial

import pytest

from tapmart.runtime import session_settings
from tapmart.session import create_session
from tapmart.sources.tables import Warehouse
from tests import builders, odd_tables
from tests.settings import TIGHT_LIMITS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the session time zone, so run all tests in one with daylight saving time.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write_tables(tmp_path_factory.mktemp("odd"), taps=900)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), taps=0)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and row tuples."""
    return partial(builders.table, spark)


@pytest.fixture
def taps(spark):
    """Return a factory that builds raw taps from per-row overrides of the default tap."""
    return partial(builders.taps, spark)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture
def tight_limits(configure):
    configure(TIGHT_LIMITS)
