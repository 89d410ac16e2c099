"""Fixtures for the Spark session, the sample tables and the two matching strategies."""

import os

import pytest
from pyspark.sql import SparkSession

from namesieve import Screen, terms_of
from namesieve.session import BROADCAST_BYTES, INLINE_BYTES
from tests.odd_tables import write_edge_case_tables
from tests.support import WORDS, configured

_ZERO_SIZE_LIMITS = {INLINE_BYTES: "0", BROADCAST_BYTES: "0"}


@pytest.fixture(scope="session")
def spark():
    """Create a session whose time zone starts DST in March 2025, which must not affect results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    return os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")


@pytest.fixture(scope="session")
def small_data(sample_tables):
    return os.path.join(sample_tables, "sf0.001")


@pytest.fixture(scope="session")
def medium_data(sample_tables):
    return os.path.join(sample_tables, "sf0.01")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(spark, data_dir)
    return data_dir


@pytest.fixture(scope="session")
def screen(spark):
    return Screen(terms_of(spark, WORDS))


@pytest.fixture(params=["small", "large"])
def size(request, spark):
    """Run a test twice: with the default inline and broadcast thresholds, and with both at zero."""
    with configured(spark, _ZERO_SIZE_LIMITS if request.param == "large" else {}):
        yield request.param


@pytest.fixture(scope="session")
def large_screen(spark):
    with configured(spark, _ZERO_SIZE_LIMITS):
        return Screen(terms_of(spark, WORDS))


@pytest.fixture
def either_screen(screen, large_screen, size):
    """Return the ``WORDS`` screen that corresponds to the test's ``size``."""
    return large_screen if size == "large" else screen
