"""Fixtures shared by all tests. All names, IDs and amounts that the tests write are synthetic."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from martwright.marts.catalog import Marts
from martwright.plans.queries import build_all_marts
from martwright.session import get_session
from tests.odd_exports import write_fuzzed_exports
from tests.small_firm import write_small_firm
from tests.support import get_data_dir, write_exports


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use a time zone with daylight saving time to expose results that depend on the session time zone.
    session = get_session(
        4,
        {"spark.driver.memory": "4g", "spark.sql.session.timeZone": "America/New_York"},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(sample_dir, tmp_path_factory) -> str:
    return write_fuzzed_exports(sample_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def warehouse_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Build the full warehouse from the sample exports and return its path. Tests must not modify it."""
    folder = str(tmp_path_factory.mktemp("warehouse"))
    build_all_marts(spark, sample_dir, folder)
    return folder


@pytest.fixture
def marts_of(spark, tmp_path_factory) -> Callable[..., Marts]:
    """Return a factory that opens marts over exports containing only the given rows."""
    return lambda **tables: Marts.open(
        spark, write_exports(tmp_path_factory.mktemp("exports"), **tables)
    )


@pytest.fixture
def small_firm(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes the small-firm exports, with optional table overrides, and returns their path."""
    return lambda **overrides: write_small_firm(
        tmp_path_factory.mktemp("exports"), **overrides
    )


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(configure) -> None:
    """Disable partition coalescing and automatic broadcast joins so small inputs execute like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
