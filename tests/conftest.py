"""Shared fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_data

# The tests run many tiny jobs, which are fastest when the JVM limits JIT work and reuses memory.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn256m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with DST and a large UTC offset to catch time zone-dependent results.
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "3g")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the folder containing the sample tables."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def data_dir(sample_dir, tmp_path_factory) -> str:
    """Return a folder with the sample tables plus the edge-case shops from ``odd_data``."""
    folder = tmp_path_factory.mktemp("tables")
    return odd_data.write_tables(
        folder, odd_data.make_edge_case_tables(), base=sample_dir
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
