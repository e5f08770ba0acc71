"""Shared fixtures, including the session-scoped SparkSession and the sample exports."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orderwake.plans.export import SHORT_QUERY_SETTINGS
from orderwake.streaming.subscription import Subscription

# Test runtime is dominated by query startup rather than row processing.
TEST_SESSION_SETTINGS = {
    **SHORT_QUERY_SETTINGS,
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession in a time zone with a half-hour offset and DST, to catch time zone dependence."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(map=TEST_SESSION_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def exports() -> Path:
    """The folder that holds the sample exports sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def topic(tmp_path) -> Path:
    """Create an empty file-based topic. Populate it with ``building.send``."""
    topic_dir = tmp_path / "topic"
    topic_dir.mkdir()
    return topic_dir


@pytest.fixture
def subscription(topic, tmp_path) -> Subscription:
    return Subscription(
        str(topic), str(tmp_path / "progress"), settings=SHORT_QUERY_SETTINGS
    )


@pytest.fixture
def place(tmp_path) -> Callable[[str], str]:
    """Return a function that builds paths under the test's temporary directory."""
    return lambda name: str(tmp_path / name)
