"""Shared fixtures for the Spark session and the test datasets."""

import os
from pathlib import Path

import pytest

from starcast import settings
from starcast.session import get_or_create_session
from starcast.sources.scratch import CHECKPOINT_DIR
from tests import odd_tables

# Thousands of tiny jobs run fastest with the C1 JIT compiler and the parallel garbage collector.
_TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn400m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_session(
        "starcast tests",
        {
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _TEST_JVM_OPTIONS,
            # Spark retains plans and metrics of past jobs on the heap, even with the UI disabled.
            "spark.ui.retainedJobs": "20",
            "spark.ui.retainedStages": "20",
            "spark.sql.ui.retainedExecutions": "5",
            "spark.cleaner.periodicGC.interval": "2min",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            CHECKPOINT_DIR: str(tmp_path_factory.mktemp("scratch")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Tables that are large enough to evaluate model accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Small, heavily skewed tables with many edge-case values."""
    return odd_tables.write_parquet(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_values = {}

    def apply_overrides(overrides: dict) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_overrides
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    """Lower thresholds so that small inputs exercise the hot-key, tiling and bucketing paths."""
    configure(
        {
            settings.HOT_KEY_MIN_ROWS: 5,
            settings.TILE_SIZE: 4,
            settings.ROWS_PER_BUCKET: 50,
        }
    )
