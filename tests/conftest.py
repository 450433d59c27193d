"""Shared fixtures for the Spark session and the test input and output directories."""

import os
from pathlib import Path

import pytest

from roomtally.scratch import CHECKPOINT_DIR_KEY
from roomtally.session import (
    BROADCAST_THRESHOLD_KEY,
    HOT_KEY_ROWS_KEY,
    create_session,
    overridden,
)
from roomtally.sources.tables import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        # Retry failed tasks once to mimic a cluster.
        "local[*,2]",
        {
            CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Test inputs are too small to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    """Return the directory of the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def as_if_large(spark):
    """Force large-input code paths: disable broadcasts and set the hot key threshold to 20 rows."""
    settings = {
        BROADCAST_THRESHOLD_KEY: "-1",
        HOT_KEY_ROWS_KEY: "20",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, settings):
        yield
