"""Shared pytest fixtures for the Spark session and data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from footfall.operators.skew import SKEW_THRESHOLD_SETTING
from footfall.session import local_settings, get_spark_session, setting
from footfall.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Use a time zone far from UTC to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
    }
    session = get_spark_session(local_settings(8) | settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def crowded(spark):
    """Lower the skew threshold to three rows per key, so small datasets exercise skew handling."""
    with setting(spark, SKEW_THRESHOLD_SETTING, 3):
        yield
