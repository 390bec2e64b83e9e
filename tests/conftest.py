"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from farelake.operators.joins import BROADCAST_THRESHOLD_CONF
from farelake.session import build_local_session

# Disable broadcast joins and partition coalescing so small tables get the same plans as large ones.
LARGE_DATA_SETTINGS = {
    BROADCAST_THRESHOLD_CONF: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # An unusual UTC offset with daylight saving time exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_local_session(settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    for key, value in LARGE_DATA_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_DATA_SETTINGS:
        spark.conf.unset(key)
