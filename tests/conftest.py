"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01, sf0.1 and odd
data folders; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from fundlytics.config import OUTPUT_DIR_CONF


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("fundlytics-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fundlytics-ckpt-"))
    session.conf.set(OUTPUT_DIR_CONF, tempfile.mkdtemp(prefix="fundlytics-out-"))
    yield session


@pytest.fixture
def scratch():
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="fundlytics-test-")
