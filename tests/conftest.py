"""Shared fixtures: a local Spark session and the folder of source tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1; must come from TEST_DATA_DIR."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return value


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (SparkSession.builder.master("local[8]").appName("orchard-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orchard-ckpt-"))
    if not session.conf.get("spark.orchard.exportRoot", None):
        session.conf.set("spark.orchard.exportRoot", tempfile.mkdtemp(prefix="orchard-exports-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture
def scratch(spark) -> str:
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="run-", dir=spark.conf.get("spark.orchard.exportRoot"))
