"""Shared Spark session and test-data location.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR environment
variable. Layer tables are written under a fresh spark.checkpoint.dir in /tmp.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="tripline-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tripline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", shared)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(shared)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", shared)
    yield session
    session.stop()


@pytest.fixture()
def trips(spark):
    """Build a DataFrame of raw trip rows (all columns text) from tuples."""
    from tripline.functions import labels

    schema = "delivery_id bigint, " + ", ".join(f"{c} string" for c in labels.TEXT_COLUMNS)

    def make(rows):
        full = [tuple(r) + (None,) * (9 - len(r)) for r in rows]
        return spark.createDataFrame(full, schema)

    return make
