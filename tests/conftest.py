"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from rostersync.session import build_session

    scratch = tempfile.mkdtemp(prefix="rostersync-tests-")
    session = build_session("rostersync-tests", master="local[*]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                   "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    """A new scratch folder for one test."""
    return tempfile.mkdtemp(prefix="rostersync-test-")


@pytest.fixture()
def tables_of(spark):
    """Build a Tables bag from lists of dicts (column order from the declared schemas)."""
    from rostersync.sources.tables import SCHEMAS, Tables

    def make(**rows):
        frames = {name: spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS[name].fields) for r in data],
                                              SCHEMAS[name])
                  for name, data in rows.items()}
        return Tables(spark, None, **frames)

    return make
