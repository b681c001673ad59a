"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from fleetlens.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "8",
                                              "spark.default.parallelism": "4"})
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="fleetlens-test-")
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    """A new local folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="fleetlens-t-")
