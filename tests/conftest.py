"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from sqlcheck import data_root
from strata.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(app="strata-tests", cores="4", shuffle_partitions=8)
    if session.sparkContext.getCheckpointDir() is None and \
            not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-tests-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
