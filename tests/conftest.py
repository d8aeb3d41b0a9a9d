"""Shared fixtures: one local Spark session and the test table folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from pvsignals.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Tests run in one local JVM; a fresh private folder stands in for the shared one.
    session = build_session("pvsignals-tests", master="local[8]", shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="pvsignals-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    """Tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_dir, "odd")
