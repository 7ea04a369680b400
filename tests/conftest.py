"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os

import pytest

from tablelab.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="tablelab-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")
