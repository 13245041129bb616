"""Shared fixtures: one local session for the whole run and the folder of test tables."""

import os
import tempfile

import pytest

from vitreo.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "vitreo-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="vitreo-tests-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
