"""Shared fixtures: one local session, the data folders and a scratch folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from spendcast.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("spendcast-tests", master="local[4]", shuffle_partitions=4,
                            extra={"spark.driver.memory": "4g",
                                   "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024)})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spendcast-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    candidate = os.path.join(data_root(), "odd")
    for p in (candidate, path):
        if os.path.isdir(p):
            return p
    pytest.skip("no odd-rows tables")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="spendcast-test-")
