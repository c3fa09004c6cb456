"""Shared fixtures: one local session for the whole run and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from haulstar import build_session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="haulstar-tests-")
    session = build_session(
        app_name="haulstar-tests",
        master="local[4]",
        shuffle_partitions=4,
        conf={"spark.checkpoint.dir": f"{scratch}/checkpoints", "spark.ui.showConsoleProgress": "false",
              "spark.sql.warehouse.dir": f"{scratch}/warehouse"},
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def small() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables next to the scale folders")
    return path
