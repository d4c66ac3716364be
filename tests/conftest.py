"""Shared fixtures: one local Spark session and the folders of stored test tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from fuelscope.session import build_session


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fuelscope-test-")
    session = build_session(
        "local[8]",
        app_name="fuelscope-tests",
        shuffle_partitions=8,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = data_root().parent / "odd" if not (data_root() / "odd").exists() else data_root() / "odd"
    return str(path)


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="fuelscope-run-")
