"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from ticketlens.session import build_session

    scratch = tempfile.mkdtemp(prefix="ticketlens-test-")
    session = build_session(
        "local[4]",
        shuffle_partitions=8,
        spark__sql__warehouse__dir=os.path.join(scratch, "warehouse"),
        spark__checkpoint__dir=os.path.join(scratch, "checkpoints"),
        spark__driver__memory="4g",
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    root = data_root()
    odd = os.path.join(root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    return odd
