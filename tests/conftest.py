"""Shared fixtures: one local Spark session and the folders of test tables.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table
folders (and ``odd``, a small copy with NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from batchlens.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf0.001 table folder")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="batchlens-tests-")
    session = build_session(
        app_name="batchlens-tests", master="local[*]", shuffle_partitions=8,
        extra={"spark.ui.showConsoleProgress": "false", "spark.checkpoint.dir": scratch})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_tables() -> str:
    path = f"{data_root()}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture
def scratch(spark) -> str:
    """A new folder name below the session's checkpoint folder (not created)."""
    from batchlens.session import fresh_dir
    return fresh_dir(spark, "test")
