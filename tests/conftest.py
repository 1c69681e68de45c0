"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    from hirescope.session import builder

    scratch = tempfile.mkdtemp(prefix="hirescope-tests-")
    session = (builder("hirescope-tests", "local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.default.parallelism", "4")
               .config("spark.checkpoint.dir", scratch)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root().parent / "odd" if (data_root().parent / "odd").exists()
               else data_root() / "odd")
