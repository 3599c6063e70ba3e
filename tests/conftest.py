"""Shared fixtures: one local Spark session, the test-table folder, a DuckDB runner."""

from __future__ import annotations

import os
import tempfile

import pytest

TABLES = ["install_log", "user_tags", "pay_orders", "profile_snapshots", "match_pairs",
          "movies", "genres", "viewers", "ratings", "web_pages", "bike_hours", "embeddings"]


def data_dir(name: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or of the odd copy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def odd_dir() -> str:
    """The small copy with nulls, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def spark():
    from quarry.session import build_session
    session = build_session(master="local[4]", app_name="quarry-tests", shuffle_partitions=8,
                            checkpoint_folder=tempfile.mkdtemp(prefix="quarry-test-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="quarry-test-out-")
