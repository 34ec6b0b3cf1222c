from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from valuetrail.session import build_session


@pytest.fixture(scope="session")
def scratch() -> str:
    """A fresh folder for this test run's tables and checkpoints."""
    return tempfile.mkdtemp(prefix="valuetrail-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "valuetrail-tests",
        master="local[*]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture()
def out_dir(scratch) -> str:
    """A new, empty output folder for one test."""
    return tempfile.mkdtemp(prefix="out-", dir=scratch)
