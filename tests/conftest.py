"""Shared fixtures: one local Spark session and the test data folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from sheetfold.session import OUTPUT_DIR_CONF, build_session

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session("local[*]", "sheetfold-tests", {
        "spark.sql.shuffle.partitions": "8",
        OUTPUT_DIR_CONF: scratch + "/out",
    })
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    yield s
    s.stop()


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return data_dir("sf0.001")
