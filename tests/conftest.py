"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
TESTS = os.path.join(ROOT, "tests")
for folder in (ROOT, TESTS):
    if folder not in sys.path:
        sys.path.insert(0, folder)

from sample_tables import data_dir


@pytest.fixture(scope="session")
def spark():
    from geosnap.session import build_session

    os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")
    session = build_session(
        "local[4]",
        "geosnap-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        # Only where the environment names no shared folder: a fresh one for this test run.
        scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.conf.set("spark.checkpoint.dir", scratch)
        session.sparkContext.setCheckpointDir(scratch)
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark):
    """A fresh folder for one test's outputs, under the session's shared folder."""
    from geosnap.session import shared_dir

    return tempfile.mkdtemp(prefix="test-", dir=shared_dir(spark))


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
