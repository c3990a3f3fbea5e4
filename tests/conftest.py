"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from millrace.session import local_session

TABLES = ("retail_feed", "weather_feed", "story_lines", "price_lines", "report_requests")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="millrace-ckpt-")
    session = local_session(cores=4, app_name="millrace-tests", checkpoint_dir=checkpoints)
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for outputs of one test."""
    return tempfile.mkdtemp(prefix="millrace-test-")


def feed_of(spark, lines, file_name="landing/f-000.csv", received_at="2024-03-01 10:00:00", start=1):
    """A landed line table made from literal lines (one delivery)."""
    import datetime as dt

    ts = dt.datetime.fromisoformat(received_at)
    rows = [(file_name, start + i, line, ts) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string, received_at timestamp")
