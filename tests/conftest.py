"""Shared fixtures: one local Spark session per test run and the test data folder."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from pitwall.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="pitwall-test-checkpoints-")
    session = build_session(
        "local[*]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": checkpoint,
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="pitwall-test-warehouse-"),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(spark):
    """A fresh folder under the session's checkpoint folder."""
    from pitwall.session import scratch_path

    return scratch_path(spark, "test")


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if hasattr(value, "to_pydatetime"):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day).isoformat()
    if hasattr(value, "item"):
        return value.item()
    return value


def as_multiset(rows) -> list:
    return sorted((tuple(normalise(v) for v in row) for row in rows), key=repr)


@pytest.fixture(scope="session")
def multiset():
    """Rows as a sorted list of normalised tuples, for order-free comparison."""
    return as_multiset
