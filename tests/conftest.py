"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tessera-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(checkpoints))
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")


def norm_value(x):
    """A comparable form of a result value: floats to 9 significant digits,
    bytes as bytes, zoned datetimes as naive UTC, lists as tuples."""
    if isinstance(x, float):
        return x if math.isnan(x) else float(f"{x:.9g}")
    if isinstance(x, (bytearray, memoryview)):
        return bytes(x)
    if isinstance(x, dt.datetime) and x.tzinfo is not None:
        return x.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(x, (list, tuple)):
        return tuple(norm_value(y) for y in x)
    if hasattr(x, "asDict"):
        return tuple(norm_value(y) for y in x)
    return x


def as_multiset(rows) -> list:
    return sorted((tuple(norm_value(v) for v in r) for r in rows), key=repr)
