"""Shared fixtures: one local Spark session, the test data folder, and helpers
that build small broker-shaped topics from literal payloads."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from streamloom.session import build_session
from streamloom.sources.topics import BROKER_SCHEMA


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="streamloom-tests-")
    s = build_session("local[4]", "streamloom-tests", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": scratch,
        "spark.driver.memory": "4g",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


BASE_TS = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def messages(spark, values, topic="t", partitions=1, keys=None, times=None):
    """A broker-shaped DataFrame: message i has offset i // partitions in
    partition i % partitions and broker time BASE_TS + i minutes."""
    rows = []
    for i, v in enumerate(values):
        key = keys[i] if keys is not None else None
        value = v.encode("utf-8") if isinstance(v, str) else v
        ts = times[i] if times is not None else BASE_TS + dt.timedelta(minutes=i)
        rows.append((key.encode("utf-8") if isinstance(key, str) else key, value, topic, i % partitions,
                     i // partitions, ts))
    return spark.createDataFrame(rows, BROKER_SCHEMA)
