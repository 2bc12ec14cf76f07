"""Shared helpers for the plans: where tables live and how topics are read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamloom import session
from streamloom.sources.topics import read_topic


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one stored topic table in broker shape."""
    session.prepare(spark)
    return read_topic(spark, table_path(data_dir, name))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    session.prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))
