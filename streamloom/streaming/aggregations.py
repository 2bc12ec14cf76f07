"""Stateful streaming operators over decoded topics.

Windows and sessions run in append mode: a window is written once, when the
watermark passes its end, and its state is then dropped, so state stays
bounded by the watermark delay. Windows the watermark has not closed yet live
in the state of the last committed batch; ``open_state`` reads them from the
checkpoint with Spark's state data source, so a report over a drained stream
is the closed windows plus the open ones, each exactly once.

Deduplication keeps, per payload, the earliest message by broker time, then
partition, then offset, whatever order the partitions are read in. It runs in
update mode, and its state holds positions, not payloads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom.sinks.tables import ParquetTables


def windowed_counts(events: DataFrame, keys: Sequence[str], time_col: str, duration: str, delay: str,
                    aggs: Sequence) -> DataFrame:
    """Tumbling-window aggregate per key with a watermark on ``time_col``."""
    out = events.withWatermark(time_col, delay).groupBy(*keys, F.window(time_col, duration).alias("window")).agg(*aggs)
    return (out.withColumn("window_start", F.col("window.start")).withColumn("window_end", F.col("window.end"))
               .drop("window"))


def session_counts(events: DataFrame, key: str, time_col: str, gap_seconds: int, delay: str) -> DataFrame:
    """Session windows per key: events strictly less than ``gap_seconds`` apart share a session,
    whose window is [first event, last event + gap).

    Spark merges two events exactly one gap apart; a gap one microsecond
    shorter makes the boundary strict, and the microsecond is added back to
    the window end.
    """
    sw = F.session_window(time_col, f"{gap_seconds * 1_000_000 - 1} microseconds")
    return (events.withWatermark(time_col, delay).groupBy(key, sw.alias("session"))
                  .agg(F.count(F.lit(1)).alias("events"))
                  .select(key, F.col("session.start").alias("session_start"),
                          (F.col("session.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"), "events"))


def open_state(spark: SparkSession, checkpoint: str, key_names: Sequence[str],
               value_names: Sequence[str]) -> DataFrame | None:
    """Key and value of every group held in the state of a stateful aggregation
    after its last committed batch, as ``key`` and ``value`` structs renamed by
    position to ``key_names`` and ``value_names`` (the aggregation buffers:
    ``count`` is a count, ``sum`` a sum, an average is a sum then a count).
    Returns None when the query committed no batch; a state that can't be read
    is an error."""
    try:
        committed = spark.read.text(f"{checkpoint}/commits")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if committed.isEmpty():
        return None
    state = spark.read.format("statestore").load(checkpoint)

    def renamed(field: str, names: Sequence[str]) -> str:
        types = state.schema[field].dataType.fields
        if len(types) != len(names):
            raise ValueError(f"state {field} has {len(types)} fields, expected {len(names)}")
        return "struct<" + ", ".join(f"`{n}`: {t.dataType.simpleString()}" for n, t in zip(names, types)) + ">"

    return state.select(F.col("key").cast(renamed("key", key_names)).alias("key"),
                        F.col("value").cast(renamed("value", value_names)).alias("value"))


def update_writer(tables: ParquetTables, table: str):
    """foreachBatch handler storing each batch's updated rows under its batch id."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        tables.write(batch, table, batch_id)
    return handle


def earliest_copies(messages: DataFrame, delay: str) -> DataFrame:
    """Where each payload stands first on each day of broker time, emitted anew when an earlier copy arrives.

    ``messages`` has ``value_hash``, ``broker_ts``, ``partition`` and ``offset``. The state
    holds one position for each payload and day, until the watermark passes that day.
    """
    position = F.struct("broker_ts", "partition", "offset")
    return (messages.withWatermark("broker_ts", delay).groupBy("value_hash", F.window("broker_ts", "1 day"))
                    .agg(F.min(position).alias("position")).select("value_hash", "position"))
