"""Upkeep and repair of the stored weather tables, while streams load them and reports read them."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom.domains import WEATHER_SPECS
from streamloom.operators.constraints import mark_cascade
from streamloom.operators.views import weather_view
from streamloom.plans.streams import WEATHER_TABLES, InterruptedSink, Run
from streamloom.plans.weather import decode_weather, split_weather, well_formed, without_spent_payloads
from streamloom.sinks.committed import CommittedTables
from streamloom.sources.topics import from_moment, in_shares, start_offsets
from streamloom.specs import TableSpec
from streamloom.streaming.runner import AUDIT_TABLE

log = logging.getLogger("streamloom.plans.upkeep")

RELOAD_BATCH = -3  # rows of reloaded messages: one batch, replaced by the next reload
KEEP_FROM = datetime(2026, 5, 1, tzinfo=timezone.utc)


def delete_rows(spark: SparkSession, tables: CommittedTables, specs: Mapping[str, TableSpec], table: str, condition: Column) -> None:
    """Delete the rows of a stored table that match, and all rows that refer to them; parents stay.

    Readers lose all of them at the same moment. Rows are told apart by their ``msg_id``,
    so those that a replayed batch writes again stay deleted.
    """
    now = tables.snapshot(spark)
    marked = mark_cascade({name: now.read(name) for name in specs}, specs, table, condition)
    tables.delete({name: rows.where("deleted").select("msg_id") for name, rows in marked.items()})


def drop_old_observations(spark: SparkSession, tables: CommittedTables, keep_from: datetime) -> None:
    """Nightly upkeep: delete observations made before a moment from all six tables and merge small files.

    Observations without a time stay. All rows of one observation carry its message's id.
    """
    old = tables.read(spark, "location").where(F.col("localtime_epoch") < int(keep_from.timestamp())).select("msg_id")
    tables.delete(dict.fromkeys(WEATHER_TABLES, old))
    tables.merge(spark)


def weather_tables_upkeep(spark: SparkSession, data_dir: str, keep_from: datetime = KEEP_FROM) -> DataFrame:
    """The observations that two rounds of upkeep leave, read through the keys of the six tables.

    The load stops after writing a batch but before committing it, so the first upkeep
    is followed by a replay of rows that it deleted.
    """
    run = Run(spark, "weather", data_dir).publish(phase="first")
    run.run()
    run.publish(phase="rest")
    loaded = run.tables.snapshot(spark).batches("datas")
    try:
        run.run(InterruptedSink(run.tables, max(loaded, default=-1) + 1, len(WEATHER_TABLES), {*WEATHER_TABLES, AUDIT_TABLE}))
    except StreamingQueryException as exc:
        log.error("weather job stopped before its commit: %s", str(exc).splitlines()[0])
    drop_old_observations(spark, run.tables, keep_from)
    run.run()
    drop_old_observations(spark, run.tables, keep_from)
    now = run.tables.snapshot(spark)
    return weather_view({name: now.read(name) for name in WEATHER_TABLES}).select(
        "msg_id", "language", "name", "localtime_epoch", "temperature", "moon_phase", "pm10")


def reload_from(tables: CommittedTables, messages: DataFrame, moment: datetime) -> DataFrame:
    """Load the messages from a moment on again, in place of their rows in the six tables.

    ``messages`` is the whole topic. All tables change at the same moment, and reloading once
    more gives the same rows. One row for each topic partition tells how many
    well-formed messages were reloaded and kept, and how many stored temperatures there are now.
    """
    spark = messages.sparkSession
    decoded = without_spent_payloads(decode_weather(in_shares(from_moment(messages, moment)))).persist()
    try:
        tables.replace(split_weather(decoded), well_formed(decoded).select("msg_id"), RELOAD_BATCH)
    finally:
        decoded.unpersist()
    now = tables.snapshot(spark)

    def per_partition(rows: DataFrame, *counts: Column) -> DataFrame:
        place = r"^(.*):(\d+):(\d+)$"  # topic, partition and offset
        return rows.groupBy(F.regexp_extract("msg_id", place, 1).alias("topic"),
                            F.regexp_extract("msg_id", place, 2).cast("int").alias("partition")).agg(*counts)

    again = F.col("write_batch") == RELOAD_BATCH
    counts = per_partition(now.read("datas", batches=True), F.count(F.when(again, 1)).alias("reloaded"),
                           F.count(F.when(~again, 1)).alias("kept"))
    temperatures = per_partition(now.read("current"), F.count("temperature").alias("temperatures"))
    place = ["topic", "partition"]
    return (messages.select(*place).distinct().join(start_offsets(messages, moment), place, "left")
            .join(counts, place, "left").join(temperatures, place, "left")
            .select(*place, "start_offset", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("reloaded", "kept", "temperatures")]))
