"""Sinks and sources: multi-table write order and isolation, JDBC on embedded
Derby, CSV files on disk, HTTP fetches through an injected transport."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from streamloom.domains import WEATHER_SPECS
from streamloom.plans.files import SALE_FILE_SCHEMA, sale_file_rows
from streamloom.sinks.tables import JdbcTables, ParquetTables, TableWriteError, multi_table_write, table_setup
from streamloom.sources.csv_files import csv_scan
from streamloom.specs import TableSpec, Col


class RecordingSink:
    def __init__(self, fail_on=None):
        self.order, self.fail_on = [], fail_on

    def write(self, df, table, batch_id):
        if table == self.fail_on:
            raise OSError("disk full")
        self.order.append(table)


def test_multi_table_write_order_and_isolation(spark):
    tables = {name: spark.range(1) for name in WEATHER_SPECS}
    sink = RecordingSink()
    multi_table_write(tables, WEATHER_SPECS, sink, 0)
    assert sink.order.index("current") > sink.order.index("current_astro")
    assert sink.order[-1] == "datas"
    with pytest.raises(TableWriteError):
        multi_table_write(tables, WEATHER_SPECS, RecordingSink("current_astro"), 1)
    sink = RecordingSink("current_astro")
    aside = RecordingSink()
    out = multi_table_write(tables, WEATHER_SPECS, sink, 2, aside)
    assert sorted(aside.order) == ["current", "current_astro", "datas"]
    status = {o["table"]: o["status"] for o in out}
    assert status["current_astro"] == "failed" and status["current"] == "skipped" and status["datas"] == "skipped"
    assert status["request"] == status["location"] == status["current_air_quality"] == "written"


def test_parquet_batch_overwrite_is_idempotent(spark):
    tables = ParquetTables(tempfile.mkdtemp(prefix="pt-") + "/t")
    df = spark.createDataFrame([("a", 1), ("b", 2)], "msg_id string, v int")
    tables.write(df, "x", 0)
    tables.write(df, "x", 0)  # a replay of batch 0
    tables.write(df.limit(1), "x", 1)
    assert tables.read(spark, "x").count() == 3
    tables.setup(spark, {"y": "msg_id string"})
    assert tables.read(spark, "y").count() == 0


def test_jdbc_append_on_embedded_derby(spark):
    db = os.path.join(tempfile.mkdtemp(prefix="derby-"), "db")
    opts = {"url": f"jdbc:derby:{db};create=true", "driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    spec = TableSpec("things", (Col("name", "string", True, 20), Col("n", "int")))
    sink = JdbcTables(opts, {"things": spec})
    table_setup(spark, {"things": spec}, sink)
    df = spark.createDataFrame([("m1", "a", 1), ("m2", "b", None)], "msg_id string, name string, n int")
    sink.write(df, "things", 0)
    sink.write(df, "things", 0)  # replayed batch: nothing new
    got = sorted((r.msg_id, r.name, r.n) for r in sink.read(spark, "things").collect())
    assert got == [("m1", "a", 1), ("m2", "b", None)]


def test_csv_files_on_disk_match_stored_lines(spark):
    # Made-up sales file lines with quoting, blanks, non-ASCII text and carriage returns.
    lines = ["sale_id,product_id,customer_id,quantity,sale_date,price,channel",
             '1,10,100,2,2025-1-5,10.005,"web, mobile"',
             '2,11,101,,03/07/2025,-1,"say ""hi"""',
             "3,12,102.0,2.0,2025-02-30,5,café",
             ""]
    rows = [("sales_2025_000.csv", i + 1, line + ("\r" if line else "")) for i, line in enumerate(lines)]
    stored = sale_file_rows(spark.createDataFrame(rows, "file string, line_no bigint, line string"))
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "sales_2025_000.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("\r\n".join(lines))
    on_disk = csv_scan(spark, folder, SALE_FILE_SCHEMA)
    cols = ["sale_id", "product_id", "customer_id", "quantity", "sale_date", "price", "channel"]
    assert sorted(stored.select(*cols).collect()) == sorted(on_disk.select(*cols).collect())
    r2 = stored.where("sale_id = 2").first()
    assert r2.quantity is None and r2.channel == 'say "hi"' and r2.year == 2025
    assert stored.where("sale_id = 3").first().customer_id is None


def test_ingest_transforms_have_no_shuffle_or_python(spark, sf001):
    from streamloom.plans import retail, weather
    plans = [retail.customers(spark, sf001), retail.sales(spark, sf001), retail.products(spark, sf001)]
    plans += list(weather.weather_tables(spark, sf001).values())
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in text and "Python" not in text and "ArrowEval" not in text


def test_conform_types_rounds_and_rejects(spark):
    from streamloom.domains import PRODUCTS
    from streamloom.operators.constraints import conform_types
    df = spark.createDataFrame([("1", "a", "c", 1.005, 1.0), ("2", "b", "c", 123456789.1, 1.0), ("x" * 51, "c", "c", 1.0, 1.0)],
                               "product_id string, product_name string, category string, price double, cost double")
    df = df.withColumns({"price": df.price.cast("decimal(18,3)"), "cost": df.cost.cast("decimal(18,2)")})
    got = [(r.price, r.reason) for r in conform_types(df, PRODUCTS).orderBy("product_name").collect()]
    from decimal import Decimal
    assert got == [(Decimal("1.01"), None), (None, "overflow"), (Decimal("1.00"), "too_long")]


def test_messages_and_struct_helpers(spark):
    from streamloom.functions.json import struct_flatten, to_messages
    from streamloom.sources.topics import concat_sources
    df = spark.createDataFrame([(1, None)], "a int, b string")
    keyed = to_messages(df, ["a", "b"], key="a").first()
    assert (keyed.key, keyed.value) == ("1", '{"a":1,"b":null}')
    assert to_messages(df, ["a"], key=F.lit("weather")).first().key == "weather"
    assert to_messages(df, ["a"]).first().key is None
    nested = spark.createDataFrame([(1, (2, 3))], "id int, s struct<x: int, y: int>")
    assert struct_flatten(nested, "s", drop=["y"], keep=["id"]).columns == ["id", "x"]
    both = concat_sources(spark.createDataFrame([(1,)], "a int"), spark.createDataFrame([(1, "z")], "a int, c string"))
    assert sorted(both.collect(), key=repr) == sorted([(1, None), (1, "z")], key=repr)


def test_kafka_options_are_built_and_checked():
    # No broker or Kafka connector is available here: only the options are checked.
    from streamloom.sources.topics import TopicSource, kafka_options
    src = TopicSource(format="kafka", options={"kafka.bootstrap.servers": "broker:9092", "subscribe": "weather-topic"})
    assert kafka_options(src, max_per_trigger=500) == {
        "startingOffsets": "earliest", "kafka.bootstrap.servers": "broker:9092", "subscribe": "weather-topic",
        "maxOffsetsPerTrigger": "500"}
    assert "maxOffsetsPerTrigger" not in kafka_options(src, max_per_trigger=500, streaming=False)
    at = kafka_options(src, datetime(2026, 4, 1, tzinfo=timezone.utc))
    assert at["startingTimestamp"] == "1775001600000" and "startingOffsets" not in at
    with pytest.raises(ValueError):
        kafka_options(TopicSource(format="kafka", options={"subscribe": "t"}))


def test_weather_job_into_derby_survives_a_replay(spark):
    import json

    from streamloom.sources.topics import topic_publish, topic_source
    from streamloom.streaming.jobs import weather_handler
    from streamloom.streaming.runner import run_available
    from tests.conftest import messages
    from tests.test_weather import DOC

    root = tempfile.mkdtemp(prefix="wxjdbc-")
    docs = [json.dumps(DOC), json.dumps(DOC), "[1]", json.dumps(dict(DOC, current=None))]
    topic_publish(messages(spark, docs, topic="weather-topic"), root + "/topic")
    opts = {"url": f"jdbc:derby:{root}/db;create=true", "driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    sink = JdbcTables(opts)
    run_available(topic_source(spark, root + "/topic"), weather_handler(sink), root + "/ck1")
    # a second run with a fresh checkpoint replays every batch: keyed appends add nothing
    run_available(topic_source(spark, root + "/topic"), weather_handler(sink), root + "/ck2")
    counts = {t: sink.read(spark, t).count() for t in WEATHER_SPECS}
    assert counts == {t: 3 for t in WEATHER_SPECS}
    assert sink.read(spark, "rejects").count() == 1
    icons = sink.read(spark, "current").where("weather_icons IS NOT NULL").first().weather_icons
    assert json.loads(icons) == ["i.png"]
