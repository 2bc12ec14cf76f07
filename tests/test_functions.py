"""Column helpers: parsers, keys, JSON decode status and encoding."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamloom.functions import json as J
from streamloom.functions.keys import key_fallback, msg_id, surrogate_key
from streamloom.functions.parsing import (
    parse_clock_text,
    parse_clock_timestamp,
    parse_date,
    parse_decimal_text,
    parse_local_timestamp,
)
from tests.conftest import messages


def _col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_date_cast_rules(spark):
    got = _col(spark, ["2023-1-5", "2023-02-30", "01/05/2023", "2025-09-13 00:00:00", None, "2024-12-31"], parse_date)
    assert got == [dt.date(2023, 1, 5), None, None, dt.date(2025, 9, 13), None, dt.date(2024, 12, 31)]


def test_parse_local_timestamp_one_digit_hour(spark):
    got = _col(spark, ["2024-03-01 9:05", "2024-03-01 19:05", "not a time", None], parse_local_timestamp)
    assert got == [dt.datetime(2024, 3, 1, 9, 5), dt.datetime(2024, 3, 1, 19, 5), None, None]


def test_parse_clock(spark):
    values = ["12:14 AM", "12:14 PM", "6:05 AM", "06:05 pm", "13:05 PM", "No moonrise", None]
    assert _col(spark, values, parse_clock_text) == ["00:14:00", "12:14:00", "06:05:00", "18:05:00", None, None, None]
    stamps = _col(spark, values[:3], parse_clock_timestamp)
    assert stamps == [dt.datetime(1970, 1, 1, 0, 14), dt.datetime(1970, 1, 1, 12, 14), dt.datetime(1970, 1, 1, 6, 5)]


def test_parse_decimal_text(spark):
    assert _col(spark, ["12.950", "0", "n/a", "-", "", None, "1e3", "NaN"], parse_decimal_text) == \
        [12.95, 0.0, None, None, None, None, 1000.0, None]


def test_keys_are_uuid_shaped_distinct_and_stable(spark):
    df = messages(spark, ["a", "b", "a"], topic="wx", partitions=2).select(msg_id().alias("msg_id"))
    keyed = df.select("msg_id", surrogate_key("request").alias("k1"), surrogate_key("location").alias("k2"))
    rows = keyed.collect()
    assert [r.msg_id for r in rows] == ["wx:0:0", "wx:1:0", "wx:0:1"]
    keys = [r.k1 for r in rows] + [r.k2 for r in rows]
    assert len(set(keys)) == 6
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", k) for k in keys)
    assert [r.k1 for r in keyed.collect()] == [r.k1 for r in rows]


def test_key_fallback(spark):
    df = messages(spark, ["v", "v", "v"], keys=[None, "", "weather"]).select(
        msg_id().alias("msg_id"), F.col("key").cast("string").alias("key"))
    got = [r[0] for r in df.select(key_fallback("key", "raw")).collect()]
    assert len(got[0]) == 36 and got[1] == "" and got[2] == "weather"


def test_json_decode_status_and_values(spark):
    schema = StructType.fromDDL("id string, age int, nested struct<x: int, y: string>, price decimal(18,2)")
    # Made-up payloads, some deliberately truncated or of the wrong JSON kind.
    values = [
        '{"id": 37434, "age": 25, "nested": {"x": 1, "y": "a"}, "price": 1.005}',
        '{"id": 12.0, "age": 25.0}',            # float into an integer field: partial
        '{"id": "a", "nested": {"x": 0.4, "y": "b"}}',
        '{"id": "a", "age": 1',                  # truncated
        '[1, 2]', '', None, 'null',
        '{"ID": "x", "extra": 1}',              # other case and unknown field: ok, both ignored
    ]
    df = J.json_decode(messages(spark, values).select(F.col("value").cast("string").alias("value")), schema)
    rows = df.collect()
    assert [r.parse_status for r in rows] == ["ok", "partial", "partial", "malformed", "malformed", "malformed",
                                              "malformed", "malformed", "ok"]
    assert (rows[0].id, rows[0].age, rows[0].nested.x, rows[0].price) == ("37434", 25, 1, Decimal("1.01"))
    assert (rows[1].id, rows[1].age) == ("12.0", None)
    assert rows[2].nested.x is None and rows[2].nested.y == "b"
    assert all(r.id is None for r in rows[3:8])
    assert rows[8].id is None


def test_reject_reason(spark):
    # Made-up message values, several deliberately broken.
    values = [None, "", "  \t", "[1]", "7", '"s"', "null", '{"a": 1', "nope", '{"a": 1}']
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [r[0] for r in df.select(J.reject_reason("value")).collect()]
    assert got == ["null_value", "empty_value", "empty_value", "not_object", "not_object", "not_object",
                   "not_object", "invalid_json", "invalid_json", None]


def test_json_encode_writes_explicit_nulls_and_round_trips(spark):
    df = spark.createDataFrame([(1, None, "naïve \"q\"", Decimal("12.50"))], "a bigint, b int, c string, d decimal(18,2)")
    out = df.select(J.json_encode(["a", "b", "c", "d"])).first()[0]
    assert out == '{"a":1,"b":null,"c":"naïve \\"q\\"","d":12.50}'
    back = df.select(F.from_json(J.json_encode(["a", "b", "c", "d"]), "a bigint, b int, c string, d decimal(18,2)")
                     .alias("r")).select("r.*").first()
    assert tuple(back) == (1, None, "naïve \"q\"", Decimal("12.50"))
