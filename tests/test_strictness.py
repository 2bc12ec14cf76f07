"""What counts as one JSON object, and the revenue forecast, with literal answers."""

from __future__ import annotations

import datetime as dt

import pytest

from streamloom.domains import PRODUCT_RECORD
from streamloom.functions.json import is_json_object
from streamloom.plans.drift import field_usage
from streamloom.plans.retail import malformed_rows, product_rows
from streamloom.plans.weather import decode_weather, split_weather
from tests.conftest import messages

# deliberately corrupted payloads, made up for the test
GOOD = ['{"product_id":1}', ' {"a":{"b":[1,2]}} ', "{}"]
BAD = ['{"product_id":1} trailing', '{"a":1}{"a":2}', '{"a":1},{"a":2}', "{'a':1}", '{"zz":NaN}', '{"a":"x\ty"}', "[1]", "null",
       "1", "", None, '{"a":', '{"a":1}]', '{"a":1}] x', '{"a":1}][{', '{"a":1},{"end":"1"}]', '{"a":1}}']


def test_one_json_object(spark):
    rows = spark.createDataFrame([(v,) for v in GOOD + BAD], "v string")
    assert [r[0] for r in rows.select(is_json_object("v")).collect()] == [True] * len(GOOD) + [False] * len(BAD)


def test_every_message_loads_or_is_rejected(spark):
    topic = messages(spark, GOOD + BAD)
    loaded, rejected = product_rows(topic).count(), malformed_rows(topic, "products").count()
    assert (loaded, rejected) == (len(GOOD), len(BAD))


def test_schema_drift_survives_broken_messages(spark):
    found = field_usage(messages(spark, GOOD + BAD), PRODUCT_RECORD).collect()
    assert {(r["path"], r["messages"]) for r in found if r["status"] == "ok"} == {("product_id", 1)}


def test_amounts_must_be_numbers_at_the_top(spark):
    topic = messages(spark, ['{"price":5.5,"old":{"price":"9"}}', '{"price":"5.5"}', '{"price":5.5}', '{"old":{"price":"9"}}'])
    assert [str(r["price"]) for r in product_rows(topic).orderBy("offset").collect()] == ["5.50", "None", "5.50", "None"]


def test_request_fields_hold_text_or_numbers(spark):
    values = ['"City"', "true", '"true"', '{"a":1}', '"{a}"', "[1]", "12", "null"]
    topic = messages(spark, [f'{{"request":{{"type":{v}}}}}' for v in values])
    got = split_weather(decode_weather(topic))["request"].collect()
    assert {r["msg_id"]: r["type"] for r in got} == {f"t:0:{i}": t for i, t in enumerate(
        ["City", None, "true", None, "{a}", None, "12", None])}
