"""The weather split on small made-up documents: links, NULL parts, identity of the rejoin."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from streamloom.domains import WEATHER_SPECS
from streamloom.operators import constraints as C
from streamloom.plans.weather import (
    decode_weather, rejects_of_decoded, split_weather, weather_rejects_of, without_spent_payloads,
)
from streamloom.sinks.committed import CommittedTables
from streamloom.sources import topics
from streamloom.streaming.jobs import weather_handler
from streamloom.streaming.runner import AUDIT_SCHEMA, AUDIT_TABLE
from tests.conftest import messages

# A made-up weather document in the API's shape.
DOC = {
    "request": {"type": "City", "query": "Velmora, N", "language": "en", "unit": "m"},
    "location": {"name": "Velmora", "country": "Norvania", "region": "R", "lat": "41.5", "lon": "19.2",
                 "timezone_id": "Europe/Tirane", "localtime": "2026-03-01 9:05", "localtime_epoch": 1772355900,
                 "utc_offset": "1.0"},
    "current": {"observation_time": "08:05 AM", "temperature": 10, "weather_code": 113,
                "weather_icons": ["i.png"], "weather_descriptions": ["Sunny", " Clear "],
                "astro": {"sunrise": "6:25 AM", "sunset": "07:51 PM", "moonrise": "No moonrise",
                          "moonset": "04:21 PM", "moon_phase": "Full", "moon_illumination": 40},
                "air_quality": {"co": "602.801", "no2": "n/a", "o3": 67, "so2": "-", "pm2_5": "40.2",
                                "pm10": "18.443", "us-epa-index": "3", "gb-defra-index": "2"},
                "wind_speed": 5, "wind_degree": 300, "wind_dir": "WNW", "pressure": 1010, "precip": 0.4,
                "humidity": 80, "cloudcover": 0, "feelslike": 9, "uv_index": 1, "visibility": 10},
}


def _docs():
    no_astro = json.loads(json.dumps(DOC))
    del no_astro["current"]["astro"]
    null_current = dict(DOC, current=None)
    return [json.dumps(DOC), json.dumps(DOC), json.dumps(no_astro), json.dumps(null_current), '{"location": 1',
            "[]", None]


def test_split_links_and_values(spark):
    tables = split_weather(decode_weather(messages(spark, _docs(), topic="weather-topic")))
    counts = {n: df.count() for n, df in tables.items()}
    assert counts == {n: 4 for n in WEATHER_SPECS}
    loc = {r.msg_id: r for r in tables["location"].collect()}
    assert loc["weather-topic:0:0"].localtime == dt.datetime(2026, 3, 1, 9, 5)
    astro = {r.msg_id: r for r in tables["current_astro"].collect()}
    a0 = astro["weather-topic:0:0"]
    assert (a0.sunrise, a0.moonrise) == (dt.datetime(1970, 1, 1, 6, 25), None)
    assert astro["weather-topic:0:2"].astro_id is not None and astro["weather-topic:0:2"].sunrise is None
    air = {r.msg_id: r for r in tables["current_air_quality"].collect()}["weather-topic:0:0"]
    assert (air.co, air.no2, air.o3, air.so2, air.pm2_5) == (602.801, None, 67.0, None, 40.2)
    cur = {r.msg_id: r for r in tables["current"].collect()}
    c0 = cur["weather-topic:0:0"]
    assert (c0.observation_time, c0.precip, c0.humidity) == ("08:05:00", None, 80)
    assert c0.astro_id == a0.astro_id and c0.quality_id == air.quality_id
    assert cur["weather-topic:0:3"].temperature is None and cur["weather-topic:0:3"].current_id is not None
    # identical payloads at two offsets get different keys everywhere
    datas = {r.msg_id: r for r in tables["datas"].collect()}
    d0, d1 = datas["weather-topic:0:0"], datas["weather-topic:0:1"]
    assert len({d0.data_id, d1.data_id, d0.request_id, d1.request_id, d0.current_id, d1.current_id}) == 6


def test_every_foreign_key_has_its_parent(spark):
    tables = split_weather(decode_weather(messages(spark, _docs())))
    for name, spec in WEATHER_SPECS.items():
        for fk in spec.foreign_keys:
            parent = tables[fk.parent].select(fk.parent_column)
            missing = tables[name].join(parent, tables[name][fk.column] == parent[fk.parent_column], "left_anti")
            assert missing.count() == 0, (name, fk)


def test_kept_frames_hold_payloads_only_where_they_are_read_again(spark):
    # made-up requests: a text that looks like JSON, and a list where a text belongs
    odd = [json.dumps(DOC | {"request": {"type": t, "language": "en", "unit": "m"}}) for t in ("[City]", ["City"], "true", True)]
    decoded = decode_weather(messages(spark, _docs() + odd))
    kept = without_spent_payloads(decoded)
    assert sorted(r[0] for r in kept.where("value IS NOT NULL").select("offset").collect()) == [4, 5, 7, 8, 9, 10]
    same = lambda a, b: sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    assert same(rejects_of_decoded(kept), rejects_of_decoded(decoded))
    tables, whole = split_weather(kept), split_weather(decoded)
    assert all(same(tables[name], whole[name]) for name in whole)


def test_rejects_reasons(spark):
    rows = {r.msg_id: (r.reason, r.payload) for r in weather_rejects_of(messages(spark, _docs())).collect()}
    assert rows == {"t:0:4": ("invalid_json", '{"location": 1'), "t:0:5": ("not_object", "[]"),
                    "t:0:6": ("null_value", None)}


def test_cascade_from_astro_keeps_parents(spark):
    tables = split_weather(decode_weather(messages(spark, _docs())))
    surviving, _ = C.cascade_delete(tables, WEATHER_SPECS, "current_astro", F.col("moon_illumination").isNull())
    counts = {n: df.count() for n, df in surviving.items()}
    assert counts == {"request": 4, "location": 4, "current_air_quality": 4, "current_astro": 2, "current": 2,
                      "datas": 2}


def test_no_task_holds_a_large_row_group_alone(spark, monkeypatch, tmp_path):
    stored, tables = str(tmp_path / "topic"), CommittedTables(str(tmp_path / "tables"))
    messages(spark, [json.dumps(DOC)] * 400 + ["{broken", None]).coalesce(1).write.parquet(stored)  # one file, one row group
    monkeypatch.setattr(topics, "HELD_BYTES", 50 * len(json.dumps(DOC)))
    tables.setup(spark, {AUDIT_TABLE: AUDIT_SCHEMA})
    weather_handler(tables)(topics.read_topic(spark, stored), 0)
    shares = tables.read(spark, "location").groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in shares) == 400
    assert max(r["count"] for r in shares) <= 50
    assert tables.read(spark, "rejects").count() == 2


def test_payloads_of_a_hundred_megabytes_are_dealt_out(spark):
    value = F.repeat(F.lit("x"), 1 << 20).cast("binary")
    large = spark.range(0, 100, 1, 1).select(value.alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                                             F.col("id").alias("offset"))
    shares = topics.in_shares(large).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in shares) == 100 and max(r["count"] for r in shares) <= 64
