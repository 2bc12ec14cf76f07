"""Sums stored with each batch, against a count of all rows, on small made-up weather documents."""

from __future__ import annotations

import copy
import json
import tempfile
from streamloom.plans import running_totals
from streamloom.plans.weather import decode_weather, split_weather
from streamloom.sinks.committed import CommittedTables
from streamloom.streaming.jobs import weather_handler
from streamloom.streaming.runner import AUDIT_SCHEMA, AUDIT_TABLE
from tests.conftest import messages
from tests.test_weather import DOC


def test_replayed_batch_counts_once(spark):
    def doc(city, temperature):
        d = copy.deepcopy(DOC)
        d["location"]["name"], d["current"]["temperature"] = city, temperature
        return json.dumps(d)

    tables = CommittedTables(tempfile.mkdtemp(prefix="sums-") + "/t")
    empty = {name: rows.schema for name, rows in split_weather(decode_weather(messages(spark, []))).items()}
    tables.setup(spark, {**empty, AUDIT_TABLE: AUDIT_SCHEMA})
    running_totals.setup_city_days(spark, tables)
    assert running_totals.stored_city_days(spark, tables).isEmpty()
    handle = weather_handler(tables, summaries={running_totals.CITY_DAYS: running_totals.city_day_sums})
    first, second = messages(spark, [doc("A", 10), doc("B", 4), "{broken"], "one"), messages(spark, [doc("A", 20), doc("A", None)], "two")
    for batch_id, batch in ((0, first), (1, second), (1, second)):
        handle(batch, batch_id)
    found = {r["name"]: (r["observations"], r["avg_temp"], r["min_temp"], r["max_temp"])
             for r in running_totals.stored_city_days(spark, tables).collect()}
    assert found == {"A": (3, 15.0, 10, 20), "B": (1, 4.0, 4, 4)}
