"""Keys that stay unique across batches, on small made-up customers."""

from __future__ import annotations

import json
import tempfile

import pytest

from streamloom.plans import uniqueness
from streamloom.sinks.committed import CommittedTables
from streamloom.sinks.key_index import KeyIndex, setup_indexes
from tests.conftest import messages


@pytest.fixture
def tables(spark):
    return CommittedTables(tempfile.mkdtemp(prefix="keys-") + "/t")


def keys(spark, values):
    return spark.createDataFrame([(v,) for v in values], "key string")


def add(spark, tables, index, values, batch_id):
    rows = spark.createDataFrame([(f"m{v}", v) for v in values], "msg_id string, id string")
    tables.commit(spark, batch_id, {n: tables.stage(r, n, batch_id) for n, r in index.entries(rows, "id").items()})


def test_lookups_find_every_stored_key_and_open_few_ranges(spark, tables):
    index = KeyIndex("id", blocks=256)
    setup_indexes(tables, spark, index)
    assert index.candidates(tables.snapshot(spark), keys(spark, ["a"]), 9).isEmpty()
    add(spark, tables, index, [f"k{i}" for i in range(5000)] + [None, ""], 0)
    add(spark, tables, index, [f"k{i}" for i in range(5000, 9000)], 1)
    now = tables.snapshot(spark)
    old, new = [f"k{i}" for i in range(0, 9000, 7)], [f"n{i}" for i in range(2000)]
    maybe = {r["key"] for r in index.maybe_stored(now, keys(spark, [*old, "", None, *new]), 2).collect()}
    assert maybe >= {*old, ""} and len(maybe - {*old, ""}) < 20
    assert {r["key"] for r in index.maybe_stored(now, keys(spark, ["k1", "k8999"]), 1).collect()} == {"k1"}
    found = [r["key"] for r in index.candidates(now, keys(spark, ["k1", "k8999"]), 2).collect()]
    assert {"k1", "k8999"} <= set(found) and len(found) < 9000 / 64 * 4
    assert index.candidates(now, keys(spark, []), 2).isEmpty()
    tables.merge(spark, {index.keys: ["block", "msg_id"]})
    merged = [r["key"] for r in index.candidates(tables.snapshot(spark), keys(spark, ["k1", "k8999"]), 2).collect()]
    assert sorted(merged) == sorted(found)


def customer(cid, email, name="N"):
    return json.dumps({"customer_id": cid, "customer_name": name, "age": 30, "gender": "Male", "email": email})


def test_customers_stay_unique_across_batches_and_replays(spark, tables):
    uniqueness.setup_customers(spark, tables)
    handle = uniqueness.unique_customers_handler(tables)
    first = messages(spark, [customer(1, "a@x"), customer(1, "b@x"), customer(2, None), customer(3, None), "{broken"], "first")
    # id 4 is refused for its address, so a later message may take the id; b@x was never loaded
    second = messages(spark, [customer(2, "c@x"), customer(4, "a@x"), customer(5, "b@x"), customer(6, "b@x"), customer(None, "d@x")], "second")
    third = messages(spark, [customer(4, "e@x"), customer(7, "d@x"), customer(5, "f@x")], "third")

    def seen():
        now = tables.snapshot(spark)
        refused = {r["msg_id"]: r["reason"] for r in now.read("refused").collect()}
        return sorted(r["msg_id"] for r in now.read("customers").collect()), refused

    for batch_id, batch in enumerate([first, second, third]):
        handle(batch, batch_id)
        once = seen()
        handle(batch, batch_id)  # a replay
        assert seen() == once
    assert once == (["first:0:0", "first:0:2", "first:0:3", "second:0:2", "third:0:0", "third:0:1"], {
        "first:0:1": "duplicate_key", "first:0:4": "malformed", "second:0:0": "duplicate_key", "second:0:1": "duplicate_email",
        "second:0:3": "duplicate_email", "second:0:4": "null_key", "third:0:2": "duplicate_key"})
    gone = spark.createDataFrame([("first:0:0",)], "msg_id string")
    tables.delete({name: gone for name in ("customers", "customer_id_keys", "email_keys")})
    handle(messages(spark, [customer(1, "a@x")], "fourth"), 3)
    assert "fourth:0:0" in seen()[0]  # a deleted customer frees its id and address
