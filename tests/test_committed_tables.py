"""Tables that change all at once: what a reader finds at every moment, on small made-up rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from streamloom.domains import WEATHER_SPECS
from streamloom.sinks.committed import CommittedTables
from streamloom.sinks.tables import TableWriteError, multi_table_write, table_setup
from streamloom.specs import Col, ForeignKey, TableSpec

PARENT = TableSpec("parent", (Col("parent_id", "string", True), Col("value", "int")), primary_key=("parent_id",))
CHILD = TableSpec("child", (Col("child_id", "string", True), Col("parent_id", "string")),
                  foreign_keys=(ForeignKey("parent_id", "parent", "parent_id"),))
SPECS = {"parent": PARENT, "child": CHILD}


@pytest.fixture
def tables(spark):
    made = CommittedTables(tempfile.mkdtemp(prefix="committed-") + "/t")
    table_setup(spark, SPECS, made)
    return made


def batch(spark, ids, run):
    """Rows of both tables; each run makes other keys, so that a mixture of two runs leaves orphans."""
    rows = spark.createDataFrame([(str(i),) for i in ids], "msg_id string")
    key = F.concat("msg_id", F.lit(f"-{run}"))
    return {"parent": rows.select("msg_id", key.alias("parent_id"), F.col("msg_id").cast("int").alias("value")),
            "child": rows.select("msg_id", key.alias("child_id"), key.alias("parent_id"))}


def seen(spark, tables):
    """The messages that a reader finds, starting from the child table; each must have its parent."""
    now = tables.snapshot(spark)
    rows = now.read("child").join(now.read("parent").drop("msg_id"), "parent_id", "left").collect()
    assert all(r["value"] == int(r["msg_id"]) for r in rows), rows
    assert now.read("parent").count() == len(rows)
    return sorted(int(r["msg_id"]) for r in rows)


class Watched:
    """A sink that lets a reader look between any two writes."""

    def __init__(self, inner, look, fail_at=None):
        self.inner, self.look, self.fail_at = inner, look, fail_at

    def stage(self, df, table, batch_id):
        self.look()
        if table == self.fail_at:
            raise OSError("full")
        folder = self.inner.stage(df, table, batch_id)
        self.look()
        return folder

    def commit(self, spark, batch_id, folders):
        self.look()
        self.inner.commit(spark, batch_id, folders)


def test_readers_see_a_batch_in_all_tables_or_in_none(spark, tables):
    assert seen(spark, tables) == []
    found = []
    sink = Watched(tables, lambda: found.append(seen(spark, tables)))
    multi_table_write(batch(spark, [1, 2], "a"), SPECS, sink, 0)
    multi_table_write(batch(spark, [1, 2], "b"), SPECS, sink, 0)  # a replay with other keys
    with pytest.raises(TableWriteError):
        multi_table_write(batch(spark, [1, 2], "c"), SPECS, Watched(tables, lambda: None, "child"), 0)
    assert found == [[]] * 5 + [[1, 2]] * 5 and seen(spark, tables) == [1, 2]


def test_reset_leaves_empty_typed_tables(spark, tables):
    multi_table_write(batch(spark, [1], "a"), SPECS, tables, 0)
    before = tables.snapshot(spark)
    table_setup(spark, WEATHER_SPECS, tables, reset=True)
    now = CommittedTables(tables.root).snapshot(spark)
    assert set(now.schemas) == set(WEATHER_SPECS)
    for name, spec in WEATHER_SPECS.items():
        assert now.read(name).schema == spec.schema() or [f.dataType for f in now.read(name).schema] == [
            f.dataType for f in spec.schema()]
        assert now.read(name).isEmpty()
    assert before.read("parent").count() == 1  # a reader that began earlier goes on


def test_deleted_rows_stay_deleted(spark, tables):
    for b in range(3):
        multi_table_write(batch(spark, [2 * b, 2 * b + 1], "a"), SPECS, tables, b)
    gone = spark.createDataFrame([("1",), ("4",), ("9",)], "msg_id string")
    for _ in range(2):
        tables.delete({"parent": gone, "child": gone})
        assert seen(spark, tables) == [0, 2, 3, 5]
    open_reader = tables.snapshot(spark)
    for _ in range(2):
        CommittedTables(tables.root).merge(spark)  # another process
        now = tables.snapshot(spark)
        assert seen(spark, tables) == [0, 2, 3, 5]
        assert len({r["folder"] for r in now.batches("parent").values()}) == 1 and not now.deletions("parent", min(
            r["applied"] for r in now.batches("parent").values()))
    assert open_reader.read("child").count() == 4
    multi_table_write(batch(spark, [2, 3], "b"), SPECS, tables, 1)
    multi_table_write(batch(spark, [4, 5], "b"), SPECS, tables, 2)  # a replay that holds a deleted row
    assert seen(spark, tables) == [0, 2, 3, 5]
    more = spark.createDataFrame([("0",)], "msg_id string")
    tables.delete({"parent": more, "child": more})
    tables.merge(spark)
    assert seen(spark, tables) == [2, 3, 5]
    stored = spark.read.parquet(*{r["folder"] for r in tables.snapshot(spark).batches("parent").values()})
    assert sorted(r["value"] for r in stored.where("write_batch > 0 OR value = 0").collect()) == [2, 3, 5]


def test_replaced_rows(spark, tables):
    for b in range(2):
        multi_table_write(batch(spark, [2 * b, 2 * b + 1], "a"), SPECS, tables, b)
    keys = spark.createDataFrame([("1",), ("2",)], "msg_id string")
    for _ in range(2):
        tables.replace(batch(spark, [1, 2], "new"), keys, -3)
        assert seen(spark, tables) == [0, 1, 2, 3]
        assert {r["parent_id"] for r in tables.read(spark, "parent").collect()} == {"0-a", "1-new", "2-new", "3-a"}
    multi_table_write(batch(spark, [2, 3], "again"), SPECS, tables, 1)
    tables.merge(spark)
    assert {r["parent_id"] for r in tables.read(spark, "parent").collect()} == {"0-a", "1-new", "2-new", "3-again"}
