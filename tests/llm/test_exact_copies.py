"""Groups of equal texts against a plain grouping in Python, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from streamloom.llm import exact_copies

DOC = "doc_id long, text string, source string"


def groups_by_hand(rows):
    """(doc_id, keep_id, group size, digest) of every row, and the digests of all groups."""
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    found = []
    for text, members in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        found += [(m[3], min(members)[3], len(members), digest) for m in members]
    return found


def check(spark, rows, parts):
    docs = spark.createDataFrame(rows, DOC).repartition(5)
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = exact_copies.exact_copies(docs).collect()
        kept = exact_copies.without_exact_copies(docs.withColumn("kept", F.lit("x"))).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])
    def key(r):
        return str(r)
    assert sorted([(r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got], key=key) == sorted(
        groups_by_hand(rows), key=key)
    one = {r["text_sha256"]: r["doc_id"] for r in got if r["kept"]}
    assert len(one) == sum(r["kept"] for r in got) == len(kept) == len({r["text_sha256"] for r in got})
    assert all(one[r["text_sha256"]] == r["keep_id"] for r in got)
    assert all(r["kept"] == "x" for r in kept) and {r["doc_id"] for r in kept} == set(one.values())


def test_groups_that_fill_many_ranges(spark):
    draw = random.Random(1)
    start = "the same opening of more than thirty-two characters "
    rows = [(i, draw.choice([start, start + " ", start.replace(" ", "\n")]), "a") for i in range(400)]  # one group of a third
    rows += [(i, start + str(i % 300), "b") for i in range(400, 900)]
    rows += [(i, draw.choice(["", " ", None, "é", "é", " "]), None) for i in range(900, 1000)]
    check(spark, rows, 16)


def test_odd_rows(spark):
    rows = [(None, "a b", None), (None, "ab", None), (7, "a  b", "s"), (7, "a  b", "s"), (6, "ab", "s"), (1, None, None),
            (2, "\t", None), (3, "x" * 300_000, "s"), (4, "x " * 300_000, "s"), (None, None, None)]
    check(spark, rows, 3)
    empty = spark.createDataFrame([], DOC)
    assert not exact_copies.exact_copies(empty).collect() and not exact_copies.without_exact_copies(empty).collect()


def test_registered_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    got = exact_copies.document_copies(spark, f"{data_root}/sf0.001").collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == sorted(
        groups_by_hand(docs.select("doc_id", "text").collect()))
