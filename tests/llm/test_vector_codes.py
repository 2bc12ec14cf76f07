"""Codes of vectors against a plain search of all entries, on small made-up vectors."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from streamloom.llm import vector_codes

VECTOR = "vec_id long, embedding array<float>, label int"


def codes_by_hand(rows, parts=16, entries=64, rounds=2):
    """Codebooks, and the code and error of every usable vector, in plain Python integers."""
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v, _ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    pieces = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for i, v in kept}
    books = [[pieces[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def nearest(p, piece):
        return min((sum((a - b) ** 2 for a, b in zip(piece, e, strict=True)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for i in pieces:
                members[nearest(p, pieces[i][p])[1]].append(pieces[i][p])
            for k, found in members.items():
                books[p][k] = tuple(sum(c) // len(found) for c in zip(*found, strict=True))
    found = {}
    for i in pieces:
        best = [nearest(p, pieces[i][p]) for p in range(parts)]
        found[i] = "".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best)
    return books, found


def made_up_vectors(count: int, length: int):
    draw = np.random.default_rng(count)
    rows = [(i * 3, draw.choice([0.02, 0.1, 3.0]) * draw.normal(size=length), int(draw.integers(3))) for i in range(count)]
    rows = [(i, [float(np.float32(x)) for x in v], None if c == 2 else c) for i, v, c in rows]
    rows[5:8] = [(15, None, 1), (18, [None, *rows[0][1][1:]], 1), (21, [float("nan"), *rows[0][1][1:]], None)]
    rows[9] = (27, [float("-inf"), *rows[0][1][1:]], 0)
    rows[11] = (33, rows[10][1], 0)  # the same vector twice: ties between entries
    return rows


def test_codes_equal_a_search_of_all_entries(spark):
    for count, length in ((300, 64), (40, 16)):
        rows = made_up_vectors(count, length)
        vectors = spark.createDataFrame(rows, VECTOR).repartition(4)
        books, want = codes_by_hand(rows)
        learned = vector_codes.learn_codebooks(vectors)
        assert learned.tolist() == [[list(e) for e in b] for b in books]
        coded = vector_codes.compressed(vectors.withColumn("code", F.lit(1)), learned).collect()
        assert {r["vec_id"]: (r["code"].hex(), r["error"]) for r in coded} == want and len(coded) == len(want)
        back = vector_codes.restored([bytes(coded[0]["code"])], learned)[0] * 256
        own = np.floor(np.array(coded[0]["embedding"]) * 256)
        assert ((back - own) ** 2).sum() == coded[0]["error"]


def test_odd_vectors(spark):
    empty = spark.createDataFrame([], VECTOR)
    books = vector_codes.learn_codebooks(empty)
    assert books.size == 0 and not vector_codes.compressed(empty, books).collect()
    odd = spark.createDataFrame([(None, [1.0] * 16, 1), (2, [], 1), (2, [3e38] * 20, None), (3, None, 1)], VECTOR)
    books = vector_codes.learn_codebooks(odd)
    coded = vector_codes.compressed(odd, books).collect()
    assert sorted(str(r["vec_id"]) for r in coded) == ["2", "2", "None"] and not any(r["error"] for r in coded)


def test_registered_table(spark, data_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    books, want = codes_by_hand(rows)
    label = {r[0]: r[2] for r in rows}
    totals = defaultdict(int)
    for i, (_, error) in want.items():
        totals[label[i]] += error
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    got = vector_codes.embedding_codes(spark, f"{data_root}/sf0.001").collect()
    assert {tuple(r) for r in got} == {(i, c, e, totals[label[i]], digest) for i, (c, e) in want.items()}
