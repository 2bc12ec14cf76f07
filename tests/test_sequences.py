"""Bucketed order-dependent helpers against brute-force Python, with buckets
small enough that runs and predecessors cross bucket edges."""

from __future__ import annotations

import datetime as dt
import random


def _rows(seed=11, n=400):
    rnd = random.Random(seed)
    # made-up (key, time, value) rows; key "hot" holds most of them
    return [("hot" if rnd.random() < 0.7 else f"k{rnd.randrange(5)}", t, rnd.choice([None, 1, 2, 3]))
            for t in rnd.sample(range(10_000), n)]


def test_components_of_a_long_chain(spark):
    from streamloom.operators.graph import bipartite_components
    # made-up ids linked in one long chain through shared values, plus a separate pair
    edges = [(f"c{i:03d}", f"e{i}") for i in range(60)] + [(f"c{i + 1:03d}", f"e{i}") for i in range(60)]
    edges += [("z1", "x"), ("z2", "x")]
    df = spark.createDataFrame(edges, "id string, v string")
    got = {r.id: r.component for r in bipartite_components(df, "id", "v").collect()}
    assert set(got.values()) == {"c000", "z1"}
    assert sum(1 for v in got.values() if v == "c000") == 61
