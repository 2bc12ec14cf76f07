"""Runs of repeated words against brute force, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from streamloom.llm import periodic_runs


def runs_by_force(words: list) -> list[tuple[int, int, int]]:
    """Every (start, length, period) by comparing all words at all distances."""
    found = {}
    for q in range(len(words) // 4, 0, -1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found[i, j + q - i] = q  # smaller periods come later and win
            i = max(j, i + 1)
    return sorted((s, n, q) for (s, n), q in found.items())


def random_text(draw: random.Random, length: int) -> list[str]:
    words = [draw.choice("abcd"[:draw.randint(1, 4)]) for _ in range(length)]
    for _ in range(draw.randint(0, 4)):  # pasted repeats, some within others
        at, q = draw.randrange(len(words) + 1), draw.randint(1, 12)
        words[at:at] = ([draw.choice("abcdefgh") for _ in range(q)] * 7)[:draw.randint(q, 7 * q)]
    return words


def test_runs_equal_brute_force():
    draw = random.Random(3)
    for _ in range(60):
        texts = [random_text(draw, draw.choice([0, 1, 5, 30, 90])) for _ in range(draw.randint(1, 12))]
        found, left = periodic_runs._searched([[w.encode() for w in t] for t in texts])
        for text, runs, rest in zip(texts, found.to_pylist(), left.to_pylist(), strict=True):
            want = runs_by_force(text)
            assert sorted((r["start"], r["length"], r["period"]) for r in runs) == want
            gone = {i for s, n, q in want for i in range(s + q, s + n)}
            assert rest == " ".join(w for i, w in enumerate(text) if i not in gone)


def test_wavelet_tree():
    numbers = np.random.default_rng(1).permutation(50)
    tree = periodic_runs.WaveletTree(numbers)
    for start, end in ((0, 50), (3, 17), (49, 50)):
        one = np.array([start]), np.array([end])
        inside = sorted(numbers[start:end])
        assert [tree.smallest(*one, np.array([k]))[0] for k in range(len(inside))] == inside
        assert tree.below(*one, np.array([20]))[0] == sum(x < 20 for x in inside)


def test_runs_of_odd_rows(spark):
    long = "x y z " * 40_000
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "a " * 5), (5, "a\ta\na\x0ba a a"), (6, long), (6, long), (None, "no break " * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"runs": F.lit(1), "start": F.lit("a")})
    found = periodic_runs.periodic_runs(docs).collect()
    got = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found]
    assert got == [
        (1, [], ""), (2, [], ""), (3, [], ""), (4, [], "a a a a a"), (5, [(0, 6, 1)], "a"), (6, [(0, 120_000, 3)], "x y z"),
        (6, [(0, 120_000, 3)], "x y z"), (None, [(0, 6, 1)], "no break")]
    assert set(found[0].asDict()) == {"doc_id", "text", "runs", "collapsed", "start"}
    assert not periodic_runs.periodic_runs(docs.where("false")).collect()
