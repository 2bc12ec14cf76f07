"""Stretches of text that repeat themselves, such as a phrase written over and over.

A run is a stretch of words with a smallest period, at least ``REPEATS`` periods
long, that no neighbouring word extends. Every run with period q holds a block of L
words, L being the power of two from q to 2q - 1, that starts at a multiple of L, and
the nearest other occurrence of that block lies q words away. So it is enough to ask,
for the blocks of each power of two, where they occur next within L words:

1. The suffixes of the words are sorted by doubling. The occurrences of a block are
   then neighbours in the suffix array.
2. A wavelet tree over the suffix array tells the nearest occurrence before and after
   each block.
3. The distance is a candidate period. Both occurrences are extended as far as they
   agree, which gives the whole run.

Texts are searched many at a time, with a word of its own after each. All work is
done where a text lies; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

REPEATS = 4
SHORTEST = 6
#: Words searched together; a longer text is searched alone, at about 250 bytes a word.
WORDS_AT_ONCE = 1 << 16
RUNS = "array<struct<start:long,length:long,period:long>>"


def sorted_suffixes(words: np.ndarray, longest: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array and, for 1, 2, 4, ... words up to ``longest``, where the suffixes that start alike begin in it."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    slots = np.arange(n)
    new = np.diff(words[order], prepend=-1) != 0
    ranks = [np.empty(n, np.int32)]
    ranks[0][order] = np.maximum.accumulate(np.where(new, slots, 0))
    while 2 << len(ranks) - 1 <= longest:
        alone = new & np.append(new[1:], True)
        slots = slots[~alone]  # places of suffixes that still have an equal
        if not len(slots):
            break
        rank, size = ranks[-1], 1 << len(ranks) - 1
        open_ = order[slots]
        after = np.where(open_ + size < n, rank[np.minimum(open_ + size, n - 1)].astype(np.int64) + 1, 0)
        keys = rank[open_].astype(np.int64) * (n + 1) + after
        by_key = np.argsort(keys, kind="stable")
        order[slots] = open_ = open_[by_key]
        new = np.diff(keys[by_key], prepend=-1) != 0
        ranks.append(rank.copy())
        ranks[-1][open_] = np.maximum.accumulate(np.where(new, slots, 0))
    return order, ranks


class WaveletTree:
    """Numbers below a power of two, with the order of those in any range of places."""

    def __init__(self, numbers: np.ndarray):
        self.bits = range(max(1, int(len(numbers)).bit_length()) - 1, -1, -1)
        self.zeros = []
        for bit in self.bits:
            high = (numbers >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate(([0], np.cumsum(~high, dtype=np.int32))))
            numbers = np.concatenate((numbers[~high], numbers[high]))

    def below(self, start: np.ndarray, end: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many numbers within each range are below a bound."""
        count = np.zeros(len(start), np.int64)
        for bit, zeros in zip(self.bits, self.zeros, strict=True):
            low_start, low_end, high = zeros[start], zeros[end], (bound >> bit & 1).astype(bool)
            count += np.where(high, low_end - low_start, 0)
            start = np.where(high, zeros[-1] + start - low_start, low_start)
            end = np.where(high, zeros[-1] + end - low_end, low_end)
        return count

    def smallest(self, start: np.ndarray, end: np.ndarray, nth: np.ndarray) -> np.ndarray:
        """The n-th smallest number of each range, from 0."""
        found = np.zeros(len(start), np.int64)
        for bit, zeros in zip(self.bits, self.zeros, strict=True):
            low_start, low_end = zeros[start], zeros[end]
            high = nth >= low_end - low_start
            nth = np.where(high, nth - (low_end - low_start), nth)
            start = np.where(high, zeros[-1] + start - low_start, low_start)
            end = np.where(high, zeros[-1] + end - low_end, low_end)
            found |= high.astype(np.int64) << bit
        return found


def _agreement(ranks: list[np.ndarray], left: np.ndarray, right: np.ndarray, back: bool) -> np.ndarray:
    """How many words agree from two places on, or back from them (without the words at the places)."""
    n, length = len(ranks[0]), np.zeros(len(left), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        size, going = 1 << k, np.arange(len(left))
        while len(going):
            a, b = ((x[going] - length[going] - size) if back else (x[going] + length[going]) for x in (left, right))
            inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) + size <= n)
            going = going[inside & (ranks[k][np.where(inside, a, 0)] == ranks[k][np.where(inside, b, 0)])]
            length[going] += size
            if k < len(ranks) - 1:
                break  # only the largest size can agree more than once
    return length


def find_runs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs, by start and period.

    ``words`` are numbers from 0; no run is longer than ``longest``.
    """
    nothing = (np.zeros(0, np.int64),) * 3
    if len(words) < SHORTEST:
        return nothing
    order, ranks = sorted_suffixes(words, longest)
    starts, ends, places, sizes = [], [], [], []
    for k, rank in enumerate(ranks):
        if 2 << k >= longest:  # the run would be longer than any text
            break
        block = np.arange(0, len(words), 1 << k)
        start = rank[block].astype(np.int64)
        end = start + np.bincount(rank, minlength=len(words))[start]
        several = end - start > 1
        starts.append(start[several])
        ends.append(end[several])
        places.append(block[several])
        sizes.append(np.full(int(several.sum()), 1 << k))
    start, end, place, size = (np.concatenate(x) for x in (starts, ends, places, sizes))
    tree = WaveletTree(order)
    nth = tree.below(start, end, place)
    first, period = [], []
    for step in (-1, 1):  # the nearest occurrence before and after the block
        there = (nth + step >= 0) & (nth + step < end - start)
        other = tree.smallest(start[there], end[there], nth[there] + step)
        gap = np.abs(other - place[there])
        near = (gap <= size[there]) & (2 * gap > size[there])
        first.append(np.minimum(other, place[there])[near])
        period.append(gap[near])
    first, period = np.concatenate(first), np.concatenate(period)
    before = _agreement(ranks, first, first + period, back=True)
    length = before + period + _agreement(ranks, first, first + period, back=False)
    long = (length >= REPEATS * period) & (length >= SHORTEST)
    if not long.any():
        return nothing
    found = np.stack((first - before, length, period))[:, long]
    found = found[:, np.lexsort((found[2], found[1], found[0]))]
    # of one stretch only the smallest period counts
    found = found[:, np.any(np.diff(found[:2], axis=1, prepend=-1) != 0, axis=0)]
    return tuple(found[:, np.lexsort((found[2], found[0]))])


def _searched(texts: list[list[bytes]]) -> tuple[pa.Array, pa.Array]:
    """The runs of some texts, given as words, and what is left of the texts."""
    numbers: dict[bytes | int, int] = {}
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for t, text in enumerate(texts) for w in (*text, t)), np.int64)
    sizes = np.array([len(t) + 1 for t in texts])
    begins = np.cumsum(sizes) - sizes
    start, length, period = find_runs(words, int(sizes.max()))
    text = np.searchsorted(begins, start, side="right") - 1
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, start + length, -1)
    dropped = np.cumsum(depth) > 0
    touched = set(text.tolist())
    left = [b" ".join([w for w, gone in zip(words_, dropped[begins[t]:], strict=False) if not gone] if t in touched else words_)
            for t, words_ in enumerate(texts)]
    offsets = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=len(texts)))))
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - begins[text], length, period)], ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs), pa.array(left, pa.binary()).cast(pa.string())


def _run_rows(batches: Iterator[pa.RecordBatch], at: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column, texts, first, waiting = batch.column(at).cast(pa.binary()), [], 0, 0
        for i in range(batch.num_rows):
            texts.append((column[i].as_py() or b"").split())  # at the six white space characters of ASCII
            waiting += len(texts[-1]) + 1
            if waiting >= WORDS_AT_ONCE or i + 1 == batch.num_rows:
                rows = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([*rows.columns, *_searched(texts)], names=[*rows.schema.names, "runs", "collapsed"])
                texts, first, waiting = [], i + 1, 0


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs(text)`` with the runs of every text, and the text with each run cut to its first period.

    ``runs`` holds the number of the first word (from 0), the length and the period in
    words, by start and period. ``collapsed`` has the words that stay, joined by one
    blank; a word goes if any run holds it after its first period. Null and blank texts
    have no runs and an empty ``collapsed``. Columns of these names are replaced.
    """
    rows = docs.drop("runs", "collapsed")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields), f"runs {RUNS}", "collapsed string"])
    return rows.mapInArrow(partial(_run_rows, at=rows.columns.index("text")), schema)
