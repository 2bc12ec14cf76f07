"""Long strings that occur more than once in a corpus, down to the byte.

A string of ``length`` bytes is repeated if it also starts anywhere else, in the
same text or another one. Sorting every suffix of a corpus would ship each byte
hundreds of times, so suffixes are first dealt into buckets that equal strings
can't miss: a suffix belongs to the smallest hash of the short grams within its
first ``length`` bytes, its anchor. Neighbouring suffixes mostly share an anchor
and travel as one run.

1. Runs are summed up by anchor and by the bytes that they cover. A run that
   occurs twice as a whole is repeated throughout; an anchor with a single
   content has nothing else to compare.
2. For the other anchors one run of each content is fetched, and the suffixes of
   a bucket are sorted by their first ``length`` bytes, one range of them at a time.

Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom import session
from streamloom.plans.common import table

LENGTH = 400
GRAM = 32
#: Suffixes that are sorted at once.
SORTED_SUFFIXES = 2_000_000
_STEP = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    out = []
    for base in (_STEP, pow(_STEP, -1, 1 << 64)):
        powers = np.full(size, base, dtype=np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


class Hashes:
    """Hashes of any substrings of some bytes, from running sums."""

    def __init__(self, data: bytes):
        values = _BYTE_VALUES[np.frombuffer(data, np.uint8)]
        up, self._down = _powers(1 << max(20, len(data).bit_length()))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values * up[:len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        mixed = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every window, from running minima within blocks of the window's width."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def anchor_runs(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of each run of suffixes, the hash of its anchor and that of all bytes it covers.

    Suffixes shorter than ``length`` are left out.
    """
    gram = min(GRAM, length)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    hashes, count = Hashes(data), len(data) - gram + 1
    grams = hashes.of(slice(0, count), slice(gram, gram + count))
    places = np.arange(count, dtype=np.uint64)
    bits = np.uint64(count.bit_length())
    # the place decides between equal grams: the first one is the anchor
    least = _sliding_least((grams >> bits << bits) | places, length - gram + 1)
    cuts = np.flatnonzero(least[1:] != least[:-1]) + 1
    first, last = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(least)])) - 1
    anchor = (least[first] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return first, last, grams[anchor], hashes.of(first, last + length)


def _run_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, texts = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).cast(pa.binary())
        for k in range(0, len(keys), 500):
            found = [anchor_runs(t.as_py(), length) for t in texts[k:k + 500]]
            first, last, anchor, content = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                np.repeat(keys[k:k + 500], [len(f[0]) for f in found]), first.astype(np.int32), last.astype(np.int32),
                anchor.view(np.int64), content.view(np.int64))], names=["text_key", "first", "last", "anchor", "content"])


def _piece_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes that each wanted run covers."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for k in range(len(texts)):
            runs, data = batch.column("runs")[k].as_py(), texts[k].as_py()
            yield pa.RecordBatch.from_arrays([
                pa.array([r["anchor"] for r in runs], pa.int64()), pa.array([batch.column("text_key")[k].as_py()] * len(runs), pa.int64()),
                pa.array([r["first"] for r in runs], pa.int32()),
                pa.array([data[r["first"]:r["last"] + length] for r in runs], pa.binary())],
                names=["anchor", "text_key", "first", "piece"])


def repeated_in(pieces: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """(piece, first start, last start) of the strings that start more than once within some pieces."""
    sizes = np.array([len(p) for p in pieces])
    offsets = np.cumsum(sizes) - sizes
    starts = np.concatenate([np.arange(o, o + n - length + 1) for o, n in zip(offsets, sizes, strict=True)])
    hashes = Hashes(b"".join(pieces)).of(starts, starts + length)
    ranges = -(-len(starts) // SORTED_SUFFIXES)
    repeated = np.zeros(len(starts), bool)
    for k in range(ranges):
        own = np.flatnonzero(hashes % np.uint64(ranges) == k) if ranges > 1 else np.arange(len(starts))
        order = own[np.argsort(hashes[own])]
        same = hashes[order[1:]] == hashes[order[:-1]]
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    hits = starts[repeated]
    piece = np.searchsorted(offsets, hits, side="right") - 1
    cuts = np.flatnonzero((np.diff(hits) > 1) | (np.diff(piece) > 0)) + 1
    for s, e in zip(np.concatenate(([0], cuts)), np.concatenate((cuts, [len(hits)])), strict=True):
        if e > s:
            yield int(piece[s]), int(hits[s] - offsets[piece[s]]), int(hits[e - 1] - offsets[piece[s]])


def _bucket_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated strings of a partition sorted by anchor; a bucket is never cut."""
    def rows(held: pa.Table) -> pa.RecordBatch:
        keys, firsts = held["text_key"].to_pylist(), held["first"].to_pylist()
        found = [(keys[p], firsts[p] + s, firsts[p] + e) for p, s, e in repeated_in(held["piece"].to_pylist(), length)]
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.int64(), pa.int32(), pa.int32()), strict=True)], names=["text_key", "first", "last"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        anchors = batch.column("anchor").to_numpy()
        if not len(anchors):
            continue
        cut = int(np.searchsorted(anchors, anchors[-1]))  # where the last bucket starts
        if cut or held and held[-1].column("anchor")[-1].as_py() != anchors[-1]:
            yield rows(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield rows(pa.Table.from_batches(held))


def repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(text_key, strings) for the texts of ``docs(text)`` with repeated strings of ``length`` bytes.

    ``text_key`` is ``xxhash64(text)``; ``strings`` has the first and last start, in
    bytes, of runs of them.
    """
    session.work_root(docs.sparkSession)
    texts = docs.where(F.octet_length("text") >= length).select(F.xxhash64("text").alias("text_key"), "text")
    runs = texts.mapInArrow(partial(_run_rows, length=length),
                            "text_key long, first int, last int, anchor long, content long").checkpoint()
    contents = runs.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("text_key", "first", "last")).alias("run")).checkpoint()
    whole = runs.join(contents.where("n > 1").select("content", "anchor").checkpoint(), ["content", "anchor"]).select(
        "text_key", "first", "last")
    several = contents.groupBy("anchor").agg(F.count("*").alias("contents")).where("contents > 1").select("anchor").checkpoint()
    wanted = contents.join(several, "anchor").select("run.*", "anchor").groupBy("text_key").agg(
        F.collect_list(F.struct("first", "last", "anchor")).alias("runs"))
    once = texts.groupBy("text_key").agg(F.first("text").alias("text"))
    pieces = once.join(wanted, "text_key").select("text_key", "text", "runs").mapInArrow(
        partial(_piece_rows, length=length), "anchor long, text_key long, first int, piece binary")
    within = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        partial(_bucket_rows, length=length), "text_key long, first int, last int")
    return whole.union(within).groupBy("text_key").agg(F.collect_set(F.struct("first", "last")).alias("strings"))


def without_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``removed``: the spans of bytes that repeated strings cover, merged and in order.

    Every occurrence is covered, the first one too. Null and shorter texts have none.
    A column named ``removed`` is replaced.
    """
    docs = docs.drop("removed")

    @F.pandas_udf("array<struct<start:int,end:int>>")
    def spans(strings: pd.Series) -> pd.Series:
        def merged(runs):
            out: list[list[int]] = []
            for first, last in sorted((r["first"], r["last"]) for r in runs):
                if out and first <= out[-1][1]:
                    out[-1][1] = max(out[-1][1], last + length)
                else:
                    out.append([first, last + length])
            return [(s, e) for s, e in out]
        return pd.Series([merged(r) for r in strings], dtype=object)

    found = repeated_strings(docs, length).select(F.col("text_key").alias("_text_key"), spans("strings").alias("removed")).checkpoint()
    keyed = docs.withColumn("_text_key", F.when(F.col("text").isNotNull(), F.xxhash64("text")))
    return keyed.join(found, "_text_key", "left").select(*docs.columns, F.coalesce(
        "removed", F.array().cast("array<struct<start:int,end:int>>")).alias("removed"))


def document_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, what is left of its bytes without strings that occur elsewhere too.

    ``kept_text`` is what is left as text; characters that lost some of their bytes are replaced by U+FFFD.
    """
    @F.pandas_udf("kept_sha256 string, kept_text string")
    def rest(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        kept = []
        for text, spans in zip(texts, removed, strict=True):
            data, at, parts = text.encode("utf-8"), 0, []
            for s in spans:
                parts.append(data[at:s["start"]])
                at = s["end"]
            left = b"".join([*parts, data[at:]])
            kept.append((hashlib.sha256(left).hexdigest(), left.decode("utf-8", "replace")))
        return pd.DataFrame(kept, columns=["kept_sha256", "kept_text"])

    docs = table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut = without_repeated_strings(docs)
    return cut.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), rest("text", "removed").alias("rest")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "rest.*")
