"""Lines, sentences and passages that repeat across a corpus: the first occurrence stays.

Whole lines count whatever their length. Shared text is often pasted into the
middle of a line too, so texts are also cut into sentences, and into passages
whose borders depend only on the words around them: a pasted text is cut alike
in every document, whatever stands before and after it. Each unit is normalised
(lower case, words only) and hashed; the occurrence with the smallest document
id and offset is kept and all others are removed. Sentences and passages of few
words repeat by chance and are left alone.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom import session
from streamloom.plans.common import table

LEAST_WORDS = 8
#: Units that a task hands on together.
UNITS_AT_ONCE = 100_000
_UNIT = re.compile(r"[^\n.!?]*(?:[.!?]+(?![\s]|$)[^\n.!?]*)*[.!?]*[^\S\n]*\n?")
_WORD = re.compile(r"[^\W_]+")


def units(text: str | None) -> Iterator[tuple[int, int]]:
    """Start and end of each line or sentence, in code points; together they are the whole text."""
    for m in _UNIT.finditer(text or ""):
        if m.end() > m.start():
            yield m.span()


def passage_borders(words: list[str], least_words: int) -> list[int]:
    """Indexes of the words that start a passage, at least ``least_words`` apart.

    A border stands where the hash of two words is the smallest one among its
    neighbours, so only the words within that distance decide on it. Text that
    repeats itself has equal ones; those that follow too closely are passed over,
    which cuts it into equal passages.
    """
    near = least_words - 1
    codes = np.fromiter(map(xxhash.xxh32_intdigest, (w.encode("utf-8", "surrogatepass") for w in words)), np.uint64, len(words))
    pairs = (codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:]) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(1)
    around = np.concatenate((edge := np.full(near, np.iinfo(np.uint64).max), pairs, edge))
    least = np.ones(len(pairs), dtype=bool)
    for k in range(1, near + 1):
        least &= (pairs <= around[near - k:near - k + len(pairs)]) & (pairs <= around[near + k:near + k + len(pairs)])
    borders: list[int] = []
    for at in np.flatnonzero(least).tolist():
        if not borders or at - borders[-1] >= least_words:
            borders.append(at)
    return borders


def text_units(text: str, least_words: int = LEAST_WORDS) -> Iterator[tuple[int, int, str]]:
    """Start, end and normalised form of each line, and of each sentence and passage of enough words.

    Units overlap; one that has the same words as another is given once. A line
    without words stands for its signs.
    """
    places = [m.span() for m in _WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in places]
    starts = [a for a, _ in places]
    found: set[tuple[int, int]] = set()
    line_start = line_word = word = 0
    sentences = []
    for start, end in units(text):
        first, word = word, bisect_left(starts, end, word)
        sentences.append((start, end, first, word))
        if text[end - 1] == "\n" or end == len(text):
            if word > line_word:
                found.add((line_word, word))
                yield line_start, end, " ".join(words[line_word:word])
            elif signs := text[line_start:end].strip():
                yield line_start, end, signs
            line_start, line_word = end, word
    for start, end, first, last in sentences:
        if last - first >= least_words and (first, last) not in found:
            found.add((first, last))
            yield start, end, " ".join(words[first:last])
    if len(words) < least_words:
        return
    borders = [0, *passage_borders(words, least_words), len(words)]
    for first, last in pairwise(borders):
        if last - first >= least_words and (first, last) not in found:
            after = starts[last] if last < len(words) else len(text)
            line_end = text.find("\n", places[last - 1][1], after)
            yield starts[first], after if line_end < 0 else line_end, " ".join(words[first:last])


def _unit_rows(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    """The units of each text by offset, with 96 bits of their digest in two columns.

    ``again`` marks those that stand earlier in the same text too.
    """
    names = ["doc_id", "text_key", "start", "end", "high", "low", "again"]

    def rows(batch: pa.RecordBatch, found: list[tuple[int, int, int, bytes, bool]]) -> pa.RecordBatch:
        row, start, end, digest, again = zip(*found, strict=True)
        halves = np.frombuffer(b"".join(digest), np.int64).reshape(-1, 2)
        row = pa.array(row, pa.int64())
        return pa.RecordBatch.from_arrays([
            batch.column(0).take(row), batch.column(1).take(row), pa.array(start, pa.int32()), pa.array(end, pa.int32()),
            pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].astype(np.int32)), pa.array(again)], names=names)

    for batch in batches:
        found: list[tuple[int, int, int, bytes, bool]] = []
        for row, text in enumerate(batch.column(2)):
            seen: set[bytes] = set()
            for start, end, unit in sorted(text_units(text.as_py(), least_words)):
                digest = xxhash.xxh128_digest(unit.encode("utf-8", "surrogatepass"))
                found.append((row, start, end, digest, digest in seen))
                seen.add(digest)
                if len(found) == UNITS_AT_ONCE:
                    yield rows(batch, found)
                    found = []
        if found:
            yield rows(batch, found)


def joined_spans(spans: Column) -> Column:
    """Sorted spans, with those that touch or overlap made one."""
    def join(own) -> list[tuple[int, int]]:
        out: list[tuple[int, int]] = []
        for s in own:
            if out and s["start"] <= out[-1][1]:
                out[-1] = out[-1][0], max(out[-1][1], s["end"])
            else:
                out.append((s["start"], s["end"]))
        return out

    @F.pandas_udf("array<struct<start:int,end:int>>")
    def joined(columns: pd.Series) -> pd.Series:
        return pd.Series([join(own) for own in columns], dtype=object)

    return joined(spans)


def repeated_units(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, text_key, removed) with the spans that all but the first occurrence of each unit cover, by offset.

    ``text_key`` is ``xxhash64(text)``. Rows without a doc_id have no rank: they neither
    count as an occurrence nor lose anything. Rows that share a doc_id have the same
    rank and lose nothing to each other, whether or not their texts are equal.
    """
    spark = docs.sparkSession
    folder = session.run_dir(spark, "units")
    docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        lambda batches: _unit_rows(batches, least_words),
        "doc_id long, text_key long, start int, end int, high long, low int, again boolean").write.parquet(folder)
    found = spark.read.parquet(folder)
    # written once, so that the join below deals out both sides anew and can split a unit found everywhere
    first = found.where("NOT again").groupBy("high", "low").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last").checkpoint()
    later = found.where("NOT again").join(first, ["high", "low"]).where("doc_id > first")
    return (later.select("doc_id", "text_key", "start", "end")
            .unionByName(found.where("again").select("doc_id", "text_key", "start", "end"))
            .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("removed"))
            .withColumn("removed", joined_spans(F.col("removed"))))


def without_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated units cut out of ``text``; ``removed`` has their spans in the original text.

    A column of that name is replaced.
    """
    docs = docs.drop("removed")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def rest(text, removed):
            if text is None or removed is None or not len(removed):
                return text
            at, parts = 0, []
            for s in removed:
                parts.append(text[at:s["start"]])
                at = s["end"]
            return "".join([*parts, text[at:]])
        return pd.Series([rest(t, r) for t, r in zip(texts, spans, strict=True)], dtype=object)

    found = repeated_units(docs, least_words).withColumnsRenamed({"doc_id": "_id", "text_key": "_text_key"})
    same = (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_text_key"))
    both = docs.join(found, same, "left").withColumn("removed", F.coalesce(
        "removed", F.array().cast("array<struct<start:int,end:int>>")))
    kept = F.when(F.size("removed") > 0, cut("text", "removed")).otherwise(F.col("text"))
    return both.withColumn("text", kept).select(*docs.columns, "removed")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines, sentences and passages that an earlier one holds, and their spans."""
    found = without_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("removed").alias("n_removed"), "removed", "text")
