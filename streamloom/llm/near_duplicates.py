"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two documents are linked when theirs differ in at
most ``max_distance`` bits, and linked documents form a group.

Fingerprints are searched through an embedding: the 64 bits are cut into 32
segments of two bits and each segment is represented by its bit count. The
Manhattan distance of two embeddings never exceeds the bit distance, so it is a
safe first test. Counts are written as 00, 01 or 11, which makes the Manhattan
distance the number of differing bits of two embeddings.

The segments are dealt into twice ``max_distance`` groups. Two embeddings within
``max_distance`` of each other agree on at least half of the groups, so every
linked pair meets in at least one grid cell "these groups have these counts".
A cell holds distinct fingerprints only, eight bytes each, however many
documents share them, and reports links that connect its members, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom import session
from streamloom.operators.graph import bipartite_components
from streamloom.plans.common import table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
_PAIR_LOW_BITS = 0x5555555555555555


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text over shingles of ``words`` words, repeats included.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A bit is set when it is set in more than half of the shingle hashes. A text
    of fewer words is one shingle; a text without words (or null) gives 0.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    if len(parts) <= words:
        return xxhash.xxh64_intdigest(b" ".join(parts), HASH_SEED)
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = [0, *ends[:-words].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                       zip(starts, (ends[words - 1:] - 1).tolist(), strict=True)], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint column of a text column, as a long with the same 64 bits."""
    @F.pandas_udf("long")
    def prints(texts):
        import pandas as pd
        return pd.Series(np.array([fingerprint(t, words) for t in texts], dtype=np.uint64).view(np.int64))

    return prints(docs[text])


def embedding(bits: Column) -> Column:
    """Bit counts of the 32 two-bit segments, each written as 00, 01 or 11."""
    low = F.lit(_PAIR_LOW_BITS)
    shifted = F.shiftrightunsigned(bits, 1)
    either = bits.bitwiseOR(shifted).bitwiseAND(low)
    both = bits.bitwiseAND(shifted).bitwiseAND(low)
    return either.bitwiseOR(F.shiftleft(both, 1))


def cell_masks(max_distance: int) -> list[int]:
    """For each choice of half the segment groups, a mask of their bits, as signed longs."""
    groups = [sum(3 << (2 * int(s)) for s in part) for part in np.array_split(np.arange(32), 2 * max_distance)]
    masks = [sum(chosen) for chosen in combinations(groups, max_distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def connecting_links(prints: np.ndarray, embedded: np.ndarray, max_distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that join each member of a cell to those it reaches, one fewer than
    the members of every connected part."""
    prints, embedded = prints.view(np.uint64), embedded.view(np.uint64)
    left = np.arange(len(prints))
    while len(left) > 1:
        waiting, left = [int(left[0])], left[1:]
        while waiting and len(left):
            at = waiting.pop()
            near = np.bitwise_count(embedded[left] ^ embedded[at]) <= max_distance
            near[near] = np.bitwise_count(prints[left[near]] ^ prints[at]) <= max_distance
            if near.any():
                yield prints[at], prints[left[near]]
                waiting.extend(left[near].tolist())
                left = left[~near]


def _cell_links(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each cell of a partition sorted by cell."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links(cell, key, prints, embedded):
        cuts = np.flatnonzero((cell[1:] != cell[:-1]) | (key[1:] != key[:-1])) + 1
        starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(cell)]))
        ones, others = [], []
        for s, e in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist(), strict=True):
            for a, near in connecting_links(prints[s:e], embedded[s:e], max_distance):
                ones.append(np.full(len(near), a).view(np.int64))
                others.append(near.view(np.int64))
        if ones:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (ones, others)], schema=schema)

    held: list[list[np.ndarray]] = []  # parts of the last cell, which may go on in the next batch
    for batch in batches:
        if not batch.num_rows:
            continue
        now = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
        if held and (held[-1][0][-1], held[-1][1][-1]) == (now[0][-1], now[1][-1]):
            held.append(now)
            continue
        whole = [np.concatenate(x) for x in zip(*held, now, strict=True)]
        cuts = np.flatnonzero((whole[0] != whole[0][-1]) | (whole[1] != whole[1][-1]))
        last = int(cuts[-1]) + 1 if len(cuts) else 0
        if last:
            yield from links(*(x[:last] for x in whole))
        held = [[x[last:] for x in whole]]
    if held:
        yield from links(*(np.concatenate(x) for x in zip(*held, strict=True)))


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(a, b) links between distinct fingerprints of ``prints(fp)``.

    Every two fingerprints within ``max_distance`` bits are connected, directly
    or over others of the same cell.
    """
    if max_distance == 0:
        return prints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    masks = F.array(*[F.struct(F.lit(i).alias("cell"), F.lit(m).alias("mask"))
                      for i, m in enumerate(cell_masks(max_distance))])
    cells = (prints.withColumn("embedded", embedding(F.col("fp")))
             .withColumn("m", F.explode(masks))
             .select(F.col("m.cell").alias("cell"), F.col("embedded").bitwiseAND(F.col("m.mask")).alias("key"),
                     "fp", "embedded"))
    # neighbours of one fingerprint meet in many cells; one link of each pair is enough
    return (cells.repartition("cell", "key").sortWithinPartitions("cell", "key")
            .mapInArrow(lambda batches: _cell_links(batches, max_distance), "a long, b long")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                          carry: Sequence[str] = ()) -> DataFrame:
    """``docs(doc_id, text)`` as (doc_id, fp, component, component_id) and the columns ``carry`` of ``docs``.

    ``component`` is a fingerprint that names the group, ``component_id`` the smallest
    doc_id of the group, the document itself included. Texts without words share fingerprint 0 and are linked like any
    other. Rows without a doc_id belong to their group but never name it; a group
    of only such rows has a null component_id. Repeated rows stay repeated.
    """
    session.work_root(docs.sparkSession)
    prints = docs.select("doc_id", *carry, with_fingerprint(docs, words=words).alias("fp")).checkpoint()
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint()
    links = fingerprint_links(nodes.select("fp"), max_distance).checkpoint()
    edges = links.select(F.col("a").alias("fp"), F.col("b").alias("link")).union(
        links.select(F.col("b").alias("fp"), F.col("b").alias("link")))
    grouped = bipartite_components(edges, "fp", "link")
    named = nodes.join(grouped, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(named.join(smallest, "component").select("fp", "component", "component_id"), "fp").select(
        "doc_id", "fp", "component", "component_id", *carry)


def one_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents without near duplicates: of each group the smallest doc_id stays.

    Of rows that share a doc_id, those with the same or nearly the same text count as
    one document, others as different ones. Rows without a doc_id can't be told apart and stay.
    """
    keyed = docs.withColumn("_key", F.xxhash64("text"))
    found = near_duplicate_groups(keyed.select("doc_id", "text", "_key"), words, max_distance, ["_key"])
    first = found.where("doc_id = component_id").groupBy("doc_id", "component").agg(F.min("_key").alias("_key"))
    named = keyed.join(first, ["doc_id", "_key"], "left_semi").dropDuplicates(["doc_id", "_key"])
    return named.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
