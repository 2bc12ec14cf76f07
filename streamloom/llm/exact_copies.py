"""Documents with the same content, found by sorting.

Texts are compared without white space. Sampled splitters deal them into ranges of
the content's order, each range is sorted (on disk where it must be), and every
text is compared in full with its neighbour. A splitter holds the first characters
of a text, its digest and the document's id, so that it stays small, and so that
neither a common opening nor a huge group of copies fills one range. Groups that
go on in the next range are put together from one row for each end of a range.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom import session
from streamloom.plans.common import table

#: Characters of a text that a splitter holds.
HEAD = 32
FOUND = "_range int, _edge boolean, _chars int, _digest binary, keep_id {id}, group_size long, kept boolean"


def normalised(text: str | Column) -> Column:
    """The text without blanks, tabs and line ends; null counts as empty."""
    return F.coalesce(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""), F.lit(""))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark the groups of equal neighbours of one sorted range; the first row of each is kept.

    Rows wait without their content until their group ends.
    """
    task = TaskContext.get().partitionId()

    def marked(held: list[pa.RecordBatch], firsts: list[np.ndarray], opens: bool, closes: bool) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        first = np.concatenate(firsts)
        starts = np.flatnonzero(first)
        sizes = np.diff(starts, append=len(first))
        edge = np.zeros(len(starts), bool)
        edge[0] |= opens
        edge[-1] |= closes
        start = pa.array(np.repeat(starts, sizes))
        found = [pa.array(np.full(len(first), task, np.int32)), pa.array(np.repeat(edge, sizes)), rows.column("_chars"),
                 rows.column("_digest"), rows.column("_id").take(start), pa.array(np.repeat(sizes, sizes)), pa.array(first)]
        carried = [c for c in rows.schema.names if c not in ("_id", "_chars", "_digest")]
        return pa.RecordBatch.from_arrays([*(rows.column(c) for c in carried), *found], names=[
            *carried, "_range", "_edge", "_chars", "_digest", "keep_id", "group_size", "kept"])

    held: list[pa.RecordBatch] = []
    firsts: list[np.ndarray] = []
    before, opens = None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        content = batch.column("_content")
        first = np.ones(batch.num_rows, bool)
        first[0] = before is None or content[0] != before
        first[1:] = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        before = content[-1]
        batch = batch.drop_columns(["_content"])
        cut = int(np.flatnonzero(first)[-1]) if first.any() else -1
        if cut > 0 or cut == 0 and held:  # all groups before the batch's last one are complete
            yield marked([*held, batch[:cut]], [*firsts, first[:cut]], opens, False)
            held, firsts, opens = [], [], False
        held.append(batch[max(cut, 0):])
        firsts.append(first[max(cut, 0):])
    if held:
        yield marked(held, firsts, opens, True)


def exact_copies(docs: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``carry`` of every row of ``docs(doc_id, text)``, with its group of equal contents.

    ``keep_id`` is the id of the row that stays: the one with the longest original text,
    then the smallest id (null last). ``group_size`` counts the group's rows, ``kept`` is
    true for the one row that stays, also among repeated rows, and ``text_sha256`` is
    the digest of the content. Null and blank texts are equal to empty ones. Carried
    columns of these names are replaced. A task holds the carried columns of one range at most.
    """
    session.work_root(docs.sparkSession)
    carried = [c for c in carry if c not in ("keep_id", "group_size", "kept", "text_sha256")]
    content = normalised("text")
    rows = docs.select(*carried, F.col("doc_id").alias("_id"), F.coalesce(F.char_length("text"), F.lit(0)).alias("_chars"),
                       content.alias("_content"), F.unhex(F.sha2(content, 256)).alias("_digest"))
    head = F.substring("_content", 1, HEAD)
    ranges = rows.repartitionByRange(head, "_digest", F.col("_id").asc_nulls_last()).sortWithinPartitions(
        head, "_digest", "_content", F.desc("_chars"), F.col("_id").asc_nulls_last())
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in carried), FOUND.format(id=kinds["_id"])])
    found = ranges.mapInArrow(_runs, schema).checkpoint()
    # at most two rows for each range
    best = F.min(F.struct(-F.col("_chars"), F.col("keep_id").isNull(), "keep_id", "_range"))
    edges = found.where("_edge and kept").groupBy("_digest").agg(best.alias("_best"), F.sum("group_size").alias("_size"))
    joined = found.join(F.broadcast(edges.withColumn("_edge", F.lit(True))), ["_digest", "_edge"], "left")
    within = F.col("_best").isNull()
    return joined.select(
        *carried, F.when(within, F.col("keep_id")).otherwise(F.col("_best.keep_id")).alias("keep_id"),
        F.coalesce("_size", "group_size").alias("group_size"),
        (F.col("kept") & (within | (F.col("_best._range") == F.col("_range")))).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"))


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of equal contents, with the columns of ``docs``."""
    names = {f"_column{i}": c for i, c in enumerate(docs.columns)}  # no column of docs clashes with the found ones
    rows = docs.select("doc_id", "text", *[F.col(f"`{c}`").alias(n) for n, c in names.items()])
    return exact_copies(rows, list(names)).where("kept").select(*[F.col(n).alias(c) for n, c in names.items()])


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the document that stays of those with the same content."""
    return exact_copies(table(spark, data_dir, "documents").select("doc_id", "text"))
