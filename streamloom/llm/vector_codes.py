"""Vectors compressed to one byte for each of their parts.

A vector is cut into equal parts, and each part is replaced by the nearest entry of
that part's codebook. Codebooks start from the first vectors and move to the mean
of their parts in each round of learning; all arithmetic is on integers, so a
rerun gives the same codes however the rows are dealt.

Most entries are too far from a part to matter. Each part is put in a cell of a
coarse grid, and the first part of a cell finds the entries that can be nearest
anywhere in it: those whose least distance to the cell isn't above another entry's
greatest one. Later parts of the cell are compared with these entries only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom import session
from streamloom.plans.common import table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Steps of the integer grid in one unit of a component.
STEPS = 256
#: Greatest integer component; larger ones count as this one, so that squared distances fit 64 bits.
LARGEST = 1 << 25
#: Cells remembered for one part of the vectors; a task that meets more starts anew.
MEMO_CELLS = 1 << 16


class CellMemo:
    """The nearest entries of one codebook, with the entries in question remembered for each grid cell."""

    def __init__(self, codebook: np.ndarray):
        self.codebook = codebook
        gaps = ((codebook[:, None] - codebook[None]) ** 2).sum(axis=2)
        between = np.sqrt(np.median(gaps[gaps > 0])) if gaps.any() else 1
        self.shift = max(0, int(np.log2(between / 4 + 1)))
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[bytes, int] = {}
        self.starts, self.counts, self.entries = (np.zeros(0, np.int64) for _ in range(3))

    def _remember(self, names: list[bytes], cells: np.ndarray) -> None:
        """Entries that can be nearest to some point of each new cell."""
        for k in range(0, len(cells), 4096):
            low = (cells[k:k + 4096] << self.shift)[:, None]
            below, above = low - self.codebook, self.codebook - (low + (1 << self.shift) - 1)
            nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
            farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
            possible = nearest <= farthest.min(axis=1, keepdims=True)
            counts = possible.sum(axis=1)
            self.starts = np.concatenate((self.starts, len(self.entries) + np.cumsum(counts) - counts))
            self.counts = np.concatenate((self.counts, counts))
            self.entries = np.concatenate((self.entries, np.nonzero(possible)[1]))
        self.slots.update(zip(names, range(len(self.slots), len(self.slots) + len(names)), strict=True))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry, the lower one of a tie, and its squared distance."""
        cells = np.ascontiguousarray(points >> self.shift)
        names, first, cell = np.unique(
            cells.view(f"V{cells.itemsize * cells.shape[1]}").ravel(), return_index=True, return_inverse=True)
        names = names.tolist()
        if len(self.slots) > MEMO_CELLS:
            self._forget()
        new = [i for i, name in enumerate(names) if name not in self.slots]
        if new:
            self._remember([names[i] for i in new], cells[first[new]])
        slot = np.array([self.slots[name] for name in names])[cell]
        counts = self.counts[slot]
        begins = np.cumsum(counts) - counts
        point = np.repeat(np.arange(len(points)), counts)
        entry = self.entries[np.arange(len(point)) + np.repeat(self.starts[slot] - begins, counts)]
        distance = ((points[point] - self.codebook[entry]) ** 2).sum(axis=1)
        least = np.minimum.reduceat(distance, begins)
        best = np.flatnonzero(distance == least[point])
        best = best[np.flatnonzero(np.diff(point[best], prepend=-1))]  # entries of a point are in ascending order
        return entry[best], least


def integer_vectors(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose vectors are whole and finite, and these vectors as integers, filled with zeros up to ``length``."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # null components become NaN
    row = np.repeat(np.arange(len(sizes)), sizes)
    out = np.zeros((len(sizes), length))
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    whole = column.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(out).all(axis=1)
    return np.flatnonzero(whole), np.clip(np.floor(out[whole] * STEPS), -LARGEST, LARGEST).astype(np.int64)


def _first_rows(batches: Iterator[pa.RecordBatch], length: int, entries: int) -> Iterator[pa.RecordBatch]:
    """The smallest ids of each batch with their integer vectors."""
    for batch in batches:
        rows, vectors = integer_vectors(batch.column(1), length)
        ids = batch.column(0).take(pa.array(rows))
        first = pc.sort_indices(ids)[:entries]
        yield pa.RecordBatch.from_arrays(
            [ids.take(first), pa.array(list(vectors[first.to_numpy()]), pa.list_(pa.int64()))], names=["id", "vector"])


def _nearest_entries(vectors: np.ndarray, memos: list[CellMemo]) -> tuple[np.ndarray, np.ndarray]:
    """For each vector, the entry of every part and the squared distance over all parts."""
    codes, errors = np.zeros((len(vectors), len(memos)), np.int64), np.zeros(len(vectors), np.int64)
    width = vectors.shape[1] // len(memos)
    if len(vectors):
        for p, memo in enumerate(memos):
            codes[:, p], distance = memo.nearest(vectors[:, p * width:(p + 1) * width])
            errors += distance
    return codes, errors


def _entry_sums(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One task's sums of the parts nearest to each entry, and in a last column their numbers."""
    parts, entries, width = codebooks.shape
    memos, sums = [CellMemo(c) for c in codebooks], np.zeros((parts, entries, width + 1), np.int64)
    for batch in batches:
        _, vectors = integer_vectors(batch.column(0), parts * width)
        codes, _ = _nearest_entries(vectors, memos)
        for p in range(parts):
            order = np.argsort(codes[:, p], kind="stable")
            used, begins = np.unique(codes[order, p], return_index=True)
            if len(used):
                own = np.pad(vectors[order, p * width:(p + 1) * width], ((0, 0), (0, 1)), constant_values=1)
                sums[p, used] += np.add.reduceat(own, begins)
    places = np.flatnonzero(sums)
    yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums.ravel()[places])], names=["place", "total"])


def learn_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
                    entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Integer codebooks as an array of (part, entry, position within the part).

    They start from the vectors of the smallest ids (null last) and take ``rounds``
    passes over all rows. The driver holds ``entries`` vectors, whatever the number of rows.
    Shorter vectors count as filled with zeros up to the longest one, and its length
    up to a multiple of ``parts``. Without usable vectors the codebooks have no entries.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    id_type = rows.schema["id"].dataType.simpleString()
    first = rows.mapInArrow(partial(_first_rows, length=parts * width, entries=entries), f"id {id_type}, vector array<long>")
    starts = [r["vector"] for r in first.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()]
    codebooks = np.array(starts, np.int64).reshape(len(starts), parts, width).transpose(1, 0, 2)
    for _ in range(rounds if starts else 0):
        found = rows.select("vector").mapInArrow(partial(_entry_sums, codebooks=codebooks), "place long, total long")
        sums = np.zeros((parts, len(starts), width + 1), np.int64)
        for place, total in found.groupBy("place").agg(F.sum("total")).collect():  # one value for each number of the codebooks
            sums.flat[place] = total
        counts = sums[:, :, -1:]
        codebooks = np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), codebooks)
    return codebooks


def _coded_rows(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, at: int) -> Iterator[pa.RecordBatch]:
    parts, _, width = codebooks.shape
    memos = [CellMemo(c) for c in codebooks]
    for batch in batches:
        rows, vectors = integer_vectors(batch.column(at), parts * width)
        codes, errors = _nearest_entries(vectors, memos)
        kept = batch.take(pa.array(rows))
        code = pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary())
        yield pa.RecordBatch.from_arrays([*kept.columns, code, pa.array(errors)], names=[*kept.schema.names, "code", "error"])


def compressed(vectors: DataFrame, codebooks: np.ndarray, vector_col: str = "embedding") -> DataFrame:
    """``vectors`` with ``code``, one byte for each part, and ``error``, the squared distance to what the code stands for.

    Rows whose vector is null or holds a null, NaN or infinite component are left out.
    Columns named ``code`` or ``error`` are replaced; repeated rows are coded alike.
    """
    if codebooks.shape[1] > 256:
        raise ValueError("a code has one byte for each part: at most 256 entries")
    rows = vectors.drop("code", "error")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields), "code binary", "error long"])
    if not codebooks.shape[1]:
        return rows.where("false").withColumns({"code": F.lit(None).cast("binary"), "error": F.lit(None).cast("long")})
    return rows.mapInArrow(partial(_coded_rows, codebooks=codebooks, at=rows.columns.index(vector_col)), schema)


def restored(codes: list[bytes], codebooks: np.ndarray) -> np.ndarray:
    """The vectors that some codes stand for."""
    entries = np.frombuffer(b"".join(codes), np.uint8).reshape(-1, len(codebooks))
    return codebooks[np.arange(len(codebooks)), entries].reshape(len(entries), -1) / STEPS


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all usable embeddings, with their error and that of all vectors of the same label."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    session.work_root(spark)
    codebooks = learn_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = compressed(vectors, codebooks).select(
        "vec_id", "label", F.lower(F.hex("code")).alias("code"), "error").checkpoint()
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
