"""Text quality by word vectors and a small neural network.

Word vectors come from random indexing: every word has a fixed sparse random
vector, and a word's context vector is the sum of those of its neighbours over
the whole corpus. Words share a fixed number of hashed slots, so the sums have
one row for each slot however large the vocabulary is, and every task adds up its
own rows before they are shuffled. A document is the mean of its words' vectors.

A network with one hidden layer learns the labels; a temperature fitted on
labelled rows that it has not seen turns its outputs into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom.plans.common import table

SLOTS = 8192
DIMENSIONS = 32
NEIGHBOURS = 2
#: Labelled rows that a fit uses at most, on average.
SAMPLE_ROWS = 20_000
HIDDEN = 16
SEED = 11
_STEP = 0x9E3779B97F4A7C15
_UNSTEP = pow(_STEP, -1, 1 << 64)
_CHARACTERS = 1 << 18


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Two random places and signs for each slot."""
    draw = np.random.default_rng(SEED)
    return draw.integers(0, DIMENSIONS, (2, SLOTS)), draw.choice([-1.0, 1.0], (2, SLOTS))


def word_slots(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all words of some texts, and how many words each text has.

    Runs of letters and digits are words, and so are runs of other signs; case
    doesn't matter. A word's hash is the difference of two running sums.
    """
    lowered = [(t or "").lower() + " " for t in texts]
    c = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ends = np.cumsum([len(t) for t in lowered])
    letter = (c >= 0xAA) | ((c >= ord("a")) & (c <= ord("z"))) | ((c >= ord("0")) & (c <= ord("9")))
    kind = letter.astype(np.int8) + 2 * (~letter & (c > 32))
    change = np.flatnonzero(np.diff(kind, prepend=np.int8(0), append=np.int8(0)))
    starts, stops = change[:-1], change[1:]
    words = kind[starts] > 0
    starts, stops = starts[words], stops[words]
    size = 1 << len(c).bit_length()
    power, inverse = _powers(_STEP, size)[:len(c)], _powers(_UNSTEP, size)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((c + np.uint64(7)) * power)))
    mixed = (sums[stops] - sums[starts]) * inverse[starts]  # the same wherever the word stands
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    return (mixed >> np.uint64(64 - 13)).astype(np.int64), counts


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of an odd number, modulo 2**64."""
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _portions(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Texts in short lists, whose arrays stay in the processor's cache."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or "") + 1
        if size >= _CHARACTERS:
            yield held
            held, size = [], 0
    if held:
        yield held


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition's sum of neighbours' index vectors for each slot."""
    places, signs = _index_vectors()
    total = np.zeros(SLOTS * DIMENSIONS)
    for batch in batches:
        for texts in _portions(batch.column(0).to_pylist()):
            slots, counts = word_slots(texts)
            text_of = np.repeat(np.arange(len(texts)), counts)
            for gap in range(1, NEIGHBOURS + 1):
                same = text_of[gap:] == text_of[:-gap]
                a, b = slots[gap:][same], slots[:-gap][same]
                for word, other in ((a, b), (b, a)):
                    for place, sign in zip(places, signs, strict=True):
                        total += np.bincount(word * DIMENSIONS + place[other], sign[other], SLOTS * DIMENSIONS)
    rows = total.reshape(SLOTS, DIMENSIONS)
    seen = np.flatnonzero(np.abs(rows).sum(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(rows[seen, d]) for d in range(DIMENSIONS))],
                                     names=["slot", *(f"d{d}" for d in range(DIMENSIONS))])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Context vectors of unit length, learned from every text of ``docs(text)``."""
    names = [f"d{d}" for d in range(DIMENSIONS)]
    sums = (docs.select("text").mapInArrow(_context_sums, ", ".join(["slot long", *(f"{n} double" for n in names)]))
            .groupBy("slot").agg(*[F.sum(n).alias(n) for n in names]).toPandas())
    vectors = np.zeros((SLOTS, DIMENSIONS), dtype=np.float32)
    vectors[sums["slot"]] = sums[names]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(texts: list[str | None], vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of each text; zeros for one without words."""
    out = []
    for part in _portions(texts):
        slots, counts = word_slots(part)
        means = np.zeros((len(part), DIMENSIONS))
        full = np.flatnonzero(counts)
        if len(full):
            means[full] = np.add.reduceat(vectors[slots], (np.cumsum(counts) - counts)[full], axis=0) / counts[full, None]
        out.append(means)
    return np.concatenate(out) if out else np.zeros((0, DIMENSIONS))


@dataclass
class QualityModel:
    """Word vectors, the scale of the pooled values, both layers and the temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def outputs(self, rows: np.ndarray) -> np.ndarray:
        w, b, v, c = self.layers
        return np.tanh((rows - self.centre) / self.spread @ w + b) @ v + c

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.outputs(pooled(texts, self.vectors)) / self.temperature, -30, 30)))


def fit_network(vectors: np.ndarray, rows: np.ndarray, labels: np.ndarray, steps: int = 600) -> QualityModel:
    """Train on four of five rows by gradient steps with momentum (Adam) and fit the temperature on the fifth."""
    draw = np.random.default_rng(SEED)
    model = QualityModel(vectors, rows.mean(axis=0), rows.std(axis=0) + 1e-6, [
        draw.normal(0, DIMENSIONS ** -0.5, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN),
        draw.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)])
    apart = np.arange(len(rows)) % 5 == 4
    x, y = (rows[~apart] - model.centre) / model.spread, labels[~apart]
    first, second = ([np.zeros_like(p) for p in model.layers] for _ in range(2))
    for step in range(1, steps + 1):
        w, b, v, c = model.layers
        hidden = np.tanh(x @ w + b)
        error = (1 / (1 + np.exp(-np.clip(hidden @ v + c, -30, 30))) - y) / len(y)
        back = np.outer(error, v) * (1 - hidden ** 2)
        slopes = [x.T @ back + 1e-4 * w, back.sum(axis=0), hidden.T @ error + 1e-4 * v, error.sum(keepdims=True)]
        for k, slope in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope ** 2
            model.layers[k] = model.layers[k] - 0.02 * (first[k] / (1 - 0.9 ** step)) / (
                np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    if apart.any():
        out, truth = model.outputs(rows[apart]), np.where(labels[apart] > 0, 1, -1)
        losses = {t: np.logaddexp(0, -truth * out / t).mean() for t in np.geomspace(0.25, 8, 41)}
        model.temperature = float(min(losses, key=losses.get))
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Word vectors from all of ``docs(doc_id, text)``, the network from ``labels(doc_id, quality)``.

    About ``sample_rows`` labelled documents are drawn by a hash of their id. Rows
    without an id or label teach nothing; of several labels the mean decides.
    """
    vectors = word_vectors(docs)
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        (F.avg("quality") >= 0.5).cast("double").alias("label"))
    share = min(1.0, sample_rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)

    @F.pandas_udf("array<double>")
    def pool(texts: pd.Series) -> pd.Series:
        return pd.Series(list(pooled(texts.tolist(), vectors)), dtype=object)

    # the drawn labels are bounded by sample_rows
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "label", pool("text").alias("row")).toPandas()
    if sample.empty:
        return QualityModel(vectors, np.zeros(DIMENSIONS), np.ones(DIMENSIONS), [
            np.zeros((DIMENSIONS, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)])
    sample = sample.sort_values("doc_id", kind="stable")
    return fit_network(vectors, np.stack(sample["row"].to_list()), sample["label"].to_numpy())


def quality_score(text: Column, model: QualityModel) -> Column:
    """Chance that a text is good; texts without words get the score of a mean vector of zeros."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()), dtype=float)

    return score(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; labels of a third of the ids, by hash, teach nothing."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = train_quality_model(docs, table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
