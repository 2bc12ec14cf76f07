"""Language identification in two steps: family first, then the language within it.

Related languages share most of their letter sequences, so one flat classifier
spends its weights on telling families apart. Here one set of linear support
vector machines picks the family, and within it one machine for every two
languages votes on the language.

A text is described by its hashed sequences of one to three characters: the
square roots of their shares, which give every text the same length however
long it is. Everything but letters counts as one blank.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom.plans.common import table

#: Languages by family; one that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "fy", "lb", "yi"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc", "la"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
    "indic": ("hi", "bn", "ur", "pa", "mr", "gu", "ne"),
}
UNDETERMINED = "und"
BUCKETS = 4096
#: Labelled rows that a fit uses at most, on average, shared equally by the languages.
SAMPLE_ROWS = 4000


def has_letters(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def features(texts: list[str | None]) -> np.ndarray:
    """One row of ``BUCKETS`` values of unit length for each text (zeros without letters)."""
    out = np.zeros((len(texts), BUCKETS), dtype=np.float32)
    for i, text in enumerate(texts):
        if not text:
            continue
        c = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        c = np.where((c >= 0xAA) | ((c >= ord("a")) & (c <= ord("z"))), c, np.uint32(32))
        c = c[np.concatenate(([True], (c[1:] != 32) | (c[:-1] != 32)))]
        two = c[:-1] * np.uint32(0x9E3779B1) + c[1:]
        three = two[:-1] * np.uint32(0x85EBCA6B) + c[2:]
        for order, code in enumerate((c, two, three)):
            mixed = (code + np.uint32(order)) * np.uint32(0xC2B2AE35)
            out[i] += np.bincount((mixed ^ (mixed >> np.uint32(15))) >> np.uint32(20), minlength=BUCKETS)
        out[i] = np.sqrt(out[i] / out[i].sum())
    return out


def linear_machines(rows: np.ndarray, sides: np.ndarray, penalty: float = 1e-4, steps: int = 100) -> np.ndarray:
    """Weights of linear support vector machines as columns, with the bias in the last row.

    ``sides`` has a column for each machine: 1, -1, or 0 for rows that it doesn't
    see. Squared hinge loss with equal total weight for both sides, minimised by
    accelerated gradient steps; the rows have unit length, which bounds the step.
    All machines learn at once, so each step reads the rows twice, without a copy.
    """
    centre, y = rows.mean(axis=0), sides.astype(np.float32)
    share = sum((y == side) * (0.5 / np.maximum(1, (y == side).sum(axis=0))) for side in (-1, 1)).astype(np.float32)
    w = ahead = np.zeros((rows.shape[1] + 1, y.shape[1]), dtype=np.float32)
    for k in range(steps):
        margins = rows @ ahead[:-1] + (ahead[-1] - centre @ ahead[:-1])
        short = np.maximum(0, 1 - y * margins) * y * share
        total = short.sum(axis=0)
        slope = np.vstack((rows.T @ short - np.outer(centre, total) - penalty * ahead[:-1], total))
        before, w = w, ahead + slope / 2
        ahead = (w + k / (k + 3) * (w - before)).astype(np.float32)
    return np.vstack((w[:-1], w[-1] - centre @ w[:-1])).astype(np.float32)


@dataclass
class LanguageModel:
    """Families with their languages, and the machines' weights as columns."""

    families: dict[str, list[str]]
    family_weights: np.ndarray
    pair_weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, rows: np.ndarray, languages: np.ndarray) -> LanguageModel:
        """Machines for features ``rows`` and their languages."""
        listed = {lang: family for family, langs in FAMILIES.items() for lang in langs}
        families: dict[str, list[str]] = {}
        for lang in sorted(set(languages)):
            families.setdefault(listed.get(lang, lang), []).append(lang)
        family_of = np.array([listed.get(x, x) for x in languages], dtype=object)
        pairs = [(family, a, b) for family, langs in families.items() for a, b in combinations(langs, 2)]
        side = lambda own, other: own.astype(np.int8) - other
        weights = linear_machines(rows, np.stack(
            [side(family_of == f, family_of != f) for f in families]
            + [side(languages == a, languages == b) for _, a, b in pairs], axis=1))
        model = cls(families, weights[:, :len(families)])
        for family in families:
            own = [len(families) + k for k, pair in enumerate(pairs) if pair[0] == family]
            model.pair_weights[family] = weights[:, own]
        return model

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each text; ``und`` and 0 for one without letters.

        The score is the chance that the margins give the family, times the least
        chance that they give the language over another one of its family.
        """
        rows, names = features(texts), list(self.families)
        chance = lambda margin: 1 / (1 + np.exp(-2.0 * margin))
        margins = rows @ self.family_weights[:-1] + self.family_weights[-1]
        best = margins.argmax(axis=1) if len(names) > 1 else np.zeros(len(texts), dtype=int)
        score = chance(margins.max(axis=1)) if len(names) > 1 else np.ones(len(texts))
        found = np.full(len(texts), UNDETERMINED, dtype=object)
        for k, family in enumerate(names):
            own, langs = np.flatnonzero(best == k), self.families[family]
            weights = self.pair_weights[family]
            wins = chance(rows[own] @ weights[:-1] + weights[-1])
            votes, least = np.zeros((len(own), len(langs))), np.ones((len(own), len(langs)))
            for p, (a, b) in enumerate(combinations(range(len(langs)), 2)):
                for lang, won in ((a, wins[:, p]), (b, 1 - wins[:, p])):
                    votes[:, lang] += (won > 0.5) + won / 1000  # equal votes: the clearer wins
                    least[:, lang] = np.minimum(least[:, lang], won)
            chosen = votes.argmax(axis=1)
            found[own] = np.array(langs, dtype=object)[chosen]
            score[own] *= least[np.arange(len(own)), chosen]
        lettered = np.fromiter(map(has_letters, texts), dtype=bool, count=len(texts))
        return np.where(lettered, found, UNDETERMINED), np.where(lettered, score, 0.0)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for k in range(0, len(texts), 256):
            rows = features(texts[k:k + 256])
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").slice(k, 256), pa.array([r.astype(np.float16).tobytes() for r in rows], pa.binary())],
                names=["lang", "row"])


def train_language_model(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on ``docs(text, lang)``; rows without a language or without letters teach nothing.

    The fit uses about ``sample_rows`` different texts, drawn by their hash, so reruns
    agree and copies of a text count once, however many there are. Without any labelled row every prediction is ``und``.
    """
    known = docs.where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'").select("text", "lang")
    sizes = {r["lang"]: max(r["n"], 1) for r in known.groupBy("lang").agg(
        F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not sizes:
        return LanguageModel({}, np.zeros((BUCKETS + 1, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, sample_rows / len(sizes) / n))])
    drawn = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    sample = known.where(drawn).distinct().mapInArrow(_feature_rows, "lang string, row binary").toPandas()
    sample = sample.sort_values(["lang", "row"], ignore_index=True)
    rows = np.zeros((len(sample), BUCKETS), dtype=np.float32)
    for k, row in enumerate(sample.pop("row")):
        rows[k] = np.frombuffer(row, dtype=np.float16)
    return LanguageModel.fit(rows, sample["lang"].to_numpy(dtype=object))


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """Struct (lang, score) predicted for a text column."""
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        parts = [texts.iloc[k:k + 512].tolist() for k in range(0, len(texts), 512)]
        if not model.families:
            return pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": 0.0})
        found = [model.predict(p) for p in parts] or [(np.array([], object), np.array([], float))]
        return pd.DataFrame({"lang": np.concatenate([x[0] for x in found]),
                             "score": np.concatenate([x[1] for x in found])})

    return predict(text)


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents that have a language; one without a ``lang`` label gets the predicted one.

    Null texts and texts without letters go. The prediction is learned from the
    labels of the other documents; where there are none, ``lang`` stays null.
    """
    model = train_language_model(docs)
    if not model.families:
        return docs.where("text RLIKE '\\\\p{L}'")
    return (docs.withColumn("_language", predicted_language(docs["text"], model))
            .where(F.col("_language.lang") != UNDETERMINED)
            .withColumn("lang", F.coalesce("lang", "_language.lang")).select(docs.columns))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids, by hash, teaches nothing."""
    docs = table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = train_language_model(docs.where(~F.coalesce(held_out, F.lit(True))))
    return docs.select("doc_id", held_out.alias("held_out"), predicted_language(docs["text"], model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))
