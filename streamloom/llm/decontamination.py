"""Benchmark questions in documents, also when their numbers or names were changed.

Texts become templates: numbers, names (capitalised words within a sentence)
and units after a number turn into typed placeholders. Windows of template words
are joined by hash with those of the benchmark items. Where they meet, the words
behind the placeholders must correspond one to one, so that "Ann has 3 pens, 3
are red" matches "Bob has 5 pens, 5 are red" but not "Bob has 5 pens, 7 are red".

A capitalised word that starts a sentence may be a name or not. Texts therefore
have two templates, one for each reading, and an item is found by either.

Items of one or two words would be found in any text. They count only where they
fill a whole sentence or line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom.plans.common import table

WINDOW_WORDS = 8
#: Words of the shortest item that is looked for within sentences.
LEAST_WORDS = 3
#: Share of an item's windows that a document must hold.
LEAST_SHARE = 0.5
#: Benchmark windows that are sent to every task; beyond it both sides are shuffled.
BROADCAST_WINDOWS = 500_000

#: Placeholders: private-use characters, each a word of its own.
NAME, NUMBER, UNIT = "\ue000", "\ue001", "\ue002"
UNITS = ("mm", "cm", "m", "km", "g", "kg", "mg", "t", "l", "ml", "s", "ms", "min", "h", "hours?", "minutes?", "seconds?",
         "days?", "weeks?", "months?", "years?", "meters?", "metres?", "miles?", "feet", "inch(?:es)?", "pounds?",
         "grams?", "liters?", "litres?", "dollars?", "cents?", "euros?", "percent", "usd", "eur", "degrees?", "watts?")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _spaced(text: Column) -> Column:
    """Words with one blank between them: separators and punctuation go, 3.5 becomes 35."""
    joined = F.regexp_replace(text, r"(?<=\p{N})[.,:](?=\p{N})", "")
    return F.trim(F.regexp_replace(joined, rf"[^\p{{L}}\p{{N}}{NAME}{NUMBER}{UNIT}]+", " "))


def plain_words(text: Column) -> Column:
    return F.split(_spaced(text), " ")


def template_words(text: Column, opening_names: bool = False) -> Column:
    """Lower-case words with placeholders; each stands where its word stands in ``plain_words``.

    With ``opening_names`` capitalised words that start a sentence are names too.
    """
    before = r"(?<![\p{L}\p{N}])" if opening_names else r"(?<=[\p{L}\p{N},;] )"
    named = F.regexp_replace(text, before + r"\p{Lu}\p{L}*+(?!\p{N})", NAME)
    numbered = F.regexp_replace(_spaced(named), r"\p{N}+", NUMBER)
    measured = F.regexp_replace(numbered, rf"(?i)(?<={NUMBER} ?)(?:{'|'.join(UNITS)})(?= |$)", UNIT)
    return F.split(F.lower(measured), " ")


def _windows(words: Column, size: int) -> Column:
    """(at, hash) of every window of a word array; none if it is shorter."""
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1))),
        lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(words, i, size)).alias("hash")))).otherwise(
        F.array().cast("array<struct<at:int,hash:bigint>>"))


def _literal(words: Column) -> Column:
    """Number of words that are no placeholders."""
    return F.size(F.filter(words, lambda x: ~x.rlike(f"[{NAME}{NUMBER}{UNIT}]")))


def _item_templates(benchmark: DataFrame) -> DataFrame:
    """(item_id, opening_names, item, item_template) with both templates of every item that has words."""
    forms = F.array(*[F.struct(F.lit(x).alias("opening_names"), template_words(F.col("text"), x).alias("item_template"))
                      for x in (False, True)])
    return (benchmark.where(F.col("item_id").isNotNull() & (_spaced(F.col("text")) != ""))
            .select("item_id", plain_words(F.col("text")).alias("item"), F.inline(forms)))


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, opening_names, whole, windows, item_at, hash) of both templates of the items.

    A window of mostly placeholders says nothing and goes. An item without any
    other one keeps all its windows and is ``whole``: it is found only as a whole.
    One of fewer than ``size`` words is a single window.
    """
    words = F.col("item_template")
    every = F.when(F.size(words) >= size, _windows(words, size)).otherwise(
        F.array(F.struct(F.lit(1).alias("at"), F.xxhash64(words).alias("hash"))))
    telling = F.filter(every, lambda x: _literal(F.slice(words, x["at"], size)) * 2 >= size)
    return (_item_templates(benchmark).select("item_id", "opening_names", every.alias("every"), telling.alias("telling"))
            .withColumn("whole", F.size("telling") == 0)
            .withColumn("found", F.when(F.col("whole"), F.col("every")).otherwise(F.col("telling")))
            .select("item_id", "opening_names", "whole", F.size("found").alias("windows"), F.inline("found"))
            .withColumnRenamed("at", "item_at"))


def _consistent(item: Column, item_template: Column, doc: Column, shift: Column, first: Column, last: Column) -> Column:
    """Whether the words behind the item's placeholders correspond one to one to the document's.

    An item of nothing but placeholders must have the same words.
    """
    slots = F.filter(F.sequence(first, last), lambda i: F.get(item_template, i - 1).rlike(f"[{NAME}{NUMBER}{UNIT}]"))
    pairs = F.array_distinct(F.transform(slots, lambda i: F.struct(
        F.get(item, i - 1).alias("a"), F.get(doc, i + shift - 1).alias("b"))))
    return let(pairs, lambda p: (F.size(F.array_distinct(F.transform(p, lambda x: x["a"]))) == F.size(p))
               & (F.size(F.array_distinct(F.transform(p, lambda x: x["b"]))) == F.size(p))
               & ((_literal(item_template) > 0) | F.forall(p, lambda x: x["a"] == x["b"])))


def _filled_sentences(texts: DataFrame, items: DataFrame) -> DataFrame:
    """(text_key, item_id, share) of the texts in which an item of fewer than ``LEAST_WORDS`` words fills a sentence or line."""
    sentences = F.transform(F.split("text", r"[.!?:;\r\n]+"), lambda x: F.lower(_spaced(x)))
    short = F.filter(sentences, lambda x: (x != "") & (F.size(F.split(x, " ")) < LEAST_WORDS))
    wanted = items.select("item_id", F.lower(_spaced(F.col("text"))).alias("sentence"))
    return texts.select("text_key", F.explode(F.array_distinct(short)).alias("sentence")).join(wanted, "sentence").select(
        "text_key", "item_id", F.lit(1.0).alias("share")).distinct()


def contaminated_texts(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
                       least_share: float = LEAST_SHARE) -> DataFrame:
    """(text_key, item_id, share) of the texts that hold at least ``least_share`` of an item's windows.

    ``text_key`` is ``xxhash64(text)``, so copies are reported once. Null texts
    match nothing.
    """
    short = F.size(plain_words(F.col("text"))) < LEAST_WORDS
    tiny, benchmark = benchmark.where(short & F.col("item_id").isNotNull() & (_spaced(F.col("text")) != "")), benchmark.where(~short)
    items = benchmark_windows(benchmark, size).cache()
    known = F.broadcast(items) if items.count() <= BROADCAST_WINDOWS else items
    texts = docs.where("text IS NOT NULL").select(F.xxhash64("text").alias("text_key"), "text")
    known_words = _item_templates(benchmark)
    lengths = [size, *sorted(r[0] for r in known_words.select(F.size("item")).distinct().collect() if r[0] < size)]
    windows = F.concat(*[let(template_words(F.col("text"), x), lambda w: F.concat(*[_windows(w, n) for n in lengths]))
                         for x in (False, True)])
    hits = (texts.select("text_key", F.inline(windows))
            .join(known, "hash")
            .groupBy("text_key", "item_id", "opening_names", (F.col("at") - F.col("item_at")).alias("shift"), "windows", "whole")
            .agg(F.collect_set("item_at").alias("places"))
            .where(~F.col("whole") | (F.size("places") == F.col("windows"))))
    aligned = (hits.join(texts, "text_key").join(known_words, ["item_id", "opening_names"])
               .where(let(plain_words(F.col("text")), lambda doc: _consistent(
                   F.col("item"), F.col("item_template"), doc, F.col("shift"), F.array_min("places"),
                   F.least(F.array_max("places") + size - 1, F.size("item")))))
               .select("text_key", "item_id", "opening_names", "windows", F.explode("places").alias("place")))
    found = (aligned.groupBy("text_key", "item_id", "opening_names", "windows").agg(F.size(F.collect_set("place")).alias("held"))
             .select("text_key", "item_id", (F.col("held") / F.col("windows")).alias("share"))
             .where(F.col("share") >= least_share)
             .groupBy("text_key", "item_id").agg(F.max("share").alias("share")))
    return found if tiny.isEmpty() else found.unionByName(_filled_sentences(texts, tiny))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; null texts stay."""
    found = contaminated_texts(docs, benchmark).select("text_key").distinct()
    keyed = docs.withColumn("_key", F.xxhash64("text"))
    return keyed.join(found, (keyed["_key"] == found["text_key"]) & keyed["text"].isNotNull(), "left_anti").select(
        docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, with the share of the item that was found."""
    docs = table(spark, data_dir, "documents")
    found = contaminated_texts(docs, table(spark, data_dir, "benchmark"))
    return docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_key")).join(
        found, "text_key").select("doc_id", "item_id", "share")
