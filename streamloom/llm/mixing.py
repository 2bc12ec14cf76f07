"""Mixing documents of several sources to target amounts of words.

A document may belong to more than one source. Documents are summed up by the
set of their sources; a minimum-cost flow then routes the words of each set to
the targets of its sources. Reading a text once is free and every further time
costs more, so texts repeat only where a target can't be met otherwise.

Within a set, a seeded hash deals the documents into slices, and the plan says
how often each slice is taken for each source. Only sums per set and slice reach
the driver, and the plan goes back as one small row for each set and source.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom.plans.common import table

SLICES = 4096
SEED = 7
#: Cost of the first, second, ... time that a text is taken.
REPEAT_COSTS = (0, 1)
WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_shares(total: float, weights: Sequence[float], caps: Sequence[float]) -> list[float]:
    """``total`` shared by weight; what exceeds a cap is shared again among the others."""
    shares, open_ = [0.0] * len(weights), set(range(len(weights)))
    while open_:
        each = total / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * each >= caps[i]}
        for i in full or open_:
            shares[i] = float(caps[i]) if full else weights[i] * each
        total -= sum(shares[i] for i in full)
        open_ = open_ - full if full else set()
    return shares


def route(supplies: Mapping[tuple, int], targets: Mapping[str | None, int],
          costs: Sequence[int] = REPEAT_COSTS) -> dict[tuple[tuple, str | None], int]:
    """Words that each set of sources gives to each of its sources.

    Successive cheapest paths from the sets over their sources to the targets; a
    set offers its words once at each of ``costs``, which must not fall.
    """
    ends: list[tuple[object, object]] = []
    room: list[int] = []
    price: list[int] = []
    out: dict[object, list[int]] = {}

    def edge(a: object, b: object, words: int, cost: int) -> None:
        for x, y, w, c in ((a, b, words, cost), (b, a, 0, -cost)):  # the second takes words back
            out.setdefault(x, []).append(len(ends))
            ends.append((x, y))
            room.append(w)
            price.append(c)

    given: dict[tuple[tuple, str | None], int] = {}
    for group, words in supplies.items():
        for cost in costs:
            edge("start", ("set", group), words, cost)
        for source in group:
            given[group, source] = len(ends)
            edge(("set", group), ("source", source), words * len(costs), 0)
    for source, words in targets.items():
        edge(("source", source), "end", words, 0)
    while True:
        least, by, waiting = {"start": 0}, {}, deque(["start"])
        while waiting:
            at = waiting.popleft()
            for e in out.get(at, ()):
                to, cost = ends[e][1], least[at] + price[e]
                if room[e] and cost < least.get(to, float("inf")):
                    least[to], by[to] = cost, e
                    waiting.append(to)
        if "end" not in by:
            return {k: room[e + 1] for k, e in given.items()}
        path, at = [], "end"
        while at != "start":
            path.append(by[at])
            at = ends[by[at]][0]
        words = min(room[e] for e in path)
        for e in path:
            room[e] -= words
            room[e ^ 1] += words


def slice_copies(sizes: Mapping[int, int], wanted: Mapping[str | None, int], rounds: int) -> dict[str | None, list[int]]:
    """How often each slice of a set is taken for each source.

    Slices are gone through in order, once before any is repeated, and taken where
    they still fit, so what is missing is less than the smallest slice left.
    """
    free = [(r, k) for r in range(rounds) for k in sorted(sizes) if sizes[k]]
    copies = {}
    for source, words in wanted.items():
        copies[source], rest = [0] * SLICES, []
        for r, k in free:
            if sizes[k] <= words:
                words -= sizes[k]
                copies[source][k] += 1
            else:
                rest.append((r, k))
        free = rest
    return copies


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
          seed: int = SEED, costs: Sequence[int] = REPEAT_COSTS) -> DataFrame:
    """``docs`` with a row for each source of a document and how often the mix takes it there.

    ``docs`` has ``size`` (words) and ``sources`` (array of names, null a name
    like any other; null or empty: the one source null) besides its own columns.
    Sources in order of name, null last, have ``weights`` in turn and share
    ``total_share`` of all words; none gets more than its documents hold when
    each is taken ``len(costs)`` times. Adds ``charged`` (the source),
    ``source_size``, ``target`` and ``copies``. A document is dealt by a seeded
    hash of its columns, so reruns agree and equal rows are treated alike. Columns
    that have the names of added ones are replaced.
    """
    docs = docs.drop("charged", "source_size", "target", "copies")
    given = F.when(F.size("sources") > 0, F.sort_array(F.array_distinct("sources"))).otherwise(
        F.array(F.lit(None).cast("string")))
    deal = F.pmod(F.xxhash64(F.lit(seed), *[c for c in docs.columns if c not in ("size", "sources")]), F.lit(SLICES))
    dealt = docs.withColumns({"_set": F.to_json(given), "_slice": deal.cast("int")})
    sums = dealt.select("_set", "_slice", "size", given.alias("sources")).groupBy("_set", "_slice").agg(
        F.sum("size").alias("size"), F.first("sources").alias("sources")).collect()

    slices: dict[tuple, dict[int, int]] = {}
    names: dict[tuple, str] = {}
    held: dict[str | None, int] = {}
    for row in sorted(sums, key=lambda r: (r["_set"], r["_slice"])):
        group = tuple(row["sources"])
        names[group] = row["_set"]
        slices.setdefault(group, {})[row["_slice"]] = row["size"]
        for source in group:
            held[source] = held.get(source, 0) + row["size"]
    order = sorted(held, key=lambda s: (s is None, s or ""))
    supplies = {group: sum(s.values()) for group, s in slices.items()}
    targets = dict(zip(order, capped_shares(
        total_share * sum(supplies.values()), [weights[i % len(weights)] for i in range(len(order))],
        [held[s] * len(costs) for s in order]), strict=True))
    flows = route(supplies, {s: round(t) for s, t in targets.items()}, costs)
    plan = []
    for group, sizes in slices.items():
        copies = slice_copies(sizes, {s: flows[group, s] for s in group}, len(costs))
        plan += [(names[group], s, held[s], targets[s], copies[s]) for s in group]
    # one row for each set and source, whatever the number of documents
    rows = docs.sparkSession.createDataFrame(
        plan, "_set string, charged string, source_size long, target double, _copies array<int>")
    return dealt.join(F.broadcast(rows), "_set").withColumn("copies", F.get("_copies", F.col("_slice"))).select(
        *docs.columns, "charged", "source_size", "target", "copies")


def _sized(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"size": word_count(F.col("text")), "sources": F.array("source")})


def training_mix(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, with ``mix_copies``, the times that each is taken."""
    own = [F.col(f"doc.{c}").alias(c) for c in docs.columns if c != "mix_copies"]
    packed = docs.select(F.struct(*docs.columns).alias("doc"), word_count(F.col("text")).alias("size"),
                         F.array("source").alias("sources"))
    return mixed(packed).where("copies > 0").select(*own, F.col("copies").alias("mix_copies"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the words that a mix of all sources takes from it."""
    docs = _sized(table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                              F.col("charged").alias("source"), "copies")
