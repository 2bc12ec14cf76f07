"""Order MinHash: document fingerprints that follow the edit distance.

A plain MinHash sees only which words a text has. Here the words' runs (k-mers)
compete with the number of their occurrence, so repeats count, and the smallest
ones of each compartment are hashed as a tuple in the order in which they stand
in the text, so moved text changes the fingerprint.

Everything is a column expression over built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamloom.llm.decontamination import let

KMER_WORDS = 2
#: Compartments are the leading bits of a k-mer's hash; each gives one tuple.
COMPARTMENT_BITS = 6
TUPLE = 2
#: Low bits of a sort key that hold the place in the text.
_PLACE_BITS = 24


def _compartment(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - COMPARTMENT_BITS)


def _sort_keys(words: Column) -> Column:
    """A number for each k-mer: its hash, then its place.

    In order of these numbers equal k-mers stand by place, so the n-th of them is
    the n-th occurrence.
    """
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - KMER_WORDS + 1, F.lit(1))), lambda i: _key(
        F.xxhash64(F.slice(words, i, KMER_WORDS)), F.least(i, F.lit((1 << _PLACE_BITS) - 1)).cast("long")))


def _key(code: Column, place: Column) -> Column:
    return F.shiftleft(F.shiftrightunsigned(code, _PLACE_BITS), _PLACE_BITS).bitwiseOR(place)


def _place(key: Column) -> Column:
    return key.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))


def _numbered(keys: Column) -> Column:
    """Sorted keys in which the hash stands for a k-mer and the number of its occurrence.

    A first occurrence keeps the k-mer's own hash, so only repeats are counted.
    """
    kmer = lambda x: F.shiftrightunsigned(x, _PLACE_BITS)
    repeats = lambda again: F.array_compact(F.transform(again, lambda x, i: F.when(
        (i == 0) | (kmer(F.get(again, i - 1)) != kmer(x)), i)))
    renewed = lambda again: let(repeats(again), lambda starts: F.flatten(F.transform(starts, lambda start, k: F.transform(
        F.slice(again, start + 1, F.coalesce(F.get(starts, k + 1), F.size(again)) - start),
        lambda x, n: _key(F.xxhash64(kmer(x), n), _place(x))))))
    same = lambda x, i: (i > 0) & (kmer(F.get(keys, F.greatest(i - 1, F.lit(0)))) == kmer(x))
    return let(F.filter(keys, same), lambda again: F.when(F.size(again) == 0, keys).otherwise(
        F.sort_array(F.concat(F.filter(keys, lambda x, i: ~same(x, i)), renewed(again)))))


def _tuple_hash(smallest: Column, at: Column) -> Column:
    """Compartment and hash of the tuple that ends at an index, its k-mers in text order."""
    members = F.filter(F.slice(smallest, F.greatest(at - TUPLE + 2, F.lit(1)), F.least(at + 1, F.lit(TUPLE))),
                       lambda x: _compartment(x) == _compartment(F.get(smallest, at)))
    in_order = F.transform(F.array_sort(F.transform(members, lambda x: F.struct(
        _place(x).alias("place"), F.shiftrightunsigned(x, _PLACE_BITS).alias("kmer")))), lambda s: s["kmer"])
    return F.shiftleft(_compartment(F.get(smallest, at)), 24).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64(in_order), 40)).cast("int")


def order_minhash(text: Column) -> Column:
    """Fingerprint of a text: an array of up to 64 tuple hashes, empty without words (or for null)."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")
    smallest = let(words, lambda w: F.when(F.size(w) > 0, let(let(F.sort_array(_sort_keys(w)), _numbered), lambda keys: F.filter(
        keys, lambda x, i: (i < TUPLE) | (_compartment(F.get(keys, i - TUPLE)) != _compartment(x))))).otherwise(
        F.array().cast("array<bigint>")))
    return let(smallest, lambda s: F.transform(
        F.filter(F.transform(s, lambda x, i: F.when(
            F.coalesce(_compartment(F.get(s, i + 1)) != _compartment(x), F.lit(True)), i)), lambda i: i.isNotNull()),
        lambda i: _tuple_hash(s, i)))


def as_text(fingerprint: Column) -> Column:
    """Eight hexadecimal digits for each tuple."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Share of compartments with equal tuples, among those that either text fills; 1 for two empty texts."""
    compartments = lambda f: F.transform(f, lambda x: F.shiftright(x, 24))
    either = F.size(F.array_union(compartments(a), compartments(b)))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / either)
