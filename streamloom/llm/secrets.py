"""Secrets in texts: plain patterns, and parts that are telling only together.

Some strings give a secret away by themselves: an assignment to ``password``, an
access key id, a long run of hexadecimal digits. Others are ordinary alone: a
login name, a mixed token, a host. Such weak parts are reported only where a
complementary part stands within the same scope, a paragraph: a secret beside an
identifier or an endpoint, and the other way round. The path of a link is never a
secret; within an address only the login and telling parameters can be.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom.plans.common import table

_HEX = b"0123456789abcdef"
_TOKEN = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"

#: Telling alone: kind, pattern, the group that is measured, its least length.
ASSIGN = ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                               re.IGNORECASE | re.ASCII), 2, 6)
ACCESS = ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20)
HEX_LENGTH = 24
#: Parts that count only beside a complementary one; the group is the part's span.
IDENTIFIER = re.compile(r"""\b(?:user(?:name|_?id)?|login|account|client_?id)["']?\x20?[:=]\x20?["']?([\w.@+-]{3,})""",
                        re.IGNORECASE | re.ASCII)
ENDPOINT = re.compile(r"\b((?:https?|ftp|ssh|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]+)",
                      re.IGNORECASE | re.ASCII)
#: Where an address can hold a credential: before the host, or in a parameter with a telling name.
IN_ADDRESS = re.compile(r"://([^/?#\s]*)@|[?&;][\w.-]*(?:key|token|secret|pass|pwd|auth|sig|cred)[\w.-]*=([^&#\s]+)",
                        re.IGNORECASE | re.ASCII)
CREDENTIAL_LENGTH = 20
STRONG_KINDS = ["assign", "access", "hex"]
KINDS = [*STRONG_KINDS, "identifier", "credential", "endpoint"]
ROLES = {"assign": "secret", "hex": "secret", "credential": "secret",
         "access": "identifier", "identifier": "identifier", "endpoint": "endpoint"}
COMPLEMENTS = {"secret": ("identifier", "endpoint"), "identifier": ("secret",), "endpoint": ("secret",)}
MASK = "[secret]"
_PARAGRAPH_END = re.compile(r"\n[ \t\r]*\n")


class Span(NamedTuple):
    """A found part: code points ``start`` to ``end``, the end exclusive."""

    start: int
    end: int
    kind: str


def _runs(text: str, characters: bytes, least: int) -> Iterator[tuple[int, int]]:
    """Maximal runs of ``characters`` (ASCII) that have the least length."""
    marks = text.encode("latin-1", "replace").translate(_marks(characters))
    wanted, at = b"1" * least, 0
    while (start := marks.find(wanted, at)) >= 0:
        at = marks.find(b"0", start)
        at = len(marks) if at < 0 else at
        yield start, at


@cache
def _marks(characters: bytes) -> bytes:
    return bytes(b"01"[c in characters] for c in range(256))


def strong_spans(text: str) -> list[Span]:
    """Parts that are telling alone; matches don't overlap within a kind, and
    one that is too short still uses up its characters."""
    patterns = [ASSIGN] * (":" in text or "=" in text) + [ACCESS]
    found = [Span(*m.span(), kind) for kind, pattern, group, least in patterns for m in pattern.finditer(text)
             if m.end(group) - m.start(group) >= least]
    return found + [Span(*run, "hex") for run in _runs(text, _HEX, HEX_LENGTH)]


def weak_spans(text: str) -> list[Span]:
    """Login names and ids, mixed tokens of letters and digits, and addresses of services."""
    found = [Span(*run, "credential") for run in _runs(text, _TOKEN, CREDENTIAL_LENGTH)
             if any(map(str.isdigit, text[slice(*run)])) and any(map(str.isalpha, text[slice(*run)]))]
    if ":" in text or "=" in text:
        found += [Span(*m.span(1), "identifier") for m in IDENTIFIER.finditer(text)]
    if "://" in text:
        addresses = [m.span(1) for m in ENDPOINT.finditer(text)]
        telling = [m.span(m.lastindex) for address in addresses for m in IN_ADDRESS.finditer(text, *address)]

        def within(spans: list[tuple[int, int]], part: Span) -> bool:
            """Whether the last span that starts before the part's end reaches into it."""
            k = bisect_left(spans, (part.end,))
            return k > 0 and spans[k - 1][1] > part.start

        found = [s for s in found if s.kind != "credential" or not within(addresses, s) or within(telling, s)]
        found += [Span(*address, "endpoint") for address in addresses]
    return found


def linked_spans(text: str, strong: list[Span]) -> list[Span]:
    """Weak parts with a complementary part in the same paragraph.

    Parts are joined to the interval of the paragraph that they start in, which
    holds the roles seen there. A weak part that lies wholly inside a strong one
    is no part; one that holds a strong one, such as an address with a password,
    or only overlaps it still counts.
    """
    taken = sorted(strong)
    starts, reach = [t.start for t in taken], [0, *accumulate((t.end for t in taken), max)]
    weak = [s for s in weak_spans(text) if reach[bisect_right(starts, s.start)] < s.end]
    if not weak:
        return []
    ends = [m.end() for m in _PARAGRAPH_END.finditer(text)]
    roles: dict[int, set[str]] = {}
    for s in strong + weak:
        roles.setdefault(bisect_left(ends, s.start + 1), set()).add(ROLES[s.kind])
    return [s for s in weak if roles[bisect_left(ends, s.start + 1)].intersection(COMPLEMENTS[ROLES[s.kind]])]


def secret_spans(text: str | None) -> list[Span]:
    """All secrets of a text by start, then in the order of ``KINDS``; none in a null text."""
    if not text:
        return []
    strong = strong_spans(text)
    return sorted(strong + linked_spans(text, strong), key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def found_secrets(text: Column) -> Column:
    """Array of (kind, start, end) for a text column."""
    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[(s.kind, s.start, s.end) for s in secret_spans(t)] for t in texts], dtype=object)

    return find(text)


def masked(text: str | None) -> str | None:
    """The text with every secret replaced by ``[secret]``; overlapping ones by one."""
    if not text:
        return text
    parts, at = [], 0
    for s in secret_spans(text):
        if s.start >= at:
            parts += [text[at:s.start], MASK]
        at = max(at, s.end)
    return "".join([*parts, text[at:]])


def without_secrets(docs: DataFrame) -> DataFrame:
    """All documents, with secrets masked in ``text`` and ``n_chars`` counted anew where it changed."""
    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([masked(t) for t in texts], dtype=object)

    clean = docs.withColumn("_clean", mask("text"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.col("_clean").eqNullSafe(F.col("text")), F.col("n_chars"))
                                 .otherwise(F.length("_clean").cast(docs.schema["n_chars"].dataType)))
    return clean.withColumn("text", F.col("_clean")).select(docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the plain ones, and all spans."""
    docs = table(spark, data_dir, "documents")

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = secret_spans(text)
            written = [f"{s.kind}:{s.start}:{s.end}" for s in spans]
            plain = ",".join(w for w, s in zip(written, spans, strict=True) if s.kind in STRONG_KINDS)
            rows.append((*(sum(s.kind == k for s in spans) for k in STRONG_KINDS),
                         hashlib.sha256(plain.encode()).hexdigest(), ",".join(written)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select("doc_id", describe("text").alias("s")).select("doc_id", "s.*")
