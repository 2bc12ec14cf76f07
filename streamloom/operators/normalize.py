"""Split one nested document per message into several linked tables.

Each part of a split names its table, its key column, the fields it takes
from the document, and the other parts it refers to. Keys are derived from the
message identity and the table name, so all keys of one message are computed
on the same parsed row: no positional joins are needed to link the parts, and
every table is a projection of the one parsed DataFrame (no shuffle).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from streamloom.functions.keys import surrogate_key


@dataclass(frozen=True)
class Part:
    table: str
    key: str
    fields: Mapping[str, Column] = field(default_factory=dict)
    refs: Sequence[str] = ()


def link_children(parts: Sequence[Part], identity: str = "msg_id") -> dict[str, Column]:
    """The key column of every part, computed from the message identity."""
    return {p.table: surrogate_key(p.table, identity).alias(p.key) for p in parts}


def split_document(decoded: DataFrame, parts: Sequence[Part], identity: str = "msg_id") -> dict[str, DataFrame]:
    """One DataFrame per part: ``identity``, its key, its fields, then the keys of
    the parts it refers to (foreign keys, including the bridge's references)."""
    keys = link_children(parts, identity)
    by_table = {p.table: p for p in parts}
    out = {}
    for p in parts:
        refs = [keys[r].alias(by_table[r].key) for r in p.refs]
        cols = [decoded[identity], keys[p.table]] + [c.alias(n) for n, c in p.fields.items()] + refs
        out[p.table] = decoded.select(*cols)
    return out
