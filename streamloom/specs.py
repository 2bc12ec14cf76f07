"""Declarative table specifications.

One ``TableSpec`` per target table holds its columns, types, keys, rules and
foreign keys. Casts, validation, DDL and write order are all derived from it,
so the jobs, the constraint checks and the sinks cannot drift apart.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StructField, StructType, _parse_datatype_string


@dataclass(frozen=True)
class Col:
    """One column: Spark type (DDL text), whether it is required, and an optional
    character limit (``VARCHAR(n)``)."""

    name: str
    dtype: str
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class Rule:
    """A named check: rows where ``violation`` (SQL) is true are rejected with
    ``reason``. A NULL result passes, as in SQL CHECK constraints."""

    reason: str
    violation: str


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]
    primary_key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    rules: tuple[Rule, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    # Columns that travel with every row for bookkeeping (message identity).
    carry: tuple[Col, ...] = field(default_factory=lambda: (Col("msg_id", "string", True),))

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def schema(self, with_carry: bool = True) -> StructType:
        cols = (list(self.carry) if with_carry else []) + list(self.columns)
        return StructType([StructField(c.name, _parse_datatype_string(c.dtype), not c.required) for c in cols])

    def jdbc_column_types(self) -> str:
        """``createTableColumnTypes`` text: VARCHAR(n) for required text columns
        with a limit (other text columns keep the dialect's default text type)."""
        parts = []
        for c in self.columns:
            if c.dtype == "string" and c.max_length and c.required:
                parts.append(f"`{c.name}` VARCHAR({c.max_length})")
        return ", ".join(parts)


def write_order(specs: Mapping[str, TableSpec]) -> list[str]:
    """Table names with every parent before its children (foreign-key order)."""
    done: list[str] = []
    pending = dict(specs)
    while pending:
        ready = [n for n, s in pending.items() if all(fk.parent in done or fk.parent == n for fk in s.foreign_keys)]
        if not ready:
            raise ValueError(f"foreign keys form a cycle among {sorted(pending)}")
        for n in sorted(ready, key=list(specs).index):
            done.append(n)
            pending.pop(n)
    return done


def write_levels(specs: Mapping[str, TableSpec]) -> list[list[str]]:
    """Tables grouped by depth in the foreign-key graph: every table's parents
    are in earlier groups, so the tables of one group can be written together."""
    depth: dict[str, int] = {}
    for name in write_order(specs):
        parents = [fk.parent for fk in specs[name].foreign_keys if fk.parent in specs and fk.parent != name]
        depth[name] = 1 + max((depth[p] for p in parents), default=-1)
    levels: list[list[str]] = [[] for _ in range(max(depth.values(), default=-1) + 1)]
    for name in write_order(specs):
        levels[depth[name]].append(name)
    return levels


def children_of(specs: Mapping[str, TableSpec], parent: str) -> Iterable[tuple[str, ForeignKey]]:
    """(child table, foreign key) pairs that refer to ``parent``."""
    for name, spec in specs.items():
        for fk in spec.foreign_keys:
            if fk.parent == parent:
                yield name, fk


def length_rules(spec: TableSpec, reason: str = "too_long") -> list[Rule]:
    """One rule covering every column with a character limit."""
    limited = [c for c in spec.columns if c.max_length]
    if not limited:
        return []
    expr = " OR ".join(f"char_length(`{c.name}`) > {c.max_length}" for c in limited)
    return [Rule(reason, expr)]
