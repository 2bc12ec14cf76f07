"""Table constraints run as Spark jobs.

Each check returns the rows with ``accepted`` and ``reason`` columns (or a pair
of DataFrames via ``split``). Rules follow SQL CHECK semantics: a rule whose
predicate is NULL passes. Key checks keep the earliest message per key; they
aggregate per key (map-side partial aggregation, so a hot key is combined
before the shuffle) and join the winner back, instead of sorting each key's
rows in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamloom.specs import Rule, TableSpec, children_of


def first_failing(rules: Sequence[Rule]) -> Column:
    """The reason of the first rule the row violates, else NULL."""
    expr = F.lit(None).cast("string")
    for rule in reversed(list(rules)):
        expr = F.when(F.coalesce(F.expr(rule.violation), F.lit(False)), F.lit(rule.reason)).otherwise(expr)
    return expr


def check_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``reason`` (first failing rule) and ``accepted``."""
    return df.withColumn("reason", first_failing(rules)).withColumn("accepted", F.col("reason").isNull())


def not_null_rules(spec: TableSpec, reasons: Mapping[str, str] | None = None) -> list[Rule]:
    """One rule per required column (``null_<column>`` unless renamed)."""
    reasons = reasons or {}
    return [Rule(reasons.get(c.name, f"null_{c.name}"), f"`{c.name}` IS NULL") for c in spec.columns if c.required]


def check_not_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    return check_rules(df, not_null_rules(spec))


def check_predicates(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The spec's declared rules, in declaration order."""
    return check_rules(df, spec.rules)


def split(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) rows of a checked DataFrame."""
    return checked.where("accepted"), checked.where("NOT accepted")


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """For each key, ``value`` of its earliest row by ``order``; one row per key."""
    return df.groupBy(*keys).agg(F.min_by(F.col(value), F.struct(*order)).alias(f"first_{value}"))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """For each key, the ``values`` of its latest row by ``order``; one row per key."""
    best = F.max_by(F.struct(*values), F.struct(*order)).alias("_latest")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def check_primary_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("partition", "offset"),
    row_id: str = "msg_id",
    reason: str = "duplicate_key",
    existing: DataFrame | None = None,
) -> DataFrame:
    """Earliest row per key accepted, later rows rejected with ``reason``.

    Rows with a NULL key component are not checked here (they fail the
    not-null rule). ``existing`` holds keys already stored; rows whose key is
    among them are rejected too. Adds ``first_<row_id>`` (the winner).
    """
    checked = df.where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    winners = earliest_per_key(checked, keys, list(order) + [row_id], row_id)
    out = checked.join(winners, list(keys), "left")
    dup = F.col(row_id) != F.col(f"first_{row_id}")
    if existing is not None:
        stored = existing.select(*keys).distinct().withColumn("_stored", F.lit(True))
        out = out.join(stored, list(keys), "left")
        dup = dup | F.col("_stored").isNotNull()
        out = out.withColumn("_dup", dup).drop("_stored")
    else:
        out = out.withColumn("_dup", dup)
    return (out.withColumn("accepted", ~F.col("_dup"))
               .withColumn("reason", F.when(F.col("_dup"), F.lit(reason)))
               .drop("_dup"))


def check_unique(
    df: DataFrame,
    column: str,
    order: Sequence[str] = ("partition", "offset"),
    row_id: str = "msg_id",
    reason: str = "duplicate_email",
    existing: DataFrame | None = None,
) -> DataFrame:
    """Unique values in ``column``: the earliest row per value wins; NULLs never
    clash and are not returned."""
    return check_primary_key(df, [column], order, row_id, reason, existing)


def check_foreign_keys(df: DataFrame, refs: Iterable[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """For each (column, parent DataFrame, parent column, reason), add
    ``<column>_found`` and set ``reason`` to the first missing reference.

    Parents are reduced to their distinct keys before the join, so the join's
    build side is as small as the parent's key set; AQE broadcasts it when it
    turns out small and splits skewed child keys otherwise.
    """
    out = df
    reasons = []
    for col, parent, parent_col, reason in refs:
        keys = parent.select(F.col(parent_col).alias(col)).where(F.col(col).isNotNull()).distinct()
        flag = f"{col}_found"
        out = out.join(keys.withColumn(flag, F.lit(True)), col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
        reasons.append((flag, reason))
    reason_col = F.lit(None).cast("string")
    for flag, reason in reversed(reasons):
        reason_col = F.when(~F.col(flag), F.lit(reason)).otherwise(reason_col)
    return out.withColumn("reason", reason_col).withColumn("accepted", F.col("reason").isNull())


def mark_cascade(
    tables: Mapping[str, DataFrame],
    specs: Mapping[str, TableSpec],
    table: str,
    condition: Column,
) -> dict[str, DataFrame]:
    """All tables with ``deleted``: true for rows of ``table`` matching ``condition``
    and, transitively, for rows whose foreign key refers to a deleted row. Parents
    are never deleted; foreign keys must not form a cycle."""
    reached, queue = {table}, [table]
    while queue:
        for child, _ in children_of(specs, queue.pop()):
            if child in tables and child not in reached:
                reached.add(child)
                queue.append(child)
    marked: dict[str, DataFrame] = {}

    def mark(name: str) -> DataFrame:
        if name not in marked:
            rows = tables[name].withColumn("deleted", F.coalesce(condition, F.lit(False)) if name == table else F.lit(False))
            for fk in specs[name].foreign_keys if name in reached else ():
                if fk.parent in reached:
                    gone = mark(fk.parent).where("deleted").select(
                        F.col(fk.parent_column).alias(fk.column), F.lit(True).alias("_gone")).distinct()
                    rows = rows.join(gone, fk.column, "left").withColumn(
                        "deleted", F.col("deleted") | F.col("_gone").isNotNull()).drop("_gone")
            marked[name] = rows
        return marked[name]

    return {name: mark(name) for name in tables}


def cascade_delete(
    tables: Mapping[str, DataFrame],
    specs: Mapping[str, TableSpec],
    table: str,
    condition: Column,
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """(surviving, deleted) rows of each table after ``mark_cascade``."""
    marked = mark_cascade(tables, specs, table, condition)
    return tuple({name: rows.where(side).drop("deleted") for name, rows in marked.items()} for side in ("NOT deleted", "deleted"))


def conform_types(df: DataFrame, spec: TableSpec, overflow_reason: str = "overflow",
                  length_reason: str = "too_long") -> DataFrame:
    """Narrow ``df`` to the spec's declared columns and types.

    Decimal columns are rounded half up to their scale; a value that does not
    fit the precision is rejected (``overflow``) rather than stored as NULL.
    Text over a column's character limit is rejected (``too_long``). Columns
    not in the spec are kept as they are (bookkeeping travels along). Adds
    ``accepted`` and ``reason``; a value too large for its column is NULL in
    the narrowed column, so keep the payload with rejected rows.
    """
    from pyspark.sql.types import DecimalType, _parse_datatype_string
    over = F.lit(False)
    casts = {}
    for c in spec.columns:
        if c.name not in df.columns:
            continue
        dtype = _parse_datatype_string(c.dtype)
        if isinstance(dtype, DecimalType):
            narrowed = F.round(F.col(c.name), dtype.scale).try_cast(dtype)
            over = over | (F.col(c.name).isNotNull() & narrowed.isNull())
            casts[c.name] = narrowed
    long_text = F.lit(False)
    for c in spec.columns:
        if c.max_length and c.name in df.columns:
            long_text = long_text | F.coalesce(F.char_length(c.name) > c.max_length, F.lit(False))
    reason = F.when(over, F.lit(overflow_reason)).when(long_text, F.lit(length_reason))
    out = df.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    return out.withColumns(casts)
