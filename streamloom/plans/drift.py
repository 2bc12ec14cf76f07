"""What weather messages really carry, compared with the declared document.

A decoder drops fields that it doesn't know, so a renamed or retyped field shows
only as NULLs in the tables. This report walks whole messages instead.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from streamloom.domains import WEATHER_DOCUMENT
from streamloom.functions.json import is_json_object
from streamloom.plans.common import topic

MISSING = "missing"


class _Fields(list):
    """The (name, value) pairs of one JSON object, repeated names included."""


def declared_types(schema: DataType, path: str = "") -> dict[str, tuple[str, ...]]:
    """For each declared path, the JSON types that it can hold besides null."""
    if isinstance(schema, StructType):
        found = {path: ("object",)} if path else {}
        for f in schema.fields:
            found |= declared_types(f.dataType, f"{path}.{f.name}" if path else f.name)
        return found
    if isinstance(schema, ArrayType):
        return {path: ("array",)} | declared_types(schema.elementType, path + "[]")
    return {path: ("string", "integer", "decimal") if isinstance(schema, StringType) else ("integer",)}


def json_paths(text: str) -> set[tuple[str, str]]:
    """(path, JSON type) of every field and list element of one JSON object."""
    # numbers stand for their type: a fraction or an exponent makes a decimal
    doc = json.loads(text, object_pairs_hook=_Fields, parse_int=lambda _: 0, parse_float=lambda _: 0.5)
    kinds = {_Fields: "object", list: "array", str: "string", bool: "boolean", type(None): "null",
             int: "integer", float: "decimal"}
    found, waiting = set(), [("", doc)]
    while waiting:
        path, value = waiting.pop()
        if path:
            found.add((path, kinds[type(value)]))
        if isinstance(value, _Fields):
            waiting += [(f"{path}.{name}" if path else name, v) for name, v in value]
        elif isinstance(value, list):
            waiting += [(path + "[]", v) for v in value]
    return found


def field_usage(messages: DataFrame, schema: StructType) -> DataFrame:
    """(path, json_type, status, messages, first_seen) over messages in broker shape.

    Counts are summed up within each batch of messages before they are shuffled.
    Messages that are not exactly one JSON object are left out.
    """
    declared = declared_types(schema)
    expected = {path for path in declared if "[]" not in path}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, str], list[int]] = {}
            for text, at in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = json_paths(text)
                lacking = expected.difference(path for path, _ in found)
                for key in [*found, *((path, MISSING) for path in lacking)]:
                    entry = seen.setdefault(key, [0, at])
                    entry[0] += 1
                    entry[1] = min(entry[1], at)
            yield pa.RecordBatch.from_arrays([
                pa.array([path.encode("utf-8", "replace").decode() for path, _ in seen], pa.string()),
                pa.array([kind for _, kind in seen], pa.string()),
                pa.array([n for n, _ in seen.values()], pa.int64()),
                pa.array([at for _, at in seen.values()], pa.int64())], names=["path", "json_type", "n", "at"])

    objects = messages.select(F.col("value").cast("string").alias("value"), F.unix_micros("timestamp").alias("at")).where(
        is_json_object("value"))
    usage = objects.mapInArrow(count, "path string, json_type string, n long, at long").groupBy("path", "json_type").agg(
        F.sum("n").alias("messages"), F.timestamp_micros(F.min("at")).alias("first_seen"))
    # one entry for each declared field
    fits = F.create_map(*[c for path, kinds in declared.items() for c in (
        F.lit(path), F.array(*map(F.lit, (*kinds, "null"))))])[F.col("path")]
    status = (F.when(F.col("json_type") == MISSING, MISSING).when(fits.isNull(), "undeclared")
              .when(F.array_contains(fits, F.col("json_type")), "ok").otherwise("wrong_type"))
    return usage.select("path", "json_type", status.alias("status"), "messages", "first_seen")


def weather_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, misspelt, missing and wrongly typed fields of the weather topic."""
    return field_usage(topic(spark, data_dir, "weather_topic"), WEATHER_DOCUMENT)
