"""JSON messages: encode rows, decode the broker envelope, decode payloads.

Decoding is permissive, like Spark's ``from_json`` defaults: a field whose JSON
value does not fit its declared type becomes NULL while its siblings survive.
Each decoded row also gets a ``parse_status``:

- ``malformed``: the value is not one JSON object (NULL, empty, truncated, an
  array or a scalar). Its fields are all NULL and the row belongs in rejects.
- ``partial``: an object where some declared field has a value of the wrong
  type (``0.4`` or ``"80"`` in an integer field).
- ``ok``: everything else, including missing and unknown fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from streamloom.functions.keys import msg_id

CORRUPT = "_corrupt_record"
WHITESPACE_ONLY = r"^\s*$"


def envelope_decode(messages: DataFrame) -> DataFrame:
    """Broker envelope to text: ``msg_id``, ``key`` and ``value`` as UTF-8 text,
    the message coordinates and ``broker_ts`` (the append timestamp)."""
    return messages.select(
        msg_id().alias("msg_id"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("broker_ts"),
    )


def is_json_object(value: Column | str) -> Column:
    """True when the text is exactly one JSON object, never NULL.

    Text after the object, a second object, single quotes, NaN and raw control
    characters make it false. The text is read as the first element of an array; a
    parser that stops early, say at a bracket too many, doesn't reach the mark behind it.
    """
    v = F.col(value) if isinstance(value, str) else value
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    mark = F.xxhash64(v).cast("string")  # no text holds its own hash
    read = F.from_json(F.concat(F.lit("["), v, F.lit(',{"end":"'), mark, F.lit('"}]')), "array<map<string,string>>", strict)
    return F.coalesce(v.rlike(r"^\s*\{") & (F.get(read, F.lit(1))["end"] == mark), F.lit(False))


def json_kind(value: Column | str, path: str) -> Column:
    """The type that one field has in a JSON text, such as ``STRING`` or ``BOOLEAN``; NULL if it is missing.

    This reads the whole text again: use it behind a cheap test for the few rows in doubt.
    """
    return F.schema_of_variant(F.try_variant_get(F.try_parse_json(value), f"$.{path}", "variant"))


def parse_status(is_object: Column, parsed: Column) -> Column:
    """``malformed`` / ``partial`` / ``ok`` from ``is_json_object`` and a ``from_json``
    result that carries the corrupt-record field."""
    return (
        F.when(parsed.isNull() | ~is_object, F.lit("malformed"))
        .when(parsed[CORRUPT].isNotNull(), F.lit("partial"))
        .otherwise(F.lit("ok"))
    )


def reject_reason(value: Column | str) -> Column:
    """Why a message value is not one JSON object, or NULL when it is one:
    ``null_value``, ``empty_value`` (zero bytes or white space), ``not_object``
    (valid JSON of another kind) or ``invalid_json``."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        F.when(v.isNull(), F.lit("null_value"))
        .when(v.rlike(WHITESPACE_ONLY), F.lit("empty_value"))
        .when(is_json_object(v), F.lit(None).cast("string"))
        .when(~v.rlike(r"^\s*\{") & F.try_parse_json(v).isNotNull(), F.lit("not_object"))
        .otherwise(F.lit("invalid_json"))
    )


def json_decode(df: DataFrame, schema: StructType, value: str = "value", into: str | None = None) -> DataFrame:
    """Parse ``value`` against ``schema`` and add ``parse_status``.

    With ``into=None`` the top-level fields become columns; otherwise the parsed
    struct is kept in one column named ``into``. Malformed rows get NULL fields.
    """
    with_corrupt = StructType(list(schema.fields) + [StructField(CORRUPT, StringType())])
    parsed = F.from_json(F.col(value), with_corrupt, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    # The one-element explode is a barrier for the optimizer: filters on decoded
    # fields stay above it instead of being pushed down by inlining from_json
    # into every predicate, so each payload is parsed exactly once.
    once = F.struct(parsed.alias("doc"), is_json_object(value).alias("is_object"))
    staged = df.select("*", F.explode(F.array(once)).alias("_once")).withColumn("_parsed", F.col("_once.doc"))
    status = parse_status(F.col("_once.is_object"), F.col("_parsed"))
    staged = staged.withColumn("parse_status", status)
    fields = [f.name for f in schema.fields]
    doc = F.when(F.col("parse_status") != "malformed", F.col("_parsed"))
    keep = list(df.columns)
    if into is not None:
        body = F.struct(*[doc[f].alias(f) for f in fields]).alias(into)
        return staged.select(*keep, "parse_status", body)
    return staged.select(*keep, "parse_status", *[doc[f].alias(f) for f in fields])


def json_encode(fields: Sequence[str], out: str = "json") -> Column:
    """One JSON object per row over ``fields`` in that order; NULLs written as
    explicit ``null``, never omitted; non-ASCII text kept."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"}).alias(out)


def json_decode_nested(df: DataFrame, schema: StructType, value: str = "value", into: str = "doc") -> DataFrame:
    """Decode a nested document (structs, string arrays, hyphenated field names)
    into one struct column ``into``, with ``parse_status``."""
    return json_decode(df, schema, value, into=into)


def struct_flatten(df: DataFrame, path: str, drop: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Lift the fields of struct column ``path`` to top-level columns, leaving out
    ``drop``; ``keep`` names other columns to carry along."""
    fields = [f for f in df.select(f"{path}.*").columns if f not in set(drop)]
    return df.select(*keep, *[F.col(path)[f].alias(f) for f in fields])


def to_messages(df: DataFrame, fields: Sequence[str], key: str | Column | None = None,
                keep: Sequence[str] = ()) -> DataFrame:
    """Rows as keyed JSON messages: ``key`` is a column's text, a constant
    (``F.lit(...)``) or absent (NULL); ``value`` is one JSON object with
    explicit nulls. ``keep`` names columns to carry along (such as the source line)."""
    if key is None:
        k = F.lit(None).cast("string")
    elif isinstance(key, str):
        k = F.col(key).cast("string")
    else:
        k = key.cast("string")
    return df.select(*keep, k.alias("key"), json_encode(fields, "value"))
