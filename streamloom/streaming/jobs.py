"""The ingest jobs as micro-batch handlers.

Every handler decodes the batch once, persists it, counts it for the audit,
skips the writes of an empty batch, and writes each table through a sink that
replaces the batch's earlier output, so a replay after a failure or restart
leaves one copy of every row. Malformed messages go to a rejects table with
their payload.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamloom.domains import WEATHER_SPECS
from streamloom.specs import Col, TableSpec
from streamloom.functions.keys import key_fallback
from streamloom.functions.json import envelope_decode, reject_reason
from streamloom.plans.retail import (
    BOOKKEEPING, CUSTOMER_COLUMNS, PRODUCT_COLUMNS, SALE_COLUMNS, decoded_customers, decoded_products, decoded_sales,
    quarantined,
)
from streamloom.plans.weather import decode_weather, rejects_of_decoded, split_weather, without_spent_payloads
from streamloom.sinks.tables import ParquetTables, multi_table_write
from streamloom.sources.topics import in_shares
from streamloom.streaming.runner import AUDIT_TABLE, batch_audit

REJECTS = "rejects"
# The quarantine of malformed messages: no keys, no links to other tables.
REJECTS_SPEC = TableSpec("rejects", (Col("reason", "string"), Col("payload", "string"), Col("broker_ts", "timestamp")))


RAW_COLUMNS = ["msg_id", "id", "value", "partition", "offset", "broker_ts"]


def decoded_raw(messages: DataFrame) -> DataFrame:
    """Messages of any kind with an ``id``: the key or, where it is NULL, a generated one."""
    return envelope_decode(messages).withColumn("id", key_fallback("key", "kafka_messages"))


def raw_rows(messages: DataFrame) -> DataFrame:
    """The raw archive: every message as (id, value); a NULL key gets a generated id."""
    return decoded_raw(messages).select(*RAW_COLUMNS)


# table name, decoder, the table's columns, and whether malformed messages are rejected
FLAT_JOBS: Mapping[str, tuple[str, Callable[[DataFrame], DataFrame], list[str], bool]] = {
    "customers": ("customers", decoded_customers, [*CUSTOMER_COLUMNS, *BOOKKEEPING], True),
    "products": ("products", decoded_products, [*PRODUCT_COLUMNS, *BOOKKEEPING], True),
    "sales": ("sales", decoded_sales, [*SALE_COLUMNS, *BOOKKEEPING], True),
    "raw_archive": ("kafka_messages", decoded_raw, RAW_COLUMNS, False),
}


def flat_messages(job: str, messages: DataFrame) -> DataFrame:
    """Every message of a flat-record job with all that its tables store of it.

    A stream is decoded here, before it is cut into batches: planning the decoding
    again for each small batch takes longer than the batch itself.
    """
    _, decode, _, quarantine = FLAT_JOBS[job]
    decoded = decode(messages)
    if quarantine:
        decoded = decoded.withColumn("detail", F.when(F.col("parse_status") == "malformed", reject_reason("value")))
    return decoded


def flat_tables(job: str, decoded: DataFrame) -> dict[str, DataFrame]:
    """The rows of each table of a flat-record job, from ``flat_messages``."""
    table, _, columns, quarantine = FLAT_JOBS[job]
    if not quarantine:
        return {table: decoded.select(*columns)}
    return {table: decoded.where("parse_status != 'malformed'").select(*columns),
            REJECTS: quarantined(decoded.where("parse_status = 'malformed'"), table)}


def flat_handler(job: str, sink) -> Callable[[DataFrame, int], None]:
    """Handler of one flat-record job (customers, products, sales or the raw archive) for a stream of ``flat_messages``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            sent = batch.selectExpr("CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value", "topic", "partition",
                                    "offset", "broker_ts AS timestamp")
            n, audit = batch_audit(sent, batch_id, job)
            if n > 0:
                # The table and its quarantine do not refer to each other: written together.
                outputs = flat_tables(job, batch)
                specs = {name: TableSpec(name, ()) for name in outputs}
                multi_table_write(outputs, specs, sink, batch_id)
            # The audit record is written last: it marks the batch as complete.
            sink.write(audit, AUDIT_TABLE, batch_id)
        finally:
            batch.unpersist()

    return handle


def weather_handler(sink, aside: ParquetTables | None = None,
                    summaries: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None) -> Callable[[DataFrame, int], None]:
    """Handler of the weather job: six linked tables per batch, parents first,
    the bridge last; malformed messages to rejects. With ``aside``, a table that
    refuses its rows does not stop the batch: they are kept there. ``summaries`` names
    further tables, each made from the decoded batch (without the payloads that are
    decoded in full) and written with the others."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = without_spent_payloads(decode_weather(in_shares(batch))).persist()
        try:
            n, audit = batch_audit(decoded.select("msg_id", "parse_status"), batch_id, "weather")
            if n > 0:
                # Rejects have no links, so they are written with the first level of tables.
                tables = {**split_weather(decoded), REJECTS: rejects_of_decoded(decoded)}
                further = {name: summary(decoded) for name, summary in (summaries or {}).items()}
                specs = {**WEATHER_SPECS, REJECTS: REJECTS_SPEC, **{name: TableSpec(name, ()) for name in further}}
                multi_table_write({**tables, **further}, specs, sink, batch_id, aside)
            # The audit record is written last: it marks the batch as complete.
            sink.write(audit, AUDIT_TABLE, batch_id)
        finally:
            decoded.unpersist()

    return handle


def table_counts(spark, sink, tables) -> DataFrame:
    """Rows per table of a sink, as (table_name, rows), all at the same moment if the sink has snapshots."""
    read = sink.snapshot(spark).read if hasattr(sink, "snapshot") else partial(sink.read, spark)
    out = None
    for name in tables:
        part = read(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out
