"""Run a stream through a micro-batch handler, with an audit record per batch.

``stream_append`` hands every micro-batch to a handler through
``foreachBatch``. The checkpoint records which offsets each batch covers and
whether it was committed; a batch whose handler raised is not committed and is
re-run with the same offsets after a restart. Handlers therefore write with
sinks that replace a batch's previous output (see ``streamloom.sinks``).
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger("streamloom.streaming")

AUDIT_TABLE = "audit"
AUDIT_SCHEMA = "job string, batch_id bigint, rows bigint, written boolean, preview array<string>"


def stream_append(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``handler`` on each micro-batch of ``stream`` (append mode).

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: as fast as
    data arrives); ``{"availableNow": True}`` drains what is there and stops.
    The checkpoint belongs to this one pipeline and must not be shared.
    """
    writer = stream.writeStream.outputMode("append").foreachBatch(handler).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop. Raises if a batch failed."""
    query = stream_append(stream, handler, checkpoint, {"availableNow": True})
    query.awaitTermination()
    return query


def run_side_by_side(streams: Sequence[DataFrame], handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now of several streams at the same time, such as the shares of one topic.

    Each has its own checkpoint, and its batches have numbers that no other stream
    uses, so all may write to the same tables. A checkpoint belongs to one number of
    streams. A failed batch stops only its own stream; the first failure is raised
    when all have ended.
    """
    def numbered(place: int) -> Callable[[DataFrame, int], None]:
        return lambda batch, batch_id: handler(batch, batch_id * len(streams) + place)

    queries = [stream_append(s, numbered(i), f"{checkpoint}/{i}", {"availableNow": True}) for i, s in enumerate(streams)]
    failures = []
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:
            failures.append(exc)
    if failures:
        raise failures[0]


def batch_audit(batch: DataFrame, batch_id: int, job: str, preview: int = 20) -> tuple[int, DataFrame]:
    """Count a (persisted) batch and keep its first rows as JSON text.

    Returns the count and a one-row audit DataFrame; ``written`` is false for
    an empty batch, whose write is skipped.
    """
    rows = batch.count()
    sample = [r[0] for r in batch.limit(preview).select(F.to_json(F.struct("*"))).collect()] if rows else []
    record = {"job": job, "batch_id": batch_id, "rows": rows, "written": rows > 0, "preview": sample}
    # one task of the JVM: rows handed over from Python would start a worker on every core
    audit = batch.sparkSession.range(0, 1, 1, 1).select(
        F.from_json(F.lit(json.dumps(record)), AUDIT_SCHEMA).alias("record")).select("record.*")
    log.info("%s batch %s: %s rows", job, batch_id, rows)
    return rows, audit


def checkpoint_resume(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Restart a pipeline from its checkpoint: batches already committed are not
    run again, an uncommitted batch is re-run with the same offsets, and only
    messages after it are new. Processes what is available, then stops."""
    return run_available(stream, handler, checkpoint)
