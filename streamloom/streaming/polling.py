"""Ask an API whenever its polling schedule says so, and publish what it replies."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom.sinks.committed import CommittedTables
from streamloom.sources.http import response_outcome
from streamloom.sources.topics import topic_publish

REPLIES, PUBLISHED = "replies", "published"
REPLY_SCHEMA = ("request bigint, sweep bigint, city_id int, due_at timestamp, fetch_id bigint, status int, body string, "
                "outcome string")


def polling_tables(spark: SparkSession, root: str) -> CommittedTables:
    """The log of all replies, and of the batches whose usable replies are published."""
    tables = CommittedTables(root)
    tables.setup(spark, {REPLIES: REPLY_SCHEMA, PUBLISHED: "messages bigint"})
    return tables


def polling_handler(tables: CommittedTables, ask: Callable[[DataFrame], DataFrame], topic: str,
                    topic_name: str = "weather-topic") -> Callable[[DataFrame, int], None]:
    """Handler of a stream of due requests.

    ``ask`` adds ``status`` and ``body`` to the requests, and ``fetch_id`` if replies have
    one. Every reply is logged with its outcome; the bodies of usable ones are
    published unchanged, without a key, at the request's number as offset. A batch that is run again
    takes the logged replies, so no request is repeated once its reply is stored. If a
    crash hits the moment between publishing and its record, messages are published again at the same offsets.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = tables.snapshot(spark)
        if batch_id not in done.batches(REPLIES):
            replies = ask(batch).withColumn("outcome", response_outcome("status", "body"))
            if "fetch_id" not in replies.columns:
                replies = replies.withColumn("fetch_id", F.col("request"))
            tables.write(replies.select(*tables.schemas[REPLIES].fieldNames()), REPLIES, batch_id)
            done = tables.snapshot(spark)
        if batch_id not in done.batches(PUBLISHED):
            stored = done.read(REPLIES, folders=[done.batches(REPLIES)[batch_id]["folder"]])
            usable = stored.where("outcome = 'ok'")
            topic_publish(usable.select(
                F.lit(None).cast("binary").alias("key"), F.col("body").alias("value"), F.lit(topic_name).alias("topic"),
                F.lit(0).alias("partition"), F.col("request").alias("offset"), F.col("due_at").alias("timestamp")),
                topic, batch_id=batch_id)
            tables.write(usable.agg(F.count("*").alias("messages")), PUBLISHED, batch_id)

    return handle
