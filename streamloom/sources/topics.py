"""Message topics.

Every transport yields the broker shape ``key binary, value binary, topic
string, partition int, offset long, timestamp timestamp``. A topic is read
either from Kafka or from a Parquet folder with the same columns (a "Parquet
topic"), which is also what ``topic_publish`` appends to. Batch reads and
stream reads share one schema, so every transform runs on both.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

BROKER_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
])


# Stored JSON messages grow tenfold and more when they are read, and a task may have to hold its share.
TASK_BYTES = 32 << 20
# Bytes of payloads, as they are once read, that a task may have to hold.
HELD_BYTES = 64 << 20


@dataclass(frozen=True)
class TopicSource:
    """Where a topic lives. ``format`` is ``parquet`` (``path`` names a folder or
    file) or ``kafka`` (``options`` carry ``kafka.bootstrap.servers``,
    ``subscribe`` and the like; credentials come from the caller)."""

    path: str | None = None
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)


def kafka_options(source: TopicSource, starting: str | datetime = "earliest", max_per_trigger: int | None = None,
                  streaming: bool = True) -> dict[str, str]:
    """Options for Spark's Kafka source: the caller's connection options, the
    starting offsets and, for streams, the per-trigger message bound."""
    start = ({"startingTimestamp": str(int(starting.timestamp() * 1000)), "startingOffsetsByTimestampStrategy": "latest"}
             if isinstance(starting, datetime) else {"startingOffsets": starting})
    opts = {**start, **source.options}
    if streaming and max_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
    missing = {"kafka.bootstrap.servers"} - set(opts)
    if missing or not ({"subscribe", "subscribePattern", "assign"} & set(opts)):
        raise ValueError("a Kafka topic needs kafka.bootstrap.servers and one of subscribe, subscribePattern, assign")
    return opts


def read_topic(spark: SparkSession, source: TopicSource | str) -> DataFrame:
    """Batch read of a whole topic in broker shape."""
    src = TopicSource(source) if isinstance(source, str) else source
    if src.format == "kafka":
        reader = spark.read.format("kafka").options(**kafka_options(src, streaming=False))
        return reader.load().select(*BROKER_SCHEMA.fieldNames())
    return spark.read.schema(BROKER_SCHEMA).parquet(src.path)


def start_offsets(messages: DataFrame, moment: datetime) -> DataFrame:
    """For each topic partition with a message at or after ``moment``, the offset of the first one."""
    return messages.where(F.col("timestamp") >= F.lit(moment)).groupBy("topic", "partition").agg(
        F.min("offset").alias("start_offset"))


def from_moment(messages: DataFrame, moment: datetime, stored: DataFrame | None = None) -> DataFrame:
    """The first message at or after ``moment`` of each topic partition and all at higher offsets, whatever their times.

    The lowest of these offsets reaches the Parquet scan, which skips row groups of
    earlier messages. For a stream, ``stored`` is a batch read of the same topic.
    """
    starts = start_offsets(stored if stored is not None else messages, moment)  # one row for each partition
    lowest = starts.agg(F.min("start_offset")).first()[0]
    late = messages.where(F.col("offset") >= F.lit(lowest).cast("long"))
    return late.join(F.broadcast(starts), ["topic", "partition"]).where("offset >= start_offset").select(*messages.columns)


def batch_bytes(spark: SparkSession) -> int:
    """Bytes of stored messages that one micro-batch takes, at least one file: what a task can hold, for every core."""
    return TASK_BYTES * spark.sparkContext.defaultParallelism


def in_shares(messages: DataFrame) -> DataFrame:
    """The same messages for a frame that is to be kept, dealt out anew if one task would hold too many.

    One task reads a whole row group of a stored topic, however large it is. Finding
    the largest share reads the payloads once more.
    """
    shares = messages.groupBy(F.spark_partition_id()).agg(F.sum(F.octet_length("value")).alias("held"))
    held, largest = shares.agg(F.sum("held"), F.max("held")).first()
    if (largest or 0) <= HELD_BYTES:
        return messages
    # twice as many as needed, as the shares differ in size
    n = max(2 * held // HELD_BYTES + 1, messages.sparkSession.sparkContext.defaultParallelism)
    return messages.repartition(n, "topic", "partition", "offset")


def topic_source(
    spark: SparkSession,
    source: TopicSource | str,
    starting: str | datetime = "earliest",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a topic from its first offset, or from the first message at or after a moment.

    Kafka also takes ``latest`` and offsets in its JSON form.

    ``max_per_trigger`` bounds a micro-batch: messages for Kafka
    (``maxOffsetsPerTrigger``), files for a Parquet topic (``maxFilesPerTrigger``),
    whose batches are otherwise sized to the cluster (``batch_bytes``).
    """
    src = TopicSource(source) if isinstance(source, str) else source
    if src.format == "kafka":
        reader = spark.readStream.format("kafka").options(**kafka_options(src, starting, max_per_trigger))
        return reader.load().select(*BROKER_SCHEMA.fieldNames())
    reader = spark.readStream.schema(BROKER_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(batch_bytes(spark)))
    # File streams refuse the path of a single file but take a pattern, here one that matches only it.
    path = src.path.rstrip("/")
    stream = reader.parquet(f"{path[:-1]}[{path[-1]}]")
    if isinstance(starting, datetime):
        return from_moment(stream, starting, read_topic(spark, src))
    if starting != "earliest":
        raise ValueError("a Parquet topic is read from its first offset or from a moment")
    return stream


def topic_publish(messages: DataFrame, target: TopicSource | str, max_records_per_file: int | None = None,
                  batch_id: int | None = None, shares: int | None = None) -> None:
    """Append key/value messages to a topic.

    Kafka assigns partition and offset itself. A Parquet topic needs them from
    the publisher and they must be unique per partition; ``max_records_per_file``
    sets the granularity a stream reader can consume per trigger. Publishing a
    ``batch_id`` again replaces what it published to a Parquet topic before.
    ``shares`` deals a Parquet topic out to as many folders (``share_path``), each a topic
    that a stream of its own can read.
    """
    tgt = TopicSource(target) if isinstance(target, str) else target
    if tgt.format == "kafka":
        cols = [F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")]
        messages.select(*cols).write.format("kafka").options(**tgt.options).save()
        return
    shaped = messages.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.col("topic").cast("string"), F.col("partition").cast("int"),
        F.col("offset").cast("bigint"), F.col("timestamp").cast("timestamp"),
    )
    if shares:
        share = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(shares))
        shaped = shaped.withColumn("share", share).repartition(shares, "share").sortWithinPartitions(
            "share", "partition", "offset")
    writer = shaped.write.mode("append" if batch_id is None else "overwrite")
    if shares:
        writer = writer.partitionBy("share")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.parquet(tgt.path if batch_id is None else f"{tgt.path}/published_batch={batch_id}")


def share_path(topic: str, share: int) -> str:
    """The folder of one share of a Parquet topic that was published in shares."""
    return f"{topic}/share={share}"


def stage_topic(
    spark: SparkSession,
    table_path: str,
    folder: str,
    max_records_per_file: int | None = None,
    phase: str | None = None,
    fraction: float = 0.5,
    shares: int | None = None,
) -> None:
    """Publish a stored topic table, or a part of it, into a Parquet topic folder.

    Streams can read a stored topic where it lies; this is for topics that are to
    arrive in steps or in files of a given size.

    Rows are sorted by (partition, offset) within each write task, so a file
    holds increasing offsets. ``phase="first"`` publishes, in each partition, the offsets up
    to ``fraction`` of its range; ``phase="rest"`` publishes the remainder, so a
    topic can be delivered in two steps, as when a job stops mid-topic. ``shares``
    deals the messages out to streams that run side by side (see ``topic_publish``).
    """
    df = read_topic(spark, table_path)
    if phase is not None:
        # One row per topic partition: bounded by the partition count, safe to broadcast.
        cuts = df.groupBy("partition").agg(
            (F.min("offset") + F.floor((F.max("offset") - F.min("offset")) * F.lit(fraction))).alias("_cut"))
        df = df.join(F.broadcast(cuts), "partition")
        keep = F.col("offset") <= F.col("_cut") if phase == "first" else F.col("offset") > F.col("_cut")
        df = df.where(keep).drop("_cut")
    # A local sort only: files keep offset order within each topic partition
    # without a shuffle of the whole topic, unless it is dealt out.
    topic_publish(df.sortWithinPartitions("partition", "offset"), folder, max_records_per_file, shares=shares)


def concat_sources(*dfs: DataFrame) -> DataFrame:
    """Several sources of the same records as one, duplicates kept; columns are
    matched by name and a column missing from one source is NULL there."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
