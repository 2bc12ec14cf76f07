"""The ingest jobs run as streams over a topic, and their restart and replay
guarantees.

Each function runs a job as a Structured Streaming query over the stored topic,
from the earliest offset and with its own checkpoint under the shared working
folder (``spark.checkpoint.dir``), and returns what the job's tables hold
afterwards. Micro-batches are sized to the cluster. Only topics that are to
arrive in steps are published into a folder of their own first.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException

from streamloom import session
from streamloom.domains import WEATHER_SPECS
from streamloom.functions.json import is_json_object
from streamloom.functions.keys import msg_id
from streamloom.plans.common import table, table_path, topic
from streamloom.plans.retail import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, SALE_COLUMNS, customer_rows, product_rows
from streamloom.plans.weather import decode_weather, split_weather
from streamloom.sinks.committed import CommittedTables
from streamloom.sinks.tables import BATCH_COL, ParquetTables, kept_rows, load_kept, multi_table_write
from streamloom.sources.topics import BROKER_SCHEMA, read_topic, share_path, stage_topic, topic_source
from streamloom.streaming import jobs
from streamloom.streaming.runner import AUDIT_SCHEMA, AUDIT_TABLE, run_available, run_side_by_side
from streamloom.streaming.state import MergedState, summarize_segment

log = logging.getLogger("streamloom.plans.streams")

TOPIC_OF = {"customers": "customer_topic", "products": "product_topic", "sales": "sale_topic",
            "raw_archive": "archive_topic", "weather": "weather_topic"}
WEATHER_TABLES = list(WEATHER_SPECS)
STREAMS_PER_CORE = 2


class Run:
    """One run of one job over a stored topic: its tables and checkpoint, all new."""

    def __init__(self, spark: SparkSession, job: str, data_dir: str, tables: bool = True):
        session.prepare(spark)
        self.spark = spark
        self.job = job
        self.root = session.run_dir(spark, job)
        self.stored = self.topic = table_path(data_dir, TOPIC_OF[job])
        self.checkpoint = f"{self.root}/checkpoint"
        self.shares: int | None = None
        # the weather tables refer to each other: readers must see a batch in all of them or in none
        self.tables = (CommittedTables if tables and job == "weather" else ParquetTables)(f"{self.root}/tables")
        if tables:
            self._setup()

    def _setup(self) -> None:
        empty = self.spark.createDataFrame([], BROKER_SCHEMA)
        schemas: dict = {AUDIT_TABLE: AUDIT_SCHEMA, "incidents": "job string, failed_at timestamp, error string"}
        if self.job == "weather":
            from streamloom.plans.weather import weather_rejects_of
            for name, df in split_weather(decode_weather(empty)).items():
                schemas[name] = df.schema
            schemas[jobs.REJECTS] = weather_rejects_of(empty).schema
        elif self.job in jobs.FLAT_JOBS:
            for name, df in jobs.flat_tables(self.job, jobs.flat_messages(self.job, empty)).items():
                schemas[name] = df.schema
        self.tables.setup(self.spark, schemas)

    def publish(self, records_per_file: int | None = None, phase: str | None = None, shares: int | None = None) -> "Run":
        """Read from a topic folder of this run, to which the stored topic, or a phase of it, is added.

        With ``shares``, as many streams run side by side, each over its part of the messages.
        """
        self.topic, self.shares = f"{self.root}/topic", shares
        stage_topic(self.spark, self.stored, self.topic, records_per_file, phase, shares=shares)
        return self

    def _stream(self, topic: str, files_per_batch: int | None) -> DataFrame:
        """The messages of a topic as the job's handler takes them."""
        messages = topic_source(self.spark, topic, max_per_trigger=files_per_batch)
        return messages if self.job == "weather" else jobs.flat_messages(self.job, messages)

    def handler(self, sink=None, aside: ParquetTables | None = None):
        sink = sink or self.tables
        if self.job == "weather":
            return jobs.weather_handler(sink, aside)
        return jobs.flat_handler(self.job, sink)

    def run(self, sink=None, files_per_batch: int | None = None, aside: ParquetTables | None = None) -> None:
        """Process everything the topic holds so far, resuming from the checkpoint.

        A failed batch stops the stream uncommitted; the failure is recorded in
        the ``incidents`` table and raised again.
        """
        try:
            if self.shares:
                run_side_by_side([self._stream(share_path(self.topic, i), files_per_batch) for i in range(self.shares)],
                                 self.handler(sink, aside), self.checkpoint)
            else:
                run_available(self._stream(self.topic, files_per_batch), self.handler(sink, aside), self.checkpoint)
        except StreamingQueryException as exc:
            self.record_incident(exc)
            raise

    def record_incident(self, exc: BaseException) -> None:
        import datetime as dt
        import time
        row = [(self.job, dt.datetime.now(dt.timezone.utc), str(exc))]
        frame = self.spark.createDataFrame(row, "job string, failed_at timestamp, error string")
        self.tables.write(frame, "incidents", time.time_ns())

    def incidents(self) -> DataFrame:
        return self.tables.read(self.spark, "incidents")

    def read(self, table: str) -> DataFrame:
        return self.tables.read(self.spark, table)


class InterruptedSink:
    """A sink that fails once, on batch ``batch_id``, after ``after`` table
    writes of that batch, so a recovery can be rehearsed on real data."""

    def __init__(self, inner: CommittedTables, batch_id: int, after: int, count_tables: set[str]):
        import threading
        self.inner, self.batch_id, self.after, self.count_tables = inner, batch_id, after, count_tables
        self.started = 0
        self.lock = threading.Lock()

    def _fail_in_turn(self, table: str, batch_id: int) -> None:
        # Writes of one level run concurrently: a write's turn is taken when it starts.
        if batch_id == self.batch_id and table in self.count_tables:
            with self.lock:
                turn = self.started
                self.started += 1
            if turn >= self.after:
                raise OSError(f"simulated storage outage writing {table} in batch {batch_id}")

    def write(self, df: DataFrame, table: str, batch_id: int) -> None:
        self._fail_in_turn(table, batch_id)
        self.inner.write(df, table, batch_id)

    def stage(self, df: DataFrame, table: str, batch_id: int) -> str:
        self._fail_in_turn(table, batch_id)
        return self.inner.stage(df, table, batch_id)

    def commit(self, spark: SparkSession, batch_id: int, folders: dict[str, str]) -> None:
        self.inner.commit(spark, batch_id, folders)


def _run_interrupted(run: Run, batch_id: int, after: int) -> str | None:
    """Run until the injected failure stops the stream; return the failure text."""
    sink = InterruptedSink(run.tables, batch_id, after, set(WEATHER_TABLES))
    try:
        run.run(sink)
    except StreamingQueryException as exc:
        log.error("weather job stopped: %s", str(exc).splitlines()[0])
        return str(exc)
    return None


# ---------------------------------------------------------------- flat jobs

def _flat(spark: SparkSession, data_dir: str, job: str) -> Run:
    run = Run(spark, job, data_dir)
    run.run()
    return run


def ingest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer job: customer topic to the customers table, as a stream."""
    return _flat(spark, data_dir, "customers").read("customers").select(*CUSTOMER_COLUMNS)


def ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flat(spark, data_dir, "products").read("products").select(*PRODUCT_COLUMNS)


def ingest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flat(spark, data_dir, "sales").read("sales").select(*SALE_COLUMNS)


def ingest_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw archive job: every message stored as (id, value)."""
    return _flat(spark, data_dir, "raw_archive").read("kafka_messages").select("msg_id", "id", "value")


def retail_restart_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales job stopped mid-topic, restarted from its checkpoint, restarted again."""
    run = Run(spark, "sales", data_dir).publish(phase="first")
    run.run()
    run.publish(phase="rest")
    run.run()
    run.run()
    return run.read("sales").groupBy("msg_id").agg(F.count(F.lit(1)).alias("copies"))


def stream_equals_batch_customers(spark: SparkSession, data_dir: str, per_batch: int = 1000) -> DataFrame:
    """The customer load as a stream of at most ``per_batch`` messages per batch, against one batch run.

    Such a batch is small and mostly waits for its files to be written, so the topic is
    dealt out to several streams that load the same tables side by side.
    """
    run = Run(spark, "customers", data_dir)
    batches = -(-read_topic(spark, run.stored).count() // per_batch)
    shares = max(1, min(batches, STREAMS_PER_CORE * spark.sparkContext.defaultParallelism))
    run.publish(records_per_file=per_batch, shares=shares).run(files_per_batch=1)
    cols = CUSTOMER_COLUMNS[1:]
    streamed = run.read("customers").select("msg_id", F.struct(*cols).alias("s"))
    batch = customer_rows(topic(spark, data_dir, "customer_topic")).select("msg_id", F.struct(*cols).alias("b"))
    j = streamed.join(batch, "msg_id", "full_outer")
    return j.select("msg_id", F.col("s").isNotNull().alias("in_stream"), F.col("b").isNotNull().alias("in_batch"),
                    F.coalesce(F.col("s").eqNullSafe(F.col("b")), F.lit(False)).alias("same_values"))


def batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit records of the micro-batches of the four flat jobs."""
    out = None
    for job in ("sales", "customers", "products", "raw_archive"):
        audit = _flat(spark, data_dir, job).read(AUDIT_TABLE).select("job", "batch_id", "rows", "written",
                                             F.size("preview").alias("preview_rows"),
                                             F.col("preview")[0].alias("first_row"))
        out = audit if out is None else out.unionByName(audit)
    return out


# ---------------------------------------------------------------- weather job

def weather_topic_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather job: topic to six linked tables plus rejects; rows per table."""
    run = Run(spark, "weather", data_dir)
    run.run()
    return jobs.table_counts(spark, run.tables, WEATHER_TABLES + [jobs.REJECTS]).withColumnRenamed("rows", "rows_written")


def _copies(run: Run) -> DataFrame:
    """Rows of each message in each table, counted for all tables at once.

    Tables counted one by one get few tasks each, and Spark joins theirs into one that reads all six.
    """
    rows = None
    for name in WEATHER_TABLES:
        part = run.read(name).select(F.lit(name).alias("table_name"), "msg_id")
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("table_name", "msg_id").agg(F.count(F.lit(1)).alias("copies"))


def weather_restart_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather job stopped mid-topic, resumed from its checkpoint, resumed again with nothing new."""
    run = Run(spark, "weather", data_dir).publish(phase="first")
    run.run()
    run.publish(phase="rest")
    run.run()
    run.run()
    return _copies(run)


def _integrity(spark: SparkSession, run: Run) -> DataFrame:
    """Rows, orphan rows (a non-NULL foreign key without parent) and repeated msg_ids per table."""
    t = {n: run.read(n) for n in WEATHER_TABLES}
    out = None
    for name in WEATHER_TABLES:
        df = t[name]
        orphan = F.lit(False)
        for fk in WEATHER_SPECS[name].foreign_keys:
            keys = t[fk.parent].select(F.col(fk.parent_column).alias(fk.column)).distinct() \
                .withColumn(f"_has_{fk.column}", F.lit(True))
            df = df.join(keys, fk.column, "left")
            orphan = orphan | (F.col(fk.column).isNotNull() & F.col(f"_has_{fk.column}").isNull())
        per_msg = df.groupBy("msg_id").agg(F.count(F.lit(1)).alias("_n"),
                                           F.sum(F.when(orphan, 1).otherwise(0)).alias("_o"))
        part = per_msg.agg(F.sum("_n").cast("bigint").alias("rows"), F.sum("_o").cast("bigint").alias("orphans"),
                           F.count(F.when(F.col("_n") > 1, 1)).alias("dup_msgs"))
        part = part.select(F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).alias("rows"),
                           F.coalesce("orphans", F.lit(0)).alias("orphans"), "dup_msgs")
        out = part if out is None else out.unionByName(part)
    return out


def weather_failed_write_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """A batch fails after its third table write; the job is restarted and finishes."""
    run = Run(spark, "weather", data_dir)
    failure = _run_interrupted(run, batch_id=0, after=3)
    if failure is None:
        log.warning("the topic was drained before the failing batch; nothing to recover")
    run.run()
    return _integrity(spark, run)


def weather_to_parquet_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six Parquet folders, one overwrite per table and batch; the first batch is
    replayed (it fails after all six writes, before its commit)."""
    run = Run(spark, "weather", data_dir)
    inner = run.tables
    sink = InterruptedSink(inner, 0, len(WEATHER_TABLES), set(WEATHER_TABLES) | {AUDIT_TABLE})
    try:
        run.run(sink)
    except StreamingQueryException as exc:
        log.error("weather job stopped before committing batch 0: %s", str(exc).splitlines()[0])
    run.run()
    out = None
    for name in WEATHER_TABLES:
        part = run.read(name).agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("msg_id").alias("distinct_msg_ids"))
        part = part.select(F.lit(name).alias("table_name"), "rows", "distinct_msg_ids")
        out = part if out is None else out.unionByName(part)
    return out


class RefusingSink:
    """A sink on which every write to one table fails, to rehearse an outage of that table."""

    def __init__(self, inner: CommittedTables, table: str):
        self.inner, self.table = inner, table
        self.write, self.commit = inner.write, inner.commit

    def stage(self, df: DataFrame, table: str, batch_id: int) -> str:
        if table == self.table:
            raise OSError(f"simulated outage of {table}")
        return self.inner.stage(df, table, batch_id)


def weather_write_error_continue(spark: SparkSession, data_dir: str, refused: str = "current_astro") -> DataFrame:
    """The weather job while one table refuses writes, and the load of the kept rows afterwards."""
    run = Run(spark, "weather", data_dir)
    aside = ParquetTables(f"{run.root}/kept", run.tables.schemas)
    run.run(RefusingSink(run.tables, refused), aside=aside)
    kept = None
    for name in WEATHER_TABLES:
        part = kept_rows(spark, aside, name).agg(F.count(F.lit(1)).alias("kept")).select(F.lit(name).alias("table_name"), "kept")
        kept = part if kept is None else kept.unionByName(part)
    # counted now, as the load below changes both sides
    before = jobs.table_counts(spark, run.tables, WEATHER_TABLES).withColumnRenamed("rows", "loaded_first").join(
        kept, "table_name").checkpoint()
    load_kept(spark, WEATHER_SPECS, aside, run.tables)
    load_kept(spark, WEATHER_SPECS, aside, run.tables)  # finds nothing left
    after = jobs.table_counts(spark, run.tables, WEATHER_TABLES).withColumnRenamed("rows", "loaded_finally")
    return before.join(after, "table_name").select("table_name", "loaded_first", "kept", "loaded_finally")


REPAIR_BATCH = -2  # rows of repaired messages: one batch, replaced whenever the log is submitted


def submit_repairs(tables: CommittedTables, repairs: DataFrame) -> DataFrame:
    """Load repaired payloads of quarantined messages; one row per repair says what became of it.

    ``repairs`` is the whole log so far. The first payload of a message that is one
    JSON object loads, so submitting the log again writes the same rows. Messages
    still without one are in the table ``quarantine`` afterwards.
    """
    spark = repairs.sparkSession
    log_ = repairs.withColumn("msg_id", msg_id())
    rejects = tables.read(spark, jobs.REJECTS)
    first = (log_.where(is_json_object("value")).join(rejects.select("msg_id"), "msg_id", "left_semi")
             .groupBy("topic", "partition", "offset").agg(F.min(F.struct("repaired_at", "repair_id", "value")).alias("r")))
    decoded = decode_weather(first.select(F.lit(None).cast("binary").alias("key"), "r.value", "topic", "partition",
                                          "offset", F.col("r.repaired_at").alias("timestamp"))).checkpoint()
    multi_table_write(split_weather(decoded), WEATHER_SPECS, tables, REPAIR_BATCH)
    tables.write(rejects.join(decoded, "msg_id", "left_anti"), "quarantine", REPAIR_BATCH)
    stored = None
    for name in WEATHER_TABLES:
        part = tables.read(spark, name, batches=True).where(F.col(BATCH_COL) == REPAIR_BATCH).select("msg_id")
        stored = part if stored is None else stored.unionByName(part)
    loaded = first.select(msg_id().alias("msg_id"), F.col("r.repair_id").alias("loaded_by")).join(
        stored.groupBy("msg_id").agg(F.count(F.lit(1)).alias("n")), "msg_id").join(
        decoded.select("msg_id", "doc.location.name", "doc.current.temperature"), "msg_id")
    known = rejects.select("msg_id", F.lit(True).alias("quarantined"))
    this = F.col("outcome") == "loaded"
    return (log_.join(known, "msg_id", "left").join(loaded, "msg_id", "left")
            .withColumn("outcome", F.when(F.col("quarantined").isNull(), "not_quarantined")
                        .when(~is_json_object("value"), "invalid")
                        .when(F.col("repair_id") == F.col("loaded_by"), "loaded").otherwise("already_loaded"))
            .select("repair_id", "msg_id", "outcome", F.when(this, F.col("n")).otherwise(0).alias("rows_loaded"),
                    F.when(this, F.col("name")).alias("city"), F.when(this, F.col("temperature")).alias("temperature")))


def weather_quarantine_resubmit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather job, then the log of repaired payloads, submitted twice."""
    run = Run(spark, "weather", data_dir)
    run.run()
    repairs = table(spark, data_dir, "weather_repairs")
    submit_repairs(run.tables, repairs)
    return submit_repairs(run.tables, repairs)


# ---------------------------------------------------------------- latest-state tables

def _merge_state(spark: SparkSession, data_dir: str, job: str, rows_of, key: str, values: list[str],
                 track: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Merge a topic into a keyed latest-state table, one micro-batch at a time, in any order.

    With ``track``, each batch also stores that column of its messages, and
    ``changes`` counts how often it differs from one message to the next.
    """
    from streamloom.plans.retail import VERSION_ORDER
    run = Run(spark, job, data_dir, tables=False)
    empty = rows_of(spark.createDataFrame([], BROKER_SCHEMA)).where(F.col(key).isNotNull())
    state = MergedState(run.tables, "state", key)
    run.tables.create(spark, "state", summarize_segment(empty, key, VERSION_ORDER, values).schema)
    narrow = [key, *VERSION_ORDER, *([track] if track else [])]
    run.tables.setup(spark, {"tracked": empty.select(*narrow).schema})

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = rows_of(batch).where(F.col(key).isNotNull())
        if track:
            run.tables.write(rows.select(*narrow), "tracked", batch_id)
        state.add(summarize_segment(rows, key, VERSION_ORDER, values), batch_id)

    run_available(topic_source(spark, run.topic, max_per_trigger=files_per_batch), handle, run.checkpoint)
    current = state.current(spark)
    if track:
        tracked = summarize_segment(run.read("tracked"), key, VERSION_ORDER, [track], track=track)
        current = current.join(tracked.select(key, "changes"), key)
    return current


def customers_current_state(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Customer messages upserted into a table of each customer's latest version."""
    values = ["customer_name", "age", "gender", "email", "city", "country"]
    cur = _merge_state(spark, data_dir, "customers", customer_rows, "customer_id", values,
                       files_per_batch=files_per_batch)
    return cur.select("customer_id", *[F.col(f"latest.{v}").alias(v) for v in values],
                      "versions", "first_seen", "last_seen")


def products_current_state(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Product messages upserted into a table of each product's latest price and attributes."""
    values = ["product_name", "category", "price", "cost"]
    cur = _merge_state(spark, data_dir, "products", product_rows, "product_id", values, "price", files_per_batch)
    return cur.select("product_id", *[F.col(f"latest.{v}").alias(v) for v in values],
                      F.col("changes").alias("price_changes"))


# ---------------------------------------------------------------- streaming aggregations

WATERMARK_DELAY = "100 days"  # longer than the data's span: no message is dropped as late


def _drain(query) -> None:
    query.awaitTermination()


def _weather_events(spark: SparkSession, data_dir: str) -> tuple[Run, DataFrame]:
    run = Run(spark, "weather", data_dir, tables=False)
    d = decode_weather(topic_source(spark, run.topic))
    events = d.where("parse_status != 'malformed' AND doc.location.name IS NOT NULL "
                     "AND doc.location.localtime_epoch IS NOT NULL").select(
        F.col("doc.location.name").alias("city"),
        F.timestamp_seconds(F.col("doc.location.localtime_epoch")).alias("event_time"),
        F.col("doc.current.temperature").alias("temperature"))
    return run, events


def _append_to_folder(frame: DataFrame, run: Run, name: str) -> DataFrame:
    """Run an aggregation in append mode into a Parquet folder until the input
    is drained; returns what it appended."""
    out = f"{run.root}/{name}"
    writer = (frame.writeStream.outputMode("append").format("parquet").option("checkpointLocation", run.checkpoint)
                   .option("path", out).trigger(availableNow=True))
    _drain(writer.start())
    return run.spark.read.schema(frame.schema).parquet(out)


def stream_city_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tumbling one-hour windows of observation time per city, as a stream.

    Closed windows are appended once the watermark passes them; windows still
    open when the input is drained are read from the query's state.
    """
    from streamloom.streaming.aggregations import open_state, windowed_counts
    run, events = _weather_events(spark, data_dir)
    agg = windowed_counts(events, ["city"], "event_time", "1 hour", WATERMARK_DELAY, [
        F.count(F.lit(1)).alias("observations"), F.sum("temperature").alias("temp_sum"),
        F.count("temperature").alias("temp_n")])
    closed = _append_to_folder(agg, run, "windows")
    cols = ["city", "window_start", "window_end", "observations", "temp_sum", "temp_n"]
    state = open_state(spark, run.checkpoint, ["city", "window"], ["observations", "temp_sum", "temp_n"])
    result = closed.select(*cols)
    if state is not None:
        result = result.unionByName(state.select(
            F.col("key.city").alias("city"), F.col("key.window.start").alias("window_start"),
            F.col("key.window.end").alias("window_end"), "value.observations", "value.temp_sum", "value.temp_n"))
    avg = F.when(F.col("temp_n") > 0, F.col("temp_sum") / F.col("temp_n"))
    return result.select("city", "window_start", "window_end", "observations", avg.alias("avg_temp"))


def stream_city_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session windows per city over observation time (gap under two hours), as a stream.

    Closed sessions are appended once the watermark passes them; sessions
    still open when the input is drained are read from the query's state.
    """
    from streamloom.streaming.aggregations import open_state, session_counts
    run, events = _weather_events(spark, data_dir)
    closed = _append_to_folder(session_counts(events, "city", "event_time", 2 * 3600, WATERMARK_DELAY), run, "sessions")
    state = open_state(spark, run.checkpoint, ["city", "start"], ["city", "session", "events"])
    if state is None:
        return closed
    # The stored window ends one microsecond short of the gap (see session_counts).
    pending = state.select(F.col("value.city").alias("city"), F.col("value.session.start").alias("session_start"),
                           (F.col("value.session.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
                           F.col("value.events").alias("events"))
    return closed.unionByName(pending)


def stream_sales_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per hour of publication time on the sales topic, as a stream.

    The stream aggregates per (hour, sale id) in append mode, so its state is
    bounded by the watermark and readable; the report rolls those groups up
    per hour: messages and revenue are sums, distinct sales the number of
    groups with a sale id. Groups still open at the end come from the state.
    """
    from streamloom.plans.retail import sale_rows
    from streamloom.streaming.aggregations import open_state
    run = Run(spark, "sales", data_dir, tables=False)
    rows = sale_rows(topic_source(spark, run.topic))
    per_sale = (rows.withWatermark("broker_ts", WATERMARK_DELAY)
                    .groupBy(F.window("broker_ts", "1 hour").alias("window"), "sale_id")
                    .agg(F.count(F.lit(1)).alias("messages"), F.sum("price").alias("revenue"))
                    .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                            "sale_id", "messages", "revenue"))
    groups = _append_to_folder(per_sale, run, "per_sale")
    # A decimal sum keeps (sum, isEmpty) in state; an empty sum is NULL.
    state = open_state(spark, run.checkpoint, ["window", "sale_id"], ["messages", "revenue", "no_revenue"])
    if state is not None:
        groups = groups.unionByName(state.select(
            F.col("key.window.start").alias("window_start"), F.col("key.window.end").alias("window_end"),
            F.col("key.sale_id").alias("sale_id"), F.col("value.messages").alias("messages"),
            F.when(~F.col("value.no_revenue"), F.col("value.revenue")).alias("revenue")))
    return groups.groupBy("window_start", "window_end").agg(
        F.sum("messages").cast("bigint").alias("messages"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.count("sale_id").alias("distinct_sales"))


def stream_sales_with_late_products(spark: SparkSession, data_dir: str, spread: int = 8) -> DataFrame:
    """Stream-stream join of sales with product records arriving in any order.

    Each product's sales are dealt into ``spread`` groups that all meet its record, so
    a best seller's sales don't wait in one state partition. A checkpoint belongs
    to one value of ``spread``.
    """
    from streamloom.plans.retail import product_rows, sale_rows
    sales_run = Run(spark, "sales", data_dir, tables=False)
    s = sale_rows(topic_source(spark, sales_run.topic)).select(
        F.col("msg_id").alias("sale_msg_id"), "sale_id", "product_id",
        F.pmod(F.xxhash64("msg_id"), F.lit(spread)).cast("int").alias("part"))
    p = product_rows(topic_source(spark, table_path(data_dir, "product_topic"))).select(
        F.col("msg_id").alias("product_msg_id"), "product_id", F.col("price").alias("list_price"),
        F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("part"))
    # No time bound: unmatched sales stay in the join state until their product arrives.
    joined = s.join(p, ["product_id", "part"], "inner").select("sale_msg_id", "sale_id", "product_id", "product_msg_id",
                                                     "list_price")
    out = f"{sales_run.root}/joined"
    writer = (joined.writeStream.format("parquet").outputMode("append").option("path", out)
                    .option("checkpointLocation", sales_run.checkpoint).trigger(availableNow=True))
    _drain(writer.start())
    return spark.read.schema(joined.schema).parquet(out)


def stream_weather_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming removal of resent weather payloads, state bounded by a broker-time watermark.

    The stream finds where each payload stands first; the payloads themselves are
    fetched from the topic by these positions.
    """
    from streamloom.functions.json import envelope_decode
    from streamloom.streaming.aggregations import earliest_copies, update_writer
    run = Run(spark, "weather", data_dir, tables=False)
    at = ["broker_ts", "partition", "offset"]

    def hashed(messages: DataFrame) -> DataFrame:
        return envelope_decode(messages.where("value IS NOT NULL AND length(value) > 0")).withColumn(
            "value_hash", F.unhex(F.sha2(F.col("value").cast("binary"), 256)))

    first = earliest_copies(hashed(topic_source(spark, run.topic)).select("value_hash", *at), WATERMARK_DELAY)
    writer = (first.writeStream.outputMode("update").foreachBatch(update_writer(run.tables, "dedup"))
                   .option("checkpointLocation", run.checkpoint).trigger(availableNow=True))
    _drain(writer.start())
    kept = spark.read.parquet(run.tables.path("dedup")).groupBy("value_hash").agg(F.min("position").alias("position"))
    # a message stored twice is still one message
    return (hashed(read_topic(spark, run.topic)).join(kept.select("value_hash", "position.*"), ["value_hash", *at])
            .dropDuplicates(["value_hash", *at]).select("msg_id", "broker_ts", "value"))
