"""Loads whose keys stay unique over everything that earlier batches stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom.domains import CUSTOMER_RECORD, CUSTOMERS
from streamloom.operators import constraints as C
from streamloom.plans.declared import judged_rows, outcome
from streamloom.plans.retail import MESSAGE_ORDER
from streamloom.plans.retail_sql import RETAIL_ROWS_SQL
from streamloom.plans.streams import Run
from streamloom.sinks.committed import CommittedTables
from streamloom.sinks.key_index import KeyIndex, setup_indexes
from streamloom.sinks.tables import multi_table_write
from streamloom.sources.topics import BROKER_SCHEMA, topic_source
from streamloom.specs import TableSpec
from streamloom.streaming.runner import run_available

LOADED, REFUSED = "customers", "refused"
# column, the reason for refusing a repeated value, and the index of stored values; in the order of the checks
UNIQUE = (("customer_id", "duplicate_key", KeyIndex("customer_id")), ("email", "duplicate_email", KeyIndex("email")))

# Reference SQL (DuckDB) for customers_in_two_deliveries.
CUSTOMERS_IN_TWO_DELIVERIES_SQL = RETAIL_ROWS_SQL + """
, delivered AS (
    SELECT cm.msg_id, cm."partition", cm."offset", cm."offset" > cut AS later, c.customer_id, c.email,
           CASE WHEN j IS NULL THEN 'malformed' ELSE c.reason END AS reason
    FROM cm JOIN (SELECT "partition", min("offset") + floor((max("offset") - min("offset")) * 0.5) AS cut
                  FROM customer_topic GROUP BY 1) USING ("partition")
    LEFT JOIN checked_customers c ON c.msg_id = cm.msg_id
), by_key AS (
    SELECT * REPLACE (CASE WHEN reason IS NULL AND msg_id <> first_value(msg_id) OVER (
        PARTITION BY customer_id, reason IS NULL ORDER BY later, "partition", "offset") THEN 'duplicate_key' ELSE reason END AS reason)
    FROM delivered
), by_email AS (
    SELECT * REPLACE (CASE WHEN reason IS NULL AND email IS NOT NULL AND msg_id <> first_value(msg_id) OVER (
        PARTITION BY email, reason IS NULL ORDER BY later, "partition", "offset") THEN 'duplicate_email' ELSE reason END AS reason)
    FROM by_key
)
SELECT msg_id, customer_id, coalesce(reason, 'loaded') AS outcome FROM by_email
"""


def refuse_stored(rows: DataFrame, column: str, reason: str, stored: DataFrame) -> DataFrame:
    """Rows still without a reason get one if their value is stored or an earlier one of them has it."""
    fresh = rows.where("reason IS NULL").drop("reason")
    repeats = C.check_unique(fresh, column, MESSAGE_ORDER, reason=reason, existing=stored.withColumnRenamed("key", column))
    refused = repeats.where("NOT accepted").select("msg_id", F.col("reason").alias("_repeat")).distinct()
    return rows.join(refused, "msg_id", "left").withColumn("reason", F.coalesce("reason", "_repeat")).drop("_repeat")


def setup_customers(spark: SparkSession, tables: CommittedTables) -> None:
    """Declare the customers table, the messages refused and the indexes of stored ids and addresses."""
    judged = judged_rows(spark.createDataFrame([], BROKER_SCHEMA), CUSTOMER_RECORD, CUSTOMERS.rules)
    tables.setup(spark, {LOADED: judged.drop("payload", "reason").schema, REFUSED: judged.schema})
    setup_indexes(tables, spark, *[index for *_, index in UNIQUE])


def unique_customers_handler(tables: CommittedTables):
    """Handler of the customer load: the first message of an id or address loads, in whatever batch the next one comes.

    Within a batch the message with the lowest partition and offset is first. Rows, refused
    messages and indexes become visible together, and a replayed batch is judged by
    what the batches before it stored, so it loads the same rows again.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        now = tables.snapshot(spark)
        steps = [judged_rows(batch, CUSTOMER_RECORD, CUSTOMERS.rules).persist()]
        try:
            for column, reason, index in UNIQUE:
                asked = steps[-1].where("reason IS NULL").select(F.col(column).alias("key"))
                steps.append(refuse_stored(steps[-1], column, reason, index.candidates(now, asked, batch_id)).persist())
            loaded = steps[-1].where("reason IS NULL").drop("payload", "reason")
            written = {LOADED: loaded, REFUSED: steps[-1].where("reason IS NOT NULL")}
            for column, _, index in UNIQUE:
                written |= index.entries(loaded, column)
            multi_table_write(written, {name: TableSpec(name, ()) for name in written}, tables, batch_id)
        finally:
            for rows in steps:
                rows.unpersist()

    return handle


def customers_in_two_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers that arrive in two deliveries, under unique ids and addresses; the outcome of each message.

    A customer of the first delivery keeps its id and address against all messages of the second.
    """
    run = Run(spark, "customers", data_dir, tables=False)
    tables = CommittedTables(f"{run.root}/tables")
    setup_customers(spark, tables)
    for phase in ("first", "rest"):
        run.publish(phase=phase)
        run_available(topic_source(spark, run.topic), unique_customers_handler(tables), run.checkpoint)
    now = tables.snapshot(spark)
    columns = ["msg_id", "customer_id"]
    return now.read(LOADED).select(*columns, F.lit("loaded").alias("outcome")).unionByName(
        now.read(REFUSED).select(*columns, outcome()))
