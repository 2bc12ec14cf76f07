"""Loads under all rules that the target tables declare together.

The single checks in ``retail`` and ``weather`` each look at one kind of rule. A
load has to apply them in turn: a message that breaks an earlier rule neither
takes a key from a later one nor counts as a parent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamloom.domains import (
    CUSTOMER_RECORD, CUSTOMERS, POLLUTANTS, PRODUCT_RECORD, PRODUCTS, SALE_RECORD, SALES, WEATHER_SPECS,
)
from streamloom.functions.parsing import parse_date
from streamloom.operators import constraints as C
from streamloom.operators.normalize import link_children
from streamloom.plans.files import publish_files
from streamloom.plans.retail import MESSAGE_ORDER, decode_messages, load_with_quarantine
from streamloom.plans.streams import WEATHER_TABLES, Run
from streamloom.plans.weather import decode_weather, weather_parts, well_formed
from streamloom.sinks.committed import CommittedTables
from streamloom.sinks.tables import multi_table_write
from streamloom.sources.topics import BROKER_SCHEMA, in_shares, topic_source
from streamloom.specs import Rule, TableSpec, length_rules, write_order
from streamloom.streaming.jobs import table_counts
from streamloom.streaming.runner import run_available

ORPHANED = "orphaned"
REFUSED = "refused"


# ---------------------------------------------------------------- retail

def judged_rows(messages: DataFrame, schema: StructType, rules: Sequence[Rule]) -> DataFrame:
    """Every message with its decoded fields, its payload and the first rule that its own row breaks."""
    rows = decode_messages(messages, schema)
    if "sale_date" in rows.columns:
        rows = rows.withColumn("sale_date", parse_date("sale_date"))
    reason = F.when(F.col("parse_status") == "malformed", "malformed").otherwise(C.first_failing(rules))
    return rows.select("msg_id", *MESSAGE_ORDER, *schema.fieldNames(), F.col("value").alias("payload"), reason.alias("reason"))


def refuse_repeats(rows: DataFrame, key: str, reason: str) -> DataFrame:
    """Of the rows still without a reason that share a key, all but the earliest message get one."""
    first = C.earliest_per_key(rows.where(f"reason IS NULL AND `{key}` IS NOT NULL"), [key], MESSAGE_ORDER, "msg_id")
    return rows.join(first, key, "left").withColumn("reason", F.coalesce(
        "reason", F.when(F.col("msg_id") != F.col("first_msg_id"), reason))).drop("first_msg_id")


def refuse_orphans(rows: DataFrame, key: str, parents: DataFrame, reason: str) -> DataFrame:
    """Rows still without a reason get one if no accepted parent has their key."""
    known = parents.where("accepted").select(key, F.lit(True).alias("_known"))
    return rows.join(known, key, "left").withColumn("reason", F.coalesce(
        "reason", F.when(F.col("_known").isNull(), reason))).drop("_known")


def load_retail(spark: SparkSession, data_dir: str, sales_topic: str | None = None) -> dict[str, DataFrame]:
    """Load customers, products and sales under all their rules; the judged messages of each table.

    Sales come from ``sales_topic`` if it is given. Three streams stage the judged messages. Keys and references are settled once
    the topics are drained, over everything staged, so neither the order of arrival
    nor a restart changes what loads, and sales wait for late parents.
    """
    def staged(job: str, schema: StructType, rules: Sequence[Rule]) -> DataFrame:
        run = Run(spark, job, data_dir, tables=False)
        if job == "sales" and sales_topic:
            run.topic = sales_topic
        run.tables.setup(spark, {"staged": judged_rows(spark.createDataFrame([], BROKER_SCHEMA), schema, rules).schema})
        run_available(topic_source(spark, run.topic), lambda batch, batch_id: run.tables.write(
            judged_rows(batch, schema, rules), "staged", batch_id), run.checkpoint)
        return run.read("staged")

    def load(rows: DataFrame, table: str, key: str) -> DataFrame:
        checked = rows.withColumn("accepted", F.col("reason").isNull())
        return load_with_quarantine(checked, table, ["msg_id", key, "accepted", "reason"], f"declared_{table}")

    customers = refuse_repeats(staged("customers", CUSTOMER_RECORD, CUSTOMERS.rules), "customer_id", "duplicate_key")
    customers = load(refuse_repeats(customers, "email", "duplicate_email"), "customers", "customer_id")
    products = load(refuse_repeats(staged("products", PRODUCT_RECORD, PRODUCTS.rules), "product_id", "duplicate_key"),
                    "products", "product_id")
    sales = refuse_repeats(staged("sales", SALE_RECORD, [*SALES.rules, *length_rules(SALES)]), "sale_id", "duplicate_key")
    sales = refuse_orphans(sales, "product_id", products, "missing_product")
    sales = load(refuse_orphans(sales, "customer_id", customers, "missing_customer"), "sales", "sale_id")
    return {"customers": customers, "products": products, "sales": sales}


def outcome(reason: str = "reason") -> Column:
    return F.coalesce(reason, F.lit("loaded")).alias("outcome")


def retail_declared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retail load: each message of the three topics with its outcome."""
    first, *rest = [rows.select(F.lit(name).alias("table_name"), "msg_id", outcome()) for name, rows in load_retail(spark, data_dir).items()]
    return first.unionByName(rest[0]).unionByName(rest[1])


def sale_files_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the yearly sales files through the sales topic into the sales table; each data line with its outcome.

    A file is one partition of the topic and a line number its offset, so of lines
    with the same sale the first one loads, in order of file names.
    """
    topic, files = publish_files(spark, data_dir)
    sales = load_retail(spark, data_dir, topic)["sales"]
    place = F.split("msg_id", ":")  # topic, partition and offset
    return sales.withColumns({"partition": F.get(place, F.lit(1)).cast("int"), "line_no": F.get(place, F.lit(2)).cast("bigint")}).join(
        files, "partition").select("file", "line_no", "sale_id", outcome())


# ---------------------------------------------------------------- weather

#: Fields that the tables declare more narrowly than messages carry them.
DECLARED_DECIMALS = {"lat": (10, 6), "lon": (10, 6), "moon_illumination": (5, 2)} | dict.fromkeys(POLLUTANTS, (10, 2))


def judged_weather(decoded: DataFrame) -> DataFrame:
    """One wide row per well-formed message: all fields and keys of the six tables,
    and for each table ``<table>_reason``, why its row doesn't load. ``value`` is the
    payload if one of them doesn't.

    A row refers only to rows of its own message, so orphans are found without a join.
    """
    parts = weather_parts()
    fields = {name: column for part in parts for name, column in part.fields.items()}
    rows = well_formed(decoded).select("msg_id", "value", *link_children(parts).values(),
                                       *[column.alias(name) for name, column in fields.items()])
    for name in write_order(WEATHER_SPECS):
        spec = WEATHER_SPECS[name]
        reason = C.first_failing([*spec.rules, *length_rules(spec)])
        for parent in {fk.parent for fk in spec.foreign_keys}:
            reason = F.coalesce(reason, F.when(F.col(f"{parent}_reason").isNotNull(), ORPHANED))
        rows = rows.withColumn(f"{name}_reason", reason)
    refused = F.coalesce(*[F.col(f"{name}_reason") for name in WEATHER_SPECS]).isNotNull()
    return rows.withColumn("value", F.when(refused, F.col("value")))


def declared_weather_tables(judged: DataFrame) -> dict[str, DataFrame]:
    """The six tables in their declared types, and the refused rows with reason and payload."""
    def typed(name: str):
        if name not in DECLARED_DECIMALS:
            return F.col(name)
        size, scale = DECLARED_DECIMALS[name]
        return F.round(F.col(name).try_cast("decimal(38,12)"), scale).try_cast(f"decimal({size},{scale})").alias(name)

    tables = {name: judged.where(F.col(f"{name}_reason").isNull()).select("msg_id", *map(typed, spec.column_names))
              for name, spec in WEATHER_SPECS.items()}
    reasons = F.array(*[F.struct(F.lit(name).alias("table_name"), F.col(f"{name}_reason").alias("reason"))
                        for name in WEATHER_SPECS])
    tables[REFUSED] = judged.select("msg_id", F.inline(F.filter(reasons, lambda r: r["reason"].isNotNull())),
                                    F.col("value").alias("payload"))
    return tables


def weather_declared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the six weather tables as declared and load the topic; rows loaded, unfit and orphaned.

    Tables of these names that the folder holds are dropped with their rows.
    """
    run = Run(spark, "weather", data_dir, tables=False)
    tables = CommittedTables(f"{run.root}/tables")
    empty = declared_weather_tables(judged_weather(decode_weather(spark.createDataFrame([], BROKER_SCHEMA))))
    tables.setup(spark, {name: rows.schema for name, rows in empty.items()}, reset=True)

    def load(batch: DataFrame, batch_id: int) -> None:
        judged = judged_weather(decode_weather(in_shares(batch))).persist()
        try:
            multi_table_write(declared_weather_tables(judged), {**WEATHER_SPECS, REFUSED: TableSpec(REFUSED, ())},
                              tables, batch_id)
        finally:
            judged.unpersist()

    run_available(topic_source(spark, run.topic), load, run.checkpoint)
    refused = tables.read(spark, REFUSED).groupBy("table_name").agg(
        F.count(F.when(F.col("reason") != ORPHANED, 1)).alias("unfit"),
        F.count(F.when(F.col("reason") == ORPHANED, 1)).alias("orphaned"))
    loaded = table_counts(spark, tables, WEATHER_TABLES).withColumnRenamed("rows", "loaded")
    return loaded.join(refused, "table_name", "left").select(
        "table_name", "loaded", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("unfit", "orphaned")])
