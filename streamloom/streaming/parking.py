"""Sales that arrive before their product or customer wait for it.

A waiting sale is stored under the parent it lacks, and only the batch that brings
this parent opens it. It then loads, or waits for its other parent. As a parent
arrives once, no mark is needed: a stored sale still waits as long as its parent is unknown.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from streamloom.sinks.committed import CommittedTables
from streamloom.sinks.key_index import KeyIndex, setup_indexes
from streamloom.sinks.tables import multi_table_write
from streamloom.specs import TableSpec

PARENTS = KeyIndex("parent")
WAITING = KeyIndex("waiting", carried=("sale",))
KINDS = ("product", "customer")


def _parent(kind: str) -> Column:
    """The parent a row names. A missing id gets a key that no parent has, so its sale waits for good."""
    return F.concat(F.lit(kind), F.coalesce(F.concat(F.lit(":"), F.col(f"{kind}_id")), F.lit("")))


def setup_parking(spark: SparkSession, tables: CommittedTables, sale_schema: StructType) -> None:
    """Declare the tables of the load; ``sale_schema`` is that of decoded sales."""
    parked = StructType([*sale_schema.fields, StructField("parked_at", LongType())])
    tables.setup(spark, {"sales": StructType([*parked.fields, StructField("loaded_at", LongType())]),
                         **{f"{kind}_keys": f"{kind}_id string, broker_ts timestamp" for kind in KINDS}})
    setup_indexes(tables, spark, PARENTS)
    setup_indexes(tables, spark, WAITING, sale=parked)


def parking_handler(tables: CommittedTables, sale_rows_of: Callable[[DataFrame], DataFrame],
                    product_rows_of: Callable[[DataFrame], DataFrame], customer_rows_of: Callable[[DataFrame], DataFrame]):
    """Handler of the retail load over one stream of sales, products and customers, told apart by ``record``.

    A sale loads in the first batch after which both its parents are known. A
    replayed batch is judged by what earlier batches stored, so it loads the same sales.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, now = batch.sparkSession, tables.snapshot(batch.sparkSession)
        kept = [batch := batch.persist()]
        try:
            rows = {kind: decoded(batch.where(F.col("record") == kind)).where(f"{kind}_id IS NOT NULL")
                    for kind, decoded in zip(KINDS, (product_rows_of, customer_rows_of), strict=True)}
            product, customer = (rows[kind].select("msg_id", _parent(kind).alias("key")) for kind in KINDS)
            named = product.unionByName(customer).groupBy("key").agg(F.min("msg_id").alias("msg_id"))
            kept.append(arrived := named.join(PARENTS.candidates(now, named, batch_id), "key", "left_anti").persist())

            resumed = WAITING.candidates(now, arrived, batch_id).join(arrived, "key", "left_semi").select("sale.*")
            fresh = sale_rows_of(batch.where(F.col("record") == "sale")).withColumn("parked_at", F.lit(batch_id).cast("bigint"))
            kept.append(sales := resumed.unionByName(fresh).persist())
            asked = sales.select(F.explode(F.array(*map(_parent, KINDS))).alias("key"))
            known = PARENTS.candidates(now, asked, batch_id).unionByName(arrived.select("key"))
            judged, lacks = sales, F.lit(None)
            for kind in reversed(KINDS):
                judged = judged.withColumn("key", _parent(kind)).join(
                    known.withColumn(f"_{kind}", F.lit(True)), "key", "left").drop("key")
                lacks = F.when(F.col(f"_{kind}").isNull(), _parent(kind)).otherwise(lacks)
            kept.append(judged := judged.select(*sales.columns, lacks.alias("lacks")).persist())

            waiting = judged.where("lacks IS NOT NULL").select("msg_id", "lacks", F.struct(*sales.columns).alias("sale"))
            written = {"sales": judged.where("lacks IS NULL").drop("lacks").withColumn("loaded_at", F.lit(batch_id).cast("bigint")),
                       **{f"{kind}_keys": rows[kind].select(f"{kind}_id", "broker_ts") for kind in KINDS},
                       **PARENTS.entries(arrived, "key"), **WAITING.entries(waiting, "lacks")}
            multi_table_write(written, {name: TableSpec(name, ()) for name in written}, tables, batch_id)
        finally:
            for rows_kept in kept:
                rows_kept.unpersist()

    return handle


def still_parked(spark: SparkSession, tables: CommittedTables) -> DataFrame:
    """Sales that wait for a product or customer."""
    now = tables.snapshot(spark)
    return now.read(WAITING.keys).join(now.read(PARENTS.keys), "key", "left_anti").select("sale.*")
