"""The yearly sales CSV files: typed reading, JSON encoding and replay as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamloom import session
from streamloom.functions.json import json_encode, to_messages
from streamloom.plans.common import table
from streamloom.sources.csv_files import CSV_OPTIONS, parse_csv_lines
from streamloom.sources.topics import topic_publish

# Declared schema of the yearly sales files.
SALE_FILE_SCHEMA = ("sale_id bigint, product_id bigint, customer_id bigint, quantity int, sale_date string, "
                    "price decimal(18,2), channel string")
SALE_FILE_FIELDS = ["sale_id", "product_id", "customer_id", "quantity", "sale_date", "price", "channel"]


def sale_file_rows(lines: DataFrame, raw: bool = False) -> DataFrame:
    """Typed rows of the sales files held as (file, line_no, line)."""
    rows = parse_csv_lines(lines, SALE_FILE_SCHEMA, raw_prefix="raw_" if raw else None)
    year = F.regexp_extract("file", r"sales_(\d{4})", 1).try_cast("int")
    return rows.withColumn("year", year)


def read_sale_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both yearly files read with the declared schema, every line kept."""
    rows = sale_file_rows(table(spark, data_dir, "sale_csv_rows"))
    return rows.select("file", "line_no", "year", *SALE_FILE_FIELDS)


def sale_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of the sales files whose text does not fit the declared type, one
    row per field with the raw text and the whole line, so the line can be
    corrected and replayed; a line with more fields than declared gives one row
    for the first surplus field.

    A blank field is NULL, not a reject. Only the numeric fields can be
    rejected: every text fits a string field.
    """
    lines = table(spark, data_dir, "sale_csv_rows").withColumn("source_line", F.col("line"))
    # The same line read with one string field more than declared: a value there is a surplus field.
    wide = ", ".join(f"`{f}` string" for f in SALE_FILE_FIELDS) + ", `_surplus` string"
    rows = sale_file_rows(lines, raw=True).withColumn(
        "_surplus", F.from_csv(F.regexp_replace("source_line", r"\r$", ""), wide, CSV_OPTIONS)["_surplus"])
    declared = {f.name: f.dataType.simpleString() for f in StructType.fromDDL(SALE_FILE_SCHEMA).fields}

    def reject(field, kind, raw):
        return F.struct(F.lit(field).alias("field"), F.lit(kind).cast("string").alias("declared_type"),
                        raw.alias("raw_value"))

    checks = [F.when(F.col(f"raw_{name}").isNotNull() & F.col(name).isNull(), reject(name, kind, F.col(f"raw_{name}")))
              for name, kind in declared.items() if kind != "string"]
    checks.append(F.when(F.col("_surplus").isNotNull(), reject("(surplus)", None, F.col("_surplus"))))
    found = rows.select("file", "line_no", "source_line",
                        F.explode(F.filter(F.array(*checks), lambda c: c.isNotNull())).alias("r"))
    return found.select("file", "line_no", "r.field", "r.declared_type", "r.raw_value",
                        F.col("source_line").alias("line"))


def encode_sales_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each typed sale row as one JSON object with explicit nulls, checked by decoding it back."""
    rows = read_sale_csv(spark, data_dir)
    encoded = rows.withColumn("json", json_encode(SALE_FILE_FIELDS))
    back = F.from_json("json", SALE_FILE_SCHEMA)
    original = F.struct(*[F.col(f) for f in SALE_FILE_FIELDS])
    same = F.struct(*[back[f].alias(f) for f in SALE_FILE_FIELDS]).eqNullSafe(original)
    return encoded.select("file", "line_no", "json", same.alias("roundtrip_ok"))


def sale_file_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One keyed JSON message per data line of both files, duplicates kept."""
    rows = sale_file_rows(table(spark, data_dir, "sale_csv_rows"), raw=True)
    return to_messages(rows, SALE_FILE_FIELDS, key="raw_sale_id", keep=["file", "line_no"])


def publish_files(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """Replay the yearly sales files onto a sales topic folder; the folder, and the partition of each file."""
    session.prepare(spark)
    msgs = sale_file_messages(spark, data_dir)
    target = session.run_dir(spark, "sales_files") + "/topic"
    # A Parquet topic needs positions from its publisher: each file is one
    # partition (numbered in order of the names) and the line number is the offset.
    numbered = msgs.select("file").distinct().withColumn(
        "partition", F.row_number().over(Window.orderBy("file")) - 1)  # one row for each file
    shaped = msgs.join(numbered, "file").select("key", "value", F.lit("sales-topic").alias("topic"), "partition",
                         F.col("line_no").alias("offset"), F.current_timestamp().alias("timestamp"))
    topic_publish(shaped, target)
    return target, numbered


def publish_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the yearly sales files onto a sales topic; returns the messages."""
    publish_files(spark, data_dir)
    return sale_file_messages(spark, data_dir)
