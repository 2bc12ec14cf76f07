"""Header CSV files: read whole files, or parse stored lines one by one.

``csv_scan`` reads files on storage with a declared schema (or inferred
types). ``parse_csv_lines`` parses a table of raw lines (file, line number,
text) with the same CSV parser, which keeps each row's source line and needs
no reassembly of the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Header CSV files to a DataFrame; with no schema the types are inferred.

    Quoted fields may hold commas and doubled quotes; a blank integer field is
    NULL and leaves the column integer.
    """
    reader = spark.read.options(header="true", **CSV_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def parse_csv_lines(
    lines: DataFrame,
    schema: StructType | str,
    line: str = "line",
    line_no: str = "line_no",
    raw_prefix: str | None = None,
) -> DataFrame:
    """Parse stored CSV lines: the header (line 1) and empty lines are skipped,
    a trailing carriage return is dropped, blank fields are NULL.

    With ``raw_prefix`` each field is also returned as its text, in columns
    named ``<raw_prefix><field>``.
    """
    sch = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    text = F.regexp_replace(F.col(line), r"\r$", "")
    body = lines.withColumn("_text", text).where((F.col(line_no) > 1) & (F.col("_text") != ""))
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sch.fields)
    typed = F.from_csv(F.col("_text"), ddl, CSV_OPTIONS)
    cols = [F.col("_typed")[f.name].alias(f.name) for f in sch.fields]
    out = body.withColumn("_typed", typed)
    if raw_prefix is not None:
        raw_schema = ", ".join(f"`{f.name}` string" for f in sch.fields)
        out = out.withColumn("_raw", F.from_csv(F.col("_text"), raw_schema, CSV_OPTIONS))
        cols += [F.col("_raw")[f.name].alias(raw_prefix + f.name) for f in sch.fields]
    keep = [c for c in lines.columns if c != line]
    return out.select(*keep, *cols)
