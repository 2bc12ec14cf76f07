"""Table sinks that make a replayed micro-batch replace its own output.

``ParquetTables`` keeps one folder per table and, inside it, one folder per
batch id. Writing a batch overwrites only that batch's folder, so re-running
an uncommitted batch after a failure leaves exactly one copy of its rows.
``JdbcTables`` appends only rows whose key is not already stored.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from streamloom.specs import TableSpec, children_of, write_levels

log = logging.getLogger("streamloom.sinks")

BATCH_COL = "write_batch"
SETUP_BATCH = -1


class TableWriteError(RuntimeError):
    """A table write of one batch failed; the batch must not be committed."""

    def __init__(self, table: str, batch_id: int, cause: BaseException):
        super().__init__(f"batch {batch_id}: write to {table} failed: {cause}")
        self.table = table
        self.batch_id = batch_id
        self.cause = cause


@dataclass
class ParquetTables:
    """A set of tables stored as Parquet folders under ``root``."""

    root: str
    schemas: dict = field(default_factory=dict)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def setup(self, spark: SparkSession, schemas: Mapping[str, StructType | str]) -> None:
        """Declare the tables' schemas, so a table no batch has written to yet
        reads as empty rather than missing."""
        for name, schema in schemas.items():
            self.schemas[name] = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def create(self, spark: SparkSession, table: str, schema: StructType | str) -> None:
        """Write an empty, typed batch so the folder exists before any data."""
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{self.path(table)}/{BATCH_COL}={SETUP_BATCH}")

    def write(self, df: DataFrame, table: str, batch_id: int) -> None:
        """Replace the rows this batch wrote to ``table`` before, if any."""
        df.write.mode("overwrite").parquet(f"{self.path(table)}/{BATCH_COL}={batch_id}")

    def read(self, spark: SparkSession, table: str, batches: bool = False) -> DataFrame:
        """All rows of a table; with ``batches`` also the batch that wrote them."""
        try:
            found = spark.read.parquet(self.path(table))
        except AnalysisException:
            if table not in self.schemas:
                raise
            found = spark.createDataFrame([], self.schemas[table]).withColumn(BATCH_COL, F.lit(SETUP_BATCH))
        return found if batches else found.drop(BATCH_COL)


@dataclass
class JdbcTables:
    """Tables in a database reached through JDBC. ``options`` hold ``url``,
    ``driver`` and credentials, all supplied by the caller."""

    options: dict[str, str]
    specs: Mapping[str, TableSpec] = field(default_factory=dict)
    key: str = "msg_id"

    @staticmethod
    def quoted(table: str) -> str:
        """Table names are quoted: some (``current``) are reserved words in SQL."""
        return '"' + table.replace('"', '""') + '"'

    def _reader(self, spark: SparkSession, table: str):
        return spark.read.format("jdbc").options(**self.options).option("dbtable", self.quoted(table))

    def setup(self, spark: SparkSession, specs: Mapping[str, TableSpec], reset: bool = False) -> None:
        """Create the tables from their specs; ``reset`` drops and recreates them."""
        for name, spec in specs.items():
            empty = self.portable(spark.createDataFrame([], spec.schema()))
            writer = empty.write.format("jdbc").options(**self.options).option("dbtable", self.quoted(name))
            types = ", ".join(filter(None, ["`msg_id` VARCHAR(200)", spec.jdbc_column_types()]))
            if types:
                writer = writer.option("createTableColumnTypes", types)
            writer.mode("overwrite" if reset else "ignore").save()

    @staticmethod
    def portable(df: DataFrame) -> DataFrame:
        """Arrays, maps and structs as JSON text, timestamps without zone as
        timestamps: types every JDBC dialect can store."""
        from pyspark.sql.types import ArrayType, MapType, TimestampNTZType
        cols = []
        for f in df.schema.fields:
            if isinstance(f.dataType, (ArrayType, MapType, StructType)):
                cols.append(F.to_json(F.col(f.name)).alias(f.name))
            elif isinstance(f.dataType, TimestampNTZType):
                cols.append(F.col(f.name).cast("timestamp").alias(f.name))
            else:
                cols.append(F.col(f.name))
        return df.select(*cols)

    def _append(self, df: DataFrame, table: str) -> None:
        df.write.format("jdbc").options(**self.options).option("dbtable", self.quoted(table)).mode("append").save()

    def write(self, df: DataFrame, table: str, batch_id: int) -> None:
        """Append rows whose key is not stored yet, so a replay adds nothing.

        The stored keys are read once and the new rows materialised before the
        append, because the append changes the table being read.
        """
        df = self.portable(df)
        try:
            stored = self._reader(df.sparkSession, table).load().select(self.key)
        except AnalysisException:
            stored = None
        except Exception as exc:  # the database reports a missing table in its own words
            if "not exist" not in str(exc).lower():
                raise
            stored = None
        if stored is None:  # the table does not exist yet: the append creates it
            self._append(df, table)
            return
        self._append(df.join(stored, self.key, "left_anti").checkpoint(eager=True), table)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return self._reader(spark, table).load()


def multi_table_write(
    tables: Mapping[str, DataFrame],
    specs: Mapping[str, TableSpec],
    sink,
    batch_id: int,
    aside: ParquetTables | None = None,
    parallel: int = 4,
) -> list[dict]:
    """Write several tables derived from one batch, parents before children.

    Tables are written level by level in foreign-key order; the tables of one
    level do not refer to each other and are written as concurrent Spark jobs
    (up to ``parallel``), so a bridge table is always written last. A sink that can
    ``stage`` and ``commit`` shows readers all tables of the batch at the same moment.
    Without ``aside`` the first level with a failure raises ``TableWriteError``, so
    the batch is not committed. With it, the failure is reported, the rows of that
    table and of every table that depends on it are kept in ``aside`` for
    ``load_kept``, and the other tables are written. Rows that can't be kept raise.
    Returns one outcome record per table.
    """
    from concurrent.futures import ThreadPoolExecutor

    levels = write_levels({n: specs[n] for n in tables})
    blocked: set[str] = set()
    outcomes: list[dict] = []

    staged: dict[str, str] = {}

    def write_one(name: str):
        try:
            if hasattr(sink, "stage"):
                staged[name] = sink.stage(tables[name], name, batch_id)
            else:
                sink.write(tables[name], name, batch_id)
            return name, None
        except Exception as exc:  # reported below, never swallowed silently
            return name, exc

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for level in levels:
            todo = [n for n in level if n not in blocked]
            outcomes += [{"table": n, "batch_id": batch_id, "status": "skipped"} for n in level if n in blocked]
            failed = []
            for name, exc in pool.map(write_one, todo):
                if exc is None:
                    outcomes.append({"table": name, "batch_id": batch_id, "status": "written"})
                    continue
                log.error("batch %s: write to %s failed: %s", batch_id, name, exc)
                outcomes.append({"table": name, "batch_id": batch_id, "status": "failed", "error": str(exc)})
                failed.append((name, exc))
            if failed and aside is None:
                name, exc = failed[0]
                raise TableWriteError(name, batch_id, exc) from exc
            for name, _ in failed:
                stack = [name]
                while stack:
                    parent = stack.pop()
                    for child, _ in children_of(specs, parent):
                        if child in tables and child not in blocked:
                            blocked.add(child)
                            stack.append(child)
    for outcome in outcomes:
        if outcome["status"] != "written":
            aside.write(tables[outcome["table"]], outcome["table"], batch_id)
    if staged:
        sink.commit(next(iter(tables.values())).sparkSession, batch_id, staged)
    return outcomes


def kept_rows(spark: SparkSession, aside: ParquetTables, table: str) -> DataFrame:
    """Rows that failed writes left in ``aside`` and that have not been loaded since, with their batch."""
    done = ParquetTables(f"{aside.root}/loaded", {table: StructType([])}).read(spark, table, batches=True)
    return aside.read(spark, table, batches=True).join(done.select(BATCH_COL), BATCH_COL, "left_anti")


def load_kept(spark: SparkSession, specs: Mapping[str, TableSpec], aside: ParquetTables, sink) -> None:
    """Load what failed writes left in ``aside``, parents first.

    Each batch replaces its own rows and is then marked as loaded, so a load that
    is interrupted or repeated leaves one copy of every row.
    """
    done = ParquetTables(f"{aside.root}/loaded")
    for level in write_levels(specs):
        for table in level:
            rows = kept_rows(spark, aside, table)
            # one value for each failed batch
            for batch_id, n in sorted(map(tuple, rows.groupBy(BATCH_COL).count().collect())):
                sink.write(rows.where(F.col(BATCH_COL) == batch_id).drop(BATCH_COL), table, batch_id)
                done.write(spark.createDataFrame([(n,)], "rows bigint"), table, batch_id)


def jdbc_append(df: DataFrame, options: Mapping[str, str], table: str, key: str = "msg_id") -> None:
    """Append to a JDBC table (created if absent), skipping rows whose ``key`` is
    already stored so a replay appends nothing."""
    JdbcTables(dict(options), key=key).write(df, table, 0)


def table_setup(spark: SparkSession, specs: Mapping[str, TableSpec], sink, reset: bool = False) -> None:
    """Create the target tables of ``specs`` in a sink; all exist with their types, even if nothing loads.

    ``reset`` drops tables and rows stored before. ``ParquetTables`` can't do that: they remove no files.
    """
    if isinstance(sink, JdbcTables):
        sink.setup(spark, specs, reset=reset)
        return
    schemas = {name: spec.schema() for name, spec in specs.items()}
    if isinstance(sink, ParquetTables):
        if reset:
            raise ValueError("ParquetTables can't drop rows; use CommittedTables or a new root")
        sink.setup(spark, schemas)
    else:
        sink.setup(spark, schemas, reset=reset)
