"""Parquet tables that change all at once.

Every write goes to a folder of its own that never changes again. What counts is
the log: a commit names the new folders of all tables that changed, and a reader
that takes a ``snapshot`` finds either all of a commit or nothing of it. So a
replayed batch replaces its rows, deleted rows vanish from all tables and small files
are merged while readers go on.

Under ``root``, ``data`` holds the rows, ``deleted`` the keys of deleted rows, and
``log`` one small file for each commit. ``tables`` lists the declared tables; setting them up
anew starts another log, so that nothing stored before is visible. No file is removed.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from streamloom.sinks.tables import BATCH_COL

DECLARED = "generation long, table string, schema string"
# ``applied``: deletions up to this version don't concern the rows of the folder
LOG = "version long, kind string, table string, batch long, folder string, applied long, key string"
WRITTEN, MERGED, DELETED = "written", "merged", "deleted"


def _rows(spark: SparkSession, path: str, schema: str) -> list[Row]:
    try:
        return spark.read.schema(schema).json(path).collect()  # one row for each table and commit
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _record(spark: SparkSession, path: str, schema: str, rows: list[tuple]) -> None:
    """Write a few rows as one JSON file, in one task of the JVM."""
    names = StructType.fromDDL(schema).fieldNames()
    lines = [F.lit(json.dumps(dict(zip(names, r, strict=True)))) for r in rows]
    spark.range(0, 1, 1, 1).select(F.explode(F.array(*lines)).alias("value")).write.text(path)


@dataclass(frozen=True)
class Snapshot:
    """The tables as they are at one moment; later commits don't change what it reads."""

    spark: SparkSession
    generation: int
    schemas: Mapping[str, StructType]
    log: list[Row]

    @property
    def version(self) -> int:
        return max((r["version"] for r in self.log), default=0)

    def batches(self, table: str) -> dict[int, Row]:
        """For each batch of a table, the commit that counts: the latest one, or its merged form."""
        rows = [r for r in self.log if r["table"] == table and r["kind"] != DELETED]
        return {r["batch"]: r for r in sorted(rows, key=lambda r: (r["version"], r["kind"] == MERGED, r["folder"]))}

    def deletions(self, table: str, after: int) -> dict[str, list[str]]:
        """Folders of deleted keys for rows with deletions applied up to a version, by the key's column."""
        found: dict[str, list[str]] = {}
        for r in self.log:
            if r["table"] == table and r["kind"] == DELETED and r["version"] > after:
                found.setdefault(r["key"], []).append(r["folder"])
        return found

    def read(self, table: str, batches: bool = False, folders: Iterable[str] | None = None) -> DataFrame:
        """All rows of a table, or those of some folders; with ``batches`` also the batch that wrote them."""
        schema, alive = self.schemas.get(table), {}
        for batch, r in self.batches(table).items():
            if folders is None or r["folder"] in folders:
                alive.setdefault(r["folder"], (r["applied"], set()))[1].add(batch)
        alike: dict[tuple, list[str]] = {}  # folders that are read in the same way
        for folder, (applied, live) in alive.items():
            replaced = {r["batch"] for r in self.log if r["folder"] == folder} - live
            keys = tuple((k, tuple(f)) for k, f in self.deletions(table, applied).items())
            alike.setdefault((keys, tuple(sorted(replaced))), []).append(folder)
        found = None
        for (keys, replaced), paths in alike.items():
            reader = self.spark.read.schema(StructType([*schema.fields, StructField(BATCH_COL, LongType())])) if schema else self.spark.read
            rows = reader.parquet(*paths)
            if replaced:
                rows = rows.where(~F.col(BATCH_COL).isin(*replaced))
            for key, gone in keys:
                rows = rows.join(self.spark.read.parquet(*gone), key, "left_anti")
            found = rows if found is None else found.unionByName(rows)
        if found is None:
            if schema is None:
                raise ValueError(f"table {table} is neither declared nor written")
            found = self.spark.createDataFrame([], StructType([*schema.fields, StructField(BATCH_COL, LongType())]))
        columns = schema.fieldNames() if schema else [c for c in found.columns if c != BATCH_COL]
        return found.select(*[f"`{c}`" for c in columns], *([BATCH_COL] if batches else []))


@dataclass
class CommittedTables:
    """Tables under one root. Load, repairs and upkeep may run side by side, a reset may not.

    Commits are ordered by time, so the clocks of these jobs must agree to within the time a commit takes.
    """

    root: str
    schemas: dict[str, StructType] = field(default_factory=dict)
    _generation: int | None = None
    _version: int = 0

    def setup(self, spark: SparkSession, schemas: Mapping[str, StructType | str], reset: bool = False) -> None:
        """Declare tables, which exist from then on. ``reset`` drops all tables first; readers no longer find their rows."""
        declared = _rows(spark, f"{self.root}/tables/*", DECLARED)
        latest = max((r["generation"] for r in declared), default=0)
        self._generation = latest + 1 if reset or not latest else latest
        self._version = int(self._generation > latest)  # a new log has no versions to look up
        self.schemas = {r["table"]: StructType.fromJson(json.loads(r["schema"])) for r in declared
                        if r["generation"] == self._generation}
        self.schemas |= {n: StructType.fromDDL(s) if isinstance(s, str) else s for n, s in schemas.items()}
        rows = [(self._generation, n, self.schemas[n].json()) for n in schemas]
        _record(spark, f"{self.root}/tables/{uuid.uuid4().hex}", DECLARED, rows)

    def snapshot(self, spark: SparkSession) -> Snapshot:
        declared = _rows(spark, f"{self.root}/tables/*", DECLARED)
        latest = max((r["generation"] for r in declared), default=0)
        schemas = {r["table"]: StructType.fromJson(json.loads(r["schema"])) for r in declared if r["generation"] == latest}
        return Snapshot(spark, latest, schemas, _rows(spark, f"{self.root}/log/{latest}/*", LOG))

    def read(self, spark: SparkSession, table: str, batches: bool = False) -> DataFrame:
        return self.snapshot(spark).read(table, batches)

    def stage(self, df: DataFrame, table: str, batch_id: int | None) -> str:
        """Store rows that no reader sees until their folder is committed. Without a batch the rows name their own."""
        folder = f"{self.root}/data/{table}/{uuid.uuid4().hex}"
        rows = df if batch_id is None else df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
        rows.write.parquet(folder)
        return folder

    def _next_version(self, spark: SparkSession) -> int:
        """Later than all versions before: the clock decides between writers, the log after a restart."""
        if self._generation is None or not self._version:
            now = self.snapshot(spark)
            self._generation, self._version = now.generation, now.version
        self._version = max(self._version + 1, time.time_ns())
        return self._version

    def _commit(self, spark: SparkSession, version: int, rows: list[tuple]) -> None:
        _record(spark, f"{self.root}/log/{self._generation}/{version}-{uuid.uuid4().hex}", LOG, rows)

    def commit(self, spark: SparkSession, batch_id: int, folders: Mapping[str, str]) -> None:
        """Make one staged folder of each table visible, in place of what the batch wrote to it before."""
        version = self._next_version(spark)
        self._commit(spark, version, [(version, WRITTEN, table, batch_id, folder, 0, None) for table, folder in folders.items()])

    def write(self, df: DataFrame, table: str, batch_id: int) -> None:
        """Replace the rows this batch wrote to ``table`` before, if any."""
        self.commit(df.sparkSession, batch_id, {table: self.stage(df, table, batch_id)})

    def _stage_keys(self, keys: DataFrame) -> tuple[str, str]:
        folder = f"{self.root}/deleted/{uuid.uuid4().hex}"
        keys.distinct().write.parquet(folder)
        return folder, keys.columns[0]

    def delete(self, keys: Mapping[str, DataFrame]) -> None:
        """Delete rows from several tables at once; each frame has one column, named like the table's key.

        A later replay of a batch doesn't bring deleted rows back.
        """
        staged = {i: self._stage_keys(k) for i, k in {id(k): k for k in keys.values()}.items()}  # a frame may serve several tables
        spark = next(iter(keys.values())).sparkSession
        version = self._next_version(spark)
        self._commit(spark, version, [(version, DELETED, t, None, folder, None, key) for t, k in keys.items()
                                      for folder, key in [staged[id(k)]]])

    def replace(self, tables: Mapping[str, DataFrame], keys: DataFrame, batch_id: int) -> None:
        """Put new rows in place of those with the given keys, in all tables at once. Doing it again changes nothing."""
        spark, (gone, key) = keys.sparkSession, self._stage_keys(keys)
        folders = {name: self.stage(rows, name, batch_id) for name, rows in tables.items()}
        version = self._next_version(spark)
        self._commit(spark, version, [
            *((version, WRITTEN, t, batch_id, folder, version, None) for t, folder in folders.items()),
            *((version, DELETED, t, None, gone, None, key) for t in tables)])

    def merge(self, spark: SparkSession, order: Mapping[str, Sequence[str]] | None = None) -> None:
        """Rewrite what was written since the last merge in fewer files, and merged files that hold deleted rows without them.

        ``order`` names, for some tables, the columns by which their merged rows are sorted across the files.
        """
        now, commits = self.snapshot(spark), []
        self._next_version(spark)
        for table in {r["table"] for r in now.log if r["kind"] != DELETED}:
            batches = now.batches(table)
            folders = {r["folder"] for r in batches.values() if r["kind"] == WRITTEN}
            settled: dict[int, set[str]] = {}
            for r in batches.values():
                if r["kind"] == MERGED:
                    settled.setdefault(r["applied"], set()).add(r["folder"])
            for applied, merged in settled.items():
                for key, gone in now.deletions(table, applied).items():
                    name = F.regexp_extract("_metadata.file_path", "([^/]+)/[^/]+$", 1)
                    held = spark.read.parquet(*merged).select(key, name.alias("_name")).join(
                        spark.read.parquet(*gone), key, "left_semi").select("_name").distinct().collect()
                    folders |= {f for f in merged if f.rsplit("/", 1)[1] in {r["_name"] for r in held}}
            if folders:
                rows, by = now.read(table, True, folders), (order or {}).get(table)
                rows = rows.repartitionByRange(*by).sortWithinPartitions(*by) if by else rows.hint("rebalance")
                folder = self.stage(rows, table, None)
                commits += [(now.version, MERGED, table, b, folder, now.version, None)
                            for b, r in batches.items() if r["folder"] in folders]
        if commits:
            self._commit(spark, self._version, commits)
