"""Which keys are stored already, without reading all of them.

An index is a pair of tables beside the rows, committed together with them. Keys
are dealt into blocks by their hash. Each batch stores its keys in order of their
blocks, and for each block a Bloom filter. A lookup asks the filters, about a byte
for each key, and then opens only the ranges of blocks in which one of its keys may
be; for new keys these are few. Files of ordered keys let the Parquet scan skip the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from streamloom.sinks.committed import CommittedTables, Snapshot
from streamloom.sinks.tables import BATCH_COL

#: Bits of one filter: the length of the bitmaps that Spark's functions build.
FILTER_BITS = 32768
#: Bits that each key sets.
PROBES = 4
#: Lookups open whole ranges of blocks, so that the scan has few conditions to test.
RANGES = 64


def _places(key: str) -> Column:
    """The bits of a key in the filter of its block."""
    return F.array(*[F.pmod(F.xxhash64(key, F.lit(k)), F.lit(FILTER_BITS)) for k in range(PROBES)])


def _is_set(bits: str, place: Column) -> Column:
    byte = F.substring(bits, (F.floor(place / 8) + 1).cast("int"), F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (place % 8).cast("int")) == 1


@dataclass(frozen=True)
class KeyIndex:
    """The stored values of one column. A filter serves about 3,000 keys well; with more
    keys for each block lookups open more ranges, and results stay the same."""

    name: str
    blocks: int = 4096
    #: Further columns of the rows, stored with their keys.
    carried: tuple[str, ...] = ()

    @property
    def keys(self) -> str:
        return f"{self.name}_keys"

    @property
    def filters(self) -> str:
        return f"{self.name}_filters"

    def schemas(self, **carried: DataType | str) -> dict[str, StructType | str]:
        """The tables of the index, given the types of the columns it carries."""
        keys = StructType().add("msg_id", "string").add("key", "string")
        for name in self.carried:
            keys.add(name, carried[name])
        return {self.keys: keys.add("block", "integer"), self.filters: "block int, bits binary"}

    def _block(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.blocks)).cast("int").alias("block")

    def entries(self, rows: DataFrame, column: str) -> dict[str, DataFrame]:
        """What a batch adds to the index for its rows; NULLs have no entry.

        Commit it together with the rows. As keys have the ``msg_id`` of their row,
        deleting by ``msg_id`` from ``keys`` too frees them.
        """
        keys = rows.where(F.col(column).isNotNull()).select(
            "msg_id", F.col(column).cast("string").alias("key"), *self.carried).select("*", self._block("key"))
        filters = keys.select("block", F.explode(_places("key")).alias("place")).groupBy("block").agg(
            F.bitmap_construct_agg("place").alias("bits"))
        # a key that very many rows share is split by their ids
        return {self.keys: keys.repartitionByRange("block", "msg_id").sortWithinPartitions("block"), self.filters: filters}

    def maybe_stored(self, now: Snapshot, keys: DataFrame, before: int) -> DataFrame:
        """Those of ``keys(key)`` that the filters of batches before one can't rule out, with their blocks."""
        filters = now.read(self.filters, batches=True).where(F.col(BATCH_COL) < before).groupBy(
            F.col("block").alias("_block")).agg(F.bitmap_or_agg("bits").alias("bits"))
        asked = keys.where("key IS NOT NULL").select(F.col("key").cast("string")).distinct().select("key", self._block("key"))
        found = F.forall(_places("key"), lambda place: _is_set("bits", place))
        return asked.join(filters, (F.col("block") == F.col("_block")) & found, "left_semi")

    def candidates(self, now: Snapshot, keys: DataFrame, before: int) -> DataFrame:
        """Stored keys (column ``key``) among which each of ``keys`` is, if a batch before ``before`` stored it, and what they carry."""
        width = -(-self.blocks // RANGES)
        hit = self.maybe_stored(now, keys, before).select(F.floor(F.col("block") / width).cast("int").alias("r")).distinct()
        return now.read(self.keys, batches=True).where(F.col(BATCH_COL) < before).where(
            in_ranges("block", sorted(r["r"] for r in hit.collect()), width)).select("key", *self.carried)  # at most RANGES numbers


def in_ranges(column: str, ranges: Sequence[int], width: int) -> Column:
    """Whether a number lies in one of the ranges, as comparisons that reach a Parquet scan."""
    return reduce(Column.__or__, (F.col(column).between(r * width, (r + 1) * width - 1) for r in ranges), F.lit(False))


def setup_indexes(tables: CommittedTables, spark: SparkSession, *indexes: KeyIndex, **carried: DataType | str) -> None:
    """Declare the tables of some indexes."""
    tables.setup(spark, {name: schema for index in indexes for name, schema in index.schemas(**carried).items()})
