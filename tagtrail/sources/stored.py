"""A Parquet table that supports idempotent upserts from micro-batches."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tagtrail.functions.times import epoch_hours
from tagtrail.operators.ordered import last_per_group
from tagtrail.sources.files import Folder
from tagtrail.sources.scratch import materialize, materialize_if_large

MAX_PARTS = 12
# Small row groups and pages let Parquet skip nearly all of a part when a read filters on a few slots or hours.
PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.row.count.limit": 2048,
}
HASH_SLOTS = 1 << 16
# Slot filters are pushed down to the scan unless they reach this many slots or the table is too small to benefit.
MAX_PUSHDOWN_SLOTS = 4096
MIN_PRUNED_BYTES = 512 << 10


class Clustering(NamedTuple):
    """A clustering spec that co-locates rows with the same integer ``slot``, which is computed from ``columns``."""

    columns: Sequence[str]
    slot: Column


def cluster_by_hash(*columns: str) -> Clustering:
    return Clustering(columns, pmod(xxhash64(*columns), HASH_SLOTS))


def cluster_by_hour(column: str) -> Clustering:
    return Clustering([column], epoch_hours(column))


class TableSegment(NamedTuple):
    """One part of a stored table: a subfolder with the net changes of writes ``since`` through ``number``."""

    number: int
    since: int
    commit: str

    @classmethod
    def parse(cls, name: str) -> TableSegment:
        number, since, commit_id = name.split("-", 2)
        return cls(int(number), int(since), commit_id)

    @property
    def name(self) -> str:
        return f"{self.number:012d}-{self.since}-{self.commit}"


class StoredTable:
    """A keyed merge-on-read table, stored as a base plus deltas. Concurrent writers are not supported.

    Each write adds one subfolder, named after its commit, at a cost roughly proportional to the rows changed.
    Repeating a commit is a no-op, and ``before=commit_id`` reads the snapshot preceding that commit, so a retried
    batch computes the same result.

    Each part is sorted by its ``clustering``, by default a hash of the keys. Reads push slot and time filters down
    to the Parquet scan, so their cost is roughly proportional to the data requested.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        clustering: Clustering | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.keys = list(keys)
        self.clustering = clustering or (cluster_by_hash(*keys) if keys else None)
        self._written: set[TableSegment] = set()

    def is_new(self, before: str | None = None) -> bool:
        """Return True if nothing has been written yet."""
        return not self._live_parts(before)

    def has_commit(self, commit_id: str) -> bool:
        return any(part.commit == commit_id for part in self._all_parts())

    def read(
        self,
        before: str | None = None,
        only: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the table, optionally semi-joined with ``only`` on its columns and filtered by ``where``.

        The join columns must be immutable for each key, and no update may make a row stop matching the predicate.
        """
        parts = self._live_parts(before)
        if not parts:
            return empty_dataframe(self.spark, StructType.fromDDL(self.schema))
        predicate = lit(True) if where is None else where | col("_deleted")
        if only is not None:
            only = materialize_if_large(only.distinct(), "wanted-keys")
            if self.clustering and set(self.clustering.columns) <= set(only.columns):
                predicate &= self.in_slots(only.select(self.clustering.slot))
        return (
            self._net_effect(parts, predicate, only)
            .filter(~col("_deleted"))
            .drop("_deleted")
        )

    def read_writes(self, before: str, where: Column) -> DataFrame:
        """Read the written rows that match ``where`` in a single scan, without a shuffle.

        The result may include rows that were later updated or deleted. It equals ``read`` if no key is written twice.
        """
        paths = [(self.folder / part.name).path for part in self._live_parts(before)]
        if not paths:
            return empty_dataframe(self.spark, StructType.fromDDL(self.schema))
        df = self.spark.read.schema(
            f"{self.schema}, _deleted boolean, _slot bigint"
        ).parquet(*paths)
        return df.filter(where & ~col("_deleted")).drop("_deleted", "_slot")

    def in_slots(self, slots: DataFrame) -> Column:
        """Build a pushdown predicate for ``read`` from a single column of slots. It may also match other rows."""
        if (
            sum((self.folder / part.name).size() for part in self._live_parts(None))
            < MIN_PRUNED_BYTES
        ):
            return lit(True)
        distinct_slots = slots.dropna().distinct().take(MAX_PUSHDOWN_SLOTS)
        if len(distinct_slots) in (0, MAX_PUSHDOWN_SLOTS):
            return lit(bool(distinct_slots))
        return expr(
            f"_slot IN ({', '.join(str(slot) for (slot,) in distinct_slots)}) OR _slot IS NULL"
        )

    def superseded_folders(self) -> list[str]:
        """Return the paths of parts that are no longer needed for reads or retries.

        A run only deletes parts that it wrote itself. These paths are safe for external cleanup to delete.
        """
        parts = self._all_parts()
        required_parts = (
            {*self._live_parts(None), *self._live_parts(parts[-1].commit)}
            if parts
            else set()
        )
        return [
            (self.folder / part.name).path
            for part in parts
            if part not in required_parts
        ]

    def merge(
        self, upserts: DataFrame, commit_id: str, deletes: DataFrame | None = None
    ) -> None:
        """Insert or update ``upserts`` and delete the keys in ``deletes``. Keys must be unique across both."""
        changes = upserts.withColumn("_deleted", lit(False))
        if deletes is not None:
            tombstones = deletes.select(*self.keys, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        parts_to_compact = self._parts_to_absorb(self._live_parts(before=commit_id))
        if not parts_to_compact:
            self._write(changes, commit_id)
            return
        since = parts_to_compact[0].since
        df = (
            self._net_effect(parts_to_compact, lit(True))
            .join(changes, self.keys, "anti")
            .unionByName(changes)
        )
        self._write(df if since else df.filter(~col("_deleted")), commit_id, since)

    def merge_and_reread(self, upserts: DataFrame, commit_id: str) -> DataFrame:
        """Upsert the rows and return a materialized copy of them, usually the part just written."""
        if self._parts_to_absorb(self._live_parts(before=commit_id)):
            upserts = materialize(upserts, "upserts")
            self.merge(upserts, commit_id)
            return upserts
        self.merge(upserts, commit_id)
        (part,) = (part for part in self._all_parts() if part.commit == commit_id)
        return self._read_part(part).select(*upserts.columns)

    def replace(self, df: DataFrame, commit_id: str) -> None:
        """Overwrite the table with ``df``."""
        self._write(df.withColumn("_deleted", lit(False)), commit_id, since=0)

    def _all_parts(self) -> list[TableSegment]:
        return [TableSegment.parse(name) for name in self.folder.names()]

    def _live_parts(self, before: str | None) -> list[TableSegment]:
        """Return the parts not superseded by a later compaction or overwrite, oldest first."""
        live_parts: list[TableSegment] = []
        for part in self._all_parts():
            if part.commit == before:
                break
            live_parts = [
                *[earlier for earlier in live_parts if earlier.number < part.since],
                part,
            ]
        return live_parts

    def _parts_to_absorb(self, live_parts: list[TableSegment]) -> list[TableSegment]:
        """Select the newest parts to compact at ``MAX_PARTS``. Skip a part until later ones total half its size."""
        if len(live_parts) < MAX_PARTS:
            return []
        sizes = [(self.folder / part.name).size() for part in live_parts]
        eligible_indices = [
            index
            for index, size in enumerate(sizes)
            if sum(sizes[index + 1 :]) >= size / 2
        ]
        return live_parts[min(eligible_indices, default=-1) :]

    def _net_effect(
        self,
        parts: list[TableSegment],
        predicate: Column,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest row for each key. The oldest part, usually by far the largest, is only filtered."""

        def read_parts(selected_parts: list[TableSegment]) -> DataFrame:
            df = reduce(DataFrame.union, map(self._read_part, selected_parts)).filter(
                predicate
            )
            return (
                df
                if only is None
                else df.join(only, only.columns, "semi").select(*df.columns)
            )

        df = read_parts(parts[:1])
        if len(parts) > 1:
            changes = read_parts(parts[1:])
            df = last_per_group(changes, self.keys, ["_number"]).unionByName(
                df.join(changes, self.keys, "anti")
            )
        return df.drop("_number", "_slot")

    def _read_part(self, part: TableSegment) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, _deleted boolean, _slot bigint"
        )
        return reader.parquet((self.folder / part.name).path).withColumn(
            "_number", lit(part.number)
        )

    def _write(self, df: DataFrame, commit_id: str, since: int | None = None) -> None:
        if self.has_commit(commit_id):
            return
        parts = self._all_parts()
        number = parts[-1].number + 1 if parts else 0
        part = TableSegment(number, number if since is None else since, commit_id)
        if self.clustering:
            df = df.withColumn("_slot", self.clustering.slot).hint("rebalance", "_slot")
            df = df.sortWithinPartitions("_slot")
        self.folder.publish(part.name, df, **PARQUET_WRITE_OPTIONS)
        self._remove_own_parts(keep=self._live_parts(before=commit_id))
        self._written.add(part)

    def _remove_own_parts(self, keep: list[TableSegment]) -> None:
        """Delete this run's parts that are not in ``keep``. Parts from other runs are retained, even if superseded."""
        for part in self._written.difference(keep):
            (self.folder / part.name).remove()
            self._written.remove(part)


def new_commit_id() -> str:
    """Generate a unique commit ID for a write that is not a retry."""
    return f"run-{uuid.uuid4().hex}"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {columns} WHERE false")
