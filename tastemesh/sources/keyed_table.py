"""Upserts and deletes on plain Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct
from pyspark.sql.types import StructType

from tastemesh.filesystem import list_committed_subdirs
from tastemesh.plans.branches import union_all
from tastemesh.plans.lineage import as_stored
from tastemesh.plans.ranking import top_k
from tastemesh.sources.buckets import read_buckets, write_buckets
from tastemesh.sources.tables import create_empty_table, publish_table

SNAPSHOT, DELTA = "snapshot", "delta"

# Compaction threshold: a commit that exceeds this many deltas since the last snapshot writes a new
# snapshot in addition to its delta.
MAX_DELTAS = 16


@dataclass(frozen=True)
class KeyedTable:
    """A versioned merge-on-read table with one row per key and a directory per version.

    A version is either a full snapshot or a delta of changed rows, so commit cost is roughly
    proportional to the changes. A version becomes visible once Spark finishes writing it and is
    then immutable. An interrupted write therefore leaves the previous version readable. Commits are
    idempotent: replaying a version, as a restarted stream does, is a no-op. Only a single writer is
    supported.

    Large snapshots are bucketed by the first key column, so a batch reads only the buckets it
    needs.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]

    def latest_version(self) -> int:
        """Return the highest committed version, or -1 if there are no commits."""
        return max((version for version, _ in self._commits()), default=-1)

    def read(
        self, version: int | None = None, wanted: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest.

        ``wanted`` holds values of the first key column and enables bucket pruning. It is not an
        exact filter: rows with other values may still be returned.
        """
        commits = self._since_snapshot(version)
        if not commits:
            return create_empty_table(self.spark, self.schema)
        snapshot = as_stored(self._scan(*commits[0], wanted))
        deltas = [
            self._scan(delta_version, kind).withColumn("_version", lit(delta_version))
            for delta_version, kind in commits[1:]
        ]
        if not deltas:
            return snapshot
        changes = union_all(deltas)
        if len(deltas) > 1:
            changes = top_k(changes, self.key, [desc("_version")], 1)
        return self._patch(snapshot, changes)

    def keys_written(self, since: int) -> DataFrame:
        """Return the keys written by versions after ``since``.

        An upsert contributes the keys in its delta; a ``replace`` contributes all of its keys.
        """
        kinds = dict(sorted(self._commits(), key=lambda commit: commit[1] == DELTA))
        newer = (
            self._scan(version, kind)
            for version, kind in kinds.items()
            if version > since
        )
        scans = [create_empty_table(self.spark, self.schema), *newer]
        return union_all(scan.select(*self.key) for scan in scans)

    def replace(self, version: int, rows: DataFrame) -> None:
        """Commit ``rows`` as a full snapshot, replacing the table's contents."""
        if version > self.latest_version():
            self._write(rows.to(StructType.fromDDL(self.schema)), version, SNAPSHOT)

    def upsert(
        self, version: int, rows: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Commit a version that inserts or updates ``rows`` and deletes the keys in ``deleted``.

        Keys must be unique across both DataFrames.
        """
        commits = self._since_snapshot()
        if not commits:
            self.replace(version, rows)
        elif version > commits[-1][0]:
            changes = rows.to(StructType.fromDDL(self.schema)).withColumn(
                "_deleted", lit(False)
            )
            if deleted is not None:
                tombstones = deleted.select(*self.key, lit(True).alias("_deleted"))
                changes = changes.unionByName(tombstones, allowMissingColumns=True)
            self._write(changes, version, DELTA)
            if len(commits) > MAX_DELTAS:
                self._write(self.read(version), version, SNAPSHOT)

    def upsert_newer(self, version: int, rows: DataFrame, order: Sequence[str]) -> None:
        """Upsert rows that have a new key or sort after the stored row by the ``order`` columns."""
        existing = self.read(wanted=rows).select(
            *self.key, struct(*order).alias("_held")
        )
        is_newer = col("_held").isNull() | (struct(*order) > col("_held"))
        self.upsert(
            version, rows.join(existing, list(self.key), "left").where(is_newer)
        )

    def _patch(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = rows.join(changes.select(*self.key), list(self.key), "left_anti")
        return (
            changes.where(~col("_deleted")).select(*rows.columns).unionByName(unchanged)
        )

    def _commits(self) -> list[tuple[int, str]]:
        name_parts = (
            name.partition("-")
            for name in list_committed_subdirs(self.spark, self.path)
        )
        return [
            (int(number), kind)
            for number, _, kind in name_parts
            if kind in (SNAPSHOT, DELTA)
        ]

    def _since_snapshot(self, version: int | None = None) -> list[tuple[int, str]]:
        commits = [
            commit
            for commit in self._commits()
            if version is None or commit[0] <= version
        ]
        start = max(
            (i for i, (_, kind) in enumerate(commits) if kind == SNAPSHOT), default=0
        )
        return commits[start:]

    def _folder(self, version: int, kind: str) -> str:
        return f"{self.path}/{version:012d}-{kind}"

    def _scan(
        self, version: int, kind: str, wanted: DataFrame | None = None
    ) -> DataFrame:
        schema = self.schema if kind == SNAPSHOT else f"{self.schema}, _deleted boolean"
        df = self.spark.read.schema(schema).parquet(self._folder(version, kind))
        return read_buckets(df, self.key[0], wanted) if self.key else df

    def _write(self, rows: DataFrame, version: int, kind: str) -> None:
        if kind == SNAPSHOT and self.key:
            write_buckets(rows, self._folder(version, kind), self.key[0])
        else:
            publish_table(rows, self._folder(version, kind))
