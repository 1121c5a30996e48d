"""Transactional Parquet tables with atomic, idempotent writes.

Plain Parquet writes expose partial batches to readers and duplicate rows after a restart. Here every write goes to
a new directory and becomes visible only once a small, versioned manifest references it. The manifest also records
the last committed batch of each stream, so a replayed batch is detected and skipped.
"""

from __future__ import annotations

import itertools
import json
import time
import uuid
from collections.abc import Callable, Collection, Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topictide.sources.batches import Batch
from topictide.sources.files import StagingPath, HadoopDirectory

Transform = Callable[[DataFrame], DataFrame]

# Compact this many writes of one tier into a single write of the next tier, unless they exceed the size limit.
WRITES_PER_FOLD = 16
FOLD_UP_TO_BYTES = 16 * 2**30

# Tier for directories excluded from compaction: large ones, and the inputs and outputs of a rewrite.
BASE_TIER = -1

# Manifests per subdirectory, so that finding the latest one never lists the whole commit history.
MANIFESTS_PER_SHELF = 500

# Retention period for a replaced directory, so that in-flight readers can finish.
READER_GRACE_SECONDS = 3_600


class ConcurrentModificationError(RuntimeError):
    """Another job replaced the data that a write was based on. Nothing was committed, and the write can be retried."""


@dataclass(frozen=True)
class Manifest:
    """A table snapshot: data directories and their tiers, each stream's last committed batch, and job metadata."""

    number: int = 0
    folders: dict[str, int] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def holds(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        return batch is not None and self.batches.get(batch.writer, -1) >= batch.number


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from joins and unions."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


class TransactionalTable:
    """A table whose appends and overwrites are atomic and applied exactly once per batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.folder = HadoopDirectory(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._manifest = Manifest()
        self._own_writes: dict[StagingPath, float] = {}

    def manifest(self) -> Manifest:
        """Return the latest committed manifest."""
        manifest = self._manifest
        version = manifest.number or max(
            int(max(self.folder.names("manifests"), default=0)) * MANIFESTS_PER_SHELF
            - 1,
            0,
        )
        while self.folder.exists(_manifest_name(version + 1)):
            version += 1
        if version != manifest.number:
            manifest = self._manifest = Manifest(
                **json.loads(self.folder.read_text(_manifest_name(version)))
            )
        return manifest

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._rows(self.manifest().folders)

    def append(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Append rows and record the ``notes`` metadata in the same commit."""
        if not self.manifest().holds(batch):
            self._commit(
                self._write(df, self.partition_by),
                BASE_TIER if self.partition_by else 0,
                (),
                batch,
                notes,
            )
            self._fold()

    def replace(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        notes: Mapping[str, Any] | None = None,
        partitions: Collection[object] | None = None,
    ) -> None:
        """Overwrite the whole table, or only the partitions whose values are listed in ``partitions``."""
        manifest = self.manifest()
        if manifest.holds(batch):
            return
        values = None if partitions is None else {str(value) for value in partitions}
        old = [
            name
            for name in manifest.folders
            if values is None or name.rpartition("=")[2] in values
        ]
        self._commit(self._write_base(df), BASE_TIER, old, batch, notes)

    def rewrite(self, transform: Transform) -> None:
        """Rewrite the current snapshot by applying ``transform``. Concurrent appends are preserved."""
        self._rewrite(list(self.manifest().folders), transform)

    def purge(self, grace_seconds: float = 0) -> None:
        """Delete directories written by this instance that have been unreferenced for ``grace_seconds``."""
        active_dirs = self.manifest().folders
        now = time.monotonic()
        for staging, last_used in list(self._own_writes.items()):
            if staging.name not in active_dirs and now - last_used >= grace_seconds:
                staging.discard()
                del self._own_writes[staging]

    def unused_folders(self) -> list[str]:
        """List replaced and uncommitted directories. Those from other runs are left to storage-level cleanup."""
        active_dirs = set(self.manifest().folders)
        parent_dirs = {name.rpartition("/")[0] for name in active_dirs} | {"data"}
        listed_dirs = {
            f"{parent}/{name}"
            for parent in parent_dirs
            for name in self.folder.names(parent)
        }
        return [
            self.folder / name
            for name in sorted(listed_dirs - active_dirs - parent_dirs)
        ]

    def _rewrite(self, old: Collection[str], transform: Transform) -> None:
        self._commit(old, BASE_TIER, old)
        self._commit(self._write_base(transform(self._rows(old))), BASE_TIER, old)

    def _rows(self, folders: Collection[str]) -> DataFrame:
        return self._scan(folders)

    def _scan(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder / "data"
        )
        return reader.parquet(*[self.folder / name for name in folders]).select(
            *self.schema.names
        )

    def _write_base(self, df: DataFrame) -> list[str]:
        return self._write(df, self.partition_by)

    def _write(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        partition_expr: Column | None = None,
    ) -> list[str]:
        staging = StagingPath(self.folder, f"data/write=w{uuid.uuid4().hex}")
        df = df.select(
            *[F.col(column.name).cast(column.dataType) for column in self.schema]
        )
        if partition_by is None:
            df.write.parquet(staging.path)
            written_dirs = [staging.name]
        else:
            df = (
                df
                if partition_expr is None
                else df.withColumn(partition_by, partition_expr)
            )
            # Rebalancing writes one file for a small partition and splits a skewed one across many tasks.
            df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(
                staging.path
            )
            written_dirs = [
                f"{staging.name}/{name}" for name in self.folder.names(staging.name)
            ]
        self._own_writes.update(
            {StagingPath(self.folder, name): time.monotonic() for name in written_dirs}
        )
        return written_dirs

    def _fold(self) -> None:
        """Compact small writes by tier, so the directory count grows logarithmically with the number of batches."""
        for tier in itertools.count():
            tier_dirs = [
                name
                for name, dir_tier in self.manifest().folders.items()
                if dir_tier == tier
            ]
            if len(tier_dirs) < WRITES_PER_FOLD:
                return
            with suppress(ConcurrentModificationError):
                if sum(map(self.folder.size, tier_dirs)) > FOLD_UP_TO_BYTES:
                    self._commit(tier_dirs, BASE_TIER, tier_dirs)
                else:
                    self._commit(
                        self._write(self._rows(tier_dirs).hint("rebalance")),
                        tier + 1,
                        tier_dirs,
                    )

    def _commit(
        self,
        new: Collection[str],
        tier: int,
        old: Collection[str],
        batch: Batch | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit a manifest that replaces ``old`` with ``new``, retrying if another writer commits that version."""
        active_dirs = self.manifest().folders
        self._own_writes.update(
            {
                path: time.monotonic()
                for path in self._own_writes
                if path.name in active_dirs
            }
        )
        while not (current := self.manifest()).holds(batch):
            retained_dirs = dict(current.folders)
            if any(retained_dirs.pop(name, None) is None for name in old):
                raise ConcurrentModificationError(
                    f"{self.folder.path} was rewritten by another job"
                )
            next_manifest = Manifest(
                number=current.number + 1,
                folders=retained_dirs | dict.fromkeys(new, tier),
                batches=current.batches
                | ({batch.writer: batch.number} if batch else {}),
                notes=current.notes | dict(notes or {}),
            )
            if self.folder.write_once(
                _manifest_name(next_manifest.number), json.dumps(asdict(next_manifest))
            ):
                self._manifest = next_manifest
                break
        self.purge(READER_GRACE_SECONDS)


class KeyedTable(TransactionalTable):
    """A merge-on-read table with one row per key, where the cost of an upsert depends only on the batch size.

    ``combine`` reduces rows to one per key and must give the same result however the rows are grouped, as
    last-write-wins and summation do. Batches are stored separately and merged on read. Rows that are already
    unique by key can be appended directly, which avoids a shuffle.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, combine: Transform):
        super().__init__(spark, path, schema)
        self.combine = combine

    def upsert(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Merge rows into the table and record the ``notes`` metadata in the same commit."""
        self.append(self.combine(df.select(*self.schema.names)), batch, notes)

    def writes(self) -> DataFrame:
        """Return the stored rows without merging them. A key may occur once per directory."""
        return self._scan(self.manifest().folders)

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``. Other keys are filtered out at the scan, before merging."""
        return self.combine(self.writes().join(keys, keys.columns, "left_semi"))

    def _rows(self, folders: Collection[str]) -> DataFrame:
        df = self._scan(folders)
        return self.combine(df).select(*self.schema.names) if len(folders) > 1 else df


def open_totals_table(
    spark: SparkSession, path: str, keys: str, totals: str
) -> KeyedTable:
    """Open a keyed table that sums the ``totals`` columns across upserts. ``keys`` and ``totals`` are DDL strings."""
    key_columns = StructType.fromDDL(keys).names
    total_columns = StructType.fromDDL(totals).names

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_columns).agg(
            *[F.sum(name).alias(name) for name in total_columns]
        )

    return KeyedTable(spark, path, f"{keys}, {totals}", sum_by_key)


def _manifest_name(number: int) -> str:
    return f"manifests/{number // MANIFESTS_PER_SHELF:09d}/{number:012d}.json"
