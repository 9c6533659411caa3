"""Versioned Parquet tables for incremental loads: writes scale with the change, not the table."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when
from pyspark.sql.types import StructType

from offercast.operators.scratch import materialize
from offercast.operators.small_tables import broadcast_if_small, constant_table
from offercast.sources.versions import (
    ConflictError,
    Version,
    get_latest_version,
    new_version,
    iter_versions_desc,
)

_FULL, _DELTA = "full", "delta"


@dataclass(frozen=True)
class _VersionedTable:
    spark: SparkSession
    path: str
    schema: StructType

    @property
    def version(self) -> int:
        """The latest committed version number, or 0 if the table has never been written."""
        return get_latest_version(self.spark, self.path)

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        if not versions:
            return constant_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(v.path for v in versions))

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        typed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )
        with new_version(self.spark, self.path, kind, version) as version_dir:
            typed_df.write.parquet(version_dir)


@dataclass(frozen=True)
class LogTable(_VersionedTable):
    """An append-only table with a unique integer key column, named by ``position``.

    Files are sorted by ``order``, if given, so that selective reads skip most Parquet pages.
    """

    position: str
    order: tuple[str, ...] = ()

    def read(self, after: int = 0, upto: int | None = None) -> DataFrame:
        """Read all rows, or only those added in the version range ``(after, upto]``."""
        if not after and (
            snapshot := next(
                iter_versions_desc(self.spark, self._copies, 0, upto), None
            )
        ):
            return self._scan(
                [
                    snapshot,
                    *iter_versions_desc(self.spark, self.path, snapshot.number, upto),
                ]
            )
        return self._scan(list(iter_versions_desc(self.spark, self.path, after, upto)))

    def append(self, df: DataFrame, version: int) -> None:
        """Append rows known to be new. Raises ConflictError if ``version`` already exists."""
        self._write(
            df.sortWithinPartitions(*self.order) if self.order else df, _DELTA, version
        )

    def append_new(self, df: DataFrame) -> None:
        """Append rows whose position is not yet in the table. Positions in ``df`` must be unique.

        On a write conflict, deduplicate against the newly committed rows and retry.
        """
        while True:
            read_version = self.version
            with suppress(ConflictError):
                return self.append(
                    self._not_stored(df, read_version) if read_version else df,
                    read_version + 1,
                )

    def compact(self) -> None:
        """Compact all rows into a sorted snapshot that subsequent reads start from.

        The snapshot does not consume a version number, so it does not conflict with writers.
        """
        version = self.version
        sort_cols = self.order or (self.position,)
        if version > get_latest_version(self.spark, self._copies):
            with new_version(self.spark, self._copies, _FULL, version) as version_dir:
                self.read(upto=version).orderBy(*sort_cols).write.parquet(version_dir)

    @property
    def _copies(self) -> str:
        return f"{self.path}/compacted"

    def _not_stored(self, df: DataFrame, version: int) -> DataFrame:
        """Return the rows of ``df`` whose position is not in the table as of ``version``.

        Only the position range of ``df`` is scanned, so older files are skipped. Duplicates are
        found using the position column alone; full rows are shuffled only if there are too many
        duplicates to broadcast.
        """
        min_position, max_position = df.agg(
            F.min(self.position), F.max(self.position)
        ).first()
        overlap_df = self.read(upto=version).where(
            col(self.position).between(min_position, max_position)
        )
        incoming_df = df.select(self.position)
        existing_df = overlap_df.select(self.position)
        duplicates_df = materialize(
            incoming_df.join(existing_df, self.position, "left_semi")
        )
        return df.join(broadcast_if_small(duplicates_df), self.position, "left_anti")


@dataclass(frozen=True)
class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per non-null ``key``, stored as a snapshot plus deltas.

    After ``max_deltas`` upserts, the next one writes a new snapshot to limit read amplification.
    """

    key: tuple[str, ...]
    max_deltas: int = 50

    def read(self, upto: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as of version ``upto``."""
        versions = self._since_full_copy(upto)
        snapshot_df = self._scan(versions[:1])
        deltas = versions[1:]
        return (
            self._overlay(snapshot_df, self._latest_rows(deltas))
            if deltas
            else snapshot_df
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or replace rows by key. Keys in ``df`` must be unique.

        A derived table can pass its source table's ``version`` to commit its data and its
        high-water mark atomically. Raises ConflictError if another writer commits that
        version first.
        """
        version = version or self.version + 1
        version_count = len(self._since_full_copy(version - 1))
        if version_count == 0:
            self._write(df, _FULL, version)
        elif version_count > self.max_deltas:
            self._write(self._overlay(self.read(version - 1), df), _FULL, version)
        else:
            self._write(df, _DELTA, version)

    def changes_since(self, version: int, compare_cols: Sequence[str]) -> DataFrame:
        """Return the current rows with an ``action``: 'inserted', 'updated' or 'unchanged'."""
        previous_df = self.read(version).select(
            *self.key, struct(*compare_cols).alias("earlier")
        )
        action = (
            when(col("earlier").isNull(), "inserted")
            .when(col("earlier") == struct(*compare_cols), "unchanged")
            .otherwise("updated")
        )
        joined_df = self.read().join(previous_df, list(self.key), "left")
        return joined_df.select(*self.schema.names, action.alias("action"))

    def _since_full_copy(self, upto: int | None = None) -> list[Version]:
        versions = []
        for version in iter_versions_desc(self.spark, self.path, upto=upto):
            versions.insert(0, version)
            if version.kind == _FULL:
                break
        return versions

    def _latest_rows(self, deltas: Sequence[Version]) -> DataFrame:
        deltas_df = self._scan(deltas)
        if len(deltas) == 1:
            return deltas_df
        # Directory names start with the zero-padded version, so the largest path is the latest.
        return (
            deltas_df.withColumn("file", col("_metadata.file_path"))
            .groupBy(*self.key)
            .agg(max_by(struct(*self.schema.names), "file").alias("latest"))
            .select("latest.*")
        )

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(
            updates_df.select(*self.key), list(self.key), "left_anti"
        )
        return unchanged_df.select(*self.schema.names).union(
            updates_df.select(*self.schema.names)
        )
