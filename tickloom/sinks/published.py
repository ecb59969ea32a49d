"""Curated tables for storage where only single-file writes are atomic, such as an object store.

On such storage, overwriting a date partition deletes and copies it file by file, so an interruption
loses data. Instead, a build writes alongside the published data, and a single manifest file commits
all its tables and dates atomically. Published files are never moved or modified.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import create_empty_dataframe
from tickloom.sinks.curated import CuratedStore, CuratedTable
from tickloom.sinks.versions import VersionedDocument
from tickloom.storage import SharedPath, unique_name

# The underscore hides staged builds and superseded partitions from catalog discovery.
_BUILDS_FOLDER = "_builds"
# Manifest key used instead of a date folder name for unpartitioned tables.
_WHOLE_TABLE = ""


def open_store(spark: SparkSession, root: str, atomic: bool = False) -> CuratedStore:
    """Open the store at ``root``. ``atomic`` creates a :class:`PublishedStore`, which always reopens as one."""
    root_path = SharedPath(spark, root)
    if (root_path / _BUILDS_FOLDER).exists():
        return PublishedStore(spark, root)
    if atomic and root_path.children():
        raise ValueError(
            f"{root} holds tables that are overwritten in place; atomic builds need a root of their own"
        )
    return PublishedStore(spark, root) if atomic else CuratedStore(spark, root)


class PublishedStore(CuratedStore):
    """Tables under ``_builds/TABLE/build=NAME``, with a manifest that maps each date to its build."""

    def folder(self, table: CuratedTable) -> SharedPath:
        raise ValueError(
            f"{self.root} is published by manifest, so no single folder holds {table.name}"
        )

    @contextmanager
    def building(self) -> Iterator[CuratedStore]:
        """Yield a staging store, and publish it if the block succeeds.

        Raises ``FileExistsError`` if a concurrent build published first, since it may have had newer input.
        """
        manifest = self._manifest()
        staging_store = _StagingStore(self.spark, str(self.root))
        builds = manifest.latest() or {}
        yield staging_store
        for table in staging_store.tables:
            partitions = (
                [partition.name for partition in staging_store.folder(table).children()]
                if table.partition_by
                else [_WHOLE_TABLE]
            )
            builds.setdefault(table.name, {}).update(
                dict.fromkeys(partitions, staging_store.name)
            )
        manifest.publish(builds)

    def _stored_rows(self, table: CuratedTable) -> DataFrame:
        builds = (self._manifest().latest() or {}).get(table.name)
        schema = table.stored_fields()
        if not builds:
            return create_empty_dataframe(self.spark, schema.toDDL())
        base_path = self.root / _BUILDS_FOLDER / table.name
        folders = (
            str(base_path / build / partition) for partition, build in builds.items()
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", str(base_path))
            .parquet(*folders)
            .select(schema.names)
        )

    def _manifest(self) -> VersionedDocument:
        return VersionedDocument(self.root / "_versions")


class _StagingStore(CuratedStore):
    """The staged tables of one build. They start empty, so writes only need to append."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.name = f"build={unique_name()}"
        self.tables: set[CuratedTable] = set()

    def folder(self, table: CuratedTable) -> SharedPath:
        return self.root / _BUILDS_FOLDER / table.name / self.name

    def overwrite(self, table: CuratedTable, df: DataFrame) -> None:
        self.replace_dates(table, df)

    def replace_dates(
        self,
        table: CuratedTable,
        df: DataFrame,
        dates: Collection[dt.date] = (),
        row_count: int | None = None,
    ) -> None:
        writer = self._laid_out(table, df, row_count).write.partitionBy(
            *table.partition_by
        )
        writer.parquet(str(self.folder(table)), mode="append")
        self.tables.add(table)
