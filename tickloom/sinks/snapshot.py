"""A Parquet table that micro-batches upsert into."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.session import cached, create_empty_dataframe
from tickloom.sinks.versions import VersionedDocument
from tickloom.storage import TemporaryFolder, SharedPath, map_concurrently

# Batch ID of the initial load, which precedes the stream's first batch.
INITIAL_LOAD = -1

# Number of batches for which a superseded segment stays readable: ten minutes at a ten-second trigger.
GRACE_BATCHES = 60

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"

# Partition value -> segment folder name -> segment size in bytes.
SegmentsByPartition = dict[str, dict[str, int]]


class SnapshotTable:
    """A table, partitioned by date for example, in which a batch rewrites only the affected partitions.

    New partitions are written alongside the old ones, then committed in a manifest that records the
    batch ID. Readers therefore never see a partial batch, and retried batches are detected. The table
    holds the job's state instead of the executors, so it accepts arbitrarily late data.

    A running job deletes its own segments once they have been unreferenced for ``grace_batches``. It
    does not delete segments from earlier runs; :meth:`superseded_folders` lists those.
    """

    def __init__(
        self,
        folder: SharedPath,
        schema: str,
        partition_expr: Column | None = None,
        grace_batches: int = GRACE_BATCHES,
    ) -> None:
        self._folder = folder
        self._schema = schema
        self._is_split = partition_expr is not None
        self._part = (
            partition_expr.cast("string")
            if self._is_split
            else F.lit(_DEFAULT_PARTITION)
        )
        self._manifest = VersionedDocument(folder / "_versions")
        self._grace_batches = grace_batches
        self._last_needed_by: dict[TemporaryFolder, int] = {}

    def has_batch(self, batch_id: int) -> bool:
        manifest = self._manifest.latest()
        return manifest is not None and manifest["batch_id"] >= batch_id

    def parts(self) -> SegmentsByPartition:
        return (self._manifest.latest() or {}).get("parts", {})

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (all by default), unaffected by later batches."""
        segments = self.parts()
        selected_partitions = (
            segments if partitions is None else segments.keys() & set(partitions)
        )
        return self._read(
            {partition: segments[partition] for partition in selected_partitions},
            self._schema,
        )

    def read_last_written(self) -> DataFrame:
        """Read the rows written by the most recent batch."""
        manifest = self._manifest.latest()
        last_segment = manifest["write"]
        segments = {
            partition: {last_segment: sizes[last_segment]}
            for partition, sizes in manifest["parts"].items()
            if last_segment in sizes
        }
        return self._read(segments, self._schema)

    def parts_touched_by(self, df: DataFrame) -> set[str]:
        """Return the existing partitions that rows of ``df`` belong to."""
        existing_partitions = set(self.parts())
        if not existing_partitions or not self._is_split:
            return existing_partitions
        return existing_partitions & {
            row[0] for row in df.select(self._part).distinct().collect()
        }

    def merge(
        self,
        batch_id: int,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert a batch. ``merge_fn`` reduces the union of existing and new rows to one row per key."""
        if self.has_batch(batch_id):
            return
        updates_df = self._conformed(updates_df)
        if not self._is_split or not self.parts():
            self.replace(
                batch_id, merge_fn(updates_df.unionByName(self.read())), self.parts()
            )
            return
        with cached(updates_df):
            affected_partitions = self.parts_touched_by(updates_df)
            self.replace(
                batch_id,
                merge_fn(updates_df.unionByName(self.read(affected_partitions))),
                affected_partitions,
            )

    def replace(
        self, batch_id: int, df: DataFrame, partitions: Collection[str]
    ) -> None:
        """Overwrite ``partitions`` with ``df``. They must include every existing partition it writes to."""
        self._commit(
            batch_id,
            df,
            {
                partition: sizes
                for partition, sizes in self.parts().items()
                if partition not in partitions
            },
        )

    def superseded_folders(self) -> list[str]:
        """List unreferenced segment folders from earlier batches, whose space can be reclaimed."""
        manifest = self._manifest.latest()
        if manifest is None:
            return []
        referenced_segments = {manifest["write"]}.union(*manifest["parts"].values())
        in_progress_prefix = f"batch{manifest['batch_id'] + 1}-"
        return [
            str(segment_folder)
            for segment_folder in self._folder.children()
            if segment_folder.name not in referenced_segments
            and not segment_folder.name.startswith(in_progress_prefix)
        ]

    def _read(self, segments: SegmentsByPartition, schema: str) -> DataFrame:
        spark = self._folder.spark
        folders = [
            str(self._folder / segment / f"{_PARTITION_COLUMN}={partition}")
            for partition in sorted(segments)
            for segment in segments[partition]
        ]
        return (
            spark.read.schema(schema).parquet(*folders)
            if folders
            else create_empty_dataframe(spark, schema)
        )

    def _commit(
        self, batch_id: int, df: DataFrame, retained: SegmentsByPartition
    ) -> None:
        """Write ``df`` and publish a manifest that references the new and ``retained`` segments."""
        segment_folder = TemporaryFolder(self._folder, f"batch{batch_id}")
        output_df = self._conformed(df).withColumn(_PARTITION_COLUMN, self._part)
        self._arranged(output_df, _PARTITION_COLUMN).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(str(segment_folder))
        written_paths = segment_folder.partitions(_PARTITION_COLUMN)
        segments = {partition: sizes for partition, sizes in retained.items() if sizes}
        for partition, size in zip(
            written_paths, map_concurrently(SharedPath.size, written_paths.values())
        ):
            segments[partition] = {
                **segments.get(partition, {}),
                segment_folder.name: size,
            }
        self._manifest.publish(
            {"batch_id": batch_id, "write": segment_folder.name, "parts": segments}
        )
        self._last_needed_by[segment_folder] = batch_id
        self._remove_stale_writes(batch_id, set().union(*segments.values()))

    def _arranged(self, df: DataFrame, partition_column: str) -> DataFrame:
        return df.hint("rebalance", partition_column) if self._is_split else df

    def _remove_stale_writes(
        self, batch_id: int, referenced_segments: Collection[str]
    ) -> None:
        for segment_folder, last_referenced_batch in list(self._last_needed_by.items()):
            if segment_folder.name in referenced_segments:
                self._last_needed_by[segment_folder] = batch_id
            elif batch_id - last_referenced_batch > self._grace_batches:
                segment_folder.remove()
                del self._last_needed_by[segment_folder]

    def _conformed(self, df: DataFrame) -> DataFrame:
        fields = StructType.fromDDL(self._schema)
        return df.select(*(F.col(field.name).cast(field.dataType) for field in fields))
