"""Streaming state whose update cost scales with the batch size rather than the table size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.sinks.snapshot import SegmentsByPartition, SnapshotTable
from tickloom.storage import SharedPath

COMPACTION_THRESHOLD = 8

_TIME_BUCKET_COLUMN = "moment"
_MAX_FILTER_TIME_BUCKETS = 2_000


class MergeOnReadTable(SnapshotTable):
    """A table to which each batch appends partial aggregates that can be merged in any order.

    ``merge_fn`` reduces the partial aggregates to one row per key. It runs on read, and during
    compaction once a partition has enough small segments. A large segment is compacted only once
    the smaller ones total half its size, so write amplification is logarithmic.

    ``time_bucket`` is a number, such as a window index, that is the same for all rows of a key.
    Files are sorted by it, so that :meth:`current_near` can skip most of a partition.
    """

    def __init__(
        self,
        folder: SharedPath,
        schema: str,
        partition_expr: Column,
        merge_fn: Callable[[DataFrame], DataFrame],
        time_bucket: Column | None = None,
    ) -> None:
        super().__init__(folder, schema, partition_expr)
        self._combine = merge_fn
        self._moment = (F.lit(0) if time_bucket is None else time_bucket).cast("bigint")

    def add(self, batch_id: int, updates_df: DataFrame) -> None:
        """Append a batch's updates, which must have one row per key. Skip already committed batches."""
        if self.has_batch(batch_id):
            return
        retained = self.parts()
        to_compact = {
            partition: {
                segment: sizes.pop(segment)
                for segment in _select_segments_to_compact(sizes)
            }
            for partition, sizes in retained.items()
        }
        if any(to_compact.values()):
            updates_df = self._combine(
                self._conformed(updates_df).union(self._read(to_compact, self._schema))
            )
        self._commit(batch_id, updates_df, retained)

    def current(self) -> DataFrame:
        """Return the merged table, with one row per key."""
        segments = self.parts()
        return self._combined(self._read(segments, self._schema), segments)

    def current_near(self, df: DataFrame) -> DataFrame:
        """Return at least the :meth:`current` rows whose partition and time bucket match a row of ``df``."""
        stored_segments = self.parts()
        if not stored_segments:
            return self.read()
        partition_buckets = (
            df.select(self._part, self._moment)
            .distinct()
            .limit(_MAX_FILTER_TIME_BUCKETS + 1)
            .collect()
        )
        if len(partition_buckets) > _MAX_FILTER_TIME_BUCKETS:
            partitions, bucket_filter = self.parts_touched_by(df), F.lit(True)
        else:
            partitions = stored_segments.keys() & {
                partition for partition, _ in partition_buckets
            }
            bucket_filter = F.expr(
                f"{_TIME_BUCKET_COLUMN} IN ({', '.join(str(bucket) for _, bucket in partition_buckets) or 'NULL'})"
            )
        segments = {partition: stored_segments[partition] for partition in partitions}
        filtered_df = (
            self._read(segments, f"{self._schema}, {_TIME_BUCKET_COLUMN} bigint")
            .filter(bucket_filter)
            .drop(_TIME_BUCKET_COLUMN)
        )
        return self._combined(filtered_df, segments)

    def _combined(self, df: DataFrame, segments: SegmentsByPartition) -> DataFrame:
        return self._combine(df) if len(set().union(*segments.values())) > 1 else df

    def _arranged(self, df: DataFrame, partition_column: str) -> DataFrame:
        rebalanced_df = super()._arranged(
            df.withColumn(_TIME_BUCKET_COLUMN, self._moment), partition_column
        )
        return rebalanced_df.sortWithinPartitions(partition_column, _TIME_BUCKET_COLUMN)


def _select_segments_to_compact(sizes: dict[str, int]) -> list[str]:
    """Return a partition's segments to compact: the first full size tier and all smaller segments."""
    sorted_segments = sorted(sizes, key=sizes.get)
    segments_in_tier = 0
    total_bytes = 0
    for index, segment in enumerate(sorted_segments):
        if sizes[segment] > 2 * total_bytes:
            if segments_in_tier >= COMPACTION_THRESHOLD:
                return sorted_segments[:index]
            segments_in_tier = 0
        segments_in_tier = segments_in_tier + 1
        total_bytes = total_bytes + sizes[segment]
    return sorted_segments if segments_in_tier >= COMPACTION_THRESHOLD else []
