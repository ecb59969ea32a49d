"""Deduplicate redelivered records, no matter how late the duplicate arrives.

Spark's built-in streaming deduplication must either evict old rows or keep all of them in executor
state. Because duplicates share a timestamp, each batch only needs to be compared with the stored
rows in the time ranges it covers.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.ticks import filter_valid_ticks
from tickloom.session import cached
from tickloom.settings import ARRIVAL_ORDER
from tickloom.sinks.append import TimePartitionedLog
from tickloom.sources.tables import RAW_TICKS
from tickloom.storage import SharedPath
from tickloom.streaming.runner import (
    pin_parameters,
    read_pinned_parameters,
    start_foreach_batch,
)

# Ticks are duplicates if they match on all of these columns.
TICK_DEDUP_COLUMNS = (
    "event_ts",
    "symbol",
    "price",
    "volume",
    "bid",
    "ask",
    "spread",
    "source",
)


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks, keeping the earliest arrival."""
    return (
        ticks.groupBy(*TICK_DEDUP_COLUMNS)
        .agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("first"))
        .select(*TICK_DEDUP_COLUMNS, "first.*")
    )


def start_tick_dedup(
    ticks: DataFrame, folder: str, interval_seconds: float | None = None
) -> StreamingQuery:
    """Append valid ticks to a table, skipping duplicates."""
    root = SharedPath(ticks.sparkSession, folder)
    pin_parameters(
        root, schema=", ".join(map(" ".join, ticks.select(RAW_TICKS.columns()).dtypes))
    )
    tick_log = _tick_log(root)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_ticks, earlier_ticks = deduplicate_ticks(batch), tick_log.near(
            batch, batch_id
        )
        if earlier_ticks is not None:
            is_duplicate = [
                new_ticks[name].eqNullSafe(earlier_ticks[name])
                for name in TICK_DEDUP_COLUMNS
            ]
            new_ticks = new_ticks.join(earlier_ticks, is_duplicate, "left_anti")
        tick_log.append(batch_id, new_ticks)

    return start_foreach_batch(
        filter_valid_ticks(ticks), root, process_batch, interval_seconds
    )


def read_distinct_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return _tick_log(SharedPath(spark, folder)).read()


def _tick_log(root: SharedPath) -> TimePartitionedLog:
    return TimePartitionedLog(
        root / "ticks",
        read_pinned_parameters(root).get("schema", RAW_TICKS.schema),
        "event_ts",
    )


class SeenRecordStore:
    """Tracks the ``record_id`` values a job has ingested. Assumes duplicates also share ``received_at``."""

    def __init__(self, job_folder: SharedPath) -> None:
        schema = "record_id bigint, received_at timestamp"
        self._log = TimePartitionedLog(
            job_folder / "_state" / "record_ids", schema, "received_at"
        )

    @contextmanager
    def new_records(self, batch: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the distinct records not seen in earlier batches, cached until the context exits."""
        unseen_records = batch.distinct()
        seen_ids = self._log.near(batch, batch_id)
        if seen_ids is not None:
            unseen_records = unseen_records.join(seen_ids, "record_id", "left_anti")
        with cached(unseen_records):
            self._log.append(
                batch_id, unseen_records.select("record_id", "received_at")
            )
            yield unseen_records
