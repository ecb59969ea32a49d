"""Streaming VWAP windows, either emitted once at the watermark or upserted to include late ticks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import hour_label, plus_seconds, window_index
from tickloom.operators.candles import (
    explode_sliding_windows,
    merge_windows,
    to_vwap_messages,
    to_vwap_records,
    compute_window_totals,
)
from tickloom.operators.ticks import filter_valid_ticks
from tickloom.session import cached, run_concurrently
from tickloom.settings import WATERMARK_SECONDS, WINDOW_SECONDS
from tickloom.sinks.append import append_once
from tickloom.sinks.folding import MergeOnReadTable
from tickloom.sinks.snapshot import SnapshotTable
from tickloom.sources.topics import Topic
from tickloom.storage import SharedPath, read_parquet
from tickloom.streaming.runner import (
    Publish,
    pin_parameters,
    create_publisher,
    start_foreach_batch,
)

_VWAP_SCHEMA = (
    "symbol string, window_start timestamp, window_end timestamp, vwap double, high double, "
    "low double, total_volume bigint, tick_count bigint"
)
_TOTALS_SCHEMA = (
    "symbol string, window_start timestamp, turnover decimal(38,4), fine_turnover decimal(38,18), "
    "high double, low double, total_volume bigint, tick_count bigint, event_ts timestamp"
)
_LATE_SCHEMA = "batch_id bigint, late_ticks bigint"


def start_closed_windows(
    ticks: DataFrame,
    folder: str,
    seconds: int = WINDOW_SECONDS,
    watermark_seconds: int = WATERMARK_SECONDS,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Append each window once, when the watermark passes its end, then evict it from state.

    The watermark tracks the maximum event time across all symbols, so an idle symbol or topic partition
    never holds a window open. Ticks for closed windows are dropped; see :func:`read_late_counts`.
    Spark's built-in watermark is not used because it starts in 1970 and cannot count dropped ticks.
    """
    root = SharedPath(ticks.sparkSession, folder)
    pin_parameters(root, seconds=seconds, watermark_seconds=watermark_seconds)
    open_windows = SnapshotTable(root / "open", _TOTALS_SCHEMA)
    max_event_ts = F.max("event_ts").alias("event_ts")

    def is_closed_by_watermark(totals: DataFrame) -> Column:
        """Return a predicate for windows closed by the watermark derived from ``totals``.

        The latest tick's window is always open, so open windows are enough to derive the watermark.
        """
        max_event_us = totals.agg(F.max(F.unix_micros("event_ts"))).first()[0]
        close_time_us = F.unix_micros(
            plus_seconds("window_start", seconds + watermark_seconds)
        )
        return F.lit(False) if max_event_us is None else close_time_us <= max_event_us

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if open_windows.has_batch(batch_id):
            return
        stored_totals = open_windows.read()
        partial_totals = compute_window_totals(
            batch, seconds, max_event_ts
        ).unionByName(stored_totals, allowMissingColumns=True)
        with cached(merge_windows(partial_totals, max_event_ts)) as totals:
            is_late = is_closed_by_watermark(stored_totals)
            is_closed = is_closed_by_watermark(totals)
            closed_windows = to_vwap_records(
                totals.filter(is_closed & ~is_late), seconds
            )
            late_counts = totals.filter(is_late).agg(
                F.lit(batch_id).cast("bigint").alias("batch_id"),
                F.zeroifnull(F.sum("tick_count")).alias("late_ticks"),
            )
            run_concurrently(
                root.spark,
                partial(
                    append_once,
                    closed_windows.write.format("parquet"),
                    root / "windows",
                    batch_id,
                ),
                partial(
                    append_once,
                    late_counts.write.format("parquet"),
                    root / "late",
                    batch_id,
                ),
            )
            open_windows.replace(
                batch_id, totals.filter(~is_closed), open_windows.parts()
            )

    return start_foreach_batch(
        filter_valid_ticks(ticks).select("symbol", "event_ts", "price", "volume"),
        root,
        process_batch,
        interval_seconds,
    )


def read_closed_windows(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(SharedPath(spark, folder) / "windows", _VWAP_SCHEMA)


def read_late_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-batch counts of ticks that arrived after their window closed, across all job runs."""
    return read_parquet(SharedPath(spark, folder) / "late", _LATE_SCHEMA)


def late_ticks_dropped(spark: SparkSession, folder: str) -> int:
    return (
        read_late_counts(spark, folder)
        .agg(F.zeroifnull(F.sum("late_ticks")))
        .first()[0]
    )


class WindowTable:
    """Persistent totals per symbol and window, updated incrementally by each batch."""

    def __init__(
        self,
        folder: SharedPath,
        seconds: int = WINDOW_SECONDS,
        slide_seconds: int | None = None,
    ) -> None:
        self._seconds = seconds
        self._slide_seconds = slide_seconds or seconds
        self._table = MergeOnReadTable(
            folder,
            f"{_TOTALS_SCHEMA}, received_at timestamp, batch_id bigint",
            hour_label("window_start"),
            lambda totals: merge_windows(totals, *_latest_metadata_aggregates()),
            window_index("window_start", self._slide_seconds),
        )

    def add(
        self, ticks: DataFrame, batch_id: int, publish: Publish | None = None
    ) -> None:
        """Add a batch of ticks and pass the updated windows to ``publish``, if provided."""
        batch_ticks = ticks.withColumn("batch_id", F.lit(batch_id))
        is_first_write = not self._table.parts()
        batch_totals = compute_window_totals(
            batch_ticks, self._slide_seconds, *_latest_metadata_aggregates()
        )
        if self._slide_seconds != self._seconds:
            batch_totals = merge_windows(
                explode_sliding_windows(
                    batch_totals, self._seconds, self._slide_seconds
                ),
                *_latest_metadata_aggregates(),
            )
        if "fine_turnover" not in batch_totals.columns:
            batch_totals = batch_totals.withColumn("fine_turnover", F.lit(None))
        self._table.add(batch_id, batch_totals)
        if publish is not None:
            is_updated = F.col("batch_id") == batch_id
            written_totals = self._table.read_last_written().filter(is_updated)
            updated_windows = (
                written_totals
                if is_first_write
                else self._table.current_near(written_totals).filter(is_updated)
            )
            publish(to_vwap_messages(updated_windows, self._seconds), batch_id)

    def read(self) -> DataFrame:
        return to_vwap_records(self._table.current(), self._seconds)


def start_window_upsert(
    ticks: DataFrame,
    folder: str,
    seconds: int = WINDOW_SECONDS,
    slide_seconds: int | None = None,
    topic: Topic | None = None,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Upsert tumbling or sliding VWAP windows into a table without dropping late ticks."""
    root = SharedPath(ticks.sparkSession, folder)
    pin_parameters(root, seconds=seconds, slide_seconds=slide_seconds or seconds)
    windows = WindowTable(root / "windows", seconds, slide_seconds)
    trades = filter_valid_ticks(ticks).select(
        "symbol", "event_ts", "received_at", "price", "volume"
    )
    publish = create_publisher(topic, root) if topic else None
    return start_foreach_batch(
        trades, root, partial(windows.add, publish=publish), interval_seconds
    )


def read_windows(
    spark: SparkSession, folder: str, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    return WindowTable(SharedPath(spark, folder) / "windows", seconds).read()


def _latest_metadata_aggregates() -> list[Column]:
    return [F.max(name).alias(name) for name in ("event_ts", "received_at", "batch_id")]
