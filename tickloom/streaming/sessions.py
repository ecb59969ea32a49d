"""Streaming sessionization into a table of trading sessions that late ticks can extend or merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import utc_date
from tickloom.operators.sessions import (
    SESSION_SCHEMA,
    preaggregate_sessions,
    merge_sessions,
    ticks_to_sessions,
    with_idle_gaps,
)
from tickloom.operators.ticks import filter_valid_ticks
from tickloom.session import cached
from tickloom.settings import IDLE_SECONDS
from tickloom.sinks.folding import MergeOnReadTable
from tickloom.storage import SharedPath, materialize
from tickloom.streaming.runner import (
    pin_parameters,
    read_pinned_parameters,
    start_foreach_batch,
)


def start_sessions(
    ticks: DataFrame,
    folder: str,
    idle_seconds: int = IDLE_SECONDS,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain each symbol's sessions, regardless of tick order.

    Each batch appends the sessions built from its own ticks. Stored sessions that overlap, or are
    bridged by a late session, are always merged on read and are rewritten as one during compaction.
    """
    root = SharedPath(ticks.sparkSession, folder)
    pin_parameters(root, idle_seconds=idle_seconds)
    table = _session_table(root)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.has_batch(batch_id):
            with cached(preaggregate_sessions(batch, idle_seconds)) as partial_sessions:
                table.add(batch_id, merge_sessions(partial_sessions, idle_seconds))

    return start_foreach_batch(
        ticks_to_sessions(filter_valid_ticks(ticks)),
        root,
        process_batch,
        interval_seconds,
    )


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all sessions so far, each with its preceding idle gap."""
    return with_idle_gaps(
        materialize(_session_table(SharedPath(spark, folder)).current(), "sessions")
    )


def _session_table(root: SharedPath) -> MergeOnReadTable:
    idle_seconds = read_pinned_parameters(root).get("idle_seconds", IDLE_SECONDS)

    def merge_stored_sessions(sessions: DataFrame) -> DataFrame:
        return merge_sessions(
            preaggregate_sessions(sessions, idle_seconds), idle_seconds
        )

    return MergeOnReadTable(
        root / "sessions",
        SESSION_SCHEMA,
        utc_date("session_end"),
        merge_stored_sessions,
    )
