"""Sessionization: group each symbol's ticks into trading sessions separated by idle gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import micros_between, plus_seconds, window_index
from tickloom.operators.timeline import Timeline, running_max
from tickloom.settings import IDLE_SECONDS

SESSION_SCHEMA = (
    "symbol string, session_start timestamp, session_end timestamp, tick_count bigint, "
    "total_volume bigint"
)


def ticks_to_sessions(ticks: DataFrame) -> DataFrame:
    """Convert each tick to a single-tick session for :func:`preaggregate_sessions`."""
    return ticks.select(
        "symbol",
        F.col("event_ts").alias("session_start"),
        F.col("event_ts").alias("session_end"),
        F.lit(1).cast("bigint").alias("tick_count"),
        F.col("volume").alias("total_volume"),
    )


def preaggregate_sessions(
    sessions: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Combine sessions map-side if they start in the same tumbling window of ``idle_seconds``.

    Their gaps cannot exceed the idle timeout. The output scales with the time span, not the tick count.
    """
    return _aggregate_session_groups(
        sessions.withColumn("group", window_index("session_start", idle_seconds))
    )


def merge_sessions(
    preaggregated: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Merge pre-aggregated sessions that overlap or are at most ``idle_seconds`` apart."""
    timeline = Timeline.fit(preaggregated, ["symbol"], ["session_start"])
    start = F.col("session_start")
    is_continuation = start <= plus_seconds("busy_until", idle_seconds)
    with_boundaries = timeline.before(
        preaggregated, busy_until=running_max("session_end")
    ).withColumn("opening", F.when(~is_continuation.eqNullSafe(True), start))
    labelled = timeline.before(with_boundaries, opened=running_max("opening"))
    return _aggregate_session_groups(
        labelled.withColumn("group", F.coalesce("opening", "opened"))
    )


def with_idle_gaps(sessions: DataFrame) -> DataFrame:
    """Add the microseconds since the end of the symbol's previous session."""
    timeline = Timeline.fit(sessions, ["symbol"], ["session_start"])
    return timeline.before(sessions, previous_end=running_max("session_end")).select(
        *sessions.columns,
        micros_between("previous_end", "session_start").alias("idle_before_us"),
    )


def _aggregate_session_groups(sessions: DataFrame) -> DataFrame:
    return (
        sessions.groupBy("symbol", "group")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("tick_count").alias("tick_count"),
            F.sum("total_volume").alias("total_volume"),
        )
        .drop("group")
    )
