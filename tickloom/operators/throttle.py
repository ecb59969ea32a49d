"""Throttle events to at most one per key in any cooldown period.

Whether an event is emitted depends on the last emitted event, which would normally require one
sequential task per key. However, each event's successor (the next event to emit if this one is
emitted) can be computed independently. These links form chains, and a new chain always starts after
a key has been idle for a full cooldown. Pointer jumping marks a chain of length ``n`` in ``log2(n)``
distributed iterations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import plus_seconds
from tickloom.operators.timeline import Timeline, running_max, running_min, running_sum
from tickloom.storage import SharedPath, materialize


def apply_cooldown(
    event_counts: DataFrame,
    keys: Sequence[str],
    cooldown_seconds: int,
    scratch_dir: SharedPath | None = None,
) -> DataFrame:
    """Return the timestamps of emitted events with ``events_before``, the key's prior event count.

    ``event_counts`` has one row per key and timestamp ``at``, with the number of events in
    ``weight``. Each key's first timestamp is emitted, followed by each earliest timestamp at least
    ``cooldown_seconds`` after the last emitted one. Each iteration is materialized to
    ``scratch_dir``, or to the shared directory by default.
    """
    if cooldown_seconds <= 0:
        raise ValueError("the cool-down must be positive")
    links = materialize(
        _build_successor_links(event_counts, keys, cooldown_seconds),
        "throttle",
        scratch_dir,
    )
    while not links.filter(F.col("passes") & F.col("next_at").isNotNull()).isEmpty():
        links = materialize(_pointer_jump_step(links, keys), "throttle", scratch_dir)
    return links.filter("passes").select(*keys, "at", "events_before")


def _build_successor_links(
    event_counts: DataFrame, keys: Sequence[str], cooldown_seconds: int
) -> DataFrame:
    """Flag chain heads and link each timestamp to the first one at least a full cooldown later.

    Successors are found by adding a marker row at the end of each timestamp's cooldown.
    """
    event_ts = F.col("at")
    is_event = F.col("is_event") == 1
    cooldown_end = plus_seconds(event_ts, cooldown_seconds)
    df = event_counts.withColumn("is_event", F.explode(F.lit([0, 1]))).withColumn(
        "position", F.when(is_event, event_ts).otherwise(cooldown_end)
    )
    timeline = Timeline.fit(df, keys, ["position", "is_event"])
    df = timeline.before(
        df,
        previous_at=running_max(F.when(is_event, event_ts)),
        events_before=running_sum(F.when(is_event, F.col("weight"))),
    )
    df = timeline.after(df, next_at=running_min(F.when(is_event, event_ts)))

    def is_chain_head(ts_col: str) -> Column:
        previous_cooldown_end = plus_seconds("previous_at", cooldown_seconds)
        return F.coalesce(F.col(ts_col) >= previous_cooldown_end, F.lit(True))

    # Drop links to the head of another chain to keep every chain short.
    return df.groupBy(*keys, event_ts).agg(
        F.bool_or(is_event & is_chain_head("at")).alias("passes"),
        F.max(F.when(~is_event & ~is_chain_head("next_at"), F.col("next_at"))).alias(
            "next_at"
        ),
        F.max(F.when(is_event, F.col("events_before"))).alias("events_before"),
    )


def _pointer_jump_step(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Propagate ``passes`` to successors, prune unreachable rows and double the jump distance."""
    incoming = links.groupBy(*keys, F.col("next_at").alias("at")).agg(
        F.bool_or("passes").alias("reached")
    )
    next_hops = links.select(
        *keys, F.col("at").alias("next_at"), F.col("next_at").alias("further")
    )
    return (
        links.join(incoming, [*keys, "at"], "left")
        .filter(F.col("passes") | F.col("reached").isNotNull())
        .join(next_hops, [*keys, "next_at"], "left")
        .select(
            *keys,
            "at",
            (F.col("passes") | F.col("reached")).alias("passes"),
            F.col("further").alias("next_at"),
            "events_before",
        )
    )
