"""Trailing time-window aggregates whose per-row cost does not grow with the tick rate.

A range frame or range join scans every tick in the window for every probe row, which is
quadratic for a hot symbol. Instead, time is split into buckets as long as the window. Any window is
then a suffix of one bucket plus a prefix of the next, and both are running aggregates: one scanned
backwards, one forwards (the van Herk/Gil-Werman algorithm).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import MICROS_PER_SECOND, window_index
from tickloom.functions.exact import decimal_literal
from tickloom.operators.timeline import (
    RunningAggregate,
    Timeline,
    running_max,
    running_min,
    running_sum,
)


def with_trailing_tick_totals(
    probes: DataFrame, ticks: DataFrame, seconds: int, include_own_instant: bool
) -> DataFrame:
    """Add to each probe row the aggregates of its symbol's ticks over the preceding ``seconds``.

    Both inputs have ``symbol``, ``event_ts`` and an ``id`` that is unique within that input; ticks
    also have ``price`` and ``volume``. The added columns are ``past_ticks``, ``past_volume``,
    ``past_high`` and ``past_low``.
    """
    # Each tick emits two events: the tick itself, and an expiry when it leaves the trailing window.
    # On equal timestamps, probes sort before expiries, and after ticks only if include_own_instant is set.
    probe_role, tick_role = (1, 0) if include_own_instant else (0, 1)
    expiry_role = 2

    def build_events(df: DataFrame, roles: list[int]) -> DataFrame:
        bucket_offset = (F.col("_role") == expiry_role).cast("bigint")
        return df.withColumn("_role", F.explode(F.lit(roles))).withColumns(
            {
                "_cell": window_index("event_ts", seconds) + bucket_offset,
                "_at": F.unix_micros("event_ts")
                + bucket_offset * (seconds * MICROS_PER_SECOND),
            }
        )

    def build_aggregates(role: int, prefix: str) -> dict[str, RunningAggregate]:
        def mask_by_role(value: Column) -> Column:
            return F.when(F.col("_role") == role, value)

        return {
            f"{prefix}_ticks": running_sum(mask_by_role(F.lit(1))),
            f"{prefix}_volume": running_sum(mask_by_role(F.col("_volume"))),
            f"{prefix}_high": running_max(mask_by_role(F.col("_price"))),
            f"{prefix}_low": running_min(mask_by_role(F.col("_price"))),
        }

    trades = ticks.select(
        "symbol",
        "event_ts",
        "id",
        F.col("price").alias("_price"),
        F.col("volume").alias("_volume"),
    )
    events = build_events(probes, [probe_role]).unionByName(
        build_events(trades, [tick_role, expiry_role]), allowMissingColumns=True
    )
    timeline = Timeline.fit(events, ["symbol", "_cell"], ["_at", "_role", "id"])
    aggregated_df = timeline.before(events, **build_aggregates(tick_role, "_near"))
    aggregated_df = timeline.after(
        aggregated_df, **build_aggregates(expiry_role, "_far")
    )
    return aggregated_df.filter(F.col("_role") == probe_role).select(
        *probes.columns,
        (F.col("_near_ticks") + F.col("_far_ticks")).alias("past_ticks"),
        (F.col("_near_volume") + F.col("_far_volume")).alias("past_volume"),
        F.greatest("_near_high", "_far_high").alias("past_high"),
        F.least("_near_low", "_far_low").alias("past_low"),
    )


def detect_trailing_moves(
    ticks: DataFrame, seconds: int, price_move: float
) -> DataFrame:
    """Return ticks at least the fraction ``price_move`` above the trailing low or below the trailing high.

    This detects gradual price drift, which the tick-to-tick alert misses.
    """
    ticks = ticks.withColumnRenamed("tick_id", "id")
    probes = ticks.select("id", "symbol", "event_ts", "price")
    price = F.col("price")
    low = F.col("past_low")
    high = F.col("past_high")
    is_up = price - low >= low * decimal_literal(price_move)
    is_down = high - price >= high * decimal_literal(price_move)
    return (
        with_trailing_tick_totals(probes, ticks, seconds, include_own_instant=False)
        .filter(is_up | is_down)
        .withColumn(
            "direction",
            F.when(is_up & is_down, "both").when(is_up, "up").otherwise("down"),
        )
        .withColumnRenamed("id", "tick_id")
    )
