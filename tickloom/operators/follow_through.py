"""Measure trading activity and price reversion after each price spike."""

from __future__ import annotations

import math

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import range_search
from tickloom.functions.clock import plus_seconds
from tickloom.functions.exact import PRICE_PLACES, decimal_literal, price_units
from tickloom.operators.alerts import is_price_spike, with_previous_price
from tickloom.operators.timeline import Timeline
from tickloom.settings import DEFAULT_THRESHOLDS, EVENT_ORDER
from tickloom.storage import materialize

cloudpickle.register_pickle_by_value(range_search)

# Slices larger than this are salted across several tasks, since each task holds its ticks in memory.
MAX_TICKS_IN_MEMORY = 2_000_000
_MAX_BIGINT = 2**63 - 1


def spike_follow_through(
    ticks: DataFrame, seconds: int, price_move: float = DEFAULT_THRESHOLDS.price_move
) -> DataFrame:
    """Compute the tick count, volume and last price in the ``seconds`` after each spike, and the
    microseconds until the price reverts to less than ``price_move`` from the pre-spike price.

    To avoid a range join, each tick is assigned to one slice and each spike is replicated to the
    slices that its time range overlaps. Each task then resolves its spikes by binary search.
    """
    ticks = ticks.select("tick_id", "symbol", "event_ts", "price", "volume")
    timeline = Timeline.fit(ticks, ["symbol"], EVENT_ORDER)
    num_salt_buckets = math.ceil(timeline.slice_rows / MAX_TICKS_IN_MEMORY)
    spikes = materialize(
        with_previous_price(ticks, timeline)
        .filter(is_price_spike(price_move))
        .select("tick_id", "symbol", "event_ts", "prev_price", "price"),
        "spikes",
    )

    group_keys = ("symbol", timeline.slice_column, "share")
    trades = timeline.sliced(ticks).select(
        "symbol",
        timeline.slice_column,
        F.pmod(F.hash("tick_id"), F.lit(num_salt_buckets)).alias("share"),
        F.unix_micros("event_ts").alias("at"),
        "tick_id",
        price_units(F.col("price")).alias("units"),
        "volume",
    )
    post_spike_stats = (
        _build_slice_probes(spikes, timeline, seconds, price_move)
        .withColumn(
            "share", F.explode(F.sequence(F.lit(0), F.lit(num_salt_buckets - 1)))
        )
        .groupBy(*group_keys)
        .cogroup(trades.groupBy(*group_keys))
        .applyInArrow(range_search.followers_in_slice, range_search.FOLLOWER_SCHEMA)
        .groupBy(F.col("spike_id").alias("tick_id"))
        .agg(
            F.sum("follow_ticks").alias("follow_ticks"),
            F.sum("follow_volume").alias("follow_volume"),
            F.max_by("end_units", F.struct("end_at", "end_id")).alias("end_units"),
            F.min("reverted_at").alias("reverted_at"),
        )
    )
    return spikes.join(post_spike_stats, "tick_id", "left").select(
        *spikes.columns,
        F.zeroifnull("follow_ticks").alias("follow_ticks"),
        F.zeroifnull("follow_volume").alias("follow_volume"),
        (F.col("end_units") / 10**PRICE_PLACES).alias("end_price"),
        (F.col("reverted_at") - F.unix_micros("event_ts")).alias("reverted_after_us"),
    )


def _build_slice_probes(
    spikes: DataFrame, timeline: Timeline, seconds: int, price_move: float
) -> DataFrame:
    """Return one row per spike and slice that may contain ticks in the spike's follow-through range."""
    end_ts = plus_seconds("event_ts", seconds)
    max_tick_id = F.lit(_MAX_BIGINT)
    slice_ranges = timeline.locate(spikes, "first_slice", tick_id=max_tick_id)
    slice_ranges = timeline.locate(
        slice_ranges, "last_slice", event_ts=end_ts, tick_id=max_tick_id
    )
    low, high = _price_band(price_units(F.col("prev_price")), price_move)
    return slice_ranges.select(
        "symbol",
        F.explode(F.sequence("first_slice", "last_slice")).alias(timeline.slice_column),
        F.col("tick_id").alias("spike_id"),
        F.unix_micros("event_ts").alias("at"),
        F.unix_micros(end_ts).alias("until"),
        low.alias("band_low"),
        high.alias("band_high"),
    )


def _price_band(units: Column, fraction: float) -> tuple[Column, Column]:
    """Return the lowest and highest integer prices strictly within ``fraction`` of ``units``."""
    max_deviation = (F.ceil(units * decimal_literal(fraction)) - 1).cast("bigint")
    return units - max_deviation, units + max_deviation
