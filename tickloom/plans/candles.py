"""Queries on VWAP windows and candles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import DAY_SECONDS, HOUR_SECONDS, MINUTE_SECONDS
from tickloom.operators import bars, candles, execution
from tickloom.plans.inputs import (
    read_priced_ticks,
    read_published_records,
    read_published_windows,
    read_usable_ticks,
)
from tickloom.settings import ENRICHED_TOPIC, WINDOW_SECONDS


def vwap_10s(
    spark: SparkSession, data_dir: str, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute VWAP, high, low and volume per symbol and window, including all late-arriving ticks."""
    return candles.compute_windowed_vwap(read_usable_ticks(spark, data_dir), seconds)


def candle_rollups(
    spark: SparkSession,
    data_dir: str,
    widths: Sequence[int] = (MINUTE_SECONDS, HOUR_SECONDS, DAY_SECONDS),
) -> DataFrame:
    """Compute OHLC, volume and VWAP per symbol at each width (minute, hour and day by default)."""
    return candles.build_ohlc_candles(read_usable_ticks(spark, data_dir), widths)


def vwap_arrival_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window fragments caused by out-of-order ticks when each symbol has only one open window."""
    return candles.build_arrival_fragments(read_usable_ticks(spark, data_dir))


def vwap_fragment_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge published VWAP fragments into one candle per symbol and window."""
    return candles.merge_fragments(
        read_published_windows(spark, data_dir, "vwap", "high", "low")
    )


def vwap_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windows where published ticks and VWAP records do not match, indicating message loss."""
    return candles.reconcile(
        read_published_records(spark, data_dir, ENRICHED_TOPIC),
        read_published_windows(spark, data_dir),
    )


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative intraday VWAP at each tick, and whether the tick traded above or below it."""
    vwap_df = execution.with_running_vwap(read_usable_ticks(spark, data_dir))
    return vwap_df.select(
        "tick_id", "symbol", "event_ts", "cum_volume", "running_vwap", "side"
    )


def tick_vs_last_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's deviation from its symbol's latest completed VWAP window."""
    return execution.asof_join_vwap(read_priced_ticks(spark, data_dir))


def price_grid_fill(
    spark: SparkSession, data_dir: str, carry_seconds: int = MINUTE_SECONDS
) -> DataFrame:
    """Resample each symbol's prices to a regular interval, forward-filling short gaps."""
    return bars.build_forward_filled_bars(
        read_priced_ticks(spark, data_dir), carry_seconds
    )
