"""Queries that detect, backtest and analyse price and volume spikes in stored ticks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import MINUTE_SECONDS
from tickloom.functions.exact import as_doubles
from tickloom.operators import alerts, clipping, follow_through, trailing
from tickloom.plans.inputs import read_priced_ticks, read_usable_ticks
from tickloom.settings import DEFAULT_THRESHOLDS, Thresholds

_TICK_COLUMNS = ("tick_id", "symbol", "event_ts")


def tick_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick with its symbol's previous price, the price change and the elapsed time."""
    changes = alerts.with_price_changes(read_usable_ticks(spark, data_dir))
    return changes.select(
        *_TICK_COLUMNS,
        *as_doubles("price", "prev_price"),
        "pct_change",
        "direction",
        "gap_us",
    )


def price_spikes(
    spark: SparkSession,
    data_dir: str,
    price_move: float = DEFAULT_THRESHOLDS.price_move,
) -> DataFrame:
    """Return ticks that moved at least the fraction ``price_move`` from the previous price, with a severity."""
    spikes = alerts.detect_price_spikes(
        read_usable_ticks(spark, data_dir), Thresholds(price_move=price_move)
    )
    return spikes.select(
        *_TICK_COLUMNS,
        "prev_price",
        "curr_price",
        "pct_change",
        "threshold",
        "severity",
    )


def volume_ema(
    spark: SparkSession,
    data_dir: str,
    weight: float = DEFAULT_THRESHOLDS.average_weight,
) -> DataFrame:
    """Compute the exponential moving average (EMA) of volume before and after each tick."""
    ema_df = alerts.with_volume_average(read_usable_ticks(spark, data_dir), weight)
    return ema_df.select(*_TICK_COLUMNS, "volume", "prior_avg", "new_avg")


def volume_spikes(
    spark: SparkSession,
    data_dir: str,
    multiple: float = DEFAULT_THRESHOLDS.volume_multiple,
) -> DataFrame:
    """Return ticks whose volume is at least ``multiple`` times its moving average."""
    spikes = alerts.detect_volume_spikes(
        read_usable_ticks(spark, data_dir), Thresholds(volume_multiple=multiple)
    )
    return spikes.select(
        *_TICK_COLUMNS,
        "curr_volume",
        "avg_volume",
        "volume_ratio",
        "threshold",
        "severity",
    )


def tick_alerts(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Detect price and volume alerts in one pass, as if all ticks had arrived in event-time order."""
    alerts_df = alerts.detect_alerts(
        read_usable_ticks(spark, data_dir), thresholds=thresholds
    )
    return alerts_df.select(
        "tick_id", "alert_type", "symbol", "event_ts", *alerts.ALERT_DETAILS
    )


def alert_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    price_percents: Sequence[int] = (1, 2, 4, 8),
    volume_multiples: Sequence[int] = (3, 5, 10),
) -> DataFrame:
    """Count the alerts each candidate threshold would have raised per day."""
    return alerts.sweep_thresholds(
        read_usable_ticks(spark, data_dir), price_percents, volume_multiples
    )


def alert_order_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live detection's false positives and missed alerts caused by out-of-order ticks."""
    return alerts.diff_live_and_replay_alerts(read_usable_ticks(spark, data_dir))


def ema_weight_tuning(
    spark: SparkSession,
    data_dir: str,
    weight_percents: Sequence[int] = (2, 5, 10, 20, 50),
) -> DataFrame:
    """Evaluate how well each EMA weight predicts the next tick's volume, per symbol."""
    errors = alerts.evaluate_ema_weights(
        read_usable_ticks(spark, data_dir), weight_percents
    )
    return errors.select(
        "symbol", "weight_pct", "scored_ticks", "mean_abs_error", "is_best"
    )


def clipped_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline tick volume per symbol and day, iteratively clipping spikes until none remain."""
    return clipping.compute_clipped_baseline(read_usable_ticks(spark, data_dir))


def spike_follow_through(
    spark: SparkSession, data_dir: str, seconds: int = MINUTE_SECONDS
) -> DataFrame:
    """Summarise trading in the ``seconds`` after each price spike, and whether the price reverted."""
    spikes = follow_through.spike_follow_through(
        read_usable_ticks(spark, data_dir), seconds
    )
    return spikes.select(
        *_TICK_COLUMNS,
        *as_doubles("prev_price", "price"),
        "follow_ticks",
        "follow_volume",
        "end_price",
        "reverted_after_us",
    )


def trailing_price_moves(
    spark: SparkSession,
    data_dir: str,
    seconds: int = MINUTE_SECONDS,
    price_move: float = DEFAULT_THRESHOLDS.price_move,
) -> DataFrame:
    """Return ticks at least ``price_move`` above the trailing low or below the high, including gradual moves."""
    moves = trailing.detect_trailing_moves(
        read_priced_ticks(spark, data_dir), seconds, price_move
    )
    return moves.select(
        *_TICK_COLUMNS,
        *as_doubles("price", "past_low", "past_high"),
        "past_ticks",
        "direction",
    )
