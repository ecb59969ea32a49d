"""Fixed-interval bars per symbol, bar-to-bar returns and forward filling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import window_index
from tickloom.functions.exact import log_return, moved_at_least
from tickloom.functions.ordering import last_by
from tickloom.settings import DEFAULT_THRESHOLDS, EVENT_ORDER, WINDOW_SECONDS

# Approximate maximum number of bars per window partition: about a day of ten-second bars.
BARS_PER_STRETCH = 8_192


def build_price_bars(
    ticks: DataFrame, seconds: int = WINDOW_SECONDS, *extra_aggs: Column
) -> DataFrame:
    """Aggregate close, volume and tick count per symbol and ``bar`` (epoch-aligned window index)."""
    return ticks.groupBy("symbol", window_index("event_ts", seconds).alias("bar")).agg(
        last_by("price", EVENT_ORDER).alias("close_price"),
        F.sum("volume").alias("total_volume"),
        F.count("*").alias("tick_count"),
        *extra_aggs,
    )


def bar_start(seconds: int = WINDOW_SECONDS) -> Column:
    return F.timestamp_seconds(F.col("bar") * seconds).alias("window_start")


def with_bounded_window_columns(
    bars: DataFrame,
    lookback: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns that look back at most ``lookback`` bars, or ahead if it is negative.

    ``build_columns`` receives a window ordered by ``bar``. Each partition holds one bucket of a symbol's
    bars plus an overlap with the adjacent bucket, so its size is bounded regardless of history length.
    """
    bucket_size = max(BARS_PER_STRETCH, abs(lookback))
    bucket = F.floor(F.col("bar") / bucket_size)
    overlap_bucket = F.floor((F.col("bar") + lookback) / bucket_size)
    return (
        bars.withColumn(
            "_stretch", F.explode(F.array_distinct(F.array(bucket, overlap_bucket)))
        )
        .withColumns(
            build_columns(Window.partitionBy("symbol", "_stretch").orderBy("bar"))
        )
        .filter(F.col("_stretch") == bucket)
        .drop("_stretch")
    )


def previous_close(window: WindowSpec) -> Column:
    """Return the close of the immediately preceding bar, or null if that bar had no ticks."""
    is_adjacent = F.lag("bar").over(window) == F.col("bar") - 1
    return F.when(is_adjacent, F.lag("close_price").over(window))


def compute_bar_returns(
    ticks: DataFrame,
    seconds: int = WINDOW_SECONDS,
    spike_threshold: float = DEFAULT_THRESHOLDS.price_move,
) -> DataFrame:
    """Compute ``(symbol, bar, log_return)`` between adjacent bars, excluding price spikes."""
    prev_close = F.col("previous_close")
    close = F.col("close_price")
    return (
        with_bounded_window_columns(
            build_price_bars(ticks, seconds),
            1,
            lambda window: {"previous_close": previous_close(window)},
        )
        .filter(
            prev_close.isNotNull() & ~moved_at_least(prev_close, close, spike_threshold)
        )
        .select("symbol", "bar", log_return(prev_close, close).alias("log_return"))
    )


def build_forward_filled_bars(
    ticks: DataFrame, carry_seconds: int, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Build bars, forward-filling the close price for up to ``carry_seconds`` without ticks."""
    fill_limit = carry_seconds // seconds
    bars = with_bounded_window_columns(
        build_price_bars(ticks, seconds),
        -fill_limit,
        lambda window: {"next_bar": F.lead("bar").over(window)},
    )
    bars_to_fill = F.least(F.col("next_bar") - F.col("bar") - 1, F.lit(fill_limit))
    age = F.col("age")
    return (
        bars.withColumn("age", F.explode(F.sequence(F.lit(0), bars_to_fill)))
        .withColumn("bar", F.col("bar") + age)
        .select(
            "symbol",
            bar_start(seconds),
            F.col("close_price").cast("double"),
            F.when(age == 0, F.col("total_volume")).otherwise(0).alias("total_volume"),
            F.when(age == 0, F.col("tick_count")).otherwise(0).alias("tick_count"),
            (age * seconds).cast("int").alias("stale_seconds"),
        )
    )
