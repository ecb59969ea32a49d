"""Benchmark tick prices against VWAP to measure execution quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import plus_seconds
from tickloom.functions.exact import BASIS_POINTS, ratio, rounded_ratio
from tickloom.operators.candles import vwap, compute_window_totals
from tickloom.operators.daily import DAY_KEY
from tickloom.operators.ticks import with_trade_date
from tickloom.operators.timeline import Timeline, nearest_non_null, running_sum
from tickloom.settings import EVENT_ORDER, WINDOW_SECONDS


def with_running_vwap(ticks: DataFrame) -> DataFrame:
    """Add the day's cumulative volume and running VWAP to each tick.

    The added ``side`` column is 1 if the price is above that VWAP, -1 if below, and 0 otherwise.
    """
    ticks = with_trade_date(ticks)
    timeline = Timeline.fit(ticks, DAY_KEY, EVENT_ORDER)
    price, volume = F.col("price"), F.col("volume")
    earlier_volume = F.col("earlier_volume")
    earlier_turnover = F.col("earlier_turnover")
    running_vwap = ratio(earlier_turnover + price * volume, earlier_volume + volume)
    # The current tick contributes equally to both sides of this comparison, so it is omitted.
    turnover_at_price = price * earlier_volume
    side = F.when(turnover_at_price > earlier_turnover, 1).when(
        turnover_at_price < earlier_turnover, -1
    )
    return timeline.before(
        ticks,
        earlier_volume=running_sum(volume),
        earlier_turnover=running_sum(price * volume),
    ).select(
        *ticks.columns,
        (earlier_volume + volume).alias("cum_volume"),
        F.zeroifnull(running_vwap).alias("running_vwap"),
        side.otherwise(0).alias("side"),
    )


def asof_join_vwap(ticks: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Match each tick to its symbol's latest completed window with volume, with no staleness limit.

    The as-of join is implemented as a union and forward fill: each window is ordered by its end
    time, just before any tick with the same timestamp, and its values are carried forward.
    """
    trades = ticks.select(
        "tick_id", "symbol", "event_ts", "price", F.lit(1).alias("is_tick")
    )
    completed_windows = (
        compute_window_totals(ticks.filter(F.col("volume") > 0), window_seconds)
        .select(
            "symbol",
            plus_seconds("window_start", window_seconds).alias("event_ts"),
            vwap().cast("decimal(19,4)").alias("vwap"),
        )
        .withColumns({"is_tick": F.lit(0), "tick_id": F.lit(0)})
    )
    # Windows never outnumber ticks, so the ticks alone are enough to choose slice boundaries.
    timeline = Timeline.fit(trades, ["symbol"], ["event_ts", "is_tick", "tick_id"])
    benchmark = F.col("last_vwap")
    deviation = rounded_ratio(F.col("price") - benchmark, benchmark, per=BASIS_POINTS)
    return (
        timeline.before(
            trades.unionByName(completed_windows, allowMissingColumns=True),
            window_end=nearest_non_null(
                F.when(F.col("is_tick") == 0, F.col("event_ts"))
            ),
            last_vwap=nearest_non_null("vwap"),
        )
        .filter(F.col("is_tick") == 1)
        .select(
            "tick_id",
            "symbol",
            "event_ts",
            F.col("price").cast("double"),
            "window_end",
            benchmark.cast("double"),
            deviation.alias("deviation_bps"),
        )
    )
