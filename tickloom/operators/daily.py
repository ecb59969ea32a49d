"""Daily metrics per symbol, computed from typed ticks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE_SECONDS,
    micros_between,
    utc_hour,
    utc_minute,
)
from tickloom.functions.exact import (
    PERCENT,
    log_return,
    percent_change,
    price_units,
    ratio,
)
from tickloom.operators.candles import (
    ohlc_prices,
    tick_first_last_aggs,
    tick_total_aggs,
    compute_window_totals,
)
from tickloom.operators.ticks import quoted_spread_bps, with_trade_date
from tickloom.operators.timeline import Timeline, running_max, nearest_non_null
from tickloom.settings import EVENT_ORDER, IDLE_SECONDS

DAY_KEY = ("trade_date", "symbol")


def compute_daily_totals(ticks: DataFrame) -> DataFrame:
    """Aggregate totals and the first and last tick per trade date and symbol."""
    return (
        with_trade_date(ticks)
        .groupBy(*DAY_KEY)
        .agg(*tick_total_aggs(), *tick_first_last_aggs())
    )


def session_return() -> Column:
    """Return the open-to-close percent change from daily totals, or null if the open is 0."""
    return percent_change(F.col("first_price"), F.col("last_price"))


def compute_interday_returns(ticks: DataFrame, lookback_days: int = 5) -> DataFrame:
    """Compare each day's prices and volume with the symbol's previous trading days.

    The window functions run on daily aggregates, so they process only one row per day.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    close = F.col("last_price")
    prev_close = F.col("prev_close")
    volume = F.col("total_volume")
    trailing_avg_volume = F.avg(volume).over(
        symbol_window.rowsBetween(-lookback_days, -1)
    )
    avg_close = F.avg(close.cast("double")).over(
        symbol_window.rowsBetween(1 - lookback_days, 0)
    )
    return (
        compute_daily_totals(ticks)
        .withColumn("prev_close", F.lag(close).over(symbol_window))
        .select(
            "symbol",
            "trade_date",
            close.cast("double").alias("close_price"),
            volume,
            prev_close.cast("double"),
            percent_change(prev_close, F.col("first_price")).alias("gap_pct"),
            percent_change(prev_close, close).alias("return_pct"),
            avg_close.alias(f"avg_close_{lookback_days}d"),
            ratio(volume, trailing_avg_volume).alias("relative_volume"),
        )
    )


def rank_top_movers(ticks: DataFrame, listed: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` gainers and losers among listed symbols for each trade date."""
    return_pct = F.col("session_return")
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        F.abs(return_pct).desc(), "symbol"
    )
    return (
        compute_daily_totals(ticks)
        .select(*DAY_KEY, *ohlc_prices(), session_return().alias("session_return"))
        .filter(return_pct != 0)
        .join(listed.select("symbol", "company_name"), "symbol")
        .withColumn("side", F.when(return_pct > 0, "gainer").otherwise("loser"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "trade_date",
            "side",
            "place",
            "symbol",
            "company_name",
            "open_price",
            "close_price",
            "session_return",
        )
    )


def compute_risk_metrics(ticks: DataFrame) -> DataFrame:
    """Compute realized volatility, maximum drawdown and its earliest trough time per date and symbol."""
    ticks = with_trade_date(ticks)
    timeline = Timeline.fit(ticks, DAY_KEY, EVENT_ORDER)
    price = F.col("price")
    # Integer price units make equal drawdowns identical as doubles, so ties resolve to the earliest.
    peak = price_units(F.greatest("earlier_peak", price))
    drawdown = ratio(peak - price_units(price), peak)
    trough_sort_key = F.struct((-F.col("drawdown")).alias("rank"), "event_ts")
    return (
        timeline.before(
            ticks, prev_price=nearest_non_null(price), earlier_peak=running_max(price)
        )
        .withColumns(
            {"step": log_return(F.col("prev_price"), price), "drawdown": drawdown}
        )
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("tick_count"),
            F.sqrt(F.zeroifnull(F.sum(F.col("step") * F.col("step")))).alias(
                "realized_vol"
            ),
            (F.max("drawdown") * PERCENT).alias("max_drawdown_pct"),
            F.min(F.when(F.col("drawdown") > 0, trough_sort_key)).event_ts.alias(
                "trough_ts"
            ),
        )
    )


def compute_time_weighted_averages(
    ticks: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Compute the TWAP and time-weighted quoted spread per trade date and symbol.

    Each tick is weighted by the time until the next tick, capped at ``idle_seconds``.
    """
    ticks = with_trade_date(ticks).withColumn("spread_bps", quoted_spread_bps())
    timeline = Timeline.fit(ticks, DAY_KEY, EVENT_ORDER)
    duration_us = F.least(
        micros_between("event_ts", "next_ts"), F.lit(idle_seconds * MICROS_PER_SECOND)
    )

    def weighted_mean(value: Column) -> Column:
        weight = F.when(value.isNotNull(), F.col("stood"))
        return ratio(F.sum(value.cast("double") * weight), F.sum(weight))

    return (
        timeline.after(ticks, next_ts=nearest_non_null("event_ts"))
        .withColumn("stood", duration_us)
        .groupBy(*DAY_KEY)
        .agg(
            F.sum("stood").alias("covered_us"),
            weighted_mean(F.col("price")).alias("twap"),
            weighted_mean(F.col("spread_bps")).alias("tw_spread_bps"),
        )
    )


def compute_volume_profile(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's volume distribution by minute of day.

    Each window partition holds at most 1,440 rows.
    """
    cumulative_window = Window.partitionBy("symbol").orderBy(
        "trade_hour", "trade_minute"
    )
    full_day_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    volume = F.col("total_volume")
    return (
        compute_window_totals(ticks, MINUTE_SECONDS)
        .groupBy(
            "symbol",
            utc_hour("window_start").alias("trade_hour"),
            utc_minute("window_start").alias("trade_minute"),
        )
        .agg(F.sum(volume).alias("total_volume"), F.count("*").alias("active_days"))
        .withColumns(
            {
                "volume_share": ratio(volume, F.sum(volume).over(full_day_window)),
                "cumulative_share": ratio(
                    F.sum(volume).over(cumulative_window),
                    F.sum(volume).over(full_day_window),
                ),
            }
        )
    )
