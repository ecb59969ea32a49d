"""Build curated table rows from decoded records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import utc_date, utc_hour, utc_minute
from tickloom.functions.exact import (
    PERCENT,
    percent_change,
    ratio,
    round_as_written,
    rounded_ratio,
)

_TRADE_TYPE = "struct<at timestamp, price double>"
SUMMARY_TOTALS_SCHEMA = (
    f"trade_date date, symbol string, first_trade {_TRADE_TYPE}, last_trade {_TRADE_TYPE}, "
    "high_price double, low_price double, total_volume bigint, tick_count bigint, "
    "price_sum double, spread_sum double, spread_count bigint"
)


def tick_facts(records: DataFrame) -> DataFrame:
    """Build ``fact_tick_events`` rows. Prices are rounded; no metrics are recomputed."""
    return records.withColumns(
        {
            "event_timestamp": F.col("timestamp"),
            "trade_date": utc_date("timestamp"),
            "trade_hour": utc_hour("timestamp"),
            "trade_minute": utc_minute("timestamp"),
            "price_usd": _round_usd("price"),
            "mid_price_usd": _round_usd("mid_price"),
        }
    )


def build_vwap_facts(records: DataFrame) -> DataFrame:
    """Build ``fact_vwap`` rows, deriving the trade date from the record's own timestamp."""
    return records.withColumns(
        {
            "trade_date": utc_date("timestamp"),
            **{f"{name}_ts": F.col(name) for name in ("window_start", "window_end")},
            **{f"{name}_usd": _round_usd(name) for name in ("vwap", "high", "low")},
        }
    )


def alert_facts(records: DataFrame) -> DataFrame:
    """Build ``agg_alerts`` rows, one per alert."""
    return records.withColumns(
        {"trade_date": utc_date("timestamp"), "alert_timestamp": F.col("timestamp")}
    )


def compute_summary_totals(facts: DataFrame) -> DataFrame:
    """Aggregate tick facts per trade date and symbol into mergeable totals for the daily summary."""
    price = F.col("price_usd")
    trade = F.struct(F.col("event_timestamp").alias("at"), price.alias("price"))
    per_tick_totals = {
        "first_trade": trade,
        "last_trade": trade,
        "high_price": price,
        "low_price": price,
        "total_volume": F.col("volume"),
        "tick_count": F.lit(1),
        "price_sum": price,
        "spread_sum": F.col("spread_bps"),
        "spread_count": F.col("spread_bps").isNotNull().cast("int"),
    }
    return merge_summary_totals(facts.withColumns(per_tick_totals))


def merge_summary_totals(totals: DataFrame) -> DataFrame:
    additive_columns = (
        "total_volume",
        "tick_count",
        "price_sum",
        "spread_sum",
        "spread_count",
    )
    return totals.groupBy("trade_date", "symbol").agg(
        *(F.min(name).alias(name) for name in ("first_trade", "low_price")),
        *(F.max(name).alias(name) for name in ("last_trade", "high_price")),
        *(F.sum(name).alias(name) for name in additive_columns),
    )


def build_daily_summary(totals: DataFrame) -> DataFrame:
    """Build ``agg_daily_summary`` rows. Open and close are chosen by time, with ties broken by price."""
    open_price, close_price, high, low = (
        F.col(name).try_cast("decimal(28,4)")
        for name in ("first_trade.price", "last_trade.price", "high_price", "low_price")
    )
    return totals.withColumns(
        {
            "open_price": F.col("first_trade.price"),
            "close_price": F.col("last_trade.price"),
            "avg_price": ratio(F.col("price_sum"), F.col("tick_count")),
            "avg_spread_bps": ratio(F.col("spread_sum"), F.col("spread_count")),
            "price_range": (high - low).cast("double"),
            "price_range_pct": rounded_ratio(high - low, open_price, per=PERCENT),
            "session_return": percent_change(open_price, close_price),
        }
    )


def _round_usd(column_name: str) -> Column:
    return round_as_written(F.col(column_name))
