"""Approximate metrics from bounded-size sketches that can be merged map-side and across days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.ticks import has_valid_quote, quoted_spread_bps, with_trade_date

# 2**16 registers give a standard error of 0.4% and use at most 64 KB per sketch.
_REGISTER_BITS = 16
# Spread quantiles have a relative rank error of at most 1 / _SPREAD_ACCURACY.
_SPREAD_ACCURACY = 1_000
_SPREAD_QUANTILES = {"p50_bps": 0.5, "p95_bps": 0.95, "p99_bps": 0.99}


def compute_spread_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of each symbol's quoted spread, in basis points."""
    quantiles = F.percentile_approx(
        quoted_spread_bps(), list(_SPREAD_QUANTILES.values()), _SPREAD_ACCURACY
    )
    return (
        ticks.filter(has_valid_quote())
        .groupBy("symbol")
        .agg(
            F.count("*").alias("quote_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_SPREAD_QUANTILES)
            ),
        )
    )


def build_daily_activity_sketches(ticks: DataFrame) -> DataFrame:
    """Compute daily tick counts and HyperLogLog sketches of distinct trades and price levels."""
    trade_hash = F.xxhash64("symbol", "event_ts", "price", "volume")
    price_level_hash = F.xxhash64("symbol", (F.col("price") * 100).cast("bigint"))
    return (
        with_trade_date(ticks)
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("tick_count"),
            F.hll_sketch_agg(trade_hash, _REGISTER_BITS).alias("distinct_trades"),
            F.hll_sketch_agg(price_level_hash, _REGISTER_BITS).alias("price_levels"),
        )
    )


def estimate_activity_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate daily and weekly activity using only the daily sketches. Weeks start on Monday."""
    trade_date = F.col("trade_date")
    period_starts = {
        "day": trade_date,
        "week": F.date_sub(trade_date, F.weekday(trade_date)),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("tick_count").alias("tick_count"),
            F.hll_sketch_estimate(F.hll_union_agg("distinct_trades")).alias(
                "distinct_trades"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("price_levels")).alias(
                "price_levels"
            ),
        )
    )
