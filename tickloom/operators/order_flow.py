"""Order flow metrics: trade side classification, effective spread and price impact."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import plus_seconds
from tickloom.functions.exact import BASIS_POINTS, ratio
from tickloom.operators.daily import DAY_KEY
from tickloom.operators.ticks import has_valid_quote, with_trade_date
from tickloom.operators.timeline import Timeline, nearest_non_null
from tickloom.settings import EVENT_ORDER, WINDOW_SECONDS
from tickloom.storage import materialize

# Trade sides.
BUY, SELL, UNSIGNED = 1, -1, 0


def with_trade_sides(ticks: DataFrame) -> DataFrame:
    """Add ``mid`` and ``side`` to priced ticks using the Lee-Ready (1991) algorithm.

    Trades above the quote midpoint are buys, and those below it are sells. Trades at the midpoint or
    without a valid quote fall back to the tick test: they take the direction of the symbol's latest
    price change, and are unsigned if there has been none.
    """
    timeline = Timeline.fit(ticks, ["symbol"], EVENT_ORDER)
    mid = F.when(has_valid_quote(), (F.col("bid") + F.col("ask")) * Decimal("0.5"))
    tick_direction = _direction_from(F.col("prev_price"))
    ticks_with_prev_price = timeline.before(ticks, prev_price=nearest_non_null("price"))
    side = F.coalesce(
        _direction_from(mid), tick_direction, "last_change", F.lit(UNSIGNED)
    )
    return timeline.before(
        ticks_with_prev_price, last_change=nearest_non_null(tick_direction)
    ).select(*ticks.columns, mid.alias("mid"), side.alias("side"))


def compute_trading_costs(
    ticks: DataFrame, horizon_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute volume by side, effective spread and price impact per trade date and symbol.

    Both costs are twice a signed deviation from the mid, in basis points and weighted by volume.
    Effective spread uses the trade price; price impact uses the prevailing mid ``horizon_seconds``
    later. To avoid a range join, a probe row for each trade is inserted among the ticks at that time.
    """
    if horizon_seconds < 0:
        raise ValueError("the impact cannot be measured before the trade")
    signed = with_trade_date(with_trade_sides(ticks)).select(
        *DAY_KEY, *EVENT_ORDER, "price", "volume", "mid", "side"
    )
    is_probe = F.col("is_probe") == 1
    mid = F.col("mid")
    side = F.col("side")
    volume = F.col("volume")
    trades_and_probes = (
        materialize(signed, "signed-trades")
        .withColumn(
            "is_probe", F.explode(F.sequence(F.lit(0), mid.isNotNull().cast("int")))
        )
        .withColumn(
            "event_ts", plus_seconds("event_ts", F.col("is_probe") * horizon_seconds)
        )
    )

    def sum_side_volume(target_side: int) -> Column:
        return F.sum(F.when(~is_probe & (side == target_side), volume).otherwise(0))

    def weighted_cost_bps(price_col: str) -> Column:
        weight = F.when(is_probe, volume.cast("double"))
        return (
            2
            * BASIS_POINTS
            * ratio(
                F.sum(weight * side * ratio(F.col(price_col) - mid, mid)), F.sum(weight)
            )
        )

    return (
        Timeline.fit(trades_and_probes, ["symbol"], ["event_ts", "is_probe", "tick_id"])
        .before(trades_and_probes, later_mid=nearest_non_null(F.when(~is_probe, mid)))
        .groupBy(*DAY_KEY)
        .agg(
            sum_side_volume(BUY).alias("buy_volume"),
            sum_side_volume(SELL).alias("sell_volume"),
            sum_side_volume(UNSIGNED).alias("unsigned_volume"),
            weighted_cost_bps("price").alias("effective_bps"),
            weighted_cost_bps("later_mid").alias("impact_bps"),
        )
    )


def _direction_from(reference_price: Column) -> Column:
    """Return ``BUY`` above ``reference_price``, ``SELL`` below it, or null if equal or missing."""
    return F.when(F.col("price") > reference_price, BUY).when(
        F.col("price") < reference_price, SELL
    )
