"""Bad print detection: distinguish isolated price outliers from sustained price jumps."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.exact import moved_at_least
from tickloom.operators.daily import DAY_KEY
from tickloom.operators.ticks import with_trade_date
from tickloom.operators.timeline import Timeline
from tickloom.settings import DEFAULT_THRESHOLDS, EVENT_ORDER

# Values of the verdict column.
KEPT = "kept"
OFF_MARKET = "off_market"
ZERO_PRICE = "zero_price"

NEIGHBOURS = 5

# With only two ticks, there is no way to tell which is the outlier.
_MIN_MEDIAN_SAMPLES = 3


def classify_prints(
    ticks: DataFrame,
    neighbours: int = NEIGHBOURS,
    threshold: float = DEFAULT_THRESHOLDS.price_move,
) -> DataFrame:
    """Add ``trade_date``, ``median_price`` and ``verdict`` to valid ticks.

    The rolling median covers the tick and up to ``neighbours`` ticks on each side, per symbol and date.
    A tick is off-market if its relative deviation from the median is at least ``threshold``. After a
    sustained jump, half of the neighbours share the new price, so the first tick at that price is kept.
    Zero-price ticks get a null median and are excluded from other ticks' windows.
    """
    dated_ticks = with_trade_date(ticks)
    price = F.col("price")
    median = F.col("median_price")
    priced_ticks = dated_ticks.filter(price > 0)
    sample_size = F.size("nearby")
    lower, upper = (
        F.get("nearby", F.shiftright(index, 1))
        for index in (sample_size - 1, sample_size)
    )
    is_outlier = (sample_size >= _MIN_MEDIAN_SAMPLES) & moved_at_least(
        median, price, threshold
    )
    classified = (
        Timeline.fit(priced_ticks, DAY_KEY, EVENT_ORDER)
        .around(priced_ticks, "nearby", "price", neighbours)
        .withColumn("nearby", F.sort_array("nearby"))
        .withColumn("median_price", (lower + upper) * Decimal("0.5"))
        .select(
            *dated_ticks.columns,
            median,
            F.when(is_outlier, OFF_MARKET).otherwise(KEPT).alias("verdict"),
        )
    )
    zero_price_ticks = dated_ticks.filter(price == 0).withColumn(
        "verdict", F.lit(ZERO_PRICE)
    )
    return classified.unionByName(zero_price_ticks, allowMissingColumns=True)
