"""Persist daily activity sketches so that longer periods can be rolled up without rescanning ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.sketches import (
    estimate_activity_by_period,
    build_daily_activity_sketches,
)
from tickloom.sinks.curated import CuratedStore, CuratedTable

DAILY_SKETCHES = CuratedTable(
    "daily_sketches",
    "trade_date date, tick_count bigint, distinct_trades binary, price_levels binary",
    ("trade_date",),
)


def store_daily_sketches(ticks: DataFrame, root: str) -> None:
    """Overwrite only the sketch partitions for the dates in ``ticks``.

    The input must contain every tick for those dates.
    """
    CuratedStore(ticks.sparkSession, root).replace_dates(
        DAILY_SKETCHES, build_daily_activity_sketches(ticks)
    )


def read_activity(spark: SparkSession, root: str) -> DataFrame:
    """Return tick counts and estimated distinct trades and price levels for each stored day and its week."""
    return estimate_activity_by_period(CuratedStore(spark, root).read(DAILY_SKETCHES))
