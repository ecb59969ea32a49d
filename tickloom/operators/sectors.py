"""Sector-level rollups of ticks and alerts.

Facts are pre-aggregated to one row per date and symbol before being joined to the symbol list. This
keeps the join small and avoids skew, and Spark can broadcast the list when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import utc_date
from tickloom.functions.exact import ratio
from tickloom.operators.daily import compute_daily_totals
from tickloom.settings import PRICE_SPIKE, VOLUME_SPIKE

UNKNOWN_SECTOR = "Unknown"


def with_sector(
    df: DataFrame, listed: DataFrame, default: str | None = None
) -> DataFrame:
    """Add each row's sector, using ``default`` if the symbol is unlisted or has no sector."""
    joined = df.join(listed.select("symbol", "sector"), "symbol", "left")
    return joined.withColumn("sector", F.coalesce("sector", F.lit(default)))


def compute_sector_turnover(ticks: DataFrame, listed: DataFrame) -> DataFrame:
    """Aggregate symbols, ticks, volume, turnover and share of daily turnover by date and sector."""
    turnover = F.col("turnover")
    return (
        with_sector(compute_daily_totals(ticks), listed, UNKNOWN_SECTOR)
        .groupBy("trade_date", "sector")
        .agg(
            F.count("*").alias("symbol_count"),
            *(
                F.sum(name).alias(name)
                for name in ("tick_count", "total_volume", "turnover")
            ),
        )
        .withColumns(
            {
                "turnover": turnover.cast("double"),
                "turnover_share": ratio(
                    turnover, F.sum(turnover).over(Window.partitionBy("trade_date"))
                ),
            }
        )
    )


def compute_alert_rates(
    tick_records: DataFrame, alert_records: DataFrame, listed: DataFrame
) -> DataFrame:
    """Count published ticks, alerts by type and alerts per 1,000 ticks for each date and sector."""
    alert_type = F.col("alert_type")
    count_conditions = {
        "tick_count": alert_type.isNull(),
        "alert_count": alert_type.isNotNull(),
        "price_alerts": alert_type == PRICE_SPIKE,
        "volume_alerts": alert_type == VOLUME_SPIKE,
        "high_alerts": F.col("severity") == "HIGH",
    }
    symbol_counts = (
        tick_records.select("symbol", "timestamp")
        .unionByName(alert_records, allowMissingColumns=True)
        .groupBy(utc_date("timestamp").alias("trade_date"), "symbol")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    return (
        with_sector(symbol_counts, listed, UNKNOWN_SECTOR)
        .groupBy("trade_date", "sector")
        .agg(*(F.sum(name).alias(name) for name in count_conditions))
        .withColumn(
            "alerts_per_1000_ticks",
            ratio(F.col("alert_count") * 1000, F.col("tick_count")),
        )
    )
