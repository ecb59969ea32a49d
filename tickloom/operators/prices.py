"""Latest price per symbol, derived from ticks, a stored snapshot, or both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.ordering import last_by, event_sort_key
from tickloom.settings import EVENT_ORDER


def snapshot_schema(price_type: str = "decimal(18,4)") -> str:
    return f"symbol string, last_price {price_type}, updated_at timestamp, last_tick_id bigint"


def latest_prices(ticks: DataFrame) -> DataFrame:
    """Return the latest trade and the latest two-sided quote for each symbol."""
    has_quote = F.col("bid").isNotNull() & F.col("ask").isNotNull()
    quote_sort_key = F.when(has_quote, event_sort_key(EVENT_ORDER))
    return ticks.groupBy("symbol").agg(
        last_by("tick_id", EVENT_ORDER).alias("last_tick_id"),
        F.max("event_ts").alias("last_ts"),
        last_by("price", EVENT_ORDER).cast("double").alias("last_price"),
        *(
            F.max_by(side, quote_sort_key).cast("double").alias(f"last_{side}")
            for side in ("bid", "ask")
        ),
        F.max(F.when(has_quote, F.col("event_ts"))).alias("quote_ts"),
    )


def with_base_prices(snapshot: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the snapshot price of every stored or listed symbol, falling back to its base price."""
    return snapshot.join(
        listed.select("symbol", "base_price"), "symbol", "full"
    ).select(
        "symbol",
        F.coalesce("last_price", "base_price").cast("double").alias("price"),
        F.col("last_price").isNull().alias("is_default"),
        F.col("base_price").isNotNull().alias("is_listed"),
        "updated_at",
    )


def to_snapshot_rows(ticks: DataFrame) -> DataFrame:
    return ticks.select(
        "symbol",
        F.col("price").alias("last_price"),
        F.col("event_ts").alias("updated_at"),
        F.col("tick_id").alias("last_tick_id"),
    )


def get_latest_snapshot_rows(ticks: DataFrame) -> DataFrame:
    """Return each symbol's latest tick as a snapshot row, without sorting the ticks."""
    latest_aggs = (
        last_by(name, EVENT_ORDER).alias(name) for name in ("price", *EVENT_ORDER)
    )
    return to_snapshot_rows(ticks.groupBy("symbol").agg(*latest_aggs))


def newest_snapshot_rows(rows: DataFrame) -> DataFrame:
    """Keep the latest row per symbol. Loaded rows have no tick ID, so ticks win timestamp ties."""
    return (
        rows.groupBy("symbol")
        .agg(
            F.max(F.struct("updated_at", "last_tick_id", "last_price")).alias("newest")
        )
        .select(
            "symbol", "newest.last_price", "newest.updated_at", "newest.last_tick_id"
        )
    )
