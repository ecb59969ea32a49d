"""Feed health reports: data quality, late events, ingest latency, schema drift and heavy hitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    MICROS_PER_SECOND,
    micros_between,
    plus_seconds,
    utc_date,
    window_start,
)
from tickloom.functions.exact import decimal_literal
from tickloom.functions.json_text import is_json_object, member_types
from tickloom.operators.timeline import Timeline, running_max
from tickloom.settings import ARRIVAL_ORDER, WATERMARK_SECONDS, WINDOW_SECONDS
from tickloom.sources.schemas import RAW_TICK_FIELDS

UNKNOWN_SOURCE = "unknown"
SPREAD_TOLERANCE = 0.0001

# The relative rank error of the latency percentiles is at most 1 / accuracy.
_LATENCY_PERCENTILE_ACCURACY = 2_000


def build_quality_report(raw_ticks: DataFrame, listed: DataFrame) -> DataFrame:
    """Count the unvalidated ticks that fail each data quality check, per arrival date and source."""
    symbol, price, volume, bid, ask = map(
        F.col, ("symbol", "price", "volume", "bid", "ask")
    )
    is_complete = (
        (symbol != "")
        & F.col("event_ts").isNotNull()
        & price.isNotNull()
        & volume.isNotNull()
    )
    defect_conditions = {
        "missing_required": ~is_complete.eqNullSafe(True),
        "negative_values": (price < 0) | (volume < 0),
        "zero_prices": price == 0,
        "zero_volumes": volume == 0,
        "missing_quotes": bid.isNull() | ask.isNull(),
        "crossed_or_locked": bid >= ask,
        "spread_mismatches": F.abs(F.col("spread") - (ask - bid))
        > decimal_literal(SPREAD_TOLERANCE),
    }
    symbol_counts = raw_ticks.groupBy(_arrival_date(), _source(), symbol).agg(
        F.count("*").alias("tick_count"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in defect_conditions.items()
        ),
    )
    is_unlisted = (symbol != "") & F.col("is_listed").isNull()
    return (
        symbol_counts.join(
            listed.select(symbol, F.lit(True).alias("is_listed")), "symbol", "left"
        )
        .groupBy("arrival_date", "source")
        .agg(
            *(F.sum(name).alias(name) for name in ("tick_count", *defect_conditions)),
            F.sum(F.when(is_unlisted, F.col("tick_count")).otherwise(0)).alias(
                "unlisted"
            ),
        )
    )


def build_lateness_report(
    ticks: DataFrame,
    watermark_seconds: int = WATERMARK_SECONDS,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Report lateness per date and symbol, relative to the feed-wide maximum event time seen so far."""
    ticks = ticks.select("symbol", "event_ts", *ARRIVAL_ORDER)
    timeline = Timeline.fit(ticks, [], ARRIVAL_ORDER)
    lateness_us = F.greatest(micros_between("event_ts", "front"), F.lit(0))
    window_close_ts = plus_seconds(
        window_start("event_ts", window_seconds), window_seconds + watermark_seconds
    )
    return (
        timeline.before(ticks, front=running_max("event_ts"))
        .groupBy(utc_date("event_ts").alias("trade_date"), "symbol")
        .agg(
            F.count("*").alias("tick_count"),
            F.count_if(lateness_us > 0).alias("out_of_order"),
            F.count_if(lateness_us > watermark_seconds * MICROS_PER_SECOND).alias(
                "beyond_watermark"
            ),
            F.count_if(F.col("front") >= window_close_ts).alias("window_closed"),
            F.max(lateness_us).alias("max_lateness_us"),
        )
    )


def compute_ingest_latency(
    tick_records: DataFrame, threshold_seconds: int = WATERMARK_SECONDS
) -> DataFrame:
    """Compute trade-to-enrichment latency per trade date and source.

    Counts are exact; percentiles are approximate.
    """
    latency_us = micros_between("timestamp", "ingested_at")
    percentiles = F.percentile_approx(
        latency_us, [0.5, 0.99], _LATENCY_PERCENTILE_ACCURACY
    )
    return (
        tick_records.filter(F.col("ingested_at").isNotNull())
        .groupBy(utc_date("timestamp").alias("trade_date"), _source())
        .agg(
            F.count("*").alias("tick_count"),
            F.count_if(latency_us > threshold_seconds * MICROS_PER_SECOND).alias(
                f"over_{threshold_seconds}s"
            ),
            F.max(latency_us).alias("max_us"),
            percentiles[0].alias("p50_us"),
            percentiles[1].alias("p99_us"),
        )
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages per arrival date, top-level field and JSON type, flagging new field/type pairs."""
    members = F.col("members")

    def is_last_occurrence(member: Column, index: Column) -> Column:
        return F.array_position(members["name"], member["name"]) == index + 1

    has_duplicate_keys = F.size(F.array_distinct(members["name"])) < F.size(members)
    deduplicated_members = F.when(
        has_duplicate_keys, F.filter(members, is_last_occurrence)
    ).otherwise(members)
    first_seen = F.min("arrival_date").over(
        Window.partitionBy("field_name", "json_type")
    )
    # Most messages share one of a few schemas, so count by schema before exploding into fields.
    schema_counts = (
        messages.filter(is_json_object(F.col("payload")))
        .select(
            _arrival_date(), F.reverse(member_types(F.col("payload"))).alias("members")
        )
        .groupBy("arrival_date", "members")
        .count()
    )
    return (
        schema_counts.select("arrival_date", "count", F.inline(deduplicated_members))
        .groupBy("arrival_date", F.col("name").alias("field_name"), "json_type")
        .agg(F.sum("count").alias("message_count"))
        .withColumns(
            {
                "is_known": F.col("field_name").isin(*RAW_TICK_FIELDS),
                "is_new": F.col("arrival_date") == first_seen,
            }
        )
    )


def find_heavy_hitters(raw_ticks: DataFrame, min_share: float) -> DataFrame:
    """Return the symbols that account for at least ``min_share`` of an arrival date's messages.

    Map-side aggregation leaves only a few rows per task, making exact counts as cheap as a sketch.
    ``estimated_count`` is therefore the exact count.
    """
    symbol_counts = (
        raw_ticks.filter(F.col("symbol").isNotNull() & F.col("received_at").isNotNull())
        .groupBy(_arrival_date(), "symbol")
        .agg(F.count("*").alias("estimated_count"))
    )
    daily_totals = symbol_counts.groupBy("arrival_date").agg(
        F.sum("estimated_count").alias("day_total")
    )
    return symbol_counts.join(daily_totals, "arrival_date").filter(
        F.col("estimated_count") >= F.col("day_total") * decimal_literal(min_share)
    )


def _arrival_date() -> Column:
    return utc_date("received_at").alias("arrival_date")


def _source() -> Column:
    return F.coalesce("source", F.lit(UNKNOWN_SOURCE)).alias("source")
