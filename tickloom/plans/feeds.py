"""Queries that monitor feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import feed_health
from tickloom.plans.inputs import read_published_records, read_usable_ticks
from tickloom.session import repartition_if_needed
from tickloom.settings import ENRICHED_TOPIC
from tickloom.sources.tables import LISTED_SYMBOLS, RAW_TICKS, TICK_MESSAGES


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticks with data quality issues by issue type, per feed and arrival date."""
    return feed_health.build_quality_report(
        RAW_TICKS.read(spark, data_dir), LISTED_SYMBOLS.read(spark, data_dir)
    )


def late_tick_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lateness of out-of-order ticks, and how many would arrive behind the watermark."""
    return feed_health.build_lateness_report(read_usable_ticks(spark, data_dir))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types seen in the raw topic each day, flagging new ones."""
    return feed_health.detect_schema_drift(
        repartition_if_needed(TICK_MESSAGES.read(spark, data_dir))
    )


def approx_ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade-to-enrichment latency per feed and day, to help choose a watermark."""
    return feed_health.compute_ingest_latency(
        read_published_records(spark, data_dir, ENRICHED_TOPIC, "source", "ingested_at")
    )


def approx_heavy_symbols(
    spark: SparkSession, data_dir: str, share: float = 0.02
) -> DataFrame:
    """Find the symbols that dominate a day's traffic and would overload a topic partition."""
    return feed_health.find_heavy_hitters(RAW_TICKS.read(spark, data_dir), share)
