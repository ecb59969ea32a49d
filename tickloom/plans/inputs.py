"""Shared inputs for the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.decode import decode_distinct_records
from tickloom.operators.ticks import filter_priced_ticks, filter_valid_ticks
from tickloom.session import repartition_if_needed
from tickloom.settings import REVISION_FIELD, VWAP_TOPIC
from tickloom.sources.landing import LandingZone
from tickloom.sources.tables import PROCESSED_MESSAGES, RAW_TICKS
from tickloom.storage import materialize, new_workspace
from tickloom.streaming.landing import land_records


def read_usable_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_ticks(RAW_TICKS.read(spark, data_dir))


def read_priced_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_priced_ticks(RAW_TICKS.read(spark, data_dir))


def read_published_records(
    spark: SparkSession, data_dir: str, topic: str, *optional_fields: str
) -> DataFrame:
    """Read an output topic's valid, deduplicated records, including the given optional fields."""
    return decode_distinct_records(
        repartition_if_needed(PROCESSED_MESSAGES.read(spark, data_dir)),
        topic,
        optional_fields,
    )


def read_published_windows(
    spark: SparkSession, data_dir: str, *optional_fields: str
) -> DataFrame:
    """Decode and materialize the VWAP records once, since fragments and revisions are scanned separately."""
    fields = (
        "window_start",
        "total_volume",
        "tick_count",
        REVISION_FIELD,
        *optional_fields,
    )
    return materialize(
        read_published_records(spark, data_dir, VWAP_TOPIC, *fields), "vwap-records"
    )


def build_landing_zone(spark: SparkSession, data_dir: str) -> LandingZone:
    """Create a landing zone and load it with the deduplicated stored records of the output topics."""
    zone = LandingZone(spark, new_workspace(spark, "landing"))
    land_records(PROCESSED_MESSAGES.read(spark, data_dir).distinct(), zone, "stored")
    return zone
