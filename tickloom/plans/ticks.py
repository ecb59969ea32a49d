"""Tick- and message-level queries: publishing, decoding, validation, enrichment and latest prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.exact import as_doubles
from tickloom.jobs.cleaning import clean_ticks
from tickloom.jobs.intake import publish_ticks, validate_messages
from tickloom.operators import prices
from tickloom.operators.bad_prints import NEIGHBOURS
from tickloom.operators.best_quotes import consolidate_quotes
from tickloom.operators.decode import decode_ticks
from tickloom.operators.json_records import filter_accepted
from tickloom.operators.ticks import NUMERIC_FIELDS, enrich, impute_missing_quotes
from tickloom.plans.inputs import read_usable_ticks
from tickloom.session import repartition_if_needed
from tickloom.settings import DEFAULT_THRESHOLDS, IDLE_SECONDS, RAW_TOPIC
from tickloom.sinks.quarantine import read_quarantine
from tickloom.sources.tables import (
    LISTED_SYMBOLS,
    PRICE_STATE,
    RAW_TICKS,
    TICK_MESSAGES,
)
from tickloom.sources.topics import open_topic
from tickloom.storage import SharedPath, new_workspace

_TICK_PAYLOAD_SCHEMA = (
    "symbol string, timestamp string, price double, volume bigint, bid double, ask double, "
    "spread double, source string"
)


def tick_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the usable ticks as keyed JSON messages and read them back from the topic."""
    folder = new_workspace(spark, "publish")
    topic = open_topic(spark, f"{folder}/{RAW_TOPIC}")
    publish_ticks(RAW_TICKS.read(spark, data_dir), topic, f"{folder}/rejects", "stored")
    return (
        topic.read()
        .withColumn("value", F.from_json("payload", _TICK_PAYLOAD_SCHEMA))
        .select("message_key", "topic_partition", "value.*")
        .withColumnRenamed("timestamp", "timestamp_text")
    )


def tick_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the valid raw messages into typed ticks."""
    decoded_df = filter_accepted(
        decode_ticks(repartition_if_needed(TICK_MESSAGES.read(spark, data_dir)))
    )
    return decoded_df.select(
        "message_id", "symbol", "event_ts", *NUMERIC_FIELDS, "source"
    )


def tick_quarantine(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate the raw messages and return the quarantined ones with their reject reasons."""
    folder = SharedPath(spark, new_workspace(spark, "validate"))
    validate_messages(
        TICK_MESSAGES.read(spark, data_dir), str(folder), "stored", strict
    )
    return read_quarantine(folder / "quarantine")


def ticks_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every usable tick with its mid price and its spread in basis points."""
    return enrich(read_usable_ticks(spark, data_dir)).select(
        "tick_id",
        "symbol",
        "event_ts",
        *as_doubles("price"),
        "volume",
        *as_doubles("bid", "ask", "spread"),
        "source",
        "mid_price",
        "spread_bps",
        "record_type",
    )


def quote_from_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks with incomplete quotes, imputing missing values from the price and reported spread."""
    quotes_df = impute_missing_quotes(read_usable_ticks(spark, data_dir))
    return quotes_df.select(
        "tick_id", "symbol", *as_doubles("price", "spread", "bid", "ask"), "rebuilt"
    )


def bad_print_filter(
    spark: SparkSession,
    data_dir: str,
    neighbours: int = NEIGHBOURS,
    fraction: float = DEFAULT_THRESHOLDS.price_move,
) -> DataFrame:
    """Write a tick table without bad prints (isolated price outliers) and return each tick's verdict."""
    classified_df = clean_ticks(
        RAW_TICKS.read(spark, data_dir),
        new_workspace(spark, "clean"),
        "stored",
        neighbours,
        fraction,
    )
    return classified_df.select(
        "tick_id", "symbol", "event_ts", *as_doubles("price", "median_price"), "verdict"
    )


def consolidated_quotes(
    spark: SparkSession, data_dir: str, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Return the best bid and ask across all feeds at every quote, flagging locked and crossed markets."""
    return consolidate_quotes(RAW_TICKS.read(spark, data_dir), idle_seconds)


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest price and latest complete quote, by event time."""
    return prices.latest_prices(read_usable_ticks(spark, data_dir))


def prices_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's stored price, falling back to its base price."""
    listed_df = LISTED_SYMBOLS.read(spark, data_dir)
    return prices.with_base_prices(PRICE_STATE.read(spark, data_dir), listed_df)
