"""Decode JSON messages into typed rows, tagging invalid messages with a reject reason."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.exact import EXACT_PRICE_TYPE, double_to_decimal
from tickloom.operators.json_records import (
    filter_accepted,
    parse_payloads,
    reject_reason,
)
from tickloom.sources.schemas import RAW_TICK_FIELDS, REQUIRED_FIELDS, TOPIC_FIELDS
from tickloom.sources.tables import RAW_TICKS

# Raw tick prices and volumes must be in [0, QUANTITY_LIMIT).
QUANTITY_LIMIT = 10**14


def decode_ticks(messages: DataFrame) -> DataFrame:
    """Add typed raw tick fields to each message, plus a ``reject_reason`` if it is invalid.

    Numbers may be quoted, and fractional volumes are truncated. Optional fields never cause rejection.
    """
    validation_rules = {
        "symbol": F.col("symbol") != "",
        "timestamp": F.col("timestamp").isNotNull(),
        "price": _is_valid_quantity(F.col("price")),
        "volume": _is_valid_quantity(F.col("volume")),
    }
    return (
        parse_payloads(messages, RAW_TICK_FIELDS)
        .withColumn("reject_reason", reject_reason(validation_rules))
        .withColumnRenamed("timestamp", "event_ts")
    )


def to_decimal_ticks(decoded: DataFrame) -> DataFrame:
    """Project accepted messages to the input schema of the VWAP and alert operators.

    Prices are converted back to decimals so that thresholds and rounding use the original digits.
    """
    return filter_accepted(decoded).select(
        F.col("message_id").alias("tick_id"),
        "symbol",
        "event_ts",
        "received_at",
        double_to_decimal(F.col("price"), EXACT_PRICE_TYPE).alias("price"),
        "volume",
    )


def decode_valid_ticks(messages: DataFrame) -> DataFrame:
    """Decode valid raw messages into the ``RAW_TICKS`` columns, preserving the original precision."""
    price = double_to_decimal(F.col("price"), EXACT_PRICE_TYPE)
    ticks = filter_accepted(decode_ticks(messages)).withColumns(
        {"tick_id": F.col("message_id"), "price": price}
    )
    return ticks.select(RAW_TICKS.columns())


def decode_records(
    records: DataFrame, topic: str, optional_fields: Iterable[str] | None = None
) -> DataFrame:
    """Add typed fields and a ``reject_reason`` to the records of a result topic.

    ``optional_fields`` selects which optional fields to parse; by default all are parsed.
    """
    schema, required_fields = TOPIC_FIELDS[topic], REQUIRED_FIELDS[topic]
    if optional_fields is not None:
        schema = {name: schema[name] for name in (*required_fields, *optional_fields)}
    validation_rules = {name: F.col(name).isNotNull() for name in required_fields}
    validation_rules["symbol"] = F.col("symbol") != ""
    return parse_payloads(records, schema).withColumn(
        "reject_reason", reject_reason(validation_rules)
    )


def decode_valid_records(
    records: DataFrame, topic: str, optional_fields: Iterable[str] = ()
) -> DataFrame:
    """Return a topic's valid records with their required fields and the given optional fields."""
    decoded = decode_records(
        records.filter(F.col("topic") == topic), topic, optional_fields
    )
    return filter_accepted(decoded).drop("topic", "payload", "is_object")


def decode_distinct_records(
    records: DataFrame, topic: str, optional_fields: Iterable[str] = ()
) -> DataFrame:
    """Decode with :func:`decode_valid_records` and deduplicate redelivered records.

    Decoding runs first so that deduplication shuffles a few typed fields instead of the JSON payload.
    """
    return decode_valid_records(records, topic, optional_fields).distinct()


def _is_valid_quantity(number: Column) -> Column:
    return (number >= 0) & (number < QUANTITY_LIMIT)
