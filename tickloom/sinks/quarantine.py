"""Quarantine sink for raw messages that fail tick validation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.operators.json_records import filter_rejected
from tickloom.sinks.append import append_once
from tickloom.storage import SharedPath, read_parquet

QUARANTINE_SCHEMA = (
    "message_id bigint, received_at timestamp, reject_reason string, payload string"
)


def quarantine_messages(
    decoded_df: DataFrame, folder: SharedPath, delivery_id: int | str
) -> None:
    """Append rejected messages with their original payload, partitioned by reject reason."""
    rejected_df = filter_rejected(decoded_df).select(
        "message_id", "received_at", "reject_reason", "payload"
    )
    append_once(
        rejected_df.write.format("parquet").partitionBy("reject_reason"),
        folder,
        delivery_id,
    )


def read_quarantine(folder: SharedPath) -> DataFrame:
    return read_parquet(folder, QUARANTINE_SCHEMA)
