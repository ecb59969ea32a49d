"""Publish ticks to the raw topic, and split its messages into valid and quarantined records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.decode import decode_ticks
from tickloom.operators.json_records import filter_rejected
from tickloom.operators.ticks import (
    to_tick_messages,
    filter_invalid_ticks,
    filter_valid_ticks,
)
from tickloom.session import run_concurrently, repartition_if_needed
from tickloom.sinks.append import append_once
from tickloom.sources.topics import Topic
from tickloom.storage import SharedPath, read_parquet

log = logging.getLogger(__name__)


class InvalidMessages(ValueError):
    """Raised when strict validation finds messages that are not valid ticks."""

    def __init__(self, counts: dict[str, int]) -> None:
        super().__init__(f"invalid messages by reason: {counts}")
        self.counts = counts


def publish_ticks(
    ticks_df: DataFrame, topic: Topic, rejects_folder: str, delivery_id: int | str
) -> int:
    """Publish valid ticks in arrival order, quarantine the rest, and return the acknowledged count."""
    spark = ticks_df.sparkSession
    rejects_writer = filter_invalid_ticks(ticks_df).write.format("parquet")
    ack_count, _ = run_concurrently(
        spark,
        lambda: topic.publish(
            to_tick_messages(filter_valid_ticks(ticks_df)), delivery_id, in_order=True
        ),
        lambda: append_once(
            rejects_writer, SharedPath(spark, rejects_folder), delivery_id
        ),
    )
    log.info("delivery %s: %d messages acknowledged", delivery_id, ack_count)
    return ack_count


def validate_messages(
    messages_df: DataFrame, folder: str, delivery_id: int | str, strict: bool = False
) -> dict[str, int]:
    """Write valid messages to ``folder/valid`` and the rest to ``folder/quarantine`` in a single pass.

    Returns the number of invalid messages by reason. With ``strict``, an extra pass runs first and
    raises :class:`InvalidMessages` if any message is invalid, before anything is written.
    """
    decoded_df = decode_ticks(repartition_if_needed(messages_df)).drop("is_object")
    if strict and (counts := _count_rejects_by_reason(decoded_df)):
        raise InvalidMessages(counts)

    root = SharedPath(messages_df.sparkSession, folder)
    outcome = F.when(F.col("reject_reason").isNull(), "valid").otherwise("quarantine")
    classified_df = decoded_df.withColumns(
        {"delivery": F.lit(str(delivery_id)), "outcome": outcome}
    )
    writer = classified_df.write.format("parquet").partitionBy("outcome")
    append_once(
        writer, root, delivery_id, rename=lambda name: name.removeprefix("outcome=")
    )

    quarantined_df = read_parquet(
        root / "quarantine", "delivery string, reject_reason string"
    )
    counts = _count_rejects_by_reason(
        quarantined_df.filter(F.col("delivery") == str(delivery_id))
    )
    log.info("delivery %s: invalid messages by reason: %s", delivery_id, counts)
    return counts


def _count_rejects_by_reason(decoded_df: DataFrame) -> dict[str, int]:
    return dict(
        map(
            tuple,
            filter_rejected(decoded_df).groupBy("reject_reason").count().collect(),
        )
    )
