"""Write the result topics to the landing zone as JSON lines, in permissive or strict mode."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import utc_date
from tickloom.functions.json_text import is_json_object, to_single_line
from tickloom.operators.json_records import INSTANT, parse_payloads, reject_reason
from tickloom.session import cached
from tickloom.settings import RESULT_TOPICS
from tickloom.sinks.snapshot import SnapshotTable
from tickloom.sources.landing import QUARANTINE_FOLDER, RECORDS_PER_FILE, LandingZone
from tickloom.sources.topics import Topic
from tickloom.streaming.dedup import SeenRecordStore
from tickloom.streaming.runner import start_foreach_batch

log = logging.getLogger(__name__)

ROLL_SECONDS = 10

_STATUS_SCHEMA = (
    "topic string, failure struct<received_us bigint, record_id bigint, payload string>, "
    "pending_count bigint"
)


def union_topic_streams(topics: Mapping[str, Topic]) -> DataFrame:
    """Union the topics into one stream, tagging each record with its topic name."""
    streams = (
        topic.stream().select(
            F.col("message_id").alias("record_id"),
            F.lit(name).alias("topic"),
            "payload",
            "received_at",
        )
        for name, topic in topics.items()
    )
    return reduce(DataFrame.union, streams)


def land_records(
    records: DataFrame,
    zone: LandingZone,
    delivery_id: int | str,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Land result topic records, partitioned by the UTC date of their payload timestamp.

    Records that are not JSON objects or lack a parseable timestamp are quarantined with a reason.
    """
    is_valid = F.col("reject_reason").isNull()
    quarantine_payload = F.to_json(
        F.struct("record_id", "topic", "reject_reason", "payload")
    )
    lines = (
        parse_payloads(
            records.filter(F.col("topic").isin(*RESULT_TOPICS)), {"timestamp": INSTANT}
        )
        .withColumn(
            "reject_reason",
            reject_reason({"timestamp": F.col("timestamp").isNotNull()}),
        )
        .select(
            F.when(is_valid, F.col("topic"))
            .otherwise(QUARANTINE_FOLDER)
            .alias("topic"),
            utc_date(F.coalesce("timestamp", "received_at")).alias("landing_date"),
            F.when(is_valid, to_single_line(F.col("payload")))
            .otherwise(quarantine_payload)
            .alias("payload"),
        )
    )
    quarantined_count = zone.append(lines, delivery_id, records_per_file)
    if quarantined_count:
        log.warning(
            "delivery %s: %d records quarantined", delivery_id, quarantined_count
        )


def start_landing(
    records: DataFrame,
    root: str,
    records_per_file: int = RECORDS_PER_FILE,
    interval_seconds: float | None = ROLL_SECONDS,
    drop_copies: bool = True,
) -> StreamingQuery:
    """Land a stream of records, rolling files at the record limit or at each trigger interval.

    Disable ``drop_copies`` for sources such as :func:`union_topic_streams`, which deliver each
    record once and whose IDs may not be unique across topics.
    """
    zone = LandingZone(records.sparkSession, root)
    seen_records = SeenRecordStore(zone.root)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not drop_copies:
            land_records(batch, zone, batch_id, records_per_file)
            return
        with seen_records.new_records(batch, batch_id) as new_records:
            land_records(new_records, zone, batch_id, records_per_file)

    return start_foreach_batch(records, zone.root, process_batch, interval_seconds)


def start_strict_landing(
    records: DataFrame,
    root: str,
    records_per_file: int = RECORDS_PER_FILE,
    interval_seconds: float | None = ROLL_SECONDS,
    drop_copies: bool = True,
) -> StreamingQuery:
    """Land each topic, partitioned by arrival date, until its first record that is not a JSON object.

    The topic is then marked as failed and its records are only counted. Other topics continue.
    Input must be in arrival order. See :func:`start_landing` for the parameters.
    """
    zone = LandingZone(records.sparkSession, root)
    seen_records = SeenRecordStore(zone.root)
    status_table = _status_table(zone)
    position = F.struct(F.unix_micros("received_at").alias("received_us"), "record_id")
    failure = F.when(
        ~is_json_object(F.col("payload")),
        position.withField("payload", F.col("payload")),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if status_table.has_batch(batch_id):
            return
        with (
            seen_records.new_records(batch, batch_id) if drop_copies else cached(batch)
        ) as new_records:
            batch_status = new_records.select(
                "topic", failure.alias("failure"), F.lit(0).alias("pending_count")
            )
            failed_topics = (
                _merge_status(batch_status.unionByName(status_table.read()))
                .dropna()
                .collect()
            )
            is_pending, is_first_failure = F.lit(False), F.lit(False)
            for topic, first_failure, _ in failed_topics:
                log.error(
                    "topic %s is stopped at record %s: %r",
                    topic,
                    first_failure.record_id,
                    first_failure.payload,
                )
                in_topic, failure_position = F.col("topic") == topic, _arrival_position(
                    first_failure.received_us, first_failure.record_id
                )
                is_pending |= in_topic & (position >= failure_position)
                is_first_failure |= in_topic & (position == failure_position)

            lines = new_records.filter(~is_pending).withColumns(
                {
                    "landing_date": utc_date("received_at"),
                    "payload": to_single_line(F.col("payload")),
                }
            )
            zone.append(lines, batch_id, records_per_file)
            status_updates = new_records.select(
                "topic",
                F.when(is_first_failure, failure).alias("failure"),
                is_pending.alias("pending_count"),
            )
            status_table.merge(batch_id, status_updates, _merge_status)

    return start_foreach_batch(
        records.filter(F.col("topic").isin(*RESULT_TOPICS)),
        zone.root,
        process_batch,
        interval_seconds,
    )


def read_strict_landing_status(spark: SparkSession, root: str) -> DataFrame:
    """Return each topic's landed count, first failed record (if any) and pending count."""
    zone = LandingZone(spark, root)
    landed_counts = zone.read_all().groupBy("topic").count()
    return (
        _status_table(zone)
        .read()
        .join(landed_counts, "topic", "left")
        .select(
            "topic",
            F.zeroifnull("count").alias("landed_count"),
            F.col("failure.record_id").alias("failed_record_id"),
            F.col("failure.payload").alias("failed_payload"),
            "pending_count",
        )
    )


def _status_table(zone: LandingZone) -> SnapshotTable:
    return SnapshotTable(zone.root / "_state" / "status", _STATUS_SCHEMA)


def _merge_status(rows: DataFrame) -> DataFrame:
    return rows.groupBy("topic").agg(
        F.min("failure").alias("failure"), F.sum("pending_count").alias("pending_count")
    )


def _arrival_position(received_us: int, record_id: int) -> Column:
    return F.struct(
        F.lit(received_us).cast("bigint").alias("received_us"),
        F.lit(record_id).cast("bigint").alias("record_id"),
    )
