"""Topics of keyed JSON messages, backed by Kafka or a folder.

Both backends read and write rows of ``message_id``, ``message_key``, ``payload`` and ``received_at``.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickloom.sinks.append import append_once
from tickloom.sources.tables import TICK_MESSAGES
from tickloom.storage import FILE_STREAM_OPTIONS, SharedPath, read_parquet

log = logging.getLogger(__name__)

OPTION_PREFIX = "spark.tickloom.topic."
DEFAULT_PARTITIONS = 3
_KAFKA_PARTITION_BITS = 16
_BATCH_LIMITS = ("maxbytespertrigger", "maxfilespertrigger")
_ARRIVAL_ORDER_MARKER = "_IN_ARRIVAL_ORDER"


class Topic(Protocol):
    def stream(self) -> DataFrame:
        """Stream messages, starting from the earliest."""

    def read(self) -> DataFrame:
        """Read all messages published so far, with their ``topic_partition``."""

    def publish(
        self, messages_df: DataFrame, delivery_id: int | str, in_order: bool = False
    ) -> int:
        """Send the messages and return the number acknowledged.

        With ``in_order``, consumers receive each key's messages in arrival order, at the cost of a shuffle.
        """


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, with each delivery written exactly once to its own folder.

    A file stream processes files by modification time. If the first delivery was ordered, each file
    holds one arrival range across all partitions and has a later modification time than the previous
    file. Per-trigger limits apply only to such topics; unordered topics are read in whole deliveries.
    """

    folder: SharedPath
    partitions: int = DEFAULT_PARTITIONS
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self) -> DataFrame:
        self.folder.make_folder()
        options = {
            key.lower(): value
            for key, value in {**FILE_STREAM_OPTIONS, **self.options}.items()
        }
        if not self._is_ordered():
            for limit_option in options.keys() & _BATCH_LIMITS:
                log.warning(
                    "%s is not stored in arrival order, so %s is ignored",
                    self.folder,
                    limit_option,
                )
                del options[limit_option]
        reader = self.folder.spark.readStream.schema(TICK_MESSAGES.schema)
        return (
            reader.options(**options)
            .option("latestFirst", False)
            .parquet(str(self.folder))
        )

    def read(self) -> DataFrame:
        schema = f"{TICK_MESSAGES.schema}, delivery string, topic_partition int"
        return read_parquet(self.folder, schema).drop("delivery")

    def publish(
        self, messages_df: DataFrame, delivery_id: int | str, in_order: bool = False
    ) -> int:
        observation = Observation()
        in_order = in_order or self._is_ordered()
        writer = (
            (
                messages_df.repartitionByRange(*TICK_MESSAGES.arrival_order)
                if in_order
                else messages_df
            )
            .withColumn("delivery", F.lit(str(delivery_id)))
            .withColumn(
                "topic_partition", F.pmod(F.hash("message_key"), F.lit(self.partitions))
            )
            .sortWithinPartitions("delivery", *TICK_MESSAGES.arrival_order)
            .observe(observation, F.count("*").alias("messages"))
            .write.format("parquet")
            .partitionBy("delivery")
        )
        is_new = append_once(
            writer, self.folder, delivery_id, prepare=self._stamp if in_order else None
        )
        return observation.get["messages"] if is_new else 0

    def _is_ordered(self) -> bool:
        return (self.folder / _ARRIVAL_ORDER_MARKER).exists()

    def _stamp(self, staging_folder: SharedPath) -> None:
        """Assign increasing modification times in file name order, which matches arrival order."""
        mtime_ms, all_mtimes_set = 0, True
        for file in (
            file
            for delivery_folder in staging_folder.children()
            for file in delivery_folder.children()
        ):
            mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
            all_mtimes_set &= file.set_modified(mtime_ms)
        if all_mtimes_set and not self._is_ordered() and not self.folder.children():
            (self.folder / _ARRIVAL_ORDER_MARKER).create_text("")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector. Retried batches are resent (at-least-once).

    ``options``, such as credentials or ``maxOffsetsPerTrigger``, are passed through to the connector.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "groupIdPrefix": "tickloom",
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": "3",
            "kafka.enable.idempotence": "true",
            **self.options,
        }

    def stream(self) -> DataFrame:
        records_df = (
            self.spark.readStream.format("kafka")
            .options(**self.source_options())
            .load()
        )
        return from_kafka_records(records_df).drop("topic_partition")

    def read(self) -> DataFrame:
        records_df = (
            self.spark.read.format("kafka").options(**self.source_options()).load()
        )
        return from_kafka_records(records_df)

    def publish(
        self, messages_df: DataFrame, delivery_id: int | str, in_order: bool = False
    ) -> int:
        observation = Observation()
        records_df = to_kafka_records(messages_df, in_order).observe(
            observation, F.count("*").alias("messages")
        )
        records_df.write.format("kafka").options(**self.sink_options()).save()
        return observation.get["messages"]


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open the topic at ``kafka://host:port[,host:port]/name``, treating any other location as a folder.

    Session settings prefixed with ``OPTION_PREFIX`` become the topic's options.
    """
    options = {
        key.removeprefix(OPTION_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(OPTION_PREFIX)
    }
    if not location.startswith("kafka://"):
        return FolderTopic(SharedPath(spark, location), options=options)
    servers, _, topic_name = location.removeprefix("kafka://").partition("/")
    if not servers or not topic_name:
        raise ValueError(f"expected kafka://servers/topic, got {location}")
    return KafkaTopic(spark, servers, topic_name, options)


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. IDs are unique within the topic and increase within a partition."""
    return records_df.select(
        (F.shiftleft("offset", _KAFKA_PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("received_at"),
        F.col("partition").alias("topic_partition"),
    )


def to_kafka_records(messages_df: DataFrame, in_order: bool) -> DataFrame:
    """Convert messages to Kafka records. Ordering is per producer, so ``in_order`` sends each key from one task."""
    if in_order:
        messages_df = messages_df.repartition("message_key").sortWithinPartitions(
            *TICK_MESSAGES.arrival_order
        )
    return messages_df.select(
        F.col("message_key").alias("key"), F.col("payload").alias("value")
    )
