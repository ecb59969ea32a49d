"""Main streaming job: transforms raw JSON ticks into enriched ticks, VWAP records and alerts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.exact import EXACT_PRICE_TYPE
from tickloom.operators.decode import to_decimal_ticks, decode_ticks
from tickloom.operators.json_records import filter_accepted
from tickloom.operators.ticks import enrich_messages
from tickloom.session import cached, run_concurrently, repartition_if_needed
from tickloom.settings import (
    ALERT_TOPIC,
    DEFAULT_THRESHOLDS,
    ENRICHED_TOPIC,
    RESULT_TOPICS,
    VWAP_TOPIC,
    Thresholds,
)
from tickloom.sinks.quarantine import quarantine_messages
from tickloom.sources.topics import Topic, open_topic
from tickloom.storage import SharedPath
from tickloom.streaming.detector import SpikeDetector
from tickloom.streaming.runner import create_publisher, start_foreach_batch
from tickloom.streaming.vwap import WindowTable


@dataclass(frozen=True)
class ResultTopics:
    enriched: Topic
    vwap: Topic
    alerts: Topic

    @classmethod
    def below(
        cls, spark: SparkSession, location: str, names: Sequence[str] = RESULT_TOPICS
    ) -> ResultTopics:
        """Open the named topics under ``location``, either a folder or ``kafka://servers``."""
        return cls(
            *(open_topic(spark, f"{location.rstrip('/')}/{name}") for name in names)
        )

    def by_name(self) -> dict[str, Topic]:
        return {
            ENRICHED_TOPIC: self.enriched,
            VWAP_TOPIC: self.vwap,
            ALERT_TOPIC: self.alerts,
        }


class Supervisor(Protocol):
    """Batch lifecycle hooks for monitoring a running processor."""

    def before_batch(self, batch_id: int) -> None:
        """Called before each batch. Raise to stop the job; the batch is retried on restart."""

    def after_batch(self, batch_id: int, ticks: int) -> None:
        """Called with the valid tick count after all of the batch's results are published."""


def start_processor(
    messages: DataFrame,
    folder: str,
    topics: ResultTopics,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    interval_seconds: float | None = None,
    supervisor: Supervisor | None = None,
) -> StreamingQuery:
    """Decode each batch of raw messages once and fan it out to the three result topics.

    Invalid messages go to ``folder/quarantine``. Every batch that updates a window publishes a
    revision that supersedes the window's earlier records.
    """
    spark = messages.sparkSession
    root = SharedPath(spark, folder)
    windows = WindowTable(root / "windows")
    detector = _detector(root, thresholds)
    publishers = {
        name: create_publisher(topic, root) for name, topic in topics.by_name().items()
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if supervisor:
            supervisor.before_batch(batch_id)
        with cached(decode_ticks(repartition_if_needed(batch))) as decoded:
            quarantine_messages(decoded, root / "quarantine", batch_id)
            ticks = to_decimal_ticks(decoded)
            run_concurrently(
                spark,
                lambda: publishers[ENRICHED_TOPIC](
                    enrich_messages(filter_accepted(decoded)), batch_id
                ),
                lambda: windows.add(ticks, batch_id, publishers[VWAP_TOPIC]),
                lambda: detector.process(ticks, batch_id, publishers[ALERT_TOPIC]),
            )
            if supervisor:
                supervisor.after_batch(batch_id, ticks.count())

    return start_foreach_batch(messages, root, process_batch, interval_seconds)


def read_last_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last price per symbol seen by the processor in ``folder``."""
    return _detector(SharedPath(spark, folder), DEFAULT_THRESHOLDS).last_prices()


def _detector(root: SharedPath, thresholds: Thresholds) -> SpikeDetector:
    return SpikeDetector(root / "detector", EXACT_PRICE_TYPE, thresholds)


def start_enrichment(
    messages: DataFrame,
    folder: str,
    topic: Topic,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Start only the enrichment branch. It is stateless, so messages may arrive in any order."""
    root = SharedPath(messages.sparkSession, folder)
    publish = create_publisher(topic, root)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(decode_ticks(repartition_if_needed(batch))) as decoded:
            publish(enrich_messages(filter_accepted(decoded)), batch_id)
            quarantine_messages(decoded, root / "quarantine", batch_id)

    return start_foreach_batch(messages, root, process_batch, interval_seconds)
