"""Streaming spike detection.

A keyed state function would route all of a symbol's ticks in a batch through one Python task.
Instead, detector state is kept in a small table and prepended to each batch as one seed tick per
symbol. The batch then uses the same time-sliced windows as a backtest.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.ordering import last_by
from tickloom.operators.alerts import (
    to_alert_messages,
    is_price_spike,
    is_volume_spike,
    generate_alerts,
    with_detector_state,
)
from tickloom.operators.moving_average import build_ema_timeline
from tickloom.operators.ticks import filter_valid_ticks
from tickloom.session import cached
from tickloom.settings import ARRIVAL_ORDER, DEFAULT_THRESHOLDS, Thresholds
from tickloom.sinks.snapshot import SnapshotTable
from tickloom.sources.topics import Topic
from tickloom.storage import SharedPath
from tickloom.streaming.runner import Publish, create_publisher, start_foreach_batch

_MIN_TIMESTAMP = -(2**62)


class SpikeDetector:
    """Detects spikes in each batch, keeping the last price and average volume per symbol as state."""

    def __init__(
        self, folder: SharedPath, price_type: str, thresholds: Thresholds
    ) -> None:
        self._thresholds = thresholds
        self._memory = SnapshotTable(
            folder, f"symbol string, price {price_type}, level double"
        )

    def process(self, ticks: DataFrame, batch_id: int, publish: Publish) -> None:
        """Publish the batch's alerts, then commit the batch by saving the updated state."""
        if self._memory.has_batch(batch_id):
            return
        with cached(self._notable_ticks(ticks)) as candidate_ticks:
            alerts = generate_alerts(
                candidate_ticks.filter(F.col("event_ts").isNotNull()), self._thresholds
            )
            publish(to_alert_messages(alerts), batch_id)
            next_state = candidate_ticks.groupBy("symbol").agg(
                last_by("price", ARRIVAL_ORDER).alias("price"),
                last_by("new_avg", ARRIVAL_ORDER).alias("level"),
            )
            self._memory.replace(batch_id, next_state, self._memory.parts())

    def last_prices(self) -> DataFrame:
        """Return each symbol's last ``price`` in arrival order, as of the last committed batch."""
        return self._memory.read().select("symbol", "price")

    def _notable_ticks(self, ticks: DataFrame) -> DataFrame:
        """Return ticks that trigger an alert or may be their symbol's last, with detector state columns."""
        # The first tick initializes the moving average, so a seed tick at the stored level restores it.
        seed_ticks = self._memory.read().withColumns(
            {
                "received_at": F.timestamp_micros(F.lit(_MIN_TIMESTAMP)),
                "tick_id": F.lit(0),
            }
        )
        rows = ticks.withColumn("level", F.col("volume").cast("double")).unionByName(
            seed_ticks, allowMissingColumns=True
        )
        timeline = build_ema_timeline(ticks, ["symbol"], ARRIVAL_ORDER)
        thresholds = self._thresholds
        is_spike = is_price_spike(thresholds.price_move) | is_volume_spike(
            thresholds.volume_multiple
        )
        is_last_in_slice = F.lead("tick_id").over(timeline.within_slice()).isNull()
        flagged_ticks = timeline.dealt(timeline.sliced(rows)).withColumn(
            "ends_slice", is_last_in_slice
        )
        ticks_with_state = with_detector_state(
            flagged_ticks, timeline, thresholds.average_weight, volume="level"
        )
        return ticks_with_state.filter(F.col("ends_slice") | is_spike)


def start_detector(
    ticks: DataFrame,
    folder: str,
    topic: Topic,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Publish price and volume alerts for a stream of typed ticks. Input must be in arrival order."""
    root = SharedPath(ticks.sparkSession, folder)
    detector = SpikeDetector(root / "detector", dict(ticks.dtypes)["price"], thresholds)
    trades = filter_valid_ticks(ticks).select(
        "symbol", "event_ts", *ARRIVAL_ORDER, "price", "volume"
    )
    process_batch = partial(detector.process, publish=create_publisher(topic, root))
    return start_foreach_batch(trades, root, process_batch, interval_seconds)
