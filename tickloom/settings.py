"""Constants and defaults shared across jobs."""

from __future__ import annotations

from dataclasses import dataclass

# Topic names.
RAW_TOPIC = "raw-ticks"
ENRICHED_TOPIC = "enriched-ticks"
VWAP_TOPIC = "vwap-ticks"
ALERT_TOPIC = "alerts"
RESULT_TOPICS = (ENRICHED_TOPIC, VWAP_TOPIC, ALERT_TOPIC)

# A VWAP record with this field is a cumulative snapshot of its window and supersedes lower
# revisions. A record without it is a partial aggregate that is combined with the others.
REVISION_FIELD = "window_revision"

# Alert types.
PRICE_SPIKE = "PRICE_SPIKE"
VOLUME_SPIKE = "VOLUME_SPIKE"

# Event-time settings: VWAP window duration, watermark delay and idle timeout.
WINDOW_SECONDS = 10
WATERMARK_SECONDS = 5
IDLE_SECONDS = 10

# Sort keys that totally order ticks by event time or by arrival time.
EVENT_ORDER = ("event_ts", "tick_id")
ARRIVAL_ORDER = ("received_at", "tick_id")


@dataclass(frozen=True)
class Thresholds:
    """Thresholds at which a tick triggers an alert.

    Attributes:
        price_move: minimum price change, as a fraction of the previous price.
        volume_multiple: minimum ratio of volume to its moving average.
        average_weight: smoothing factor, the weight of each new volume in the moving average.
    """

    price_move: float = 0.02
    volume_multiple: float = 5.0
    average_weight: float = 0.1

    def __post_init__(self) -> None:
        if self.price_move <= 0 or self.volume_multiple <= 0:
            raise ValueError("alert thresholds must be positive")
        if not 0 < self.average_weight < 1:
            raise ValueError("average_weight must lie strictly between 0 and 1")


DEFAULT_THRESHOLDS = Thresholds()
