"""Schemas of the JSON messages on each topic."""

from __future__ import annotations

from tickloom.operators.json_records import (
    FLOORED_MAYBE_QUOTED,
    INSTANT,
    INTEGER,
    NUMBER,
    NUMBER_MAYBE_QUOTED,
    TEXT,
)
from tickloom.settings import ALERT_TOPIC, ENRICHED_TOPIC, REVISION_FIELD, VWAP_TOPIC

RAW_TICK_FIELDS = {
    "symbol": TEXT,
    "timestamp": INSTANT,
    "price": NUMBER_MAYBE_QUOTED,
    "volume": FLOORED_MAYBE_QUOTED,
    "bid": NUMBER_MAYBE_QUOTED,
    "ask": NUMBER_MAYBE_QUOTED,
    "spread": NUMBER_MAYBE_QUOTED,
    "source": TEXT,
}

ENRICHED_TICK_FIELDS = {
    "symbol": TEXT,
    "timestamp": INSTANT,
    "price": NUMBER,
    "volume": INTEGER,
    "bid": NUMBER,
    "ask": NUMBER,
    "spread": NUMBER,
    "source": TEXT,
    "mid_price": NUMBER,
    "spread_bps": NUMBER,
    "record_type": TEXT,
    "ingested_at": INSTANT,
}

VWAP_FIELDS = {
    "symbol": TEXT,
    "timestamp": INSTANT,
    "window_start": INSTANT,
    "window_end": INSTANT,
    "vwap": NUMBER,
    "high": NUMBER,
    "low": NUMBER,
    "total_volume": INTEGER,
    "tick_count": INTEGER,
    "record_type": TEXT,
    REVISION_FIELD: INTEGER,
}

ALERT_FIELDS = {
    "alert_type": TEXT,
    "symbol": TEXT,
    "timestamp": INSTANT,
    "severity": TEXT,
    "threshold": NUMBER,
    "prev_price": NUMBER,
    "curr_price": NUMBER,
    "pct_change": NUMBER,
    "curr_volume": INTEGER,
    "avg_volume": NUMBER,
    "volume_ratio": NUMBER,
}

TOPIC_FIELDS = {
    ENRICHED_TOPIC: ENRICHED_TICK_FIELDS,
    VWAP_TOPIC: VWAP_FIELDS,
    ALERT_TOPIC: ALERT_FIELDS,
}

# Records missing any of these fields are quarantined.
REQUIRED_FIELDS = {
    ENRICHED_TOPIC: ("symbol", "timestamp", "price", "volume"),
    VWAP_TOPIC: ("symbol", "timestamp"),
    ALERT_TOPIC: ("symbol", "timestamp", "alert_type"),
}
