"""Queries that replay a stored table through a streaming job and return the job's output."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.alerts import ALERT_DETAILS
from tickloom.operators.candles import drop_superseded_revisions
from tickloom.operators.ticks import ENRICHMENT_FIELDS
from tickloom.settings import (
    ALERT_TOPIC,
    DEFAULT_THRESHOLDS,
    ENRICHED_TOPIC,
    REVISION_FIELD,
    VWAP_TOPIC,
    WINDOW_SECONDS,
    Thresholds,
)
from tickloom.sources.replay import replay
from tickloom.sources.schemas import RAW_TICK_FIELDS
from tickloom.sources.tables import (
    LISTED_SYMBOLS,
    PRICE_STATE,
    PROCESSED_MESSAGES,
    RAW_TICKS,
    RUN_UPDATES,
    TICK_MESSAGES,
)
from tickloom.sources.topics import Topic, open_topic
from tickloom.storage import new_workspace
from tickloom.streaming import (
    alert_context,
    boards,
    dedup,
    notifications,
    sessions,
    vwap,
)
from tickloom.streaming.detector import start_detector
from tickloom.streaming.processor import ResultTopics, start_enrichment, start_processor

log = logging.getLogger(__name__)


def stream_tick_processor(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Run the main streaming job and return the final records of its three topics, with one measure each."""
    folder = new_workspace(spark, "processor")
    topics = ResultTopics.below(spark, f"{folder}/topics")
    start_query = partial(
        start_processor, folder=folder, topics=topics, thresholds=thresholds
    )
    replay(spark, data_dir, TICK_MESSAGES, start_query)

    def to_common_schema(
        df: DataFrame, type_col: str, timestamp_col: str, measure: Column
    ) -> DataFrame:
        output_columns = ("kind", "symbol", "record_ts", "message_id", "measure")
        record_ts = F.col(timestamp_col).cast("timestamp")
        return df.select(type_col, "symbol", record_ts, "message_id", measure).toDF(
            *output_columns
        )

    ticks_df = _read_published_messages(
        topics.enriched, "record_type string, timestamp string, mid_price double"
    )
    alerts_df = _read_published_messages(
        topics.alerts,
        "alert_type string, timestamp string, pct_change double, volume_ratio double",
    )
    windows_df = drop_superseded_revisions(
        _read_published_messages(
            topics.vwap,
            f"record_type string, window_start string, vwap double, {REVISION_FIELD} bigint",
        )
    )
    return (
        to_common_schema(ticks_df, "record_type", "timestamp", F.col("mid_price"))
        .union(
            to_common_schema(windows_df, "record_type", "window_start", F.col("vwap"))
        )
        .union(
            to_common_schema(
                alerts_df,
                "alert_type",
                "timestamp",
                F.coalesce("pct_change", "volume_ratio"),
            )
        )
    )


def stream_enriched_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the raw messages and return each output message, listing the unknown fields it preserved."""
    folder = new_workspace(spark, "enrichment")
    topic = open_topic(spark, f"{folder}/{ENRICHED_TOPIC}")
    replay(
        spark,
        data_dir,
        TICK_MESSAGES,
        partial(start_enrichment, folder=folder, topic=topic),
    )
    known_fields = F.lit([*RAW_TICK_FIELDS, *ENRICHMENT_FIELDS])
    extra_fields = F.sort_array(
        F.array_except(F.json_object_keys("payload"), known_fields)
    )
    return _read_published_messages(
        topic,
        "timestamp string, mid_price double, spread_bps double, record_type string",
    ).select(
        "message_id",
        "symbol",
        F.col("timestamp").cast("timestamp").alias("event_ts"),
        "mid_price",
        "spread_bps",
        "record_type",
        F.array_join(extra_fields, ",").alias("extra_fields"),
    )


def stream_alerts(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Detect price and volume spikes in arrival order and return the published alerts."""
    folder = new_workspace(spark, "detector")
    topic = open_topic(spark, f"{folder}/{ALERT_TOPIC}")
    start_query = partial(
        start_detector, folder=folder, topic=topic, thresholds=thresholds
    )
    replay(spark, data_dir, RAW_TICKS, start_query)
    details_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in ALERT_DETAILS.items()
    )
    return _read_published_messages(
        topic, f"alert_type string, timestamp string, {details_ddl}"
    ).select(
        F.col("message_id").alias("tick_id"),
        "alert_type",
        "symbol",
        F.col("timestamp").cast("timestamp").alias("event_ts"),
        *ALERT_DETAILS,
    )


def stream_vwap_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each VWAP window once, when the watermark passes it, and return the closed windows."""
    folder = new_workspace(spark, "closed-windows")
    replay(
        spark, data_dir, RAW_TICKS, partial(vwap.start_closed_windows, folder=folder)
    )
    log.info("ticks dropped as late: %d", vwap.late_ticks_dropped(spark, folder))
    return vwap.read_closed_windows(spark, folder)


def stream_vwap_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert VWAP windows, including corrections from late ticks, and return the final table."""
    folder = new_workspace(spark, "window-table")
    replay(spark, data_dir, RAW_TICKS, partial(vwap.start_window_upsert, folder=folder))
    return vwap.read_windows(spark, folder)


def stream_sliding_vwap(
    spark: SparkSession,
    data_dir: str,
    seconds: int = 60,
    slide_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Publish a sliding VWAP (by default a 60s window with a 10s slide) and return the final values."""
    folder = new_workspace(spark, "sliding-windows")
    topic = open_topic(spark, f"{folder}/{VWAP_TOPIC}")
    replay(
        spark,
        data_dir,
        RAW_TICKS,
        lambda ticks_df: vwap.start_window_upsert(
            ticks_df, folder, seconds, slide_seconds, topic
        ),
    )
    return vwap.read_windows(spark, folder, seconds)


def stream_tick_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered ticks and return the first arrival of each."""
    folder = new_workspace(spark, "distinct-ticks")
    replay(spark, data_dir, RAW_TICKS, partial(dedup.start_tick_dedup, folder=folder))
    double_casts = {
        name: F.col(name).cast("double") for name in ("price", "bid", "ask", "spread")
    }
    return dedup.read_distinct_ticks(spark, folder).withColumns(double_casts)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a daily summary per symbol, including its sector, and return the final table."""
    folder = new_workspace(spark, "daily-board")
    listed_df = LISTED_SYMBOLS.read(spark, data_dir)
    replay(
        spark,
        data_dir,
        RAW_TICKS,
        partial(boards.start_daily_board, folder=folder, listed=listed_df),
    )
    return boards.read_daily_board(spark, folder)


def stream_price_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ticks into the stored latest prices and return the final snapshot."""
    folder = new_workspace(spark, "prices")
    initial_prices_df = PRICE_STATE.read(spark, data_dir)
    replay(
        spark,
        data_dir,
        RAW_TICKS,
        partial(boards.start_price_upsert, folder=folder, initial=initial_prices_df),
    )
    return boards.read_prices(spark, folder)


def stream_run_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert partial run updates into the run ledger and return its final state."""
    folder = new_workspace(spark, "run-ledger")
    replay(
        spark, data_dir, RUN_UPDATES, partial(boards.start_run_ledger, folder=folder)
    )
    return boards.read_run_ledger(spark, folder)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize ticks by symbol and return each session with its preceding idle time."""
    folder = new_workspace(spark, "sessions")
    replay(spark, data_dir, RAW_TICKS, partial(sessions.start_sessions, folder=folder))
    return sessions.read_sessions(spark, folder)


def stream_alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each alert to the ticks in its 10-second lookback window and return the final table."""
    folder = new_workspace(spark, "alert-context")

    def start_query(messages_df: DataFrame) -> StreamingQuery:
        alerts_df, ticks_df = (
            messages_df.filter(F.col("topic") == name)
            for name in (ALERT_TOPIC, ENRICHED_TOPIC)
        )
        return alert_context.start_alert_context(alerts_df, ticks_df, folder)

    replay(spark, data_dir, PROCESSED_MESSAGES, start_query)
    return alert_context.read_alert_context(spark, folder)


def stream_alert_notifications(
    spark: SparkSession,
    data_dir: str,
    cooldown_seconds: int = notifications.COOLDOWN_SECONDS,
) -> DataFrame:
    """Throttle alerts to one notification per symbol, type and cooldown period, and return the outbox."""
    folder = new_workspace(spark, "notifications")
    start_query = partial(
        notifications.start_notifications,
        folder=folder,
        cooldown_seconds=cooldown_seconds,
    )
    replay(spark, data_dir, PROCESSED_MESSAGES, start_query)
    return notifications.read_outbox(spark, folder)


def _read_published_messages(topic: Topic, fields: str) -> DataFrame:
    """Read a topic's messages, parsing the symbol and the given fields from each JSON payload."""
    record = F.from_json("payload", f"symbol string, {fields}")
    return (
        topic.read()
        .withColumn("record", record)
        .select("message_id", "payload", "record.*")
    )
