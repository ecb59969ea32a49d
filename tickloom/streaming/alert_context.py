"""Enrich alerts with preceding trading activity, using the alert and enriched tick streams.

A stream-stream join would require a watermark, which drops late ticks, and would produce a row for
every tick in every alert's lookback window. Instead, running totals per alert are kept in a table.
New alerts are backfilled from a log of earlier batches' ticks, and each batch appends incremental
totals for the alerts whose lookback windows contain its ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import (
    HOUR_SECONDS,
    hour_label,
    plus_seconds,
    window_index,
)
from tickloom.operators.decode import decode_valid_records
from tickloom.operators.trailing import with_trailing_tick_totals
from tickloom.session import cached, repartition_if_needed
from tickloom.settings import ALERT_TOPIC, ENRICHED_TOPIC, WINDOW_SECONDS
from tickloom.sinks.append import TimePartitionedLog
from tickloom.sinks.folding import MergeOnReadTable
from tickloom.storage import SharedPath
from tickloom.streaming.dedup import SeenRecordStore
from tickloom.streaming.runner import pin_parameters, start_foreach_batch

# Width of the time buckets used to look up stored alerts. Divides an hour evenly.
_TIME_BUCKET_SECONDS = 30
_TICK_SCHEMA = (
    "id bigint, symbol string, event_ts timestamp, price double, volume bigint"
)
_CONTEXT_SCHEMA = (
    "id bigint, symbol string, alert_type string, event_ts timestamp, tick_count bigint, "
    "total_volume bigint, high_price double, low_price double"
)


def start_alert_context(
    alert_records: DataFrame,
    tick_records: DataFrame,
    folder: str,
    lookback_seconds: int = WINDOW_SECONDS,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain tick totals for each alert's symbol over the ``lookback_seconds`` up to the alert."""
    if not 0 < lookback_seconds <= HOUR_SECONDS:
        raise ValueError("the context must span between a second and an hour")
    root = SharedPath(alert_records.sparkSession, folder)
    pin_parameters(root, seconds=lookback_seconds)
    seen_records = SeenRecordStore(root)
    table = _context_table(root)
    tick_log = TimePartitionedLog(root / "ticks", _TICK_SCHEMA, "event_ts")

    def update_context(alerts: DataFrame, ticks: DataFrame, batch_id: int) -> None:
        offsets = F.lit(
            [*range(0, lookback_seconds, _TIME_BUCKET_SECONDS), lookback_seconds]
        )
        tick_offsets = ticks.select("event_ts", F.explode(offsets).alias("step"))
        stored_alerts = table.current_near(
            tick_offsets.select(
                plus_seconds("event_ts", F.col("step")).alias("event_ts")
            )
        )
        earlier_ticks = tick_log.near(alerts, batch_id, lookback_seconds)
        if earlier_ticks is not None:
            alerts = _add_tick_totals(alerts, earlier_ticks, lookback_seconds)
        tick_log.append(batch_id, ticks)
        new_alerts = alerts.withColumn("is_new", F.lit(True))
        with cached(
            new_alerts.unionByName(
                _with_empty_context(stored_alerts), allowMissingColumns=True
            )
        ) as candidate_alerts:
            totals = _add_tick_totals(candidate_alerts, ticks, lookback_seconds)
            table.add(
                batch_id, totals.filter(F.col("is_new") | (F.col("tick_count") > 0))
            )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        batch = repartition_if_needed(batch)
        decoded = decode_valid_records(batch, ALERT_TOPIC).unionByName(
            decode_valid_records(batch, ENRICHED_TOPIC), allowMissingColumns=True
        )
        with seen_records.new_records(decoded, batch_id) as new_records:
            new_records = new_records.withColumnsRenamed(
                {"record_id": "id", "timestamp": "event_ts"}
            )
            is_alert = F.col("alert_type").isNotNull()
            ticks = new_records.filter(~is_alert).select(
                "id", "symbol", "event_ts", "price", "volume"
            )
            update_context(
                _with_empty_context(new_records.filter(is_alert)), ticks, batch_id
            )

    return start_foreach_batch(
        alert_records.unionByName(tick_records), root, process_batch, interval_seconds
    )


def read_alert_context(spark: SparkSession, folder: str) -> DataFrame:
    context = _context_table(SharedPath(spark, folder)).current()
    return context.withColumnsRenamed({"id": "record_id", "event_ts": "alert_ts"})


def _context_table(root: SharedPath) -> MergeOnReadTable:
    time_bucket = window_index("event_ts", _TIME_BUCKET_SECONDS)
    return MergeOnReadTable(
        root / "context",
        _CONTEXT_SCHEMA,
        hour_label("event_ts"),
        _merge_context_totals,
        time_bucket,
    )


def _merge_context_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("id", "symbol", "alert_type", "event_ts").agg(
        F.sum("tick_count").alias("tick_count"),
        F.sum("total_volume").alias("total_volume"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
    )


def _with_empty_context(alerts: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    null_price = F.lit(None).cast("double")
    return alerts.select("id", "symbol", "alert_type", "event_ts").withColumns(
        {
            "tick_count": zero,
            "total_volume": zero,
            "high_price": null_price,
            "low_price": null_price,
        }
    )


def _add_tick_totals(
    alerts: DataFrame, ticks: DataFrame, lookback_seconds: int
) -> DataFrame:
    totals = {
        "tick_count": F.col("tick_count") + F.col("past_ticks"),
        "total_volume": F.col("total_volume") + F.col("past_volume"),
        "high_price": F.greatest("high_price", "past_high"),
        "low_price": F.least("low_price", "past_low"),
    }
    trailing = with_trailing_tick_totals(
        alerts, ticks, lookback_seconds, include_own_instant=True
    )
    return trailing.withColumns(totals).select(*alerts.columns)
