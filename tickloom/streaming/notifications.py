"""Notification outbox that throttles alerts to one per cooldown period for each symbol and type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import utc_date
from tickloom.operators.decode import decode_valid_records
from tickloom.operators.lookup import join_lookup
from tickloom.operators.throttle import apply_cooldown
from tickloom.session import cached
from tickloom.settings import ALERT_TOPIC
from tickloom.sinks.append import append_once
from tickloom.sinks.snapshot import SnapshotTable
from tickloom.storage import SharedPath, read_parquet, scratch_folder
from tickloom.streaming.dedup import SeenRecordStore
from tickloom.streaming.runner import start_foreach_batch

COOLDOWN_SECONDS = 60

_KEYS = ("symbol", "alert_type")
# Per key: the last notification time and the alert count since then, including the notified alert.
_STATE_SCHEMA = "symbol string, alert_type string, at timestamp, weight bigint"
_OUTBOX_SCHEMA = (
    "record_id bigint, symbol string, alert_type string, received_at timestamp, "
    "alert_ts timestamp, severity string, suppressed_before bigint"
)


def start_notifications(
    records: DataFrame,
    folder: str,
    cooldown_seconds: int = COOLDOWN_SECONDS,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Append notifications to ``folder/outbox``. Input must be in arrival order."""
    root = SharedPath(records.sparkSession, folder)
    seen_records = SeenRecordStore(root)
    state_table = SnapshotTable(root / "memory", _STATE_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if state_table.has_batch(batch_id):
            return
        with (
            seen_records.new_records(batch, batch_id) as alerts,
            cached(
                _aggregate_alerts_by_timestamp(alerts, state_table.read())
            ) as alert_groups,
            scratch_folder(root.spark, "notifications") as scratch,
        ):
            allowed_groups = apply_cooldown(
                alert_groups, _KEYS, cooldown_seconds, scratch
            )
            notifications = _build_notifications(
                alert_groups, allowed_groups
            ).withColumn("date", utc_date("received_at"))
            append_once(
                notifications.write.format("parquet").partitionBy("date"),
                root / "outbox",
                batch_id,
            )
            state_table.replace(
                batch_id,
                _compute_next_state(alert_groups, allowed_groups),
                state_table.parts(),
            )

    return start_foreach_batch(
        decode_valid_records(records, ALERT_TOPIC, ["severity"]),
        root,
        process_batch,
        interval_seconds,
    )


def read_outbox(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(SharedPath(spark, folder) / "outbox", _OUTBOX_SCHEMA)


def _aggregate_alerts_by_timestamp(alerts: DataFrame, state: DataFrame) -> DataFrame:
    """Return the alert count and first alert per key and timestamp. State rows contribute only a count."""
    last_notified = state.select(*_KEYS, F.col("at").alias("notified_at"))
    arrivals = join_lookup(alerts, last_notified, _KEYS).withColumns(
        {"at": F.greatest("received_at", "notified_at"), "weight": F.lit(1)}
    )
    first_alert = F.min(
        F.struct("record_id", F.col("timestamp").alias("alert_ts"), "severity")
    )
    return (
        arrivals.unionByName(state, allowMissingColumns=True)
        .groupBy(*_KEYS, "at")
        .agg(F.sum("weight").alias("weight"), first_alert.alias("first"))
    )


def _build_notifications(
    alert_groups: DataFrame, allowed_groups: DataFrame
) -> DataFrame:
    # Each key has at most one allowed group per cooldown period, so window partitions stay small.
    prev_events_before = F.lag("events_before").over(
        Window.partitionBy(*_KEYS).orderBy("at")
    )
    return (
        allowed_groups.withColumn(
            "suppressed_before",
            F.zeroifnull(F.col("events_before") - prev_events_before - 1),
        )
        .join(alert_groups.filter(F.col("first.record_id").isNotNull()), [*_KEYS, "at"])
        .select(
            *_KEYS, F.col("at").alias("received_at"), "first.*", "suppressed_before"
        )
    )


def _compute_next_state(
    alert_groups: DataFrame, allowed_groups: DataFrame
) -> DataFrame:
    last_notified_at = F.max(F.when(F.col("events_before").isNotNull(), F.col("at")))
    return (
        alert_groups.unionByName(allowed_groups, allowMissingColumns=True)
        .groupBy(*_KEYS)
        .agg(
            last_notified_at.alias("at"),
            (F.sum("weight") - F.max("events_before")).alias("weight"),
        )
    )
