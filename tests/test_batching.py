"""Tests that results are independent of batch boundaries and that state writes are incremental."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.harness import settings
from tests.samples import DAY, ManualStream, payload, make_tick
from tickloom.jobs.curate import decode_lines
from tickloom.jobs.full_run import run_to_curated
from tickloom.jobs.intake import publish_ticks
from tickloom.operators.candles import reconcile
from tickloom.operators.decode import decode_valid_ticks
from tickloom.plans.inputs import read_usable_ticks
from tickloom.session import run_concurrently
from tickloom.settings import ALERT_TOPIC, ENRICHED_TOPIC, VWAP_TOPIC
from tickloom.sinks.curated import (
    CURATED_TABLES,
    FACT_TICK_EVENTS,
    FACT_VWAP,
    CuratedStore,
)
from tickloom.sources.landing import LandingZone
from tickloom.sources.replay import replay
from tickloom.sources.tables import (
    LISTED_SYMBOLS,
    PROCESSED_MESSAGES,
    RAW_TICKS,
    RUN_UPDATES,
    TICK_MESSAGES,
)
from tickloom.sources.topics import FolderTopic
from tickloom.streaming import alert_context, boards, sessions, vwap
from tickloom.streaming.detector import start_detector
from tickloom.streaming.runner import await_termination


def test_curated_tables_do_not_depend_on_batch_count(spark, small_dir, tmp_path):
    def run_pipeline(num_batches):
        feed = partial(replay, spark, small_dir, TICK_MESSAGES, batches=num_batches)
        root = f"{tmp_path}/{num_batches}"
        run_to_curated(
            spark,
            feed,
            LISTED_SYMBOLS.read(spark, small_dir),
            root,
            f"batches_{num_batches}",
        )
        return CuratedStore(spark, f"{root}/curated")

    single_batch_store, multi_batch_store = run_concurrently(
        spark, partial(run_pipeline, 1), partial(run_pipeline, 8)
    )
    for table in CURATED_TABLES:
        assert_same_rows(
            multi_batch_store.read(table).drop("processed_at"),
            single_batch_store.read(table).drop("processed_at"),
        )
    assert (
        multi_batch_store.read(FACT_VWAP).agg(F.sum("tick_count")).first()[0]
        == multi_batch_store.read(FACT_TICK_EVENTS).count()
    )

    landing_zone = LandingZone(spark, f"{tmp_path}/8/landing")
    ticks, windows = (
        decode_lines(landing_zone.read(topic), topic)
        for topic in (ENRICHED_TOPIC, VWAP_TOPIC)
    )
    assert windows.count() > multi_batch_store.read(FACT_VWAP).count()
    assert reconcile(ticks, windows).isEmpty()


def test_rate_limited_read_preserves_order_within_delivery(spark, small_dir, folder):
    on_time_ticks = read_usable_ticks(spark, small_dir).withColumn(
        "received_at", F.col("event_ts")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        publish_ticks(
            on_time_ticks,
            FolderTopic(folder / "raw"),
            str(folder / "rejects"),
            "backlog",
        )

    def run_queries(name, **options):
        stream = decode_valid_ticks(
            FolderTopic(folder / "raw", options=options).stream()
        )
        alerts = FolderTopic(folder / name)
        run_concurrently(
            spark,
            lambda: await_termination(
                start_detector(stream, f"{folder}/{name}-detector", alerts)
            ),
            lambda: await_termination(
                vwap.start_closed_windows(stream, f"{folder}/{name}-windows")
            ),
        )
        return alerts.read(), vwap.read_closed_windows(
            spark, f"{folder}/{name}-windows"
        )

    results = run_concurrently(
        spark,
        partial(run_queries, "limited", maxBytesPerTrigger="1"),
        partial(run_queries, "whole"),
    )
    for limited_df, unlimited_df in zip(*results):
        assert_same_rows(limited_df, unlimited_df)
    assert_same_rows(
        vwap.read_late_counts(spark, f"{folder}/limited-windows"),
        [(batch_id, 0) for batch_id in range(4)],
    )


def test_rate_limit_does_not_split_unordered_topic(spark, small_dir, folder):
    topic = FolderTopic(folder / "raw", options={"maxFilesPerTrigger": "1"})
    topic.publish(TICK_MESSAGES.read(spark, small_dir).repartition(3), "unordered")
    await_termination(
        vwap.start_closed_windows(
            decode_valid_ticks(topic.stream()), str(folder / "job")
        )
    )
    assert_same_rows(vwap.read_late_counts(spark, str(folder / "job")), [(0, 0)])


def start_context(records, folder):
    alerts, ticks = (
        records.filter(records.topic == topic)
        for topic in (ALERT_TOPIC, ENRICHED_TOPIC)
    )
    return alert_context.start_alert_context(alerts, ticks, folder)


@pytest.mark.parametrize(
    "state, start, table, stored, late",
    [
        (
            "windows",
            vwap.start_window_upsert,
            RAW_TICKS,
            lambda n: make_tick(n, symbol=f"S{n}"),
            make_tick(0, symbol="S0"),
        ),
        (
            "sessions",
            sessions.start_sessions,
            RAW_TICKS,
            lambda n: make_tick(20 * n),
            make_tick(-3 * DAY),
        ),
        (
            "ledger",
            boards.start_run_ledger,
            RUN_UPDATES,
            lambda n: {"deployment_id": n, "run_id": "a"},
            {"deployment_id": 0, "run_id": "a", "tick_count": 1},
        ),
        (
            "context",
            start_context,
            PROCESSED_MESSAGES,
            lambda n: {
                "topic": ALERT_TOPIC,
                "payload": payload(n, symbol=f"S{n}", alert_type="PRICE_SPIKE"),
            },
            {"topic": ENRICHED_TOPIC, "payload": payload(0, symbol="S5")},
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_single_late_row_writes_single_state_row(
    spark, tmp_path, state, start, table, stored, late
):
    source = ManualStream(spark, tmp_path / "feed", table)
    for batch in (map(stored, range(1_500)), [late]):
        await_termination(start(source.add(*batch), f"{tmp_path}/job"))
    files_by_batch = (
        Path(tmp_path, "job", state).glob(f"batch{batch_id}-*/*/*.parquet")
        for batch_id in range(2)
    )
    assert [
        sum(pq.read_metadata(file).num_rows for file in batch_files)
        for batch_files in files_by_batch
    ] == [1_500, 1]
