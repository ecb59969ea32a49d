"""Per-batch output of the streaming jobs. Each batch restarts the job from its checkpoint."""

import json
from functools import partial
from pathlib import Path

import pytest

from tests.comparing import collect_rows, fetch_sql_rows
from tests.harness import settings
from tests.samples import (
    DAY,
    ManualStream,
    after_open,
    day,
    make_df,
    payload,
    make_tick,
)
from tickloom.plans.statements import render_statement
from tickloom.plans.streams import stream_vwap_10s
from tickloom.settings import ALERT_TOPIC, ENRICHED_TOPIC, VWAP_TOPIC, Thresholds
from tickloom.sinks.quarantine import read_quarantine
from tickloom.sources.landing import QUARANTINE_FOLDER, LandingZone
from tickloom.sources.replay import BATCHES_SETTING
from tickloom.sources.tables import (
    PRICE_STATE,
    PROCESSED_MESSAGES,
    RAW_TICKS,
    TICK_MESSAGES,
)
from tickloom.sources.topics import open_topic
from tickloom.streaming import alert_context, boards, landing, sessions, vwap
from tickloom.streaming.processor import ResultTopics, start_enrichment, start_processor
from tickloom.streaming.runner import await_termination

# Aggregates and on-time tick count for each window closed by the final watermark.
CLOSED_WINDOWS_SQL = """
    WITH arrivals AS (
        SELECT symbol, make_timestamp(bar * 10000000) AS window_start,
               max(event_us) OVER (ORDER BY received_at, tick_id) < bar * 10000000 + 15000000 AS on_time
        FROM usable_ticks
    )
    SELECT w.*, count(*) FILTER (on_time)
    FROM vwap_windows w JOIN arrivals USING (symbol, window_start)
    WHERE window_end + INTERVAL 5 SECOND <= (SELECT max(event_ts) FROM usable_ticks)
    GROUP BY ALL
"""


@pytest.fixture
def job(spark, tmp_path):
    """Return a factory that takes a table and a start function and builds a single-batch job runner."""

    def make_runner(table, start_job):
        source = ManualStream(spark, tmp_path / "feed", table)
        return lambda *rows: await_termination(
            start_job(source.add(*rows), str(tmp_path / "job"))
        )

    return make_runner


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


def read_published_payloads(topic):
    return [
        json.loads(text)
        for _, text in sorted(collect_rows(topic.read(), "received_at", "payload"))
    ]


def test_processor_fans_out_and_keeps_state_across_batches(spark, job, folder):
    topics = ResultTopics.below(spark, str(folder / "topics"))
    run_batch = job(
        TICK_MESSAGES,
        partial(start_processor, topics=topics, thresholds=Thresholds(0.01, 3)),
    )
    run_batch({"payload": payload(5)}, {"payload": payload(25)})
    run_batch({"payload": "{"})
    run_batch({"payload": payload(4, price=101, volume=300)})

    assert [
        record["mid_price"] for record in read_published_payloads(topics.enriched)
    ] == [100, 100, 101]
    assert collect_rows(
        read_quarantine(folder / "job/quarantine"), "reject_reason"
    ) == [("malformed",)]
    *first_windows, revision = read_published_payloads(topics.vwap)
    assert [window["window_start"] for window in first_windows] == [
        after_open(0).isoformat(),
        after_open(20).isoformat(),
    ]
    assert revision == {
        "symbol": "AAA",
        "window_start": after_open(0).isoformat(),
        "window_end": after_open(10).isoformat(),
        **{
            "vwap": 100.75,
            "high": 101,
            "low": 100,
            "total_volume": 400,
            "tick_count": 2,
        },
        "record_type": "10s_vwap",
        "timestamp": after_open(5).isoformat(),
        "window_revision": 2,
    }
    common_fields = {
        "symbol": "AAA",
        "timestamp": after_open(4).isoformat(),
        "severity": "MEDIUM",
    }
    price_fields = {
        "threshold": 1,
        "prev_price": 100,
        "curr_price": 101,
        "pct_change": 1,
    }
    volume_fields = {
        "threshold": 3,
        "curr_volume": 300,
        "avg_volume": 100,
        "volume_ratio": 3,
    }
    assert read_published_payloads(topics.alerts) == [
        {"alert_type": "PRICE_SPIKE", **common_fields, **price_fields},
        {"alert_type": "VOLUME_SPIKE", **common_fields, **volume_fields},
    ]


def test_two_jobs_can_publish_to_one_topic(spark, tmp_path):
    topic = open_topic(spark, str(tmp_path / "enriched"))
    for source in ("east", "west"):
        stream = ManualStream(spark, tmp_path / source, TICK_MESSAGES).add(
            {"payload": payload(source=source)}
        )
        await_termination(
            start_enrichment(stream, str(tmp_path / f"{source}-job"), topic)
        )
    assert [record["source"] for record in read_published_payloads(topic)] == [
        "east",
        "west",
    ]


def test_window_is_emitted_once_after_watermark_passes(spark, job, root):
    run_batch = job(RAW_TICKS, vwap.start_closed_windows)

    def collect_closed_windows():
        return collect_rows(
            vwap.read_closed_windows(spark, root),
            "symbol",
            "window_start",
            "tick_count",
        )

    run_batch(make_tick(1), make_tick(14.9, symbol="BBB"))
    assert collect_closed_windows() == []
    run_batch(make_tick(2), make_tick(15, symbol="BBB"))
    assert collect_closed_windows() == [("AAA", after_open(0), 2)]
    run_batch(make_tick(3), make_tick(4), make_tick(16))
    assert collect_closed_windows() == [("AAA", after_open(0), 2)]
    assert sorted(collect_rows(vwap.read_late_counts(spark, root))) == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]
    assert vwap.late_ticks_dropped(spark, root) == 2
    assert (
        collect_rows(spark.read.parquet(f"{root}/open/batch2-*"), "window_start")
        == [(after_open(10),)] * 2
    )


@pytest.mark.parametrize("batches", ["1", "4"])
def test_closed_windows_drop_only_late_ticks(spark, awkward_dir, batches):
    with settings(spark, {BATCHES_SETTING: batches}):
        rows = collect_rows(stream_vwap_10s(spark, awkward_dir))
    emitted = {row[:2]: row for row in rows}
    assert len(emitted) == len(rows)
    for *full_window, on_time_count in fetch_sql_rows(
        render_statement(CLOSED_WINDOWS_SQL), awkward_dir
    ):
        window = emitted.pop(tuple(full_window[:2]), None)
        assert on_time_count <= (window[-1] if window else 0) <= full_window[-1]
        assert on_time_count < full_window[-1] or window == tuple(full_window)
    assert emitted == {}


def test_stale_tick_does_not_overwrite_newer_price(spark, job, root):
    initial_df = make_df(
        spark,
        PRICE_STATE.schema,
        [
            ("AAA", 1, after_open(5)),
            ("BBB", 2, after_open(5)),
            ("CCC", 3, after_open(5)),
        ],
    )
    run_batch = job(RAW_TICKS, partial(boards.start_price_upsert, initial=initial_df))
    run_batch(
        make_tick(5, 10), make_tick(4, 20, symbol="BBB"), make_tick(0, 40, symbol="NEW")
    )
    run_batch(make_tick(4, 99))
    prices = dict(collect_rows(boards.read_prices(spark, root), "symbol", "last_price"))
    assert prices == {"AAA": 10, "BBB": 2, "CCC": 3, "NEW": 40}


def test_late_tick_merges_sessions_across_midnight(spark, job, root):
    midnight = 9.5 * 3600
    run_batch = job(RAW_TICKS, sessions.start_sessions)
    run_batch(
        make_tick(midnight - 5), make_tick(midnight + 15), make_tick(midnight + 25.5)
    )
    assert sessions.read_sessions(spark, root).count() == 3
    run_batch(make_tick(midnight + 5))
    assert sorted(collect_rows(sessions.read_sessions(spark, root))) == [
        ("AAA", after_open(midnight - 5), after_open(midnight + 15), 3, 300, None),
        (
            "AAA",
            after_open(midnight + 25.5),
            after_open(midnight + 25.5),
            1,
            100,
            10_500_000,
        ),
    ]


def test_alert_context_includes_earlier_and_late_arriving_ticks(spark, job, root):
    def start_job(records, job_root):
        alerts, ticks = (
            records.filter(records.topic == topic)
            for topic in (ALERT_TOPIC, ENRICHED_TOPIC)
        )
        return alert_context.start_alert_context(alerts, ticks, job_root)

    def make_trade(second, price):
        return {"topic": ENRICHED_TOPIC, "payload": payload(second, price=price)}

    run_batch = job(PROCESSED_MESSAGES, start_job)
    run_batch(make_trade(1_794.9, 1), make_trade(1_795, 2))
    run_batch(
        {"topic": ALERT_TOPIC, "payload": payload(1_805, alert_type="PRICE_SPIKE")}
    )
    run_batch(
        {**make_trade(1_799, 3), "received_at": after_open(9 * DAY)},
        make_trade(1_805.1, 4),
    )
    context_df = alert_context.read_alert_context(spark, root)
    assert collect_rows(context_df, "tick_count", "low_price", "high_price") == [
        (2, 2, 3)
    ]


def test_landing_rolls_files_partitions_by_event_date_and_quarantines(
    spark, job, root, caplog
):
    run_batch = job(
        PROCESSED_MESSAGES,
        partial(landing.start_landing, records_per_file=2, interval_seconds=None),
    )
    evening_payload = payload(
        timestamp="2025-03-03T23:00:00-05:00", note="a\nb"
    ).replace(", ", ",\n")
    first_record = {
        "record_id": 1,
        "received_at": after_open(0),
        "topic": ALERT_TOPIC,
        "payload": evening_payload,
    }
    run_batch(*({**first_record, "record_id": record_id} for record_id in (1, 1, 2, 3)))
    run_batch(
        first_record,
        {"topic": ALERT_TOPIC, "payload": "{}"},
        {"topic": "other", "payload": evening_payload},
    )
    run_batch(first_record)

    zone = LandingZone(spark, root)
    assert list(zone.sizes()) == [day(1)]
    lines_per_file = [
        file.read_text().splitlines()
        for file in Path(root).glob("alerts/date=2025-03-04/*.json")
    ]
    assert sorted(map(len, lines_per_file)) == [1, 2]
    assert all(
        json.loads(line) == json.loads(evening_payload)
        for lines in lines_per_file
        for line in lines
    )
    ((quarantined_json,),) = collect_rows(zone.read(QUARANTINE_FOLDER), "payload")
    assert (
        json.loads(quarantined_json).items()
        >= {"reject_reason": "bad_timestamp", "payload": "{}"}.items()
    )
    assert "1 records quarantined" in caplog.text


def test_strict_landing_keeps_failed_topic_stopped_while_others_continue(
    spark, job, root, caplog
):
    run_batch = job(
        PROCESSED_MESSAGES, partial(landing.start_strict_landing, interval_seconds=None)
    )
    run_batch(*({"topic": ALERT_TOPIC, "payload": text} for text in ("{}", "[]", "{}")))
    run_batch(
        *({"topic": topic, "payload": "{}"} for topic in (ALERT_TOPIC, VWAP_TOPIC))
    )
    status = sorted(collect_rows(landing.read_strict_landing_status(spark, root)))
    assert status == [(ALERT_TOPIC, 1, 2, "[]", 3), (VWAP_TOPIC, 1, None, None, 0)]
    assert "topic alerts is stopped at record 2" in caplog.text


def test_resuming_with_different_window_duration_raises(spark, tmp_path, root):
    stream = ManualStream(spark, tmp_path / "feed", RAW_TICKS).stream
    await_termination(vwap.start_window_upsert(stream, root, seconds=10))
    with pytest.raises(ValueError, match="was built with"):
        vwap.start_window_upsert(stream, root, seconds=60)


def test_job_with_trigger_interval_keeps_running(spark, tmp_path, root):
    source = ManualStream(spark, tmp_path / "feed", RAW_TICKS)
    query = vwap.start_window_upsert(source.stream, root, interval_seconds=0.2)
    try:
        for count in (1, 2):
            source.add(make_tick())
            query.processAllAvailable()
            assert collect_rows(vwap.read_windows(spark, root), "tick_count") == [
                (count,)
            ]
    finally:
        query.stop()
