"""Tests for feed run status, backlog replay and service uptime."""

from types import SimpleNamespace

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.harness import InjectedCrash
from tests.samples import (
    after_open,
    make_df,
    with_arrival_defaults,
    make_listed_symbols,
    make_tick_messages,
    payload,
    make_tick,
    ticks,
)
from tickloom.jobs.feed import run_feed
from tickloom.jobs.full_run import RunJournal, get_run_progress, run_to_curated
from tickloom.operators.uptime import uptime_by_service
from tickloom.settings import ALERT_TOPIC, ENRICHED_TOPIC
from tickloom.sources.landing import LandingZone
from tickloom.sources.replay import Backlog, build_arrival_filters
from tickloom.sources.tables import PRICE_STATE, RUN_UPDATES
from tickloom.sources.topics import open_topic
from tickloom.storage import unique_name


def read_feed_status(folder):
    record, prices_df = get_run_progress(folder.spark, str(folder))
    return (
        record["run_state"],
        record.get("progress_pct"),
        record.get("published_count"),
        dict(collect_rows(prices_df)),
    )


def run_sample_feed(folder, topic, on_progress=lambda: None):
    """Run four batches: a valid tick, an invalid tick, a tick older than its symbol's stored price, and no ticks."""
    ticks_df = ticks(
        folder.spark,
        make_tick(5, 101),
        make_tick(price=-1),
        make_tick(1, 7, symbol="BBB"),
    )
    stored_prices_df = make_df(
        folder.spark, PRICE_STATE.schema, [("BBB", 50, after_open(2))]
    )
    return run_feed(
        ticks_df,
        stored_prices_df,
        topic,
        str(folder),
        [after_open(2), after_open(3), after_open(4)],
        on_progress,
    )


def test_progress_advances_only_for_batches_that_publish(spark, folder):
    statuses = [read_feed_status(folder)]
    run_sample_feed(
        folder,
        open_topic(spark, str(folder / "raw")),
        lambda: statuses.append(read_feed_status(folder)),
    )
    prices = {"AAA": 101, "BBB": 50}
    assert statuses == [
        ("IDLE", None, None, {}),
        ("STARTING", 0, 0, {"BBB": 50}),
        *[("RUNNING", 25, 1, prices)] * 2,
        *[("RUNNING", 75, 2, prices)] * 2,
        ("COMPLETED", 75, 2, prices),
    ]


def test_no_batch_starts_after_stop(spark, folder):
    topic = open_topic(spark, str(folder / "raw"))
    run_store = RunJournal(spark, str(folder))
    run_sample_feed(
        folder, topic, lambda: run_store.current()["tick_count"] and run_store.stop()
    )
    assert (
        read_feed_status(folder)[:3] == ("STOPPED", 25, 1) and topic.read().count() == 1
    )


def test_unacknowledged_batch_commits_no_progress_or_prices(folder):
    def fail_publish(*args, **kwargs):
        raise InjectedCrash

    with pytest.raises(InjectedCrash):
        run_sample_feed(folder, SimpleNamespace(publish=fail_publish))
    assert read_feed_status(folder) == ("FAILED", 0, 0, {"BBB": 50})


@pytest.mark.parametrize(
    "bounds", [[after_open(2), after_open(1)], [after_open(1).replace(tzinfo=None)]]
)
def test_unsorted_or_timezone_naive_bounds_are_rejected(bounds):
    with pytest.raises(ValueError):
        build_arrival_filters(bounds)


def test_stop_during_empty_batch_keeps_landed_records_and_defers_remaining_batches(
    spark, folder
):
    backlog = Backlog.cut_at(
        make_tick_messages(spark, payload(price=100), payload(price=110)),
        [after_open(1.5), after_open(2)],
    )
    zone = LandingZone(spark, str(folder / "landing"))
    database = f"trial_{unique_name()}"
    started_batch_ids = []

    def stop_on_second_batch(batch_id):
        started_batch_ids.append(batch_id)
        if batch_id == 1:
            RunJournal(spark, str(folder)).stop()

    def run_pipeline():
        record = run_to_curated(
            spark,
            backlog.play,
            make_listed_symbols(spark),
            str(folder),
            database,
            on_batch=stop_on_second_batch,
        )
        return (
            record["run_state"],
            zone.read(ENRICHED_TOPIC).count(),
            zone.read(ALERT_TOPIC).count(),
        )

    assert [run_pipeline(), run_pipeline()] == [("STOPPED", 1, 0), ("COMPLETED", 2, 1)]
    assert started_batch_ids == [0, 1, 2]


def test_failed_start_leaves_services_running_until_explicitly_stopped(spark):
    updates = [
        (0, "STARTING", None),
        (10, "FAILED", None),
        (30, None, ["broker", None, "other"]),
        (60, "STARTING", ["broker"]),
        (100, "COMPLETED", []),
    ]
    fields = ("updated_at", "run_state", "stopped_services")
    rows = [
        {"deployment_id": 1, **dict(zip(fields, (after_open(second), *rest)))}
        for second, *rest in updates
    ]
    rows = with_arrival_defaults(
        RUN_UPDATES, [*rows, {"deployment_id": 2, "updated_at": after_open(150)}]
    )
    uptime_df = uptime_by_service(
        make_df(spark, RUN_UPDATES.schema, rows * 2), ["broker", "lander"]
    )
    never_started_rows = [
        (2, service, 0, 0, 0, False) for service in ("broker", "lander")
    ]
    assert_same_rows(
        uptime_df,
        [
            (1, "broker", 2, 30e6, 20e6, False),
            (1, "lander", 1, 150e6, 100e6, True),
            *never_started_rows,
        ],
    )
