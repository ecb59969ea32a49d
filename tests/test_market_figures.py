"""Tests for VWAP, alerts, daily metrics and run reports against hand-computed results."""

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.samples import (
    DAY,
    after_open,
    make_df,
    make_tick_messages,
    payload,
    make_tick,
    ticks,
)
from tickloom.jobs.requests import close_runs, open_runs
from tickloom.operators import alerts, candles, daily, facts, prices, runs
from tickloom.operators.bars import build_forward_filled_bars
from tickloom.operators.decode import decode_records
from tickloom.operators.execution import asof_join_vwap
from tickloom.settings import ENRICHED_TOPIC, PRICE_SPIKE, VOLUME_SPIKE, Thresholds
from tickloom.sources.tables import RUN_REQUESTS, RUN_UPDATES


def make_tick_series(symbol, *trades):
    """Build one tick per second for a symbol from ``(price, volume)`` pairs."""
    return [
        make_tick(second, *trade, symbol=symbol) for second, trade in enumerate(trades)
    ]


def test_vwap_windows_are_start_inclusive_and_include_late_ticks(spark):
    ticks_df = ticks(
        spark, make_tick(0, 100, 10), make_tick(10, 50, 0), make_tick(9.999999, 101, 30)
    )
    expected = [
        ("AAA", after_open(0), after_open(10), 100.75, 101, 100, 40, 2),
        ("AAA", after_open(10), after_open(20), 0, 50, 50, 0, 1),
    ]
    assert_same_rows(candles.compute_windowed_vwap(ticks_df), expected)


def test_vwap_rounds_half_up(spark):
    ticks_df = ticks(spark, make_tick(0, 1.0001, 1), make_tick(3_000, 1.0002, 1))
    assert collect_rows(
        candles.compute_windowed_vwap(ticks_df, seconds=DAY), "vwap"
    ) == [(1.0002,)]


def test_out_of_order_ticks_split_window_into_fragments(spark):
    fragments_df = candles.build_arrival_fragments(
        ticks(spark, make_tick(4), make_tick(5), make_tick(12), make_tick(6))
    )
    expected = [(1, after_open(0), 2), (2, after_open(10), 1), (3, after_open(0), 1)]
    assert_same_rows(
        fragments_df.select("fragment_no", "window_start", "tick_count"), expected
    )


def test_sliding_window_duration_must_be_multiple_of_slide(spark):
    with pytest.raises(ValueError):
        candles.explode_sliding_windows(ticks(spark, make_tick()), 60, 7)


def test_asof_join_never_matches_tick_to_its_own_window(spark):
    ticks_df = ticks(
        spark, make_tick(9, 100), make_tick(10, 101, 0), make_tick(DAY, 99)
    )
    joined_df = asof_join_vwap(ticks_df).select(
        "tick_id", "window_end", "deviation_bps"
    )
    assert_same_rows(
        joined_df,
        [(1, None, None), (2, after_open(10), 100), (3, after_open(10), -100)],
    )


def test_bars_are_forward_filled_only_up_to_limit(spark):
    bars_df = build_forward_filled_bars(
        ticks(spark, make_tick(1, 5), make_tick(25, 6), make_tick(100, 7)),
        carry_seconds=20,
    )
    ages_by_bar = {(0, 5): (0, 10), (20, 6): (0, 10, 20), (100, 7): (0, 10, 20)}
    expected = [
        (after_open(start + age), price, age)
        for (start, price), ages in ages_by_bar.items()
        for age in ages
    ]
    assert_same_rows(
        bars_df.select("window_start", "close_price", "stale_seconds"), expected
    )


def test_price_thresholds_are_exact_and_inclusive(spark):
    spike_cases = {
        "at": (100, 102),
        "twice": (100, 104),
        "drop": (100, 97),
        "odd": (0.35, 0.357),
    }
    no_spike_cases = {"under": (100, 101.9999), "from zero": (0, 5)}
    rows = [
        row
        for symbol, (old, new) in (spike_cases | no_spike_cases).items()
        for row in make_tick_series(symbol, (old, 1), (new, 1))
    ]
    spikes_df = alerts.detect_price_spikes(ticks(spark, *rows)).select(
        "symbol", "pct_change", "severity"
    )
    expected = [
        ("at", 2, "MEDIUM"),
        ("twice", 4, "HIGH"),
        ("drop", 3, "MEDIUM"),
        ("odd", 2, "MEDIUM"),
    ]
    assert_same_rows(spikes_df, expected)


@pytest.mark.parametrize(
    ("multiple", "expected"),
    [
        (5, [("at", 100, 5)]),
        (3, [("at", 100, 5), ("under", 100, 4.99), ("late start", 200, 4.5)]),
    ],
)
def test_volume_is_compared_with_prior_average(spark, multiple, expected):
    volumes_by_symbol = {
        "at": (100, 500),
        "under": (100, 499),
        "late start": (0, 200, 900),
    }
    rows = [
        row
        for symbol, volumes in volumes_by_symbol.items()
        for row in make_tick_series(symbol, *((1, volume) for volume in volumes))
    ]
    spikes_df = alerts.detect_volume_spikes(
        ticks(spark, *rows), Thresholds(volume_multiple=multiple)
    )
    assert_same_rows(spikes_df.select("symbol", "avg_volume", "volume_ratio"), expected)


def test_single_tick_can_raise_both_alerts_with_type_specific_fields(spark):
    alerts_df = alerts.detect_alerts(
        ticks(spark, *make_tick_series("AAA", (100, 100), (104, 500)))
    )
    assert collect_rows(alerts_df, "alert_type", *alerts.ALERT_DETAILS) == [
        (PRICE_SPIKE, "HIGH", 2, 100, 104, 4, None, None, None),
        (VOLUME_SPIKE, "MEDIUM", 5, None, None, None, 500, 100, 5),
    ]


@pytest.mark.parametrize(
    "bad", [{"price_move": 0}, {"volume_multiple": -1}, {"average_weight": 1}]
)
def test_invalid_thresholds_are_rejected(bad):
    with pytest.raises(ValueError):
        Thresholds(**bad)


def test_daily_summary_uses_event_time_not_row_order(spark):
    payloads = [
        payload(second, price=price)
        for second, price in ((3, 11), (1, 12), (0, 10), (2, 9))
    ]
    records_df = decode_records(
        make_tick_messages(spark, *payloads, payload(symbol="NIL", price=0)),
        ENRICHED_TOPIC,
    )
    summary_df = facts.build_daily_summary(
        facts.compute_summary_totals(facts.tick_facts(records_df))
    )
    assert_same_rows(
        summary_df.select(
            "open_price",
            "close_price",
            "price_range",
            "price_range_pct",
            "session_return",
        ),
        [(10, 11, 3, 30, 10), (0, 0, 0, None, None)],
    )


def test_trough_is_first_tick_at_max_drawdown(spark):
    ticks_df = ticks(spark, *make_tick_series("AAA", (10, 1), (9, 1), (30, 1), (27, 1)))
    assert_same_rows(
        daily.compute_risk_metrics(ticks_df).select("max_drawdown_pct", "trough_ts"),
        [(10, after_open(1))],
    )


def test_latest_quote_may_be_older_than_latest_trade(spark):
    latest_df = prices.latest_prices(
        ticks(spark, make_tick(5, 7, bid=6), make_tick(1, 3, bid=2, ask=4))
    )
    assert collect_rows(latest_df) == [
        ("AAA", 1, after_open(5), 7, 2, 4, after_open(1))
    ]


def test_run_status_uses_latest_value_of_each_attribute(spark):
    updates = [
        {
            "run_id": "a",
            "run_state": "STARTING",
            "total_ticks": 0,
            "started_at": after_open(-0.05).isoformat(),
        },
        {"run_id": "a", "run_state": "FAILED"},
        {"run_id": "b", "tick_count": 34},
    ]
    rows = [
        {"update_id": n, "deployment_id": 1, "updated_at": after_open(n), **row}
        for n, row in enumerate(updates)
    ]
    report_df = runs.build_status_report(make_df(spark, RUN_UPDATES.schema, rows))
    assert_same_rows(
        report_df.select(
            "run_id", "run_state", "progress_pct", "elapsed_seconds", "is_current"
        ),
        [("a", "FAILED", 0, 2.1, False), ("b", "IDLE", 56.7, None, True)],
    )


def test_requests_produce_run_records_and_pending_builds(spark, tmp_path):
    requests = [
        ("START", "a"),
        ("START", "x"),
        ("STOP", ""),
        ("START", "b"),
        ("COMPLETE", ""),
    ]
    rows = [
        (n, 1, after_open(n), request_type, f'{{"run_id": "{run_id}"}}')
        for n, (request_type, run_id) in enumerate(requests)
    ]
    requests_df = make_df(spark, RUN_REQUESTS.schema, rows * 2)
    decisions_df = open_runs(requests_df, f"{tmp_path}/starts")
    close_runs(requests_df, f"{tmp_path}/ends")

    def read_sorted_rows(table, *columns):
        return sorted(collect_rows(spark.read.parquet(f"{tmp_path}/{table}"), *columns))

    assert_same_rows(
        decisions_df.select("run_id", "blocking_run_id"),
        [("a", None), ("x", "a"), ("b", None)],
    )
    opened_runs = read_sorted_rows(
        "starts/run_records", "run_id", "run_state", "tick_count"
    )
    assert opened_runs == [("a", "STARTING", 0), ("b", "STARTING", 0)]
    closed_runs = read_sorted_rows(
        "ends/run_records", "run_id", "run_state", "etl_run_id"
    )
    assert closed_runs == [("a", "STOPPED", "SKIPPED"), ("b", "COMPLETED", None)]
    assert read_sorted_rows("ends/builds_due") == [(1, after_open(0).date())]
