"""Test the built-in reports on small inputs against hand-calculated results."""

import math

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.samples import (
    DAY,
    after_open,
    day,
    with_arrival_defaults,
    payload,
    make_tick,
    ticks,
    write_table,
)
from tickloom.models.liquidity import compute_liquidity_features
from tickloom.plans import alerts, candles, feeds, market, runs
from tickloom.settings import ENRICHED_TOPIC, PRICE_SPIKE, VOLUME_SPIKE, VWAP_TOPIC
from tickloom.sources.tables import (
    LISTED_SYMBOLS,
    PROCESSED_MESSAGES,
    RAW_TICKS,
    RUN_UPDATES,
    TICK_MESSAGES,
)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on rows given in arrival order, with IDs starting at 1."""
    sectors = {"AAA": "Energy", "BBB": "Energy", "CCC": None}
    write_table(
        tmp_path,
        LISTED_SYMBOLS,
        [{"symbol": symbol, "sector": sector} for symbol, sector in sectors.items()],
    )

    def run_query(query, *rows, table=RAW_TICKS):
        return query(
            spark, write_table(tmp_path, table, with_arrival_defaults(table, rows))
        )

    return run_query


def make_vwap_record(second, vwap, volume, tick_count):
    fields = {
        "window_start": after_open(second).isoformat(),
        "vwap": vwap,
        "high": vwap + 1,
        "low": vwap - 1,
    }
    return {
        "topic": VWAP_TOPIC,
        "payload": payload(
            second, **fields, total_volume=volume, tick_count=tick_count
        ),
    }


def test_candles_roll_up_by_minute_hour_and_day(report):
    result = report(
        candles.candle_rollups,
        make_tick(59, 12, 1),
        make_tick(0, 10, 3),
        make_tick(60, 8, 2),
        make_tick(60, 9, 2),
    )
    overall_metrics = (10, 12, 8, 9, 9.5, 8, 4)
    expected = [
        (60, "AAA", after_open(0), 10, 12, 10, 12, 10.5, 4, 2),
        (60, "AAA", after_open(60), 8, 9, 8, 9, 8.5, 4, 2),
    ]
    assert_same_rows(
        result,
        [
            *expected,
            (3600, "AAA", after_open(-1800), *overall_metrics),
            (DAY, "AAA", after_open(-52_200), *overall_metrics),
        ],
    )


def test_running_vwap_resets_daily(report):
    result = report(
        candles.running_vwap,
        make_tick(0, 5, 0),
        make_tick(1, 10, 1),
        make_tick(2, 14, 3),
        make_tick(3, 1, 4),
        make_tick(DAY, 7, 1),
    )
    expected = [(1, 0, 0, 0), (2, 1, 10, 0), (3, 4, 13, 1), (4, 8, 7, -1), (5, 1, 7, 0)]
    assert_same_rows(result.drop("symbol", "event_ts"), expected)


def test_vwap_fragments_are_volume_weighted_and_reconciled_with_ticks(report):
    trades = [
        {"topic": ENRICHED_TOPIC, "payload": payload(second, volume=2)}
        for second in (1, 2, 11, 31)
    ]
    rows = [
        make_vwap_record(0, 10, 1, 1),
        make_vwap_record(0, 20, 3, 1),
        make_vwap_record(10, 5, 9, 1),
        make_vwap_record(20, 5, 0, 1),
        *trades,
    ]
    merged_df = report(
        candles.vwap_fragment_merge, *rows, table=PROCESSED_MESSAGES
    ).drop("symbol")
    assert_same_rows(
        merged_df,
        [
            (after_open(0), 2, 17.5, 21, 9, 4, 2),
            (after_open(10), 1, 5, 6, 4, 9, 1),
            (after_open(20), 1, 0, 6, 4, 0, 1),
        ],
    )
    discrepancies_df = report(
        candles.vwap_reconciliation, *rows, table=PROCESSED_MESSAGES
    ).drop("symbol")
    expected = [
        (after_open(10), "mismatch", 1, 1, 2, 9),
        (after_open(20), "no_ticks", 0, 1, 0, 0),
        (after_open(30), "no_vwap", 1, 0, 2, 0),
    ]
    assert_same_rows(discrepancies_df, expected)


def test_threshold_sweep_counts_tick_at_every_threshold_met(report):
    result = report(
        alerts.alert_threshold_sweep,
        make_tick(0, 100, 10),
        make_tick(1, 104, 50),
        make_tick(2, "102.96", 42),
    )
    price_counts = [
        (PRICE_SPIKE, 1, 2),
        (PRICE_SPIKE, 2, 1),
        (PRICE_SPIKE, 4, 1),
        (PRICE_SPIKE, 8, 0),
    ]
    volume_counts = [(VOLUME_SPIKE, 3, 2), (VOLUME_SPIKE, 5, 1), (VOLUME_SPIKE, 10, 0)]
    assert_same_rows(
        result.select("alert_type", "threshold", "alert_count"),
        price_counts + volume_counts,
    )


def test_late_tick_causes_live_and_replay_alerts_to_differ(report):
    result = report(
        alerts.alert_order_diff, make_tick(0, 100), make_tick(2, 103), make_tick(1, 103)
    )
    expected = [(2, PRICE_SPIKE, "live"), (3, PRICE_SPIKE, "replay")]
    assert_same_rows(result.select("tick_id", "alert_type", "raised_in"), expected)


def test_ema_tuning_selects_largest_weight_after_volume_level_shift(report):
    result = report(
        alerts.ema_weight_tuning,
        *(make_tick(n, volume=volume) for n, volume in enumerate((0, 100, 200, 200))),
    )
    assert_same_rows(
        result,
        [
            ("AAA", weight, 2, 100 - weight / 2, weight == 50)
            for weight in (2, 5, 10, 20, 50)
        ],
    )


def test_sector_rollup_computes_turnover_share(report):
    trades = [
        make_tick(0, 10, volume, symbol=symbol)
        for symbol, volume in (("AAA", 4), ("BBB", 2), ("CCC", 1), ("NEW", 1))
    ]
    expected = [
        (day(0), "Energy", 2, 2, 6, 60, 0.75),
        (day(0), "Unknown", 2, 2, 2, 20, 0.25),
    ]
    assert_same_rows(report(market.sector_rollup, *trades), expected)


def test_top_movers_excludes_unlisted_symbols_and_breaks_ties_by_symbol(report):
    closes = {"BBB": 110, "AAA": 110, "CCC": 75, "NEW": 500}
    trades = [
        row
        for symbol, close in closes.items()
        for row in (make_tick(0, symbol=symbol), make_tick(1, close, symbol=symbol))
    ]
    result = report(market.top_movers, *trades).select(
        "side", "place", "symbol", "session_return"
    )
    assert_same_rows(
        result,
        [("gainer", 1, "AAA", 10), ("gainer", 2, "BBB", 10), ("loser", 1, "CCC", -25)],
    )


def test_daily_returns_use_previous_trading_day_per_symbol(report):
    result = report(
        market.daily_returns,
        make_tick(0, 100, 10),
        make_tick(4 * DAY, 105, 10),
        make_tick(4 * DAY + 1, 90, 20),
    )
    first_row = (day(0), 100, 10, None, None, None, 100, None)
    second_row = (day(4), 90, 30, 100, 5, -10, 95, 3)
    assert_same_rows(result.drop("symbol"), [first_row, second_row])


def test_quotes_are_weighted_by_duration_capped_at_ten_seconds(report):
    quotes = [
        make_tick(0, 999),
        make_tick(0, 100, bid=99, ask=101),
        make_tick(5, 110),
        make_tick(60, 120, bid=100, ask=100),
    ]
    assert_same_rows(
        report(market.time_weighted_quotes, *quotes),
        [(day(0), "AAA", 25_000_000, 112, 200 / 3)],
    )


def test_beta_is_two_when_returns_are_twice_the_market(report):
    prices_by_symbol = {"AAA": (100, "100.5"), "BBB": (100, "101.0025")}
    trades = [
        make_tick(10 * bar, prices[bar % 2], symbol=symbol)
        for symbol, prices in prices_by_symbol.items()
        for bar in range(21)
    ]
    assert_same_rows(
        report(market.market_beta, *trades),
        [("AAA", 20, 0.5, 1.0), ("BBB", 20, 2.0, 1.0)],
    )


def test_lateness_uses_max_event_time_across_symbols(report):
    result = report(
        feeds.late_tick_report,
        make_tick(18, symbol="BBB"),
        make_tick(13),
        make_tick(11),
        make_tick(9),
        make_tick(18),
    )
    assert_same_rows(
        result.drop("trade_date"),
        [("AAA", 4, 3, 2, 1, 9_000_000), ("BBB", 1, 0, 0, 0, 0)],
    )


def test_schema_drift_flags_each_new_field_and_type_pair(report):
    messages = (
        (0, '{"price": 1}'),
        (DAY, '{"price": 2, "x": {"y": 1}}'),
        (DAY, '{"price": 3, "price": "3"}'),
        (0, "["),
    )
    rows = (
        {"payload": text, "received_at": after_open(second)}
        for second, text in messages
    )
    expected = [
        (day(0), "price", "number", 1, True, True),
        (day(1), "price", "number", 1, True, False),
        (day(1), "price", "string", 1, True, True),
        (day(1), "x", "object", 1, False, True),
    ]
    assert_same_rows(
        report(feeds.message_schema_drift, *rows, table=TICK_MESSAGES), expected
    )


def test_runs_are_counted_by_latest_state(report):
    def make_update(run_id, second, state, **fields):
        return {
            "deployment_id": 1,
            "run_id": run_id,
            "updated_at": after_open(second),
            "run_state": state,
            **fields,
        }

    first_run_updates = [
        make_update("a", 0, "STARTING"),
        make_update("a", 2.5, "RUNNING", tick_count=7),
        make_update("a", 9, "COMPLETED"),
    ]
    other_updates = [
        make_update("b", 20, "COMPLETED", tick_count=1, etl_run_id="FAILED_TO_START"),
        make_update("c", 30, None),
    ]
    expected = [
        (day(0), "COMPLETED", 2, 1, 8, 1, 2.5),
        (day(0), "IDLE", 1, 1, 0, 0, None),
    ]
    assert_same_rows(
        report(
            runs.run_outcomes, *first_run_updates, *other_updates, table=RUN_UPDATES
        ),
        expected,
    )


def test_liquidity_features_average_log_values_over_valid_quotes(spark):
    valid_quotes = [make_tick(volume=9, bid=99, ask=101)] * 2 + [
        make_tick(volume=99, bid=100, ask=100)
    ] * 3
    ((*_, activity, size, spread),) = collect_rows(
        compute_liquidity_features(
            ticks(spark, *valid_quotes, make_tick(bid=101, ask=99), make_tick())
        )
    )
    assert (activity, size, spread) == pytest.approx(
        (math.log(5), 1.6 * math.log(10), 0.4 * math.log(201))
    )
