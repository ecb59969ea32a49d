"""Tests that approximate queries match exact results within their stated error bounds."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from tests.comparing import collect_rows, fetch_sql_rows
from tests.samples import DAY, make_tick, ticks
from tickloom.jobs.activity import read_activity, store_daily_sketches
from tickloom.plans import feeds, market
from tickloom.plans.statements import render_statement


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch_exact_rows(statement, data_dir):
    return fetch_sql_rows(render_statement(statement), data_dir)


def is_near_quantile(estimate, values, quantile, rank_error):
    sorted_values, size = sorted(values), len(values)
    ranks = (
        math.floor((quantile - rank_error) * size),
        math.ceil((quantile + rank_error) * size) + 1,
    )
    low, high = (sorted_values[min(max(rank, 1), size) - 1] for rank in ranks)
    return low - 1e-6 <= estimate <= high + 1e-6


def test_spread_quantiles(spark, data_dir):
    statement = """SELECT symbol, list((ask - bid)::DOUBLE / (ask + bid)::DOUBLE * 20000)
                   FROM usable_ticks WHERE bid > 0 AND ask >= bid GROUP BY symbol"""
    spreads = dict(fetch_exact_rows(statement, data_dir))
    results = collect_rows(market.approx_spread_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in results) == sorted(
        (key, len(spreads[key])) for key in spreads
    )
    for symbol, _, *estimates in results:
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99)):
            assert is_near_quantile(estimate, spreads[symbol], quantile, 0.005)


def test_ingest_latency(spark, data_dir):
    statement = """SELECT trade_date, coalesce(text_field(source), 'unknown'),
                          list(epoch_us(instant_field(ingested_at)) - epoch_us(ts))
                   FROM tick_records WHERE instant_field(ingested_at) IS NOT NULL GROUP BY ALL"""
    latencies = {row[:2]: row[2] for row in fetch_exact_rows(statement, data_dir)}
    results = collect_rows(feeds.approx_ingest_latency(spark, data_dir))
    assert sorted(row[:2] for row in results) == sorted(latencies)
    for date, source, *stats, p50, p99 in results:
        exact_latencies = latencies[date, source]
        assert stats == [
            len(exact_latencies),
            sum(latency > 5_000_000 for latency in exact_latencies),
            max(exact_latencies),
        ]
        assert is_near_quantile(p50, exact_latencies, 0.5, 0.002) and is_near_quantile(
            p99, exact_latencies, 0.99, 0.002
        )


def test_distinct_activity(spark, data_dir):
    trades_by_period = defaultdict(list)
    statement = (
        "SELECT trade_date, symbol, units::BIGINT, event_us, volume FROM usable_ticks"
    )
    for date, *trade in fetch_exact_rows(statement, data_dir):
        trades_by_period["day", date].append(tuple(trade))
        trades_by_period["week", date - dt.timedelta(date.weekday())].append(
            tuple(trade)
        )
    results = collect_rows(market.approx_distinct_activity(spark, data_dir))
    assert sorted(row[:2] for row in results) == sorted(trades_by_period)
    for grain, start, tick_count, *estimates in results:
        trades = trades_by_period[grain, start]
        price_levels = {(symbol, units // 100) for symbol, units, _, _ in trades}
        assert tick_count == len(trades)
        assert estimates == pytest.approx(
            [len(set(trades)), len(price_levels)], rel=0.05, abs=2
        )


def test_weekly_counts_merge_incrementally_stored_daily_sketches(spark, tmp_path):
    for trades in (
        [make_tick(0, 1), make_tick(1, 2)],
        [make_tick(DAY, 9)],
        [make_tick(DAY, 2.001)] * 2,
    ):
        store_daily_sketches(ticks(spark, *trades), str(tmp_path))
    weekly_df = read_activity(spark, str(tmp_path)).filter("grain = 'week'")
    assert collect_rows(weekly_df, "tick_count", "distinct_trades", "price_levels") == [
        (4, 3, 2)
    ]


def test_heavy_hitter_symbols(spark, data_dir):
    statement = """SELECT make_timestamp(epoch_us(received_at))::DATE, symbol
                   FROM raw_ticks WHERE symbol IS NOT NULL"""
    arrivals = fetch_exact_rows(statement, data_dir)
    daily_totals = Counter(date for date, _ in arrivals)
    exact_counts = {
        (*key, count, daily_totals[key[0]]) for key, count in Counter(arrivals).items()
    }
    heavy_hitters = [row for row in exact_counts if 50 * row[2] >= row[3]]
    assert sorted(collect_rows(feeds.approx_heavy_symbols(spark, data_dir))) == sorted(
        heavy_hitters
    )
