"""Tests for bad prints, best quotes and order flow against hand-computed and brute-force results."""

from random import Random

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.samples import DAY, day, make_tick, ticks
from tickloom.jobs.cleaning import clean_ticks
from tickloom.operators.bad_prints import classify_prints
from tickloom.operators.best_quotes import consolidate_quotes
from tickloom.operators.order_flow import compute_trading_costs, with_trade_sides
from tickloom.operators.timeline import Timeline
from tickloom.storage import materialize


def collect_in_tick_order(df, *columns):
    return collect_rows(df.orderBy("tick_id"), *columns)


def test_quarantines_isolated_outlier_and_keeps_sustained_price_jump(spark, folder):
    prices = [100] * 6 + [102] + [100] * 6 + [0] + [110] * 7
    raw_df = ticks(
        spark,
        *(make_tick(second, price) for second, price in enumerate(prices)),
        make_tick(symbol=None)
    )
    for _ in range(2):
        clean_ticks(raw_df, str(folder), "monday")

    rejected_df = spark.read.parquet(str(folder / "quarantine"))
    assert collect_in_tick_order(rejected_df, "tick_id", "reject_reason") == [
        (7, "off_market"),
        (14, "zero_price"),
        (22, "unusable"),
    ]
    expected = [
        (*row, day(0))
        for row in collect_rows(raw_df.filter("tick_id NOT IN (7, 14, 22)"))
    ]
    assert_same_rows(spark.read.parquet(str(folder / "clean")), expected)


def test_outlier_detection_requires_two_neighbours_on_same_date(spark):
    classified_df = classify_prints(
        ticks(spark, make_tick(0, 100), make_tick(1, "200.0001"), make_tick(DAY, 100))
    )
    assert collect_in_tick_order(classified_df, "median_price", "verdict") == [
        (150.00005, "kept"),
        (150.00005, "kept"),
        (100, "kept"),
    ]


@pytest.mark.parametrize("slices", [1, 4, 40])
def test_centred_windows_span_slices_of_any_size(spark, slices):
    df = spark.range(120).selectExpr("id", "id % 2 AS key")
    result_df = Timeline.fit(df, ["key"], ["id"], slices).around(df, "nearby", "id", 4)
    expected = [
        (n, [neighbour for neighbour in range(n - 8, n + 9, 2) if 0 <= neighbour < 120])
        for n in range(120)
    ]
    assert_same_rows(result_df.select("id", "nearby"), expected)


def test_centred_window_reuses_shuffle_exchange(spark):
    df = materialize(spark.range(400).selectExpr("id", "id % 2 AS key"), "numbers")
    result_df = Timeline.fit(df, ["key"], ["id"], slices=8).around(
        df, "nearby", "id", 2
    )
    result_df.collect()
    assert "ReusedExchange" in result_df._jdf.queryExecution().executedPlan().toString()


def test_quotes_stay_active_until_replaced_or_stale_and_latest_wins_ties(spark):
    quotes = [
        (0, "a", 10, 12),
        (1, "b", 10, 11),
        (2, None, 11, 13),
        (3, "a", 12, 14),
        (12, "a", 9, 15),
        (13, "a", 9, 15),
    ]
    valid_quotes = (
        make_tick(second, None, source=feed, bid=bid, ask=ask)
        for second, feed, bid, ask in quotes
    )
    best_quotes_df = consolidate_quotes(
        ticks(
            spark,
            *valid_quotes,
            make_tick(2, bid=20, ask=19),
            make_tick(2, bid=0, ask=1)
        )
    )
    assert collect_in_tick_order(best_quotes_df, *best_quotes_df.columns[3:]) == [
        (1, 10, 12, "a", "a", "normal"),
        (2, 10, 11, "b", "b", "normal"),
        (3, 11, 11, "unknown", "b", "locked"),
        (3, 12, 11, "a", "b", "crossed"),
        (2, 11, 13, "unknown", "unknown", "normal"),
        (1, 9, 15, "a", "a", "normal"),
    ]


@pytest.mark.parametrize("feeds", [2, 200])
def test_quotes_stay_active_across_slices_for_any_feed_count(spark, thin_slices, feeds):
    rng = Random(feeds)
    latest_by_feed = {}
    expected = []
    quotes = [
        (index // 120 * 5, str(rng.randrange(feeds)), rng.randint(1, 90))
        for index in range(600)
    ]
    for index, (second, feed, bid) in enumerate(quotes):
        latest_by_feed[feed] = (bid, index, feed, second)
        active_quotes = [
            quote for quote in latest_by_feed.values() if quote[3] >= second - 10
        ]
        expected.append(
            (len(active_quotes), max(active_quotes)[0], max(active_quotes)[2], feed)
        )
    best_quotes_df = consolidate_quotes(
        ticks(
            spark,
            *(
                make_tick(offset, source=feed, bid=bid, ask=99)
                for offset, feed, bid in quotes
            )
        )
    )
    assert (
        collect_in_tick_order(
            best_quotes_df, "feed_count", "best_bid", "bid_source", "ask_source"
        )
        == expected
    )


def test_trade_side_uses_quote_rule_then_tick_rule(spark):
    trades = ticks(
        spark,
        make_tick(0, 100, 10, bid=99, ask=101),
        make_tick(1, 101, 30, bid=99, ask=101),
        make_tick(2, 101, 5),
        make_tick(11, 99.96, 60, bid=101, ask=103),
        make_tick(DAY, 99.96, 7),
    )
    assert collect_in_tick_order(with_trade_sides(trades), "side") == [
        (0,),
        (1,),
        (1,),
        (-1,),
        (-1,),
    ]
    # Effective spread is 200 bps for the buy (mid then rises 2%) and 400 bps for the sell (no price impact).
    expected = [
        (day(0), "AAA", 35, 60, 10, 300.0, 120.0),
        (day(1), "AAA", 0, 7, 0, None, None),
    ]
    assert_same_rows(compute_trading_costs(trades), expected)
