"""Test that calculations use the full input precision, against hand-calculated results."""

import pytest

from tests.comparing import collect_rows
from tests.samples import (
    ManualStream,
    after_open,
    make_df,
    make_tick_messages,
    payload,
    make_tick,
    ticks,
)
from tickloom.operators import candles
from tickloom.operators.decode import to_decimal_ticks, decode_ticks, decode_valid_ticks
from tickloom.operators.ticks import enrich
from tickloom.sources.tables import TICK_MESSAGES
from tickloom.streaming import boards, dedup
from tickloom.streaming.runner import await_termination


def test_large_decimal_quote_is_rounded_correctly(spark):
    quotes_df = ticks(
        spark, make_tick(bid="100000000000.0001", ask="100000000000.0002")
    )
    assert collect_rows(enrich(quotes_df), "mid_price", "spread_bps") == [
        (100000000000.0002, 0)
    ]


def test_quotes_of_any_magnitude_and_precision_are_rounded_once(spark):
    cases = [
        # bid, ask, mid, spread in basis points
        (100.00009999999999, 100.0, 100.0, -0.01),
        (100.00005, 100.00005, 100.0001, 0),
        (-100.00005, -100.00005, -100.0001, 0),
        (199999999.5e-9, 200000000.5e-9, 0.2, 0.0001),
        (1e-300, 3e-300, 0, 10_000),
        (1e300, 3e300, 2e300, 10_000),
        (1e-300, 1e300, 5e299, 20_000),
    ]
    quotes_df = make_df(
        spark, "bid double, ask double, price double", [case[:2] for case in cases]
    )
    assert (
        collect_rows(enrich(quotes_df), "bid", "ask", "mid_price", "spread_bps")
        == cases
    )


def test_volume_is_truncated_without_float_rounding(spark):
    cases = {
        "99999999999999.999": 99_999_999_999_999,
        "2.99999999999999999": 2,
        '"2.99999999999999999"': 2,
        '".5"': 0,
        "1.25e1": 12,
        "-0.0": 0,
        **dict.fromkeys(
            ("-0.5", "1e14", "1e300", "9" * 30, '"1,000"', "true", "[1]"), "bad_volume"
        ),
    }
    messages_df = make_tick_messages(
        spark, *(payload(volume="?").replace('"?"', text) for text in cases)
    )
    decoded = collect_rows(decode_ticks(messages_df), "reject_reason", "volume")
    assert [reason or volume for reason, volume in decoded] == list(cases.values())


@pytest.mark.parametrize(
    "trades, expected",
    [
        ([(1.0000499999, 1)], 1.0),
        ([(100.00004999999, 7)], 100.0),
        ([(1.000049999999999, 1), (1.000050000000001, 1)], 1.0001),
        ([(1.000049999999999, 10**13), (1.000050000000001, 10**13 - 1)], 1.0),
    ],
)
def test_vwap_is_rounded_once_from_ticks_and_fragments(spark, trades, expected):
    messages_df = make_tick_messages(
        spark, *(payload(price=price, volume=volume) for price, volume in trades)
    )
    assert collect_rows(
        candles.compute_windowed_vwap(to_decimal_ticks(decode_ticks(messages_df))),
        "vwap",
    ) == [(expected,)]

    schema = "symbol string, window_start timestamp, vwap double, total_volume long, tick_count long"
    signed_rows = [
        (symbol, after_open(0), sign * price, size, 1)
        for symbol, sign in (("+", 1), ("-", -1))
        for price, size in trades
    ]
    fragments_df = make_df(
        spark,
        f"{schema}, high double, low double",
        [*signed_rows, ("+", after_open(0), 1e200, 0, 1)],
    )
    assert dict(
        collect_rows(candles.merge_fragments(fragments_df), "symbol", "vwap")
    ) == {"+": expected, "-": -expected}


def test_streaming_dedup_and_upsert_preserve_precision_beyond_four_decimals(
    spark, tmp_path
):
    messages = (
        {"payload": payload(price=price)} for price in (0.000011, 0.000011, 0.000024)
    )
    stream_df = decode_valid_ticks(
        ManualStream(spark, tmp_path / "feed", TICK_MESSAGES).add(*messages)
    )
    await_termination(dedup.start_tick_dedup(stream_df, f"{tmp_path}/distinct"))
    await_termination(boards.start_price_upsert(stream_df, f"{tmp_path}/prices"))
    distinct_df = dedup.read_distinct_ticks(spark, f"{tmp_path}/distinct")
    assert sorted(collect_rows(distinct_df, "price")) == [(0.000011,), (0.000024,)]
    assert collect_rows(
        boards.read_prices(spark, f"{tmp_path}/prices"), "last_price"
    ) == [(0.000024,)]
