"""Tests for column expressions, using Python's datetime, fractions and json as references."""

import datetime as dt
import json
import math
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import collect_rows
from tests.samples import make_df
from tickloom.functions import clock, exact, json_text
from tickloom.functions.ordering import sort_key
from tickloom.functions.range_search import find_first_in_range

UTC = dt.timezone.utc
INSTANTS = [
    dt.datetime(2024, 12, 31, 23, 59, 59, 999_999, UTC),
    dt.datetime(2025, 1, 1, tzinfo=UTC),
    dt.datetime(2025, 4, 5, 14, 0, 9, 120, UTC),
    dt.datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
]


def evaluate_expression(spark, data_type, values, expression):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(expression(F.col("value"))))]


def test_date_parts_use_utc_in_any_session_timezone(spark):
    assert evaluate_expression(spark, "timestamp", INSTANTS, clock.utc_date) == [
        ts.date() for ts in INSTANTS
    ]
    assert evaluate_expression(spark, "timestamp", INSTANTS, clock.utc_minute) == [
        ts.minute for ts in INSTANTS
    ]
    assert evaluate_expression(spark, "timestamp", INSTANTS, clock.hour_label) == [
        f"{ts:%Y-%m-%dT%H}" for ts in INSTANTS
    ]


def test_windows_are_epoch_aligned_including_pre_epoch_timestamps(spark):
    expected = [
        ts.replace(second=ts.second // 10 * 10, microsecond=0) for ts in INSTANTS
    ]
    assert (
        evaluate_expression(
            spark, "timestamp", INSTANTS, lambda ts: clock.window_start(ts, 10)
        )
        == expected
    )


def test_format_iso_omits_fractional_seconds_only_when_zero(spark):
    expected = [*(ts.isoformat() for ts in INSTANTS), None]
    assert (
        evaluate_expression(spark, "timestamp", [*INSTANTS, None], clock.format_iso)
        == expected
    )


def test_parse_iso_requires_valid_timestamp_with_offset(spark):
    cases = {
        "2024-12-31T19:00:00-05:00": INSTANTS[1],
        "2024-12-31T23:59:59.9999999Z": INSTANTS[0],
        "2025-01-01T00:00:00": None,
        "2025-01-01 00:00:00Z": None,
        "2025-02-30T00:00:00Z": None,
        "2025-01-01T24:00:00Z": None,
        "2025-01-01T00:00:00Z\n": None,
        "2025-01-01T00:00:00+0100": None,
    }
    assert evaluate_expression(spark, "string", cases, clock.parse_iso) == list(
        cases.values()
    )


def test_rounded_ratio_is_exact_for_ties_and_near_ties(spark):
    rng = Random(0)
    pairs = [(1, 0), (0, -3), (-1, 10**9)]
    for _ in range(300):
        scale, odd = rng.randrange(1, 10**10), 2 * rng.randrange(-(10**8), 10**8) + 1
        pairs += [(odd * scale + delta, 20_000 * scale) for delta in (-1, 0, 1)]

    def compute_expected(numerator, denominator):
        units = math.floor(
            abs(Fraction(numerator, denominator)) * 10_000 + Fraction(1, 2)
        )
        return math.copysign(units, numerator * denominator) / 10_000

    df = make_df(spark, "top bigint, bottom bigint", pairs)
    results = collect_rows(
        df.select(exact.rounded_ratio(F.col("top"), F.col("bottom")))
    )
    assert results == [
        (compute_expected(numerator, denominator) if denominator else None,)
        for numerator, denominator in pairs
    ]


def test_doubles_are_converted_and_rounded_from_decimal_repr(spark):
    numbers = [
        0.1,
        2.675,
        -2.67555,
        100.00005,
        1.00004999,
        99_999_999_999.9999,
        1e13,
        1e-7,
    ]
    decimals = [Decimal(repr(number)) for number in numbers]
    texts = evaluate_expression(
        spark,
        "double",
        numbers,
        lambda x: exact.double_to_decimal(x, "decimal(32,18)").cast("string"),
    )
    assert list(map(Decimal, texts)) == decimals
    rounded = [
        float(number.quantize(Decimal("0.0001"), ROUND_HALF_UP)) for number in decimals
    ]
    assert (
        evaluate_expression(spark, "double", numbers, exact.round_as_written) == rounded
    )


def test_sort_key_orders_pairs_across_full_id_range(spark):
    pairs = [
        (micros, key)
        for micros in (-(2**62), -1, 0, 2**57)
        for key in (-(2**63), -1, 0, 2**63 - 1)
    ]
    df = make_df(spark, "micros bigint, id bigint", reversed(pairs))
    assert collect_rows(df.orderBy(sort_key(F.col("micros"), F.col("id")))) == pairs


def test_is_json_object_accepts_only_a_single_valid_object(spark):
    # The invalid inputs are synthetic test data.
    valid_texts = ["{}", ' {"a": {"b": [1, "}"]}}\n', '{"a": 1, "a": 2}']
    invalid_texts = [
        None,
        "",
        "null",
        "[{}]",
        '"{}"',
        "{} {}",
        "{},{}",
        "{}]",
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    results = evaluate_expression(
        spark, "string", valid_texts + invalid_texts, json_text.is_json_object
    )
    assert results == [True] * len(valid_texts) + [False] * len(invalid_texts)


@pytest.mark.parametrize("edit", [json_text.append_members, json_text.replace_members])
def test_json_edits_preserve_other_members_verbatim(spark, edit):
    text = ' {"big": 1.10000000000000000001, "é": {"new": "a,\\"}"}, "l": [1, [2]]} \n'
    (result,) = evaluate_expression(
        spark, "string", [text], lambda value: edit(value, F.lit('{"new":1}'))
    )
    assert json.loads(result) == {**json.loads(text), "new": 1}
    assert "1.10000000000000000001" in result


def test_replace_members_removes_duplicate_and_escaped_top_level_keys(spark):
    texts = ['{"new": {"x": [1, 2]}, "a": 1, "n\\u0065w": 3}', '{"new": 0}', "{}"]
    results = evaluate_expression(
        spark,
        "string",
        texts,
        lambda text: json_text.replace_members(text, F.lit('{"new":1}')),
    )
    members = [json.loads(result, object_pairs_hook=list) for result in results]
    assert members == [[("a", 1), ("new", 1)], [("new", 1)], [("new", 1)]]


@hypothesis_settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 9), min_size=1),
    st.lists(st.tuples(*[st.integers(0, 12)] * 3), min_size=1),
)
def test_find_first_in_range_matches_linear_search(values, queries):
    queries = [(start % len(values), low, high) for start, low, high in queries]
    expected = [
        next(
            (
                index
                for index in range(start, len(values))
                if low <= values[index] <= high
            ),
            len(values),
        )
        for start, low, high in queries
    ]
    assert (
        find_first_in_range(np.array(values), *np.array(queries).T).tolist() == expected
    )
