"""Generate small input tables that cover edge cases.

All data is synthetic, including the malformed messages. It is skewed so that one symbol and one
deployment account for about half of the rows. It also includes same-timestamp bursts, heavy
duplication, nulls, extreme values, sessions spanning midnight, and rows that arrive days late.
"""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path
from random import Random

from tests.samples import DAY, MARKET_OPEN, after_open, payload, make_tick, write_table
from tickloom.settings import (
    ALERT_TOPIC,
    ENRICHED_TOPIC,
    PRICE_SPIKE,
    VOLUME_SPIKE,
    VWAP_TOPIC,
)
from tickloom.sources import tables

HOT_SYMBOL = "QVEXO"
_COMMON_SYMBOLS = ("AAA", "BBB", "CCC", "DDD")
_RARE_SYMBOLS = ("qvexo", "QVEXO ", "ＱＶ", "007", "A/B", "A.B", "a=b%20", "O'Neil")
UNSAFE_PARTITION_VALUES = (
    "L" * 300,
    "/" * 90,
    "__HIVE_DEFAULT_PARTITION__",
    "sha256-0",
)
_MIDNIGHT = 9.5 * 3600
_YEAR_END = (
    dt.datetime(2024, 12, 31, tzinfo=dt.timezone.utc) - MARKET_OPEN
).total_seconds()
_MALFORMED_PAYLOADS = (
    None,
    "",
    " ",
    "null",
    "7",
    "[{}]",
    '{"symbol": "AAA"',
    "{'symbol': 'AAA'}",
    "{} {}",
    "{}",
)


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = Random(seed)
    rows_by_table = {
        tables.RAW_TICKS: _with_random_ids(rng, "tick_id", _generate_raw_ticks(rng)),
        tables.TICK_MESSAGES: _with_random_ids(
            rng, "message_id", _generate_tick_messages(rng)
        ),
        tables.PROCESSED_MESSAGES: _with_duplicates(
            rng, _with_random_ids(rng, "record_id", _generate_processed_messages(rng))
        ),
        tables.RUN_UPDATES: _with_duplicates(
            rng, _with_random_ids(rng, "update_id", _generate_run_updates(rng))
        ),
        tables.RUN_REQUESTS: _with_duplicates(
            rng, _with_random_ids(rng, "request_id", _generate_run_requests(rng))
        ),
        tables.LISTED_SYMBOLS: [
            {
                "symbol": symbol,
                "company_name": f" {symbol} Sàrl",
                "sector": sector,
                "base_price": 10,
            }
            for symbol, sector in (
                (HOT_SYMBOL, "Energy"),
                ("AAA", "Energy"),
                ("BBB", None),
                ("007", "Unknown"),
            )
        ],
        tables.PRICE_STATE: [
            {"symbol": symbol, "last_price": price, "updated_at": after_open(second)}
            for symbol, price, second in (
                (HOT_SYMBOL, 1, -DAY),
                ("AAA", 0, 99 * DAY),
                ("EDGE", 2, 5),
                ("OLD", 3, 0),
            )
        ],
    }
    for table, rows in rows_by_table.items():
        write_table(data_dir, table, rows)
    return str(data_dir)


def _with_random_ids(rng: Random, id_column: str, rows: list[dict]) -> list[dict]:
    """Assign random IDs from the full bigint range, uncorrelated with time, and shuffle the rows."""
    return rng.sample(
        [{**row, id_column: rng.randrange(-(2**63), 2**63)} for row in rows], len(rows)
    )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 3)


def _random_symbol(rng: Random) -> str:
    return rng.choices(
        (HOT_SYMBOL, rng.choice(_COMMON_SYMBOLS), rng.choice(_RARE_SYMBOLS)), (9, 10, 1)
    )[0]


def _random_delay(rng: Random) -> float:
    return rng.choices((0, 1, 4, 5, 20, 3 * DAY, -2), (60, 20, 8, 4, 4, 2, 2))[0]


def _random_trade(rng: Random) -> dict:
    """Generate a trade from fixed prices, so that price changes hit exact thresholds and rounding ties."""
    price = rng.choices(
        (100, 100.0001, 100.25, 99.5, 101, 102, 104, 98, 0), (9, 9, 9, 9, 4, 2, 1, 1, 1)
    )[0]
    return {
        "price": price,
        "volume": rng.choices((0, 1, 100, 500, 7_000, 2**33), (3, 3, 20, 4, 2, 0.1))[0],
        "bid": rng.choice(
            (None, 0, price, round(price - 0.0101, 4), round(price - 0.02, 4))
        ),
        "ask": rng.choice(
            (
                None,
                round(price - 0.05, 4),
                round(price + 0.01, 4),
                round(price + 0.0303, 4),
            )
        ),
        "spread": rng.choice((None, -0.01, 0.0201, 0.0301, 0.03)),
        "source": rng.choice((None, "east", "east", "unknown", "Wést\n")),
    }


def _generate_raw_ticks(rng: Random) -> list[dict]:
    rows = []
    for start in (
        0,
        _MIDNIGHT - 60,
        4 * DAY,
        7 * DAY,
        8 * DAY,
        16 * DAY + _MIDNIGHT - 60,
        21 * DAY,
    ):
        for _ in range(220):
            second = start + rng.choice(
                (rng.randrange(120), round(rng.uniform(0, 120), 6))
            )
            received_at = after_open(second + _random_delay(rng))
            rows.append(
                make_tick(
                    second,
                    symbol=_random_symbol(rng),
                    received_at=received_at,
                    **_random_trade(rng),
                )
            )
    burst = [make_tick(30, symbol=HOT_SYMBOL, **_random_trade(rng)) for _ in range(150)]
    duplicates = [
        make_tick(
            40,
            symbol=HOT_SYMBOL,
            received_at=after_open(rng.choice((41, 41, 20 * DAY))),
        )
        for _ in range(150)
    ]
    invalid = [
        {**make_tick(), name: None}
        for name in ("symbol", "event_ts", "price", "volume")
    ]
    invalid += [make_tick(symbol=""), make_tick(price=-1), make_tick(volume=-1)]
    extremes = [
        make_tick(-61 * 365 * DAY, symbol="FIRST", received_at=after_open(-9)),
        make_tick(-60 * 365 * DAY - 0.5, symbol="EDGE"),
        make_tick(1, "0.0001", 10**15, symbol="EDGE"),
        make_tick(2, "99999999.9999", 10**12, symbol="EDGE", bid="-99999999.9999"),
        make_tick(5, 3, 0, symbol="EDGE"),
        make_tick(1, 0, 0, symbol="NIL"),
    ]
    return rows + [
        {"received_at": after_open(31), **row}
        for row in (*burst, *duplicates, *invalid, *extremes)
    ]


def _random_tick_payload(rng: Random, second: float, **fields: object) -> str | None:
    """Generate a payload that is usually valid, but may have an edge-case field or be malformed."""
    tz = dt.timezone(dt.timedelta(minutes=rng.choice((0, 0, 0, -300, 330))))
    valid_fields = {
        "symbol": _random_symbol(rng),
        "timestamp": after_open(second).astimezone(tz).isoformat(),
        **fields,
    }
    overrides = (
        *(
            {name: value}
            for name in valid_fields
            for value in (..., None, "", [1], True)
        ),
        *({"price": price} for price in ("101.5", -1, 1e14, 100.123456, 100.00005)),
        *({"volume": volume} for volume in ("7", 3.7, -1, "many")),
        *(
            {"timestamp": text}
            for text in ("2025-02-30T00:00:00Z", "2025-03-03T14:30:00", "2025-03-03")
        ),
        {"symbol": 7},
        {"bid": "99.5"},
        {"Price": 1},
        {"venue": {"price": "}", "tags": ["a,b", {"mid_price": 1}]}, "é": None},
        {"mid_price": "theirs", "record_type": {"a": [1, 2]}},
    )
    text = payload(
        **{**valid_fields, **(rng.choice(overrides) if rng.random() < 0.3 else {})}
    )
    return rng.choices(
        (text, text.replace(", ", ",\r\n ") + "\n", rng.choice(_MALFORMED_PAYLOADS)),
        (93, 3, 4),
    )[0]


def _generate_tick_messages(rng: Random) -> list[dict]:
    seconds = [
        start + rng.randrange(90)
        for start in (0, _MIDNIGHT - 45, 31 * DAY)
        for _ in range(200)
    ]
    rows = [
        {
            "payload": _random_tick_payload(rng, second, **_random_trade(rng)),
            "received_at": after_open(second + _random_delay(rng)),
        }
        for second in seconds
    ]
    return rows + [
        {"payload": text, "received_at": after_open(-9)}
        for text in _valid_edge_case_payloads(0)
    ]


def _valid_edge_case_payloads(second: float) -> list[str]:
    """Return valid payloads with fields named like internal markers, or with unsafe partition values."""
    reserved_field_payloads = [
        payload(second, _end_seal=value, _trouble=1, venue={})
        for value in (1, "x", {"a": []})
    ]
    return reserved_field_payloads + [
        payload(second, symbol=symbol) for symbol in UNSAFE_PARTITION_VALUES
    ]


def _generate_processed_messages(rng: Random) -> list[dict]:
    def generate_topic_fields(topic: str, second: float) -> dict:
        trade = _random_trade(rng)
        start = second // 10 * 10
        price, volume = trade["price"], trade["volume"]
        if topic == ENRICHED_TOPIC:
            ingested_at = after_open(second + _random_delay(rng)).isoformat()
            return {
                **trade,
                "mid_price": 2.67555,
                "spread_bps": rng.random(),
                "ingested_at": ingested_at,
            }
        if topic == VWAP_TOPIC:
            window = {
                "window_start": after_open(start).isoformat(),
                "window_end": after_open(start + 10).isoformat(),
            }
            return {
                **window,
                "vwap": price,
                "high": 104.00005,
                "total_volume": volume,
                "tick_count": 1,
            }
        alert_type = rng.choice((PRICE_SPIKE, VOLUME_SPIKE))
        severity = rng.choice(("HIGH", "MEDIUM"))
        return {
            "alert_type": alert_type,
            "severity": severity,
            "curr_price": price,
            "curr_volume": volume,
        }

    rows = []
    for start in (
        _YEAR_END - 2 * DAY,
        _YEAR_END - 10 * 3600,
        _YEAR_END - 100,
        _YEAR_END + DAY - 100,
    ):
        for _ in range(200):
            second = start + rng.randrange(200)
            topic = rng.choices(
                (ENRICHED_TOPIC, VWAP_TOPIC, ALERT_TOPIC, "Alerts"), (10, 4, 6, 1)
            )[0]
            text = _random_tick_payload(
                rng, second, **generate_topic_fields(topic, second)
            )
            rows.append(
                {
                    "topic": topic,
                    "payload": text,
                    "received_at": after_open(second + _random_delay(rng)),
                }
            )
    return rows + [
        {
            "topic": topic,
            "payload": text,
            "received_at": after_open(_YEAR_END - 2 * DAY - 9),
        }
        for topic in (ENRICHED_TOPIC, VWAP_TOPIC)
        for text in _valid_edge_case_payloads(_YEAR_END - 100)
    ]


def _generate_run_updates(rng: Random) -> list[dict]:
    prices = [
        {"symbol": symbol, "price": text}
        for symbol, text in (("A", "1.5"), ("B", "1e3"), ("A", "-2"))
    ]
    values_by_column = {
        "run_state": (
            "STARTING",
            "RUNNING",
            "COMPLETED",
            "STOPPED",
            "FAILED",
            "running",
        ),
        "tick_count": (0, 1, 34, 90),
        "total_ticks": (0, -1, 60, 80),
        "started_at": (
            after_open(-0.05).isoformat(),
            "2025-03-03T09:30:00-05:00",
            "soon",
        ),
        "completed_at": (after_open(9).isoformat(),),
        "etl_run_id": ("build-1", "SKIPPED", "FAILED_TO_START"),
        "error_text": ("", "no route"),
        "last_prices": (
            [],
            prices,
            [None, {"symbol": None, "price": "1"}, {"symbol": "C", "price": None}],
        ),
        "stopped_services": ([], ["broker", None]),
    }
    return [
        {
            "deployment_id": max(1, run % 8 - 3),
            "run_id": f"{run // 2:08x}",
            "updated_at": after_open(run // 4 * DAY + rng.randrange(4)),
            **{
                name: rng.choice(values)
                for name, values in values_by_column.items()
                if rng.random() < 0.4
            },
        }
        for run in range(40)
        for _ in range(rng.randrange(1, 9))
    ]


def _generate_run_requests(rng: Random) -> list[dict]:
    request_kinds = (
        "START",
        "START",
        "START",
        "STATUS",
        "STOP",
        "COMPLETE",
        "FAIL",
        "start",
        None,
    )
    edge_case_payloads = (
        *_MALFORMED_PAYLOADS,
        '{"run_id": ""}',
        '{"run_id": 7}',
        '{"run_id": null}',
    )
    return [
        {
            "deployment_id": rng.choice((1, 1, 1, 2, 3, -4)),
            "requested_at": after_open(
                _MIDNIGHT + rng.choice((0, rng.randrange(-50, 50)))
            ),
            "request_kind": rng.choice(request_kinds),
            "payload": rng.choice(
                (json.dumps({"run_id": f"{i:08x}"}), rng.choice(edge_case_payloads))
            ),
        }
        for i in range(400)
    ]
