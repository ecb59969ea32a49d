"""Tests for decoding, validating, enriching and publishing individual ticks."""

import json
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.harness import settings
from tests.samples import (
    after_open,
    make_df,
    make_tick_messages,
    payload,
    make_tick,
    ticks,
)
from tickloom.jobs.intake import InvalidMessages, publish_ticks, validate_messages
from tickloom.operators.decode import decode_records, decode_ticks, decode_valid_ticks
from tickloom.operators.json_records import filter_accepted
from tickloom.operators.ticks import (
    NUMERIC_FIELDS,
    enrich,
    enrich_messages,
    impute_missing_quotes,
)
from tickloom.plans.inputs import read_usable_ticks
from tickloom.plans.ticks import tick_publish
from tickloom.settings import ENRICHED_TOPIC
from tickloom.sinks.quarantine import read_quarantine
from tickloom.sources.tables import RAW_TICKS
from tickloom.sources.topics import (
    OPTION_PREFIX,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)


def test_rejected_message_gets_first_matching_reason(spark):
    # The invalid messages are synthetic test data.
    cases = {
        payload(): None,
        payload(price="0", volume="3.7", bid="n/a", source=7, venue={"a": {}}): None,
        f"\n{payload()} ": None,
        None: "malformed",
        payload()[:-1]: "malformed",
        payload() + payload(): "malformed",
        payload() + "}": "malformed",
        f"[{payload()}": "malformed",
        payload(source="tab").replace("tab", "\t"): "malformed",
        payload(price=float("nan")): "malformed",
        payload(symbol=7, price=None): "bad_symbol",
        payload(symbol=..., Symbol="AAA"): "bad_symbol",
        payload(timestamp=1741012200, price=-1): "bad_timestamp",
        payload(price="NaN", volume=-1): "bad_price",
        payload(price="1d"): "bad_price",
        payload(price=True): "bad_price",
        payload(volume=1e14): "bad_volume",
        payload(volume=-0.5): "bad_volume",
    }
    assert (
        dict(
            collect_rows(
                decode_ticks(make_tick_messages(spark, *cases)),
                "payload",
                "reject_reason",
            )
        )
        == cases
    )


def test_decoding_fuzzed_payloads_matches_python_json(spark):
    # Generate synthetic payloads and corrupt them at random.
    rng = Random(0)
    fuzzed_payloads = []
    for _ in range(20_000):
        text = payload(
            source=rng.choice(("a", ["b"], {"c": None})),
            bid=rng.choice((1.5, "x")),
            ask=2,
        )
        for _ in range(rng.randrange(1, 3)):
            start = rng.randrange(len(text) + 1)
            text = (
                text[:start]
                + rng.choice('{}[]",:\\ \t1e-.')
                + text[start + rng.randrange(3) :]
            )
        fuzzed_payloads.append(text)

    def compute_expected(text):
        try:
            record = json.loads(text)
        except ValueError:
            return False, None, None
        source = record.get("source")
        ask = record.get("ask")
        return (
            True,
            source if type(source) is str else None,
            ask if type(ask) in (int, float) else None,
        )

    decoded_df = decode_records(
        make_tick_messages(spark, *fuzzed_payloads), ENRICHED_TOPIC
    )
    results = collect_rows(decoded_df, "payload", "is_object", "source", "ask")
    assert [row for row in results if row[1:] != compute_expected(row[0])] == []


def test_raw_numbers_may_be_quoted_and_volumes_are_truncated(spark):
    raw_payload = payload(
        timestamp="2025-03-03T09:30:00.5-05:00",
        price="1.5e1",
        volume=3.7,
        bid="x",
        ask=2,
    )
    decoded_df = decode_ticks(make_tick_messages(spark, raw_payload))
    assert collect_rows(decoded_df, "event_ts", *NUMERIC_FIELDS) == [
        (after_open(0.5), 15.0, 3, None, 2.0, None)
    ]


def test_decode_records_enforces_json_types(spark):
    payloads = [
        payload(bid="1", source=7),
        payload(price="1"),
        payload(volume=1.0),
        payload(price=-1),
    ]
    decoded_df = decode_records(make_tick_messages(spark, *payloads), ENRICHED_TOPIC)
    assert collect_rows(decoded_df, "reject_reason") == [
        (None,),
        ("bad_price",),
        ("bad_volume",),
        (None,),
    ]
    assert collect_rows(decoded_df, "price", "bid", "source")[0] == (100.0, None, None)


def test_mid_price_and_spread(spark):
    cases = [
        (make_tick(bid=99.99, ask=100.01), (100.0, 2.0)),
        (make_tick(), (100.0, 0.0)),
        (make_tick(price=0), (0.0, 0.0)),
        (make_tick(ask=100.0001), (100.0001, 0.01)),
        (make_tick(bid=101, ask=99), (100.0, -200.0)),
        (make_tick(bid=-0.0002, ask=-0.0001), (-0.0002, 0.0)),
        (make_tick(bid="1e13", ask="3e13"), (2e13, 10_000.0)),
    ]
    quotes, expected = zip(*cases)
    assert collect_rows(
        enrich(ticks(spark, *quotes)), "mid_price", "spread_bps"
    ) == list(expected)


def test_missing_bid_or_ask_is_imputed_at_half_spread_from_price(spark):
    quotes_df = ticks(
        spark,
        make_tick(spread=0.0003),
        make_tick(bid=101, spread=1),
        make_tick(bid=1, ask=2, spread=1),
        make_tick(spread=-1),
    )
    expected = [(99.9999, 100.0002, "both"), (101, 100.5, "ask")]
    assert (
        collect_rows(impute_missing_quotes(quotes_df), "bid", "ask", "rebuilt")
        == expected
    )


@pytest.mark.parametrize(
    ("fields", "measures"),
    [
        ({"ask": 100.000101}, {"mid_price": 100.0001, "spread_bps": 0.0101}),
        (
            {"price": "100", "volume": 100.9, "mid_price": 0},
            {"mid_price": 100, "spread_bps": 0},
        ),
    ],
)
def test_enrichment_preserves_unknown_fields_and_overwrites_derived_fields(
    spark, fields, measures
):
    raw_payload = payload(venue={"mid_price": [1, "}"], "東京": None}, **fields)
    enriched_df = enrich_messages(
        filter_accepted(decode_ticks(make_tick_messages(spark, raw_payload)))
    )
    ((key, text),) = collect_rows(enriched_df, "message_key", "payload")

    record = json.loads(text)
    assert key == "AAA" and record.pop("ingested_at").endswith("+00:00")
    normalized_fields = {"price": 100, "volume": 100, "record_type": "enriched_tick"}
    assert record == {**json.loads(raw_payload), **normalized_fields, **measures}
    assert text.count('"mid_price"') == 2


def test_validation_counts_reject_reasons_and_strict_mode_writes_nothing(spark, folder):
    messages_df = make_tick_messages(spark, payload(), "{", None, payload(price=-1))
    valid_path = folder / "valid"
    quarantine_path = folder / "quarantine"
    with pytest.raises(InvalidMessages):
        validate_messages(messages_df, str(folder), "a", strict=True)
    assert folder.children() == []

    for _ in range(2):
        assert validate_messages(messages_df, str(folder), "a") == {
            "malformed": 2,
            "bad_price": 1,
        }
    assert collect_rows(spark.read.parquet(str(valid_path)), "message_id") == [(1,)]
    assert_same_rows(
        read_quarantine(quarantine_path).select("payload"),
        [("{",), (None,), (payload(price=-1),)],
    )


def test_published_ticks_round_trip_in_arrival_order(spark, folder, awkward_dir):
    raw_df = RAW_TICKS.read(spark, awkward_dir)
    topic = open_topic(spark, str(folder / "raw"))
    expected_df = read_usable_ticks(spark, awkward_dir)
    assert (
        publish_ticks(raw_df, topic, str(folder / "rejects"), "a")
        == expected_df.count()
    )
    assert publish_ticks(raw_df, topic, str(folder / "rejects"), "a") == 0

    assert_same_rows(
        spark.read.parquet(str(folder / "rejects")), raw_df.exceptAll(expected_df)
    )
    assert_same_rows(
        decode_valid_ticks(topic.read()), expected_df.filter("volume < 1e14")
    )
    files = sorted(Path(str(topic.folder)).glob("delivery=a/*.parquet"))
    arrival_keys = [
        (row["received_at"], row["message_id"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert len(arrival_keys) == expected_df.count() and arrival_keys == sorted(
        arrival_keys
    )


def test_equal_keys_share_a_topic_partition(spark, awkward_dir):
    published_rows = collect_rows(tick_publish(spark, awkward_dir))
    source_rows = collect_rows(
        read_usable_ticks(spark, awkward_dir),
        "symbol",
        "event_ts",
        *NUMERIC_FIELDS,
        "source",
    )
    assert_same_rows(
        [row[2:] for row in published_rows],
        [(row[0], row[1].isoformat(), *row[2:]) for row in source_rows],
    )
    partition_assignments = {row[:3] for row in published_rows}
    assert len(partition_assignments) == len({row[0] for row in source_rows})
    assert all(
        key == symbol and partition in (0, 1, 2)
        for key, partition, symbol in partition_assignments
    )


def test_kafka_topic_uses_earliest_offsets_and_acks_all(spark):
    # The broker addresses are placeholders and are never contacted.
    with settings(spark, {f"{OPTION_PREFIX}maxOffsetsPerTrigger": "500"}):
        topic = open_topic(spark, "kafka://one.invalid:9092,two.invalid:9092/alerts")
    assert topic.source_options()["maxOffsetsPerTrigger"] == "500"
    assert (
        topic.source_options().items()
        >= {"subscribe": "alerts", "startingOffsets": "earliest"}.items()
    )
    assert (
        topic.sink_options().items() >= {"topic": "alerts", "kafka.acks": "all"}.items()
    )
    assert (
        topic.sink_options()["kafka.bootstrap.servers"]
        == "one.invalid:9092,two.invalid:9092"
    )
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://one.invalid:9092")


def test_kafka_records_round_trip(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    kafka_records = [
        (b"A", "é".encode(), 0, 1, after_open(0)),
        (b"A", b"first", 0, 0, after_open(0)),
        (None, None, 1, 0, after_open(1)),
    ]
    messages_df = from_kafka_records(make_df(spark, schema, kafka_records))
    assert len(set(collect_rows(messages_df, "message_id"))) == 3
    assert [
        row for row in collect_rows(to_kafka_records(messages_df, True)) if row[0]
    ] == [("A", "first"), ("A", "é")]
    assert (
        to_kafka_records(messages_df.repartition(9), False).rdd.getNumPartitions() == 9
    )
