"""Test landing and curation on object stores, where only single-file writes are atomic."""

import pytest

from tests.awkward import UNSAFE_PARTITION_VALUES
from tests.comparing import assert_same_rows
from tests.harness import CrashInjector, InjectedCrash
from tests.samples import (
    DAY,
    ManualStream,
    day,
    make_listed_symbols,
    payload,
    make_processed_messages,
)
from tickloom.jobs import curate
from tickloom.jobs.compaction import compact
from tickloom.jobs.curate import build_curated, curate_new_ticks
from tickloom.jobs.full_run import RunJournal, run_to_curated
from tickloom.settings import ENRICHED_TOPIC
from tickloom.sinks.curated import (
    AGG_DAILY_SUMMARY,
    DIM_SYMBOLS,
    FACT_TICK_EVENTS,
    quarantine_table,
)
from tickloom.sinks.published import open_store
from tickloom.sinks.versions import VersionedDocument
from tickloom.sources.landing import LandingZone
from tickloom.sources.tables import TICK_MESSAGES
from tickloom.streaming.landing import land_records
from tickloom.streaming.runner import await_termination


def make_landing_zone(folder):
    return LandingZone(folder.spark, str(folder / "landing"))


def land_ticks(folder, delivery_id, *payloads):
    land_records(
        make_processed_messages(
            folder.spark, *((ENRICHED_TOPIC, text) for text in payloads)
        ),
        make_landing_zone(folder),
        delivery_id,
        1,
    )


def run_curated_build(folder, *dates, **options):
    spark = folder.spark
    build_curated(
        spark,
        str(folder / "landing"),
        str(folder / "curated"),
        make_listed_symbols(spark),
        dates,
        **options,
    )


def open_curated_store(folder):
    return open_store(folder.spark, str(folder / "curated"))


def test_partial_delivery_is_hidden_until_committed(
    spark, folder, tmp_path, monkeypatch
):
    def count_visible_rows():
        compacted_zone = compact(
            spark, str(folder / "landing"), str(folder / "compacted")
        )
        return (
            make_landing_zone(folder).read_all().count(),
            compacted_zone.read_all().count(),
        )

    retried_payloads = [payload(1), payload(2), payload(DAY)]
    land_ticks(folder, "a", payload())
    with monkeypatch.context() as patch, pytest.raises(InjectedCrash):
        CrashInjector(patch, nth=2)
        land_ticks(folder, "b", *retried_payloads)
    assert len(list(tmp_path.glob(f"landing/{ENRICHED_TOPIC}/*/*.json"))) > 1
    land_ticks(folder, "c", payload(3))
    assert count_visible_rows() == (2, 2)
    for _ in range(2):
        land_ticks(folder, "b", *retried_payloads)
    assert count_visible_rows() == (5, 5)


def test_reader_snapshot_excludes_later_deliveries(folder):
    registry = make_landing_zone(folder).deliveries
    snapshot = registry.current()
    filename = f"{registry.begin('a')}part.json"
    registry.finish("a")
    assert (
        not snapshot.shows(filename)
        and registry.current().shows(filename)
        and snapshot.shows("from-elsewhere.json")
    )


def test_build_is_published_atomically(folder, monkeypatch):
    def crash(*args):
        raise InjectedCrash

    symbols = ("007", *UNSAFE_PARTITION_VALUES)
    land_ticks(
        folder,
        "a",
        payload(),
        payload(price=None),
        *(payload(DAY, symbol=symbol) for symbol in symbols),
    )
    run_curated_build(folder, day(0), day(1), atomic=True, pass_bytes=1)
    other_date_rows = [(day(1), symbol) for symbol in symbols]
    old_snapshot_df = (
        open_curated_store(folder).read(FACT_TICK_EVENTS).select("trade_date", "symbol")
    )

    land_ticks(folder, "b", payload(symbol="BBB"))
    with monkeypatch.context() as patch, pytest.raises(InjectedCrash):
        patch.setattr(VersionedDocument, "publish", crash)
        run_curated_build(folder, day(0))
    assert open_curated_store(folder).read(FACT_TICK_EVENTS).count() == 6
    run_curated_build(folder, day(0))

    assert_same_rows(old_snapshot_df, [(day(0), "AAA"), *other_date_rows])
    for table in (FACT_TICK_EVENTS, AGG_DAILY_SUMMARY):
        df = open_curated_store(folder).read(table).select("trade_date", "symbol")
        assert_same_rows(df, [(day(0), "AAA"), (day(0), "BBB"), *other_date_rows])
    assert [
        open_curated_store(folder).read(table).count()
        for table in (DIM_SYMBOLS, quarantine_table(ENRICHED_TOPIC))
    ] == [1, 1]


def test_run_with_failed_build_leaves_published_tables_unchanged(
    spark, folder, tmp_path, monkeypatch
):
    feed = ManualStream(spark, tmp_path / "feed", TICK_MESSAGES)
    original_curate_topic = curate.curate_topic

    def run_pipeline(symbol, **options):
        def run_stream(start_query):
            await_termination(
                start_query(feed.add({"payload": payload(symbol=symbol)}))
            )

        run_to_curated(
            spark,
            run_stream,
            make_listed_symbols(spark),
            str(folder),
            "unregistered",
            **options,
        )

    def write_then_crash(*args):
        original_curate_topic(*args)
        raise InjectedCrash

    def assert_published(*symbols):
        for table in (FACT_TICK_EVENTS, AGG_DAILY_SUMMARY):
            assert_same_rows(
                open_curated_store(folder).read(table).select("symbol"), zip(symbols)
            )

    run_pipeline("AAA", atomic=True)
    with monkeypatch.context() as patch, pytest.raises(InjectedCrash):
        patch.setattr(curate, "curate_topic", write_then_crash)
        run_pipeline("BBB")
    assert RunJournal(spark, str(folder)).current()["run_state"] == "FAILED"
    assert_published("AAA")
    run_pipeline("CCC")
    assert_published("AAA", "BBB", "CCC")


def test_stale_build_cannot_overwrite_concurrent_commit(folder):
    run_curated_build(folder, atomic=True)
    with pytest.raises(FileExistsError), open_curated_store(folder).building():
        run_curated_build(folder)


def test_atomic_and_non_atomic_writes_cannot_share_a_root(spark, folder):
    run_curated_build(folder / "plain")
    with pytest.raises(ValueError, match="root of their own"):
        run_curated_build(folder / "plain", atomic=True)
    with pytest.raises(ValueError, match="root of their own"):
        run_to_curated(
            spark,
            pytest.fail,
            make_listed_symbols(spark),
            str(folder / "plain"),
            "unregistered",
            atomic=True,
        )
    run_curated_build(folder, atomic=True)
    with pytest.raises(ValueError, match="only whole builds"):
        curate_new_ticks(spark, str(folder / "landing"), str(folder / "curated"))
