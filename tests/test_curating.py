"""Tests for curated table builds, catalog registration and end-to-end runs."""

import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.awkward import UNSAFE_PARTITION_VALUES
from tests.comparing import assert_same_rows, collect_rows
from tests.harness import CrashInjector, InjectedCrash
from tests.samples import (
    DAY,
    ManualStream,
    day,
    make_df,
    make_listed_symbols,
    payload,
    make_processed_messages,
)
from tickloom.jobs import catalog, reports
from tickloom.jobs.curate import (
    MISDATED,
    InputCount,
    build_curated,
    curate_new_ticks,
    date_range,
)
from tickloom.jobs.full_run import (
    RunAlreadyActive,
    RunJournal,
    get_run_progress,
    run_to_curated,
)
from tickloom.operators import runs
from tickloom.settings import ALERT_TOPIC, ENRICHED_TOPIC, VWAP_TOPIC
from tickloom.sinks import curated
from tickloom.sinks.curated import AGG_DAILY_SUMMARY, FACT_TICK_EVENTS, CuratedStore
from tickloom.sources.landing import LandingZone
from tickloom.sources.tables import TICK_MESSAGES
from tickloom.storage import materialize, unique_name
from tickloom.streaming import processor
from tickloom.streaming.landing import land_records
from tickloom.streaming.runner import await_termination


@pytest.fixture
def zone(spark, folder):
    return LandingZone(spark, str(folder / "landing"))


@pytest.fixture
def store(spark, folder):
    return CuratedStore(spark, str(folder / "curated"))


@pytest.fixture
def database():
    return f"trial_{unique_name()}"


def land_ticks(zone, *payloads):
    land_records(
        make_processed_messages(
            zone.spark, *((ENRICHED_TOPIC, text) for text in payloads)
        ),
        zone,
        unique_name(),
    )


def run_curated_build(zone, store, *dates, **options):
    return build_curated(
        zone.spark,
        str(zone.root),
        str(store.root),
        make_listed_symbols(zone.spark),
        dates,
        **options,
    )


def list_parquet_files(store, pattern):
    return set(Path(str(store.root)).glob(f"{pattern}/**/*.parquet"))


def test_build_writes_and_registers_requested_date(spark, zone, store, database):
    alert = payload(alert_type="PRICE_SPIKE")
    land_records(
        make_processed_messages(spark, (VWAP_TOPIC, payload()), (ALERT_TOPIC, alert)),
        zone,
        "others",
    )
    land_ticks(zone, payload(symbol="007"), payload(price="1"), payload(DAY))

    counts = run_curated_build(zone, store, day(0), database=database)

    assert counts == {
        ENRICHED_TOPIC: InputCount(1, 1),
        VWAP_TOPIC: InputCount(1),
        ALERT_TOPIC: InputCount(1),
    }
    assert {
        str(file.parent.relative_to(str(store.root)))
        for file in list_parquet_files(store, "*")
    } == {
        "dim_symbols",
        "fact_tick_events/trade_date=2025-03-03/symbol=007",
        "fact_vwap/trade_date=2025-03-03/symbol=AAA",
        "agg_daily_summary/trade_date=2025-03-03",
        "agg_alerts/trade_date=2025-03-03",
        "_quarantine/enriched-ticks/landing_date=2025-03-03",
    }
    db = catalog.Database(spark, database)
    assert collect_rows(
        reports.run_report(db, reports.SYMBOL_TICKS_SQL, symbol="007"), "symbol"
    ) == [("007",)]
    assert reports.run_report(
        db, reports.SYMBOL_TICKS_SQL, symbol="' OR '' = '"
    ).isEmpty()


def test_each_table_depends_only_on_its_own_input(spark, zone, store):
    run_curated_build(zone, store, day(0))
    assert [table.name for table in store.root.children()] == ["dim_symbols"]
    land_records(
        make_processed_messages(spark, (VWAP_TOPIC, payload())), zone, "windows"
    )
    run_curated_build(zone, store, day(0))
    assert [table.name for table in store.root.children()] == [
        "dim_symbols",
        "fact_vwap",
    ]
    assert store.read(curated.DIM_SYMBOLS).count() == 1


def test_rerun_fully_overwrites_only_requested_date_partitions(
    spark, zone, store, folder
):
    land_ticks(
        zone, payload(), payload(symbol="GONE / é%20"), payload(DAY), payload(2 * DAY)
    )
    run_curated_build(zone, store, *date_range(day(-1), day(1)), pass_bytes=1)
    other_date_files = list_parquet_files(store, "*/trade_date=2025-03-04")
    corrected_zone = LandingZone(spark, str(folder / "corrected"))
    land_ticks(corrected_zone, payload(price=7), payload(3 * DAY))

    run_curated_build(corrected_zone, store, day(0), day(3))

    expected = [(day(0), "AAA", 7), (day(1), "AAA", 100), (day(3), "AAA", 100)]
    assert_same_rows(
        store.read(FACT_TICK_EVENTS).select("trade_date", "symbol", "price_usd"),
        expected,
    )
    assert_same_rows(
        store.read(AGG_DAILY_SUMMARY).select("trade_date", "symbol", "open_price"),
        expected,
    )
    assert list_parquet_files(store, "*/trade_date=2025-03-04") == other_date_files


def test_failed_overwrite_leaves_date_partition_unchanged(spark, zone, store):
    land_ticks(
        zone,
        *(
            payload(second, symbol=symbol)
            for second in range(10)
            for symbol in ("AAA", "BBB")
        ),
    )
    run_curated_build(zone, store, day(0))
    facts_df = materialize(store.read(FACT_TICK_EVENTS), "facts")
    failing_df = facts_df.withColumn(
        "source",
        F.when(F.col("symbol") == "BBB", F.raise_error("no room")).cast("string"),
    )
    with pytest.raises(Exception, match="no room"):
        store.replace_dates(FACT_TICK_EVENTS, failing_df, [day(0)])
    assert_same_rows(store.read(FACT_TICK_EVENTS), facts_df)


def test_build_registers_only_requested_date_including_unsafe_symbols(
    spark, zone, store, database
):
    symbols = (*UNSAFE_PARTITION_VALUES, "A\0B", "${x}'\\%41")
    land_ticks(
        zone,
        payload(),
        payload(DAY),
        *(payload(2 * DAY, symbol=symbol) for symbol in symbols),
    )
    run_curated_build(zone, store, day(0), database=database)
    run_curated_build(zone, store, day(1))
    run_curated_build(zone, store, day(2), database=database)
    registered_df = spark.table(f"{database}.fact_tick_events").select(
        "trade_date", "symbol"
    )
    assert_same_rows(
        registered_df, [(day(0), "AAA"), *((day(2), symbol) for symbol in symbols)]
    )


def test_misdated_record_is_quarantined_without_overwriting_its_trade_date(
    spark, zone, store
):
    land_ticks(zone, payload(), payload(1))
    misdated_row = (ENRICHED_TOPIC, day(1), payload(2))
    zone.append(
        make_df(
            spark, "topic string, landing_date date, payload string", [misdated_row]
        ),
        "stray",
    )
    run_curated_build(zone, store, day(0))
    run_curated_build(zone, store, day(1))
    assert store.read(FACT_TICK_EVENTS).count() == 2
    assert collect_rows(store.read(curated.quarantine_table(ENRICHED_TOPIC))) == [
        (day(1), MISDATED, payload(2))
    ]


def test_date_range_rejects_end_before_start():
    assert date_range(day(0)) == [day(0)]
    with pytest.raises(ValueError):
        date_range(day(1), day(0))


def test_checkpoint_survives_crash_and_late_ticks_update_their_date(
    spark, zone, store, monkeypatch
):
    def curate():
        curate_new_ticks(spark, str(zone.root), str(store.root))

    land_ticks(zone, payload(5, price=5), payload(DAY))
    curate()
    other_date_files = list_parquet_files(store, "*/trade_date=2025-03-04")
    land_ticks(zone, payload(1, price=1), payload(volume=0.5))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match=InjectedCrash.__name__
    ):
        CrashInjector(patch, nth=1)
        curate()
    curate()
    files_after_recovery = list_parquet_files(store, "*")
    curate()

    summary_df = store.read(AGG_DAILY_SUMMARY).select(
        "trade_date", "tick_count", "open_price", "close_price"
    )
    assert_same_rows(summary_df, [(day(0), 2, 1, 5), (day(1), 1, 100, 100)])
    assert store.read(FACT_TICK_EVENTS).count() == 3
    assert store.read(curated.quarantine_table(ENRICHED_TOPIC)).count() == 1
    assert (
        list_parquet_files(store, "*/trade_date=2025-03-04") == other_date_files
        and list_parquet_files(store, "*") == files_after_recovery
    )


def test_discovery_detects_new_partitions_and_columns(spark, folder, database):
    def write_partition(date, **extra_columns):
        df = make_df(
            spark, "size int, trade_date date, symbol string", [(1, date, "007")]
        ).withColumns(extra_columns)
        df.write.mode("append").partitionBy("trade_date", "symbol").parquet(
            str(folder / "trades")
        )

    (folder / "unused").make_folder()
    write_partition(day(0))
    assert catalog.discover_tables(spark, str(folder), database) == {
        "trades": catalog.CREATED
    }
    write_partition(day(1), tag=F.lit("new"))
    assert catalog.discover_tables(spark, str(folder), database) == {
        "trades": catalog.CHANGED
    }
    assert catalog.discover_tables(spark, str(folder), database) == {
        "trades": catalog.UNCHANGED
    }
    trades_df = spark.table(f"{database}.trades").select("trade_date", "symbol", "tag")
    assert_same_rows(trades_df, [(day(0), "007", None), (day(1), "007", "new")])


def test_discovery_skips_files_in_unchanged_date_partitions(spark, tmp_path, database):
    def write_partition(date):
        df = make_df(
            spark, "size int, trade_date date, symbol string", [(1, date, "A/B")]
        )
        df.write.mode("append").partitionBy("trade_date", "symbol").parquet(
            str(tmp_path / "trades")
        )

    write_partition(day(0))
    catalog.discover_tables(spark, str(tmp_path), database)
    for file in tmp_path.rglob("*.parquet"):
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(bytes(file.stat().st_size))
    write_partition(day(1))
    for _ in range(2):
        assert catalog.discover_tables(spark, str(tmp_path), database) == {
            "trades": catalog.UNCHANGED
        }
    assert collect_rows(
        spark.table(f"{database}.trades").filter(F.col("trade_date") == day(1))
    ) == [(1, day(1), "A/B")]


def test_discovery_logs_missing_tables_and_partitions_without_dropping_tables(
    spark, folder, database, caplog
):
    def overwrite_table(value, partition):
        df = spark.range(1).select(
            F.lit(value).alias("value"), F.lit(partition).alias("part")
        )
        df.write.mode("overwrite").partitionBy("part").parquet(str(folder / "numbers"))

    overwrite_table(1, "old")
    catalog.discover_tables(spark, str(folder), database)
    spark.sql(
        f"CREATE TABLE {database}.lost (id int) USING parquet LOCATION '{folder / 'lost'}'"
    )
    overwrite_table("one", "new")

    outcomes = catalog.discover_tables(spark, str(folder), database)

    assert outcomes == {"numbers": catalog.CHANGED, "lost": catalog.VANISHED}
    assert collect_rows(spark.table(f"{database}.numbers")) == [("one", "new")]
    assert spark.catalog.tableExists(f"{database}.lost")
    assert (
        "table lost has gone" in caplog.text
        and "partition part=old has gone" in caplog.text
    )


def test_concurrent_run_is_rejected(spark, folder, database):
    run_store = RunJournal(spark, str(folder))
    assert run_store.current()["run_state"] == "IDLE" and not run_store.stop()
    run_store.begin()
    with pytest.raises(RunAlreadyActive):
        run_to_curated(
            spark, pytest.fail, make_listed_symbols(spark), str(folder), database
        )
    assert run_store.current()["run_state"] == "STARTING"


def test_only_completed_run_curates_and_includes_data_from_earlier_runs(
    spark, tmp_path, database
):
    root = str(tmp_path / "run")
    feed = ManualStream(spark, tmp_path / "feed", TICK_MESSAGES)
    run_store = RunJournal(spark, root)

    def run_pipeline(price, on_stream_end=lambda: None, second=0):
        def run_stream(start_query):
            await_termination(
                start_query(feed.add({"payload": payload(second, price=price)}))
            )
            on_stream_end()

        return run_to_curated(
            spark, run_stream, make_listed_symbols(spark), root, database
        )

    def inject_crash():
        raise InjectedCrash("lost the broker")

    with pytest.raises(InjectedCrash):
        run_pipeline(100, inject_crash)
    assert (
        run_store.current().items()
        >= {"run_state": "FAILED", "error_text": "lost the broker"}.items()
    )
    assert (
        run_pipeline(110, run_store.stop).items()
        >= {"run_state": "STOPPED", "etl_run_id": "SKIPPED"}.items()
    )
    assert not (tmp_path / "run/curated").exists()
    assert run_pipeline(90)["run_state"] == "COMPLETED"

    report_df = reports.run_report(
        catalog.Database(spark, database), reports.TRADING_DAYS_SQL
    )
    assert collect_rows(report_df) == [
        (day(0), "AAA", "Energy", 3, 300, 90, 110, 1, 100, 2)
    ]

    store = CuratedStore(spark, f"{root}/curated")
    first_date_files = list_parquet_files(store, "*/trade_date=2025-03-03")
    run_pipeline(90, second=DAY)
    assert list_parquet_files(store, "*/trade_date=2025-03-03") == first_date_files
    assert spark.table(f"{database}.agg_daily_summary").count() == 2


def test_stop_takes_effect_between_batches_and_next_run_resumes(
    spark, tmp_path, database, monkeypatch
):
    root = str(tmp_path / "run")
    feed = ManualStream(spark, tmp_path / "feed", TICK_MESSAGES)
    for prices in ((100, 101), (102,), (103,)):
        feed.add(*({"payload": payload(price=price)} for price in prices))
        time.sleep(0.01)
    backlog_df = (
        spark.readStream.schema(TICK_MESSAGES.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/feed")
    )

    def run_pipeline():
        run_to_curated(
            spark,
            lambda start_query: await_termination(start_query(backlog_df)),
            make_listed_symbols(spark),
            root,
            database,
        )
        record, prices_df = get_run_progress(spark, root)
        assert record["elapsed_seconds"] > 0
        return record["run_state"], record["tick_count"], dict(collect_rows(prices_df))

    with monkeypatch.context() as patch:
        patch.setattr(
            processor,
            "quarantine_messages",
            lambda *args: RunJournal(spark, root).stop(),
        )
        assert run_pipeline() == ("STOPPED", 2, {"AAA": 101})
    assert run_pipeline() == ("COMPLETED", 2, {"AAA": 103})
    assert collect_rows(
        spark.table(f"{database}.fact_vwap"), "vwap_usd", "tick_count"
    ) == [(101.5, 4)]
    report_df = runs.build_status_report(RunJournal(spark, root).updates())
    expected = [("STOPPED", 2, False), ("COMPLETED", 2, True)]
    assert_same_rows(
        report_df.select("run_state", "tick_count", "is_current"), expected
    )
