"""Queries that build one or all of the curated tables and read them back."""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import utc_date
from tickloom.jobs import reports
from tickloom.jobs.catalog import Database, register_curated
from tickloom.jobs.curate import build_curated, curate_topic, date_range, decode_lines
from tickloom.jobs.full_run import run_to_curated
from tickloom.plans.inputs import build_landing_zone
from tickloom.plans.landing import FIRST_DATE, LAST_DATE
from tickloom.session import repartition_if_needed
from tickloom.settings import ALERT_TOPIC, ENRICHED_TOPIC, VWAP_TOPIC
from tickloom.sinks.curated import (
    AGG_ALERTS,
    AGG_DAILY_SUMMARY,
    CURATED_TABLES,
    DIM_SYMBOLS,
    FACT_TICK_EVENTS,
    FACT_VWAP,
    CuratedStore,
    CuratedTable,
)
from tickloom.sources.replay import replay
from tickloom.sources.tables import LISTED_SYMBOLS, PROCESSED_MESSAGES, TICK_MESSAGES
from tickloom.storage import new_workspace, unique_name

# Default processing date for curated builds.
PROCESSING_DATE = dt.date(2024, 12, 30)


def dim_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the symbol dimension from the listed symbols, and return it."""
    store = _create_store(spark)
    store.overwrite(DIM_SYMBOLS, LISTED_SYMBOLS.read(spark, data_dir))
    return store.read(DIM_SYMBOLS)


def fact_tick_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tick fact table from the enriched records of all dates, and return it."""
    return _create_store_with_table(
        spark, data_dir, ENRICHED_TOPIC, FACT_TICK_EVENTS
    ).read(FACT_TICK_EVENTS)


def fact_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the VWAP fact table from the VWAP records of all dates, and return it."""
    return (
        _create_store_with_table(spark, data_dir, VWAP_TOPIC, FACT_VWAP)
        .read(FACT_VWAP)
        .drop("processed_at")
    )


def agg_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary, and query it with SQL, ordered by symbol."""
    database = _create_database_with_table(
        spark, data_dir, ENRICHED_TOPIC, AGG_DAILY_SUMMARY
    )
    report_df = reports.run_report(database, reports.DAILY_SUMMARIES_SQL)
    return report_df.select(AGG_DAILY_SUMMARY.fields().names).drop("processed_at")


def agg_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alert table, and query it with SQL, ordered by time."""
    database = _create_database_with_table(spark, data_dir, ALERT_TOPIC, AGG_ALERTS)
    report_df = reports.run_report(database, reports.ALERTS_BY_TIME_SQL)
    return report_df.select(AGG_ALERTS.fields().names).drop("processed_at")


def sql_symbol_ticks(
    spark: SparkSession, data_dir: str, symbol: str = "QVEXO"
) -> DataFrame:
    """Build the tick fact table, and query one symbol's ticks with SQL, ordered by time."""
    database = _create_database_with_table(
        spark, data_dir, ENRICHED_TOPIC, FACT_TICK_EVENTS
    )
    return reports.run_report(database, reports.SYMBOL_TICKS_SQL, symbol=symbol)


def sql_vwap_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the VWAP fact table, and query its candles with SQL, ordered by symbol and window."""
    return reports.run_report(
        _create_database_with_table(spark, data_dir, VWAP_TOPIC, FACT_VWAP),
        reports.VWAP_CANDLES_SQL,
    )


def curated_build(
    spark: SparkSession, data_dir: str, processing_date: dt.date = PROCESSING_DATE
) -> DataFrame:
    """Land the output topics, build all five tables for one date, and return a per-symbol overview."""
    zone = build_landing_zone(spark, data_dir)
    database = _create_database(spark)
    listed_symbols = LISTED_SYMBOLS.read(spark, data_dir)
    root = new_workspace(spark, "curated")
    build_curated(
        spark, str(zone.root), root, listed_symbols, [processing_date], database.name
    )
    return reports.run_report(
        database, reports.BUILD_OVERVIEW_SQL, trade_date=processing_date
    )


def curated_backfill(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = FIRST_DATE,
    last: dt.date = LAST_DATE,
    rerun: dt.date = PROCESSING_DATE,
) -> DataFrame:
    """Backfill a date range, reprocess the ``rerun`` date, and count each partitioned table's rows by date."""
    zone = build_landing_zone(spark, data_dir)
    store = _create_store(spark)
    listed_symbols = LISTED_SYMBOLS.read(spark, data_dir)
    for dates in (date_range(first, last), [rerun]):
        build_curated(spark, str(zone.root), str(store.root), listed_symbols, dates)
    key_dfs = (
        store.read(table).select(
            F.lit(table.name).alias("table_name"), "trade_date", "symbol"
        )
        for table in CURATED_TABLES
        if table.partition_by
    )
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("table_name", "trade_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("symbol").alias("symbol_count"),
        )
    )


def ticks_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run raw messages through the streaming, landing and curation stages, and return a SQL report."""
    database = _create_database(spark)
    feed = partial(replay, spark, data_dir, TICK_MESSAGES)
    listed_symbols = LISTED_SYMBOLS.read(spark, data_dir)
    run_to_curated(
        spark, feed, listed_symbols, new_workspace(spark, "run"), database.name
    )
    return reports.run_report(database, reports.TRADING_DAYS_SQL)


def _create_store(spark: SparkSession) -> CuratedStore:
    return CuratedStore(spark, new_workspace(spark, "curated"))


def _create_database(spark: SparkSession) -> Database:
    return Database(spark, f"tickloom_{unique_name()}")


def _create_store_with_table(
    spark: SparkSession, data_dir: str, topic: str, table: CuratedTable
) -> CuratedStore:
    """Create a store with one table, built directly from the stored records of its topic."""
    records = repartition_if_needed(
        PROCESSED_MESSAGES.read(spark, data_dir).filter(F.col("topic") == topic)
    )
    store = _create_store(spark)
    lines = records.select(
        "record_id", utc_date("received_at").alias("landing_date"), "payload"
    )
    curate_topic(store, topic, decode_lines(lines, topic).distinct(), [table])
    return store


def _create_database_with_table(
    spark: SparkSession, data_dir: str, topic: str, table: CuratedTable
) -> Database:
    store = _create_store_with_table(spark, data_dir, topic, table)
    return register_curated(store, _create_database(spark).name, [table])
