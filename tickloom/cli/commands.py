"""Subcommand handlers. Each handler's docstring is used as its CLI help text."""

from __future__ import annotations

import json
from argparse import Namespace
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import catalog, compaction
from tickloom.jobs.archive import start_archiving
from tickloom.jobs.cleaning import clean_ticks
from tickloom.jobs.curate import build_curated, curate_new_ticks, date_range
from tickloom.jobs.feed import run_feed
from tickloom.jobs.full_run import RunJournal, get_run_progress, run_to_curated
from tickloom.jobs.intake import publish_ticks, validate_messages
from tickloom.operators.decode import decode_valid_ticks
from tickloom.plans.index import discover_queries
from tickloom.settings import ALERT_TOPIC, Thresholds
from tickloom.sinks.curated import CURATED_TABLES
from tickloom.sinks.published import open_store
from tickloom.sources.tables import LISTED_SYMBOLS, PRICE_STATE, RAW_TICKS
from tickloom.sources.topics import open_topic
from tickloom.streaming import boards, dedup, notifications, sessions, vwap
from tickloom.streaming.landing import (
    start_landing,
    start_strict_landing,
    union_topic_streams,
)
from tickloom.streaming.processor import ResultTopics, start_processor
from tickloom.streaming.runner import await_termination

# Maps each live table supported by ``track`` to its (start, read) functions.
LIVE_TABLES = {
    "prices": (boards.start_price_upsert, boards.read_prices),
    "windows": (vwap.start_window_upsert, vwap.read_windows),
    "closed-windows": (vwap.start_closed_windows, vwap.read_closed_windows),
    "sessions": (sessions.start_sessions, sessions.read_sessions),
    "distinct-ticks": (dedup.start_tick_dedup, dedup.read_distinct_ticks),
}


def publish(spark: SparkSession, given: Namespace) -> None:
    """Publish stored ticks to the raw topic as keyed JSON messages."""
    acknowledged = publish_ticks(
        _ticks(spark, given),
        open_topic(spark, given.raw_topic),
        given.rejects,
        given.delivery,
    )
    _print_json({"acknowledged": acknowledged})


def feed(spark: SparkSession, given: Namespace) -> None:
    """Publish stored ticks in rounds, as a run that can be monitored and stopped."""
    prices = spark.read.schema(PRICE_STATE.schema).parquet(given.prices)
    _print_json(
        run_feed(
            _ticks(spark, given),
            prices,
            open_topic(spark, given.raw_topic),
            given.root,
            given.bounds,
        )
    )


def clean(spark: SparkSession, given: Namespace) -> None:
    """Write clean ticks to a table and quarantine bad prints and unusable ticks."""
    classified_df = clean_ticks(
        _ticks(spark, given),
        given.root,
        given.delivery,
        given.neighbours,
        given.off_market,
    )
    _print_json(dict(classified_df.groupBy("verdict").count().collect()))


def validate(spark: SparkSession, given: Namespace) -> None:
    """Split the raw topic's messages into valid and invalid records."""
    messages = open_topic(spark, given.raw_topic).read()
    _print_json(validate_messages(messages, given.root, given.delivery, given.strict))


def process(spark: SparkSession, given: Namespace) -> None:
    """Transform raw ticks into enriched ticks, VWAP records and alerts."""
    messages = open_topic(spark, given.raw_topic).stream()
    topics = _get_result_topics(spark, given)
    await_termination(
        start_processor(
            messages, given.state, topics, _thresholds(given), given.interval
        )
    )


def track(spark: SparkSession, given: Namespace) -> None:
    """Incrementally update a live table from the raw topic."""
    start_job, read_table = LIVE_TABLES[given.table]
    ticks = decode_valid_ticks(open_topic(spark, given.raw_topic).stream())
    await_termination(start_job(ticks, given.state, interval_seconds=given.interval))
    _write_or_show(read_table(spark, given.state), given)
    if start_job is vwap.start_closed_windows:
        _print_json({"late_ticks_dropped": vwap.late_ticks_dropped(spark, given.state)})


def notify(spark: SparkSession, given: Namespace) -> None:
    """Consume the alert topic and write notifications to an outbox."""
    alerts = union_topic_streams({ALERT_TOPIC: _get_result_topics(spark, given).alerts})
    await_termination(
        notifications.start_notifications(
            alerts, given.state, given.cooldown, given.interval
        )
    )
    _write_or_show(notifications.read_outbox(spark, given.state), given)


def archive(spark: SparkSession, given: Namespace) -> None:
    """Archive the raw topic by arrival date and expire old partitions."""
    messages = open_topic(spark, given.raw_topic).stream()
    await_termination(
        start_archiving(
            messages,
            given.archive,
            given.retention_days,
            given.interval,
            given.database,
        )
    )


def land(spark: SparkSession, given: Namespace) -> None:
    """Write the three result topics to the landing zone as date-partitioned JSON."""
    start_job = start_strict_landing if given.strict else start_landing
    records = union_topic_streams(_get_result_topics(spark, given).by_name())
    await_termination(
        start_job(
            records,
            given.landing,
            given.records_per_file,
            given.interval,
            drop_copies=False,
        )
    )


def compact(spark: SparkSession, given: Namespace) -> None:
    """Copy landing zone date partitions, compacting them into a few large files."""
    compaction.compact(
        spark, given.landing, given.compacted, date_range(given.date, given.until)
    )


def curate(spark: SparkSession, given: Namespace) -> None:
    """Build the five curated tables for a date or date range."""
    listed_symbols = _read_listed_symbols(spark, given)
    dates = date_range(given.date, given.until)
    counts = build_curated(
        spark,
        given.landing,
        given.curated,
        listed_symbols,
        dates,
        given.database,
        atomic=given.atomic,
    )
    _print_json({topic: asdict(count) for topic, count in counts.items()})


def curate_new(spark: SparkSession, given: Namespace) -> None:
    """Incrementally load newly landed ticks into the fact table and daily summary."""
    curate_new_ticks(spark, given.landing, given.curated)


def discover(spark: SparkSession, given: Namespace) -> None:
    """Register directories under the curated root as tables, inferring schemas from their files."""
    _print_json(catalog.discover_tables(spark, given.curated, given.database))


def run(spark: SparkSession, given: Namespace) -> None:
    """Process, land and curate all available messages in the raw topic."""
    messages = open_topic(spark, given.raw_topic).stream()
    run_record = run_to_curated(
        spark,
        lambda start_job: await_termination(start_job(messages)),
        _read_listed_symbols(spark, given),
        given.root,
        given.database,
        _thresholds(given),
        atomic=given.atomic,
    )
    _print_json(run_record)


def status(spark: SparkSession, given: Namespace) -> None:
    """Show the current run's state, tick count, elapsed time and latest prices."""
    run_record, prices = get_run_progress(spark, given.root)
    last_prices = {
        symbol: float(price)
        for symbol, price in prices.orderBy("symbol").take(given.show)
    }
    _print_json(
        {**run_record, "symbol_count": prices.count(), "last_prices": last_prices}
    )


def stop(spark: SparkSession, given: Namespace) -> None:
    """Stop the active run after its current batch, or clear a crashed run."""
    _print_json({"stopped": RunJournal(spark, given.root).stop()})


def sql(spark: SparkSession, given: Namespace) -> None:
    """Run SQL on the curated tables."""
    store = open_store(spark, given.curated)
    for table in CURATED_TABLES:
        # Reading a table triggers a directory listing, so skip tables the statement does not mention.
        if table.name in given.statement.lower():
            store.read(table).createOrReplaceTempView(table.name)
    _write_or_show(spark.sql(given.statement), given)


def query(spark: SparkSession, given: Namespace) -> None:
    """Run a predefined query on a directory of input tables."""
    _write_or_show(discover_queries()[given.name](spark, given.data), given)


def _get_result_topics(spark: SparkSession, given: Namespace) -> ResultTopics:
    return ResultTopics.below(spark, given.topics, given.topic_names)


def _thresholds(given: Namespace) -> Thresholds:
    return Thresholds(given.price_move, given.volume_multiple)


def _ticks(spark: SparkSession, given: Namespace) -> DataFrame:
    return spark.read.schema(RAW_TICKS.schema).parquet(given.ticks)


def _read_listed_symbols(spark: SparkSession, given: Namespace) -> DataFrame:
    return spark.read.schema(LISTED_SYMBOLS.schema).parquet(given.symbols)


def _write_or_show(df: DataFrame, given: Namespace) -> None:
    if given.output:
        df.write.parquet(given.output)
    else:
        df.show(given.show, truncate=False)


def _print_json(result: object) -> None:
    print(json.dumps(result, sort_keys=True))
