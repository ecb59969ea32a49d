"""Build the curated tables from the landing zone, either by date or incrementally from a checkpoint."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import utc_date
from tickloom.jobs.catalog import register_curated
from tickloom.operators import facts
from tickloom.operators.candles import drop_superseded_revisions
from tickloom.operators.decode import decode_records
from tickloom.operators.json_records import filter_accepted, filter_rejected
from tickloom.session import cached, run_concurrently, get_task_slots
from tickloom.settings import ALERT_TOPIC, ENRICHED_TOPIC, RESULT_TOPICS, VWAP_TOPIC
from tickloom.sinks.curated import (
    AGG_ALERTS,
    AGG_DAILY_SUMMARY,
    DIM_SYMBOLS,
    FACT_TICK_EVENTS,
    FACT_VWAP,
    CuratedStore,
    CuratedTable,
    quarantine_table,
)
from tickloom.sinks.published import PublishedStore, open_store
from tickloom.sinks.snapshot import SnapshotTable
from tickloom.sources.landing import LandingZone
from tickloom.streaming.runner import await_termination, start_foreach_batch

log = logging.getLogger(__name__)

# Maximum bytes of landed JSON to decode and cache at once per task slot. A single large date may exceed it.
PASS_BYTES_PER_SLOT = 512 * 2**20

# Reject reason for records whose event date does not match their landing partition.
MISDATED = "misdated"

TABLES_BY_TOPIC = {
    ENRICHED_TOPIC: (FACT_TICK_EVENTS, AGG_DAILY_SUMMARY),
    VWAP_TOPIC: (FACT_VWAP,),
    ALERT_TOPIC: (AGG_ALERTS,),
}


@dataclass(frozen=True)
class InputCount:
    """Valid and quarantined record counts for a topic."""

    valid: int = 0
    quarantined: int = 0

    def __add__(self, other: InputCount) -> InputCount:
        return InputCount(
            self.valid + other.valid, self.quarantined + other.quarantined
        )


def date_range(first: dt.date, last: dt.date | None = None) -> list[dt.date]:
    """Return the dates from ``first`` to ``last`` inclusive. ``last`` defaults to ``first``."""
    num_days = ((last or first) - first).days + 1
    if num_days < 1:
        raise ValueError(f"the range ends on {last}, before it starts on {first}")
    return [first + dt.timedelta(offset) for offset in range(num_days)]


def build_curated(
    spark: SparkSession,
    landing_root: str,
    curated_root: str,
    listed: DataFrame,
    dates: Iterable[dt.date],
    database: str | None = None,
    pass_bytes: int | None = None,
    atomic: bool = False,
) -> dict[str, InputCount]:
    """Build the five curated tables for the processing dates and return the input counts by topic.

    Only the partitions for those dates are read and overwritten, so rebuilding a date or rerunning an
    interrupted backfill is idempotent. Records that landed under the wrong date are quarantined,
    because they would otherwise overwrite the partition for their event date.

    ``atomic`` initializes a root whose builds are published atomically, even without atomic directory
    renames. Its tables are read through :func:`open_store` and are not registered in ``database``.
    """
    landing_zone = LandingZone(spark, landing_root)
    store = open_store(spark, curated_root, atomic)
    bytes_by_date = landing_zone.sizes(list(dates))
    counts = dict.fromkeys(RESULT_TOPICS, InputCount())
    with store.building() as target:
        target.overwrite(DIM_SYMBOLS, listed)
        for batch_dates in _batch_dates_by_size(
            bytes_by_date, pass_bytes or get_task_slots(spark) * PASS_BYTES_PER_SLOT
        ):
            inputs = {
                topic: decode_lines(
                    landing_zone.read(topic, batch_dates), topic, by_own_date=True
                )
                for topic in counts
            }
            steps = (
                partial(curate_topic, target, topic, decoded)
                for topic, decoded in inputs.items()
            )
            for topic, count in zip(inputs, run_concurrently(spark, *steps)):
                counts[topic] += count
            log.info("built the dates from %s to %s", batch_dates[0], batch_dates[-1])
    log.info("input records: %s", counts)
    if database and not isinstance(store, PublishedStore):
        register_curated(store, database, dates=list(bytes_by_date))
    return counts


def curate_topic(
    store: CuratedStore,
    topic: str,
    decoded: DataFrame,
    tables: Iterable[CuratedTable] | None = None,
) -> InputCount:
    """Write a topic's curated and quarantine tables from a single scan of its input.

    ``decoded`` is the output of :func:`decode_lines` and must contain all records for its trade dates.
    If there are no valid records, the topic's curated tables are left unchanged.
    """
    with cached(decoded):
        count, dates = _summarize_input(decoded)
        steps = [
            partial(
                store.replace_dates,
                table,
                build_table_rows(table, filter_accepted(decoded)),
                dates,
                count.valid,
            )
            for table in tables or TABLES_BY_TOPIC[topic]
            if count.valid
        ]
        if count.quarantined:
            steps.append(
                partial(
                    store.replace_dates,
                    quarantine_table(topic),
                    filter_rejected(decoded),
                )
            )
        run_concurrently(store.spark, *steps)
    return count


def build_table_rows(table: CuratedTable, records: DataFrame) -> DataFrame:
    """Transform a topic's valid records into rows for ``table``."""
    if table == AGG_DAILY_SUMMARY:
        return facts.build_daily_summary(
            facts.compute_summary_totals(facts.tick_facts(records))
        )
    if table == FACT_VWAP:
        return facts.build_vwap_facts(drop_superseded_revisions(records))
    return {FACT_TICK_EVENTS: facts.tick_facts, AGG_ALERTS: facts.alert_facts}[table](
        records
    )


def curate_new_ticks(
    spark: SparkSession,
    landing_root: str,
    curated_root: str,
    bytes_per_batch: int | None = None,
) -> None:
    """Incrementally load newly landed tick files and update the daily summaries for the affected dates.

    Progress is tracked by a file stream checkpoint. Summaries are updated from stored totals, so existing
    facts are not rescanned. Do not use both this and :func:`build_curated` on the same ``curated_root``.
    """
    store = open_store(spark, curated_root)
    if isinstance(store, PublishedStore):
        raise ValueError(
            f"{curated_root} is published by manifest, and takes only whole builds"
        )
    totals = SnapshotTable(
        store.root / "_state" / "summary_totals",
        facts.SUMMARY_TOTALS_SCHEMA,
        F.col("trade_date"),
    )

    def update_summaries(new_facts: DataFrame, batch_id: int) -> None:
        totals.merge(
            batch_id,
            facts.compute_summary_totals(new_facts),
            facts.merge_summary_totals,
        )
        store.replace_dates(
            AGG_DAILY_SUMMARY, facts.build_daily_summary(totals.read_last_written())
        )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        with cached(decode_lines(lines, ENRICHED_TOPIC)) as decoded:
            count, _ = _summarize_input(decoded)
            log.info("batch %d of new ticks: %s", batch_id, count)
            new_facts = facts.tick_facts(filter_accepted(decoded))
            run_concurrently(
                spark,
                partial(
                    store.append, FACT_TICK_EVENTS, new_facts, batch_id, count.valid
                ),
                partial(
                    store.append,
                    quarantine_table(ENRICHED_TOPIC),
                    filter_rejected(decoded),
                    batch_id,
                ),
                partial(update_summaries, new_facts, batch_id),
            )

    new_lines = LandingZone(spark, landing_root).stream(ENRICHED_TOPIC, bytes_per_batch)
    await_termination(
        start_foreach_batch(new_lines, store.root, process_batch, interval_seconds=None)
    )


def decode_lines(lines: DataFrame, topic: str, by_own_date: bool = False) -> DataFrame:
    """Decode rows of ``landing_date`` and ``payload``, retaining the raw payload only for invalid records.

    If ``by_own_date`` is set, also reject records whose timestamp does not fall on their landing date.
    """
    decoded = decode_records(lines.drop("topic", "source_block"), topic)
    if by_own_date:
        misdated_reason = F.when(
            utc_date("timestamp") != F.col("landing_date"), MISDATED
        )
        decoded = decoded.withColumn(
            "reject_reason", F.coalesce("reject_reason", misdated_reason)
        )
    return decoded.withColumn(
        "payload", F.when(F.col("reject_reason").isNotNull(), F.col("payload"))
    )


def _batch_dates_by_size(
    bytes_by_date: Mapping[dt.date, int], pass_bytes: int
) -> Iterator[list[dt.date]]:
    """Yield sorted dates in batches of at most ``pass_bytes``. An oversized date gets its own batch."""
    batch_dates, batch_bytes = [], 0
    for day in sorted(bytes_by_date):
        if batch_dates and batch_bytes + bytes_by_date[day] > pass_bytes:
            yield batch_dates
            batch_dates, batch_bytes = [], 0
        batch_dates.append(day)
        batch_bytes += bytes_by_date[day]
    if batch_dates:
        yield batch_dates


def _summarize_input(decoded: DataFrame) -> tuple[InputCount, list[dt.date]]:
    """Return the input counts and the distinct trade dates of the valid records."""
    is_valid = F.col("reject_reason").isNull()
    valid_count, quarantined_count, dates = decoded.agg(
        F.count_if(is_valid),
        F.count_if(~is_valid),
        F.collect_set(F.when(is_valid, utc_date("timestamp"))),
    ).first()
    return InputCount(valid_count, quarantined_count), dates
