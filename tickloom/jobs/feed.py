"""Replay stored ticks to the raw topic in batches, recording progress for status queries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.jobs.full_run import RunJournal, RunRecord
from tickloom.jobs.intake import publish_ticks
from tickloom.operators.prices import get_latest_snapshot_rows, newest_snapshot_rows
from tickloom.operators.runs import COMPLETED, RUNNING
from tickloom.operators.ticks import filter_valid_ticks
from tickloom.sources.replay import build_arrival_filters
from tickloom.sources.topics import Topic
from tickloom.storage import unique_name, write_and_read


def run_feed(
    ticks: DataFrame,
    stored_prices: DataFrame,
    topic: Topic,
    root: str,
    batch_boundaries: Sequence[dt.datetime],
    on_progress: Callable[[], object] = lambda: None,
) -> RunRecord:
    """Publish ``ticks`` in batches split by arrival time at ``batch_boundaries``. Return the final run record.

    Once a batch is acknowledged, its ticks are merged into ``stored_prices`` and the snapshot is saved
    to a new directory. That directory, the batch number (as ``tick_count``) and the cumulative message
    count are committed in one write to the run record, so a status query never mixes prices and progress
    from different batches. Empty batches save nothing. A stop request takes effect before the next batch.

    ``on_progress`` is called before the first batch, after each batch, and after the run ends.
    """
    batch_filters = build_arrival_filters(batch_boundaries)
    state_store = RunJournal(ticks.sparkSession, root)
    with state_store.run(total_ticks=len(batch_filters), published_count=0) as run_id:

        def save_snapshot(prices: DataFrame, **progress: int) -> DataFrame:
            folder = f"prices/{unique_name()}"
            snapshot_df = write_and_read(prices, f"{root}/{folder}")
            state_store.note_progress(run_id, prices_folder=folder, **progress)
            return snapshot_df

        prices, published_count = (
            save_snapshot(
                stored_prices.withColumn("last_tick_id", F.lit(None).cast("bigint"))
            ),
            0,
        )
        on_progress()
        for batch_number, batch_filter in enumerate(batch_filters, start=1):
            if not state_store.advance(run_id, RUNNING):
                break
            batch_df = ticks.filter(batch_filter)
            if ack_count := publish_ticks(
                batch_df, topic, f"{root}/rejects", f"run-{run_id}-{batch_number}"
            ):
                published_count += ack_count
                merged_df = newest_snapshot_rows(
                    prices.unionByName(
                        get_latest_snapshot_rows(filter_valid_ticks(batch_df))
                    )
                )
                prices = save_snapshot(
                    merged_df, tick_count=batch_number, published_count=published_count
                )
            on_progress()
        state_store.advance(run_id, COMPLETED)
    on_progress()
    return state_store.current()
