"""Consolidated best bid and ask per symbol across all feeds, as of every quote update.

A quote is active from its tick until its feed replaces it or times out. Window functions would need
a column per feed to track this, and the feeds are not known in advance. Instead, each slice of a
symbol's history is processed with NumPy and Arrow, at a cost independent of the number of feeds.
Quotes from earlier slices that are still active at the start of a slice are carried into it.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import MICROS_PER_SECOND
from tickloom.functions.ordering import sort_key
from tickloom.operators.ticks import has_valid_quote
from tickloom.operators.timeline import Timeline
from tickloom.settings import IDLE_SECONDS

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNKNOWN_FEED = "unknown"

_ORDER_COLUMNS = ("event_us", "tick_id")
_MAX_TICK_ID = 2**63 - 1


def consolidate_quotes(ticks: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Return the best active bid and ask as of each tick with a valid quote, including that quote.

    A feed's latest quote stays active for ``idle_seconds``. Price ties go to the most recent quote.
    The market is ``locked`` when the best bid equals the best ask, and ``crossed`` when it is higher.
    """
    if idle_seconds < 0:
        raise ValueError("idle_seconds cannot be negative")
    idle_us = idle_seconds * MICROS_PER_SECOND
    quotes = ticks.filter(
        (F.col("symbol") != "") & F.col("event_ts").isNotNull() & has_valid_quote()
    ).select(
        "symbol",
        F.coalesce("source", F.lit(UNKNOWN_FEED)).alias("feed"),
        F.unix_micros("event_ts").alias("event_us"),
        "tick_id",
        "bid",
        "ask",
    )
    timeline = Timeline.fit(quotes, ["symbol"], _ORDER_COLUMNS)
    sliced_quotes = timeline.sliced(quotes).withColumn("is_own", F.lit(True))
    if timeline.cuts:
        sliced_quotes = sliced_quotes.unionByName(
            _carry_forward_quotes(sliced_quotes, timeline, idle_us)
        )

    dtypes = dict(quotes.dtypes)
    schema = (
        f"tick_id {dtypes['tick_id']}, symbol string, event_ts bigint, feed_count int, "
        f"best_bid {dtypes['bid']}, best_ask {dtypes['ask']}, bid_source string, ask_source string"
    )
    best_quotes = sliced_quotes.groupBy("symbol", timeline.slice_column).applyInArrow(
        lambda group: _consolidate_slice(group, idle_us), schema
    )
    bid, ask = F.col("best_bid"), F.col("best_ask")
    market_state = (
        F.when(bid < ask, "normal").when(bid == ask, "locked").otherwise("crossed")
    )
    return best_quotes.withColumns(
        {"event_ts": F.timestamp_micros("event_ts"), "market_state": market_state}
    )


def _carry_forward_quotes(
    sliced_quotes: DataFrame, timeline: Timeline, idle_us: int
) -> DataFrame:
    """Copy each feed's last quote in a slice to every later slice in which it may still be active."""
    slice_id = F.col(timeline.slice_column)
    order_key = sort_key(*map(F.col, _ORDER_COLUMNS))
    last_quotes = (
        timeline.of_cut_keys(sliced_quotes)
        .groupBy("symbol", "feed", slice_id)
        .agg(
            *(
                F.max_by(name, order_key).alias(name)
                for name in (*_ORDER_COLUMNS, "bid", "ask")
            )
        )
    )
    next_quote_slice = F.lead(slice_id).over(
        Window.partitionBy("symbol", "feed").orderBy(slice_id)
    )
    return (
        timeline.locate(
            last_quotes,
            "ends_in",
            event_us=F.col("event_us") + idle_us,
            tick_id=F.lit(_MAX_TICK_ID),
        )
        .withColumn("ends_in", F.least("ends_in", next_quote_slice))
        .filter(F.col("ends_in") > slice_id)
        .withColumn(
            timeline.slice_column, F.explode(F.sequence(slice_id + 1, "ends_in"))
        )
        .withColumn("is_own", F.lit(False))
        .drop("ends_in")
    )


def _consolidate_slice(quotes: pa.Table, idle_us: int) -> pa.Table:
    """Consolidate one slice. After sorting, quote ``i`` is active for rows ``i`` to ``ends[i] - 1``."""
    quotes = quotes.sort_by([(name, "ascending") for name in _ORDER_COLUMNS])
    timestamps = quotes["event_us"].to_numpy()
    ends = np.searchsorted(timestamps, timestamps + idle_us, "right")

    feed_ids = quotes["feed"].combine_chunks().dictionary_encode().indices.to_numpy()
    feed_order = np.argsort(feed_ids, kind="stable")
    has_next_quote = np.diff(feed_ids[feed_order]) == 0
    np.minimum.at(ends, feed_order[:-1][has_next_quote], feed_order[1:][has_next_quote])

    best_bid_idx = _find_best_active_quotes(
        pc.array_sort_indices(quotes["bid"], "ascending").to_numpy(), ends
    )
    best_ask_idx = _find_best_active_quotes(
        pc.array_sort_indices(quotes["ask"], "descending").to_numpy(), ends
    )
    output_columns = {
        "tick_id": quotes["tick_id"],
        "symbol": quotes["symbol"],
        "event_ts": timestamps,
        "feed_count": np.cumsum(1 - np.bincount(ends)[:-1], dtype=np.int32),
        "best_bid": quotes["bid"].take(best_bid_idx),
        "best_ask": quotes["ask"].take(best_ask_idx),
        "bid_source": quotes["feed"].take(best_bid_idx),
        "ask_source": quotes["feed"].take(best_ask_idx),
    }
    return pa.table(output_columns).filter(quotes["is_own"])


def _find_best_active_quotes(
    sorted_indices: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the index of the best active quote per row, given ``sorted_indices`` from worst to best.

    Uses a reverse sparse table: two blocks of the same power-of-two length cover each quote's active
    range. From longest to shortest, each block propagates its maximum rank to its two halves.
    """
    row_indices = np.arange(len(ends))
    ranks = np.empty_like(row_indices)
    best_ranks = np.zeros_like(row_indices)
    ranks[sorted_indices] = row_indices
    levels = np.frexp(ends - row_indices)[1] - 1
    for level in range(levels.max(), -1, -1):
        block_size = 1 << level
        starts = np.flatnonzero(levels == level)
        best_ranks[block_size:] = np.maximum(
            best_ranks[block_size:], best_ranks[:-block_size]
        )
        np.maximum.at(best_ranks, starts, ranks[starts])
        np.maximum.at(best_ranks, ends[starts] - block_size, ranks[starts])
    return sorted_indices[best_ranks]
