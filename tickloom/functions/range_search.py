"""Executor-side code for spike follow-through: range queries over one slice of ticks.

This module imports nothing from the package, so it can be shipped to executors with the task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

FOLLOWER_SCHEMA = (
    "spike_id bigint, follow_ticks bigint, follow_volume bigint, end_at bigint, end_id bigint, "
    "end_units bigint, reverted_at bigint"
)


def find_first_in_range(
    values: np.ndarray, starts: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """For each query, find the first index at or after ``start`` whose value is in ``[low, high]``.

    Returns ``len(values)`` for queries with no match. This is a bottom-up merge sort tree: after
    sorting by value, each query is a contiguous range, covered by aligned blocks of 1, 2, 4, ...
    entries with at most two of each size. Each block is sorted by index and binary searched.
    Runtime is near-linear regardless of range width.
    """
    size = len(values)
    indices = np.argsort(values, kind="stable")
    left = np.searchsorted(values[indices], lows, side="left")
    right = np.searchsorted(values[indices], highs, side="right")
    first_match = np.full(len(starts), size)
    block_ids = np.arange(size)
    while (left < right).any():
        # All blocks share one sorted array. The trailing sentinel means "no match in this block".
        entries = np.append(
            np.sort(block_ids * size + indices, kind="stable"), (size + 1) * size
        )
        is_active = left < right
        for boundary, boundary_block in ((left, left), (right, right - 1)):
            query_idx = np.flatnonzero(is_active & (boundary % 2 == 1))
            offsets = boundary_block[query_idx] * size
            candidates = (
                entries[np.searchsorted(entries, offsets + starts[query_idx])] - offsets
            )
            first_match[query_idx] = np.minimum(first_match[query_idx], candidates)
        indices = entries[:-1] % size
        block_ids = block_ids // 2
        left = (left + 1) // 2
        right = right // 2
    return first_match


def followers_in_slice(spikes: pa.Table, ticks: pa.Table) -> pa.Table:
    """Aggregate the ticks that follow each spike in this slice and find the first price reversion.

    Timestamps are in microseconds and prices in integer units. A spike's follow-through window is
    ``(at, until]``, and a reversion is a tick priced within ``[band_low, band_high]``. Spikes with
    no ticks in their window are omitted.
    """
    ticks = ticks.sort_by([("at", "ascending"), ("tick_id", "ascending")])
    timestamps, tick_ids, price_units, volumes = (
        ticks[name].to_numpy() for name in ("at", "tick_id", "units", "volume")
    )
    start = np.searchsorted(timestamps, spikes["at"].to_numpy(), side="right")
    stop = np.searchsorted(timestamps, spikes["until"].to_numpy(), side="right")
    has_ticks = start < stop
    spikes = spikes.filter(pa.array(has_ticks))
    start = start[has_ticks]
    stop = stop[has_ticks]

    cumulative_volume = np.concatenate([[0], np.cumsum(volumes)])
    reversion_idx = find_first_in_range(
        price_units,
        start,
        spikes["band_low"].to_numpy(),
        spikes["band_high"].to_numpy(),
    )
    return pa.table(
        {
            "spike_id": spikes["spike_id"],
            "follow_ticks": stop - start,
            "follow_volume": cumulative_volume[stop] - cumulative_volume[start],
            "end_at": timestamps[stop - 1],
            "end_id": tick_ids[stop - 1],
            "end_units": price_units[stop - 1],
            "reverted_at": pa.array(
                timestamps[np.minimum(reversion_idx, stop - 1)],
                mask=reversion_idx >= stop,
            ),
        }
    )
