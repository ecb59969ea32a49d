"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

Repeatedly takes the longest common run of unmarked tokens as a tile and marks it in both sequences,
until no run of the minimum length remains. Tiles may occur in any order, so reordered sentences
are matched too. The search starts with large hash windows to find long runs first.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_MODULUS = (1 << 61) - 1
_BASE = 1_000_003


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def find_greedy_tiles(
    pattern: Sequence[int | None], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Return the tiles, longest first, breaking ties by position in ``pattern`` and then in ``text``.

    ``None`` never matches. It represents excluded tokens and is also used to mark tiled ones.
    """
    pattern, text, tiles = list(pattern), list(text), []
    search_length = max(min(len(pattern), len(text)) // 2, min_match)
    while True:
        queue = list(_find_maximal_matches(pattern, text, search_length))
        heapq.heapify(queue)
        while queue:
            negative_length, p_pos, t_pos = heapq.heappop(queue)
            length = -negative_length
            unmarked = [
                None not in pair
                for pair in zip(
                    pattern[p_pos : p_pos + length], text[t_pos : t_pos + length]
                )
            ]
            if all(unmarked):
                tiles.append(Tile(p_pos, t_pos, length))
                pattern[p_pos : p_pos + length] = text[t_pos : t_pos + length] = [
                    None
                ] * length
                continue
            # This match overlaps longer tiles. Requeue its remaining unmarked runs.
            for offset, run_length in _find_true_runs(unmarked):
                if run_length >= search_length:
                    heapq.heappush(queue, (-run_length, p_pos + offset, t_pos + offset))
        if search_length == min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


def _find_maximal_matches(
    pattern: list[int | None], text: list[int | None], search_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-length, pattern_start, text_start)`` for unmarked matches of at least ``search_length`` tokens."""
    starts_by_hash = defaultdict(list)
    for p_pos, window_hash in _iter_rolling_hashes(pattern, search_length):
        starts_by_hash[window_hash].append(p_pos)
    if not starts_by_hash:
        return

    def tokens_match(p_pos: int, t_pos: int) -> bool:
        in_bounds = 0 <= p_pos < len(pattern) and 0 <= t_pos < len(text)
        return (
            in_bounds and pattern[p_pos] is not None and pattern[p_pos] == text[t_pos]
        )

    for t_pos, window_hash in _iter_rolling_hashes(text, search_length):
        for p_pos in starts_by_hash.get(window_hash, ()):
            if not tokens_match(p_pos - 1, t_pos - 1):
                length = 0
                while tokens_match(p_pos + length, t_pos + length):
                    length += 1
                if length >= search_length:
                    yield -length, p_pos, t_pos


def _iter_rolling_hashes(
    tokens: list[int | None], width: int
) -> Iterator[tuple[int, int]]:
    """Yield the start index and rolling hash of every window of unmarked tokens."""
    base_power = pow(_BASE, width, _MODULUS)
    window_hash = 0
    run_length = 0
    for i, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        window_hash = (
            window_hash * _BASE
            + token
            - (tokens[i - width] * base_power if run_length > width else 0)
        ) % _MODULUS
        if run_length >= width:
            yield i - width + 1, window_hash


def _find_true_runs(flags: list[bool]) -> Iterator[tuple[int, int]]:
    """Yield the start index and length of each run of true flags."""
    start = 0
    for flag, run in groupby(flags):
        length = len(list(run))
        if flag:
            yield start, length
        start += length
