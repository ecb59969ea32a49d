"""Tests for greedy string tiling against a brute-force reference, and for benchmark contamination detection."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    with_conflicting_columns,
    make_documents,
    generate_text,
    table,
)
from tickloom.llm.decontamination import TilingSettings, find_leaks, flag_contaminated
from tickloom.llm.seed_filter import build_seed_filter
from tickloom.llm.tiling import find_greedy_tiles

BENCHMARK_SCHEMA = "item_id long, text string"


def tiles_by_brute_force(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def get_match_length(pattern_pos, text_pos):
        pairs = zip([*pattern[pattern_pos:], None], [*text[text_pos:], None])
        return next(
            length for length, (a, b) in enumerate(pairs) if a is None or a != b
        )

    while True:
        matches = [
            (i, j, get_match_length(i, j))
            for i in range(len(pattern))
            for j in range(len(text))
        ]
        i, j, length = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if length < min_match:
            return tiles
        tiles.append((i, j, length))
        pattern[i : i + length] = text[j : j + length] = [None] * length


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(-1, 1), max_size=30),
    st.lists(st.sampled_from([-1, 0, 0, 1, None])),
    st.integers(1, 3),
)
def test_running_karp_rabin_tiling_matches_brute_force(pattern, text, min_match):
    text = text + pattern[3:] + pattern[:9]
    assert find_greedy_tiles(pattern, text, min_match) == tiles_by_brute_force(
        pattern, text, min_match
    )


def test_detects_full_reordered_and_partial_benchmark_items(spark):
    words = [f"w{i}" for i in range(40)]

    def make_passage(*spans):
        return " filler ".join(" ".join(words[start:end]) for start, end in spans)

    items = [
        (1, make_passage((0, 40))),
        (1, make_passage((0, 40))),
        (2, None),
        (3, "too short"),
        (None, "a b c d e"),
    ]
    items += [
        (5, "p q r s t"),
        (4, "P, Q, R, S, T"),
        (6, generate_text(6, 100, "west")),
        (7, " ".join("fghijklmnouv")),
    ]
    cases = [
        # doc_id, text, number of matched items, best-matching item, its coverage
        (
            1,
            f"{generate_text(1, 80_000)} {make_passage((0, 40)).upper().replace(' ', '!! | ')}",
            1,
            1,
            1.0,
        ),
        (2, make_passage((30, 40), (10, 30), (0, 10)), 1, 1, 1.0),
        (3, make_passage((0, 15), (35, 40)), 1, 1, 0.5),
        (3, make_passage((0, 15), (35, 40)), 1, 1, 0.5),
        (4, make_passage((0, 12), (0, 12), (36, 40), (20, 24)), 0, None, None),
        (9, make_passage((0, 13)), 1, 1, 0.325),
        (10, " ".join(generate_text(6, 100, "west").split()[:19]), 0, None, None),
        (11, "f g h i j k", 1, 7, 0.5),
        (12, "f g h i j", 0, None, None),
        (5, "too short", 0, None, None),
        (6, None, 0, None, None),
        (7, "", 0, None, None),
        (8, "p q r s t", 2, 4, 1.0),
        (None, "so a b c d e", 1, None, 1.0),
        (None, generate_text(2, 50), 0, None, None),
    ]
    flags = flag_contaminated(
        make_documents(spark, [case[:2] for case in cases]),
        with_conflicting_columns(table(spark, BENCHMARK_SCHEMA, items)),
    )
    assert_same_rows(
        flags,
        [
            (doc_id, n_matches > 0, n_matches, *best_match)
            for doc_id, _, n_matches, *best_match in cases
        ],
    )


@pytest.mark.parametrize("common_seed_items", [1, 1000])
def test_excluding_common_seeds_from_join_still_finds_all_leaks(
    spark, common_seed_items
):
    template = generate_text(0, 12)
    items = [
        (n, f"{template} {generate_text(n, 2 + 3 * n, 'south')}") for n in range(1, 9)
    ]
    docs = [
        (0, template),
        *((n, " ".join(text.split()[n : 12 + 2 * n])) for n, text in items),
    ]
    expected = []
    for (doc_id, text), (item_id, item) in (
        (doc, item) for doc in docs for item in items
    ):
        tiles = tiles_by_brute_force(item.split(), text.split(), 5)
        if 2 * sum(length for *_, length in tiles) >= len(item.split()):
            expected.append((doc_id, item_id, tiles))
    tiling_settings = TilingSettings(
        long_passage_coverage=0.5, common_seed_items=common_seed_items
    )
    leaks = find_leaks(
        make_documents(spark, docs),
        table(spark, BENCHMARK_SCHEMA, items),
        tiling_settings,
    )
    assert sorted(leaks.select("key.doc_id", "item_id", "tiles").collect()) == expected
    assert 10 < len(expected) < len(docs) * len(items)


def test_empty_benchmark_flags_no_documents(spark):
    flags = flag_contaminated(
        make_documents(spark, [(1, generate_text(1, 20))]),
        table(spark, BENCHMARK_SCHEMA, []),
    )
    assert collect_rows(flags) == [(1, False, 0, None, None)]


def test_seed_filter_has_no_false_negatives_and_few_false_positives(spark):
    seeds = spark.range(60_000).select(F.xxhash64("id").alias("seed"), "id")
    hashes = seeds.orderBy("id").toArrow()["seed"].to_numpy().view(np.uint64)
    matched_indices = build_seed_filter(seeds.filter("id < 10000")).passing(hashes)
    assert (
        matched_indices[:10_000].tolist() == list(range(10_000))
        and len(matched_indices) < 10_010
    )
