"""Compare multi-pass and tiled operators with brute-force results on inputs that need many passes or tiles."""

import itertools
import statistics
from random import Random

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.samples import after_open, make_df, make_tick, ticks
from tickloom.operators import bars, follow_through
from tickloom.operators.clipping import compute_clipped_baseline
from tickloom.operators.comovement import (
    BARS_PER_TILE,
    compute_correlations,
    cluster_by_top_correlation,
)
from tickloom.operators.lookup import join_lookup
from tickloom.operators.throttle import apply_cooldown
from tickloom.operators.trailing import with_trailing_tick_totals
from tickloom.plans.index import discover_queries
from tickloom.plans.statements import load_duckdb_statements


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_above_broadcast_limit_matches_regular_join(spark, how):
    df = make_df(
        spark, "key int", [(key,) for key in [*range(40), None] + [2] * 100 + [3] * 100]
    )
    lookup_df = make_df(
        spark, "key int, square int", [(key, key * key) for key in range(0, 60, 2)]
    )
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], how, max_broadcast_rows=5),
        df.join(lookup_df, "key", how),
    )


def test_cooldown_handles_long_chain_of_overlapping_windows(spark, thin_slices):
    rng = Random(0)
    seconds_by_key = {
        "busy": sorted(rng.sample(range(3_000), 1_200)),
        "quiet": [0, 59, 60, 500],
    }
    expected = []
    for key, times in seconds_by_key.items():
        last_emitted = None
        for prior_count, second in enumerate(times):
            if last_emitted is None or second - last_emitted >= 60:
                expected.append((key, after_open(second), 2 * prior_count))
                last_emitted = second
    rows = [
        (key, after_open(second), 2)
        for key, times in seconds_by_key.items()
        for second in times
    ]
    events_df = make_df(spark, "key string, at timestamp, weight bigint", rows)
    assert_same_rows(apply_cooldown(events_df, ["key"], 60), expected)


@pytest.mark.parametrize("levels_per_pass", [3, 1_000])
def test_clipping_iterates_until_convergence(spark, levels_per_pass):
    volumes = {
        "deep": [1] * 20 + [3**power for power in range(1, 12)],
        "edge": [1] * 5 + [25],
        "one": [7],
    }
    expected = []
    for symbol, inliers in volumes.items():
        iterations = 0
        while (
            filtered := [
                volume for volume in inliers if volume * len(inliers) < 5 * sum(inliers)
            ]
        ) != inliers:
            inliers, iterations = filtered, iterations + 1
        expected.append(
            (symbol, iterations, len(inliers), statistics.fmean(inliers), max(inliers))
        )
    rows = [
        make_tick(volume=volume, symbol=symbol)
        for symbol in volumes
        for volume in [0, *volumes[symbol]]
    ]
    baselines_df = compute_clipped_baseline(
        ticks(spark, *rows), levels_per_pass=levels_per_pass
    )
    assert_same_rows(baselines_df.drop("trade_date", "removed_ticks"), expected)


@pytest.mark.parametrize("symbols_per_block", [2, 100])
def test_tiled_correlations_match_pairwise_reference(spark, symbols_per_block):
    rng = Random(0)
    grid = range(0, 3 * BARS_PER_TILE, 200)
    returns = {
        symbol: {bar: rng.gauss(0, 0.01) for bar in rng.sample(grid, 20)}
        for symbol in "ABCDEＦ𝐆"
    }
    returns["flat"] = dict.fromkeys(grid, 0.001)
    expected = []
    for a, b in itertools.combinations(sorted(returns), 2):
        common_bars = returns[a].keys() & returns[b].keys()
        if len(common_bars) >= 12:
            series = (
                [returns[symbol][bar] for bar in common_bars] for symbol in (a, b)
            )
            expected.append(
                (
                    a,
                    b,
                    len(common_bars),
                    None if "flat" in (a, b) else statistics.correlation(*series),
                )
            )
    rows = [(symbol, *item) for symbol in returns for item in returns[symbol].items()]
    returns_df = make_df(spark, "symbol string, bar bigint, log_return double", rows)
    assert_same_rows(compute_correlations(returns_df, 12, symbols_per_block), expected)


def test_correlation_clustering_connects_long_chains(spark):
    chain = Random(0).sample([f"S{i:02}" for i in range(20)], 20)
    chain_edges = [
        (*sorted(pair), 0.1 + 0.01 * i) for i, pair in enumerate(zip(chain, chain[1:]))
    ]
    other_edges = [
        ("X", "Y", 0.5),
        ("X", "Z", 0.5),
        ("Y", "Z", 0.5),
        ("N", "X", -0.9),
        ("N", "Y", None),
    ]
    pairs_df = make_df(
        spark,
        "symbol_a string, symbol_b string, correlation double",
        chain_edges + other_edges,
    )
    expected = [(symbol, "S00", 20) for symbol in chain] + [
        (symbol, "X", 3) for symbol in "XYZ"
    ]
    assert_same_rows(cluster_by_top_correlation(pairs_df).drop("partner"), expected)


@pytest.mark.parametrize("include_own_instant", [False, True])
def test_trailing_totals_respect_window_boundaries(
    spark, thin_slices, include_own_instant
):
    rng = Random(0)
    trades = [
        (trade_id, rng.randrange(35), rng.randrange(1, 99)) for trade_id in range(300)
    ]
    expected = []
    for trade_id, second, _ in trades:
        sizes = [
            size
            for _, trade_second, size in trades
            if second - 10 <= trade_second < second + include_own_instant
        ]
        expected.append(
            (
                trade_id,
                len(sizes),
                sum(sizes),
                max(sizes, default=None),
                min(sizes, default=None),
            )
        )
    rows = [
        (trade_id, "AAA", after_open(second), size, size)
        for trade_id, second, size in trades
    ]
    trades_df = make_df(
        spark,
        "id bigint, symbol string, event_ts timestamp, price double, volume bigint",
        rows,
    )
    totals_df = with_trailing_tick_totals(
        trades_df.drop("price", "volume"), trades_df, 10, include_own_instant
    )
    assert_same_rows(totals_df.drop("symbol", "event_ts"), expected)


@pytest.mark.parametrize(
    ("name", "module", "limit", "value"),
    [
        ("spike_follow_through", follow_through, "MAX_TICKS_IN_MEMORY", 100),
        ("price_grid_fill", bars, "BARS_PER_STRETCH", 7),
        ("price_model_fit", bars, "BARS_PER_STRETCH", 2),
    ],
)
def test_task_size_limits_do_not_change_results(
    spark, awkward_dir, monkeypatch, name, module, limit, value
):
    monkeypatch.setattr(module, limit, value)
    assert_matches_sql(
        discover_queries()[name](spark, awkward_dir),
        load_duckdb_statements()[name],
        awkward_dir,
    )
