"""Test that queries match their reference SQL under stress conditions.

Input tables contain edge cases, time series are split into small slices, streams run in several
micro-batches, and every streaming job is crashed and restarted at each of its commit points.
"""

from functools import partial

import pytest

from tests.comparing import assert_matches_sql
from tests.harness import (
    SMALL_SLICE_CONF,
    CrashInjector,
    restart_on_crash,
    settings,
    run_checks_concurrently,
)
from tickloom.jobs import full_run
from tickloom.plans import curated, landing, streams
from tickloom.plans.index import discover_queries
from tickloom.plans.statements import load_duckdb_statements
from tickloom.sources.replay import BATCHES_SETTING, replay
from tickloom.streaming.landing import start_landing

QUERIES = discover_queries()
STATEMENTS = load_duckdb_statements()
STREAM_JOBS = [name for name in STATEMENTS if name.startswith("stream_")] + [
    "landing_strict_stop",
    "ticks_to_curated",
]


@pytest.fixture(scope="module")
def compare(spark, awkward_dir):
    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir), STATEMENTS[name], awkward_dir, min_rows=1
        )

    with settings(spark, {**SMALL_SLICE_CONF, BATCHES_SETTING: "3"}):
        yield compare


@pytest.fixture(scope="module")
def comparisons(request, compare):
    return run_checks_concurrently(request, compare)


@pytest.fixture(scope="module")
def comparisons_after_crashes(request, compare):
    def replay_with_restarts(spark, data_dir, table, start):
        return replay(spark, data_dir, table, restart_on_crash(start))

    def land_with_restarts(records_df, root, **options):
        return restart_on_crash(partial(start_landing, root=root, **options))(
            records_df
        )

    with pytest.MonkeyPatch.context() as patch:
        crash_injector = CrashInjector(patch, nth=2)
        for module in (streams, landing, curated):
            patch.setattr(module, "replay", replay_with_restarts)
        patch.setattr(full_run, "start_landing", land_with_restarts)
        futures = run_checks_concurrently(request, compare)
    assert crash_injector.count >= len(futures)
    return futures


@pytest.mark.parametrize(
    "name", [name for name in STATEMENTS if name not in STREAM_JOBS]
)
def test_query_matches_reference_sql_on_edge_cases(name, comparisons):
    comparisons[name].result()


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_streaming_job_is_exactly_once_across_crashes(name, comparisons_after_crashes):
    comparisons_after_crashes[name].result()
