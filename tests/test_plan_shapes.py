"""Test the physical plan properties that queries need in order to scale."""

import contextlib
import io
import re

import pytest

from tests.harness import settings, run_checks_concurrently
from tickloom.plans import alerts, candles, feeds, market, runs, ticks
from tickloom.plans.curated import sql_symbol_ticks
from tickloom.plans.index import discover_queries

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__
    in {module.__name__ for module in (alerts, candles, feeds, market, runs, ticks)}
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "CollectLimit",
)


def explain_plan(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir):
    return run_checks_concurrently(
        request, lambda name: QUERIES[name](spark, awkward_dir)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_plan_avoids_unscalable_operators_and_single_partition_sorts(
    spark, name, results
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = explain_plan(results[name].result())
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_vwap_uses_column_pruning_predicate_pushdown_and_partial_aggregation(
    spark, small_dir
):
    vwap_df = candles.vwap_10s(spark, small_dir)
    plan = explain_plan(vwap_df)
    formatted_plan = explain_plan(vwap_df, "formatted")
    assert (
        "ReadSchema: struct<symbol:string,event_ts:timestamp,price:decimal(18,4),volume:bigint>"
        in formatted_plan
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(volume,0\)", formatted_plan)
    assert plan.count("Exchange") == 1 and re.search(
        r"Exchange .*\n.*HashAggregate.*partial_sum", plan
    )


@pytest.mark.parametrize("query", [ticks.ticks_enriched, ticks.quote_from_spread])
def test_row_level_transforms_do_not_shuffle(spark, small_dir, query):
    assert "Exchange" not in explain_plan(query(spark, small_dir))


def test_both_detectors_share_one_shuffle_without_hot_keys(spark, small_dir):
    assert explain_plan(alerts.tick_alerts(spark, small_dir)).count("Exchange") == 1


def test_filters_do_not_reparse_json(spark, small_dir):
    assert not re.search(
        r"Filter .*from_json", explain_plan(ticks.tick_decode(spark, small_dir))
    )


def test_symbol_query_uses_partition_pruning(spark, small_dir):
    formatted_plan = explain_plan(
        sql_symbol_ticks(spark, small_dir, "QVEXO"), "formatted"
    )
    assert re.search(r"PartitionFilters: .*symbol#\d+ = QVEXO", formatted_plan)


@pytest.mark.parametrize(
    "name", ["candle_rollups", "latest_prices", "top_movers", "daily_returns"]
)
def test_first_and_last_prices_avoid_sort_aggregate(spark, small_dir, name):
    assert "SortAggregate" not in explain_plan(QUERIES[name](spark, small_dir))


@pytest.mark.parametrize(
    "query, scans", [(alerts.price_spikes, 2), (alerts.tick_alerts, 3)]
)
def test_slicing_hot_keys_adds_at_most_one_scan_per_carried_state(
    spark, small_dir, thin_slices, query, scans
):
    assert 1 < explain_plan(query(spark, small_dir)).count("FileScan") <= scans
