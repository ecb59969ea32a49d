"""Test that moving average task sizes stay bounded as the number of weights or ticks grows."""

import sys
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.harness import SMALL_SLICE_CONF, settings
from tests.samples import make_df
from tests.test_plan_shapes import explain_plan
from tickloom.operators import moving_average
from tickloom.operators.alerts import with_volume_average
from tickloom.operators.timeline import Timeline
from tickloom.plans import alerts, streams


@pytest.mark.parametrize("slicing", [{}, SMALL_SLICE_CONF], ids=["whole", "cut"])
def test_multiple_weights_add_no_sorts(spark, small_dir, slicing):
    with settings(spark, slicing):
        single_weight_plan = explain_plan(
            alerts.ema_weight_tuning(spark, small_dir, [10])
        )
        multi_weight_plan = explain_plan(alerts.ema_weight_tuning(spark, small_dir))
    assert 0 < single_weight_plan.count("Sort [") == multi_weight_plan.count("Sort [")


@pytest.mark.parametrize("count", [10_000, 40_000])
def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, count):
    monkeypatch.setattr(moving_average, "_TASK_ROWS", 500)
    ticks_df = spark.range(count).select(
        F.col("id").alias("tick_id"),
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 401).alias("symbol"),
        F.timestamp_seconds("id").alias("event_ts"),
        (F.col("id") % 7).alias("volume"),
    )
    partition_counts_df = (
        with_volume_average(ticks_df)
        .groupBy(F.spark_partition_id())
        .agg(F.count("new_avg"))
    )
    sizes = [size for _, size in collect_rows(partition_counts_df)]
    assert sum(sizes) == count and max(sizes) < 4_000


@pytest.mark.parametrize("slicing", [{}, SMALL_SLICE_CONF], ids=["whole", "cut"])
def test_smaller_tasks_add_no_shuffles(spark, small_dir, monkeypatch, slicing):
    with settings(spark, slicing):
        default_plan = explain_plan(alerts.tick_alerts(spark, small_dir))
        monkeypatch.setattr(moving_average, "_TASK_ROWS", 1_000)
        repartitioned_plan = explain_plan(alerts.tick_alerts(spark, small_dir))
    assert "REPARTITION_BY_NUM" in repartitioned_plan and repartitioned_plan.count(
        "Exchange"
    ) == default_plan.count("Exchange")


@pytest.mark.parametrize(
    "query", [alerts.ema_weight_tuning, alerts.tick_alerts, streams.stream_alerts]
)
def test_task_size_does_not_change_results(spark, small_dir, monkeypatch, query):
    expected = collect_rows(query(spark, small_dir))
    monkeypatch.setattr(moving_average, "_TASK_ROWS", 100)
    assert expected
    assert_same_rows(query(spark, small_dir), expected)


def reference_clamped_ema_priors(volumes, weight):
    """Return prior EMAs seeded by a positive first volume, with outputs clamped to at least the smallest normal double."""
    emas = accumulate(
        volumes[:-1], lambda ema, volume: (1 - weight) * ema + weight * volume
    )
    return [max(ema, sys.float_info.min) for ema in (volumes[0], *emas)]


@pytest.mark.parametrize("slices", [1, 6])
def test_emas_match_reference_when_blocks_are_shortened_for_alignment(spark, slices):
    rng = Random(0)
    random_volumes = [rng.choice((0, 1, 100, 2**62)) for _ in range(6_900)]
    volumes = [5] + random_volumes + [0] * 2_000 + random_volumes
    # Aligning with weight 0.5 shortens the blocks for weight 0.3 to just over half their length.
    weights = {"a": 0.3, "b": 0.05, "c": 0.5, "d": 0.2, "e": 0.3}
    df = make_df(
        spark,
        "key int, id bigint, volume bigint",
        [(0, *item) for item in enumerate(volumes)],
    )
    timeline = Timeline.fit(df, ["key"], ["id"], slices)
    ema_df = moving_average.with_prior_emas(df, timeline, F.col("volume"), weights)
    results = sorted(collect_rows(ema_df, "id", *weights))
    for column_index, weight in enumerate(weights.values(), start=1):
        expected = reference_clamped_ema_priors(volumes, weight)
        assert [row[column_index] for row in results] == pytest.approx(
            expected, rel=1e-10, abs=0
        )
