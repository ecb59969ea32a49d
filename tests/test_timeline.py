"""Tests that sliced timelines match a plain per-key window and keep slice sizes bounded."""

import bisect
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.samples import make_df
from tickloom.operators.moving_average import with_prior_emas
from tickloom.operators.ranges import MAX_EXACT_DOUBLE_INT, with_range_number
from tickloom.operators.timeline import (
    Timeline,
    running_max,
    running_min,
    nearest_non_null,
    running_sum,
)

ORDER_COLUMNS = ("at", "id")


def make_skewed_history(spark, num_rows, instants):
    """Build a DataFrame with half its rows on one key and up to ``instants`` distinct timestamps."""
    return spark.range(num_rows).select(
        "id",
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 41).alias("key"),
        F.timestamp_seconds(F.pmod(F.xxhash64("id"), F.lit(instants))).alias("at"),
        F.when(F.col("id") % 7 < 2, F.hash("id") % 100).alias("value"),
    )


def test_range_numbers_match_bisect(spark):
    rng = Random(0)
    sort_keys = [tuple(rng.randrange(-4, 5) for _ in range(3)) for _ in range(400)]
    bounds = sorted(set(rng.sample(sort_keys, 40)))
    df = make_df(spark, "a bigint, b bigint, c bigint", sort_keys)
    result_df = with_range_number(df, "n", [F.col(name) for name in "abc"], bounds)
    assert collect_rows(result_df) == [
        (*key, bisect.bisect(bounds, key)) for key in sort_keys
    ]


def test_rejects_bound_exceeding_double_precision(spark):
    with pytest.raises(ValueError, match="too large"):
        with_range_number(
            spark.range(1), "n", [F.col("id"), F.col("id")], [(MAX_EXACT_DOUBLE_INT, 0)]
        )


@pytest.mark.parametrize("slices", [1, 7, 1_500])
def test_running_aggregates_match_plain_window(spark, slices):
    df = make_skewed_history(spark, 3_000, instants=50)
    timeline = Timeline.fit(df, ["key"], ORDER_COLUMNS, slices)
    result_df = timeline.before(
        df,
        last=nearest_non_null("value"),
        sum=running_sum("value"),
        high=running_max("value"),
    )
    result_df = timeline.after(
        result_df, next=nearest_non_null("value"), low=running_min("value")
    )

    preceding, following = (
        Window.partitionBy("key")
        .orderBy(*map(direction, ORDER_COLUMNS))
        .rowsBetween(Window.unboundedPreceding, -1)
        for direction in (F.asc, F.desc)
    )
    expected_df = df.select(
        "id",
        F.last("value", ignorenulls=True).over(preceding).alias("last"),
        F.zeroifnull(F.sum("value").over(preceding)).alias("sum"),
        F.max("value").over(preceding).alias("high"),
        F.last("value", ignorenulls=True).over(following).alias("next"),
        F.min("value").over(following).alias("low"),
    )
    assert_same_rows(result_df.select(expected_df.columns), expected_df)


@pytest.mark.parametrize("instants", [1, 3, 100_000])
def test_hot_key_is_split_evenly_despite_tied_timestamps(spark, instants):
    df = make_skewed_history(spark, 100_000, instants)
    timeline = Timeline.fit(df, ["key"], ORDER_COLUMNS, slices=50)
    (max_slice_rows,) = (
        timeline.locate(df, "slice")
        .groupBy("key", "slice")
        .count()
        .agg(F.max("count"))
        .first()
    )
    assert max_slice_rows < 2.5 * timeline.slice_rows


def test_fit_collects_boundaries_but_not_sample(spark, monkeypatch):
    df = make_skewed_history(spark, 20_000, instants=500)
    collected_counts = []
    original_collect = type(df).collect

    def spy_collect(self):
        result = original_collect(self)
        collected_counts.append(len(result))
        return result

    monkeypatch.setattr(type(df), "collect", spy_collect)
    timeline = Timeline.fit(df, ["key"], ORDER_COLUMNS, slices=50)
    assert 1 < max(collected_counts) == len(timeline.cuts)


@pytest.mark.parametrize("keys", [["key"], []])
def test_slice_boundaries_are_independent_of_partitioning(spark, keys):
    df = make_skewed_history(spark, 5_000, instants=500)
    single_partition, multi_partition = (
        Timeline.fit(df.repartition(count), keys, ORDER_COLUMNS, slices=20)
        for count in (1, 7)
    )
    assert single_partition.cuts and single_partition == multi_partition


def test_scan_does_not_reuse_slices_from_another_timeline(spark):
    df = make_skewed_history(spark, 500, instants=50)
    by_time, by_id = (
        Timeline.fit(df, [], order, slices=5) for order in (ORDER_COLUMNS, ["id"])
    )
    result_df = by_id.before(
        by_time.before(df, sum=running_sum("value")), previous=nearest_non_null("id")
    )
    assert_same_rows(
        result_df.select("id", "previous"), zip(range(500), [None, *range(499)])
    )


def test_evenly_distributed_keys_are_not_split(spark):
    df = make_skewed_history(spark, 1_000, instants=50).withColumn(
        "key", F.col("id") % 20
    )
    assert Timeline.fit(df, ["key"], ORDER_COLUMNS).cuts == ()


def reference_ema_priors(volumes, weight):
    average = 0.0
    for volume in volumes:
        prior = average or float(volume)
        yield prior
        average = (1 - weight) * prior + weight * volume


@pytest.mark.parametrize("slices", [1, 3, 400])
def test_moving_averages_match_sequential_reference(spark, slices):
    rng = Random(0)
    random_volumes = [rng.choice((0, 1, 100, 2**40)) for _ in range(7_000)]
    histories = {
        "long": [0] * 300 + random_volumes + [0] * 900 + random_volumes,
        "single": [5],
        "silent": [0, 0],
    }
    weights = {"usual": 0.1, "quick": 0.5, "slow": 0.001}
    df = make_df(
        spark,
        "key string, id bigint, volume bigint",
        [
            (key, *indexed_volume)
            for key, volumes in histories.items()
            for indexed_volume in enumerate(volumes)
        ],
    )
    timeline = Timeline.fit(df, ["key"], ["id"], slices)
    ema_df = with_prior_emas(df, timeline, F.col("volume"), weights)
    results = sorted(collect_rows(ema_df, "key", "id", *weights))
    for column_index, weight in enumerate(weights.values(), start=2):
        expected = [
            prior
            for key in sorted(histories)
            for prior in reference_ema_priors(histories[key], weight)
        ]
        assert [row[column_index] for row in results] == pytest.approx(
            expected, rel=1e-10, abs=0
        )
