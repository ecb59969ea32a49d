"""Test model accuracy on holdout and synthetic data, and check for look-ahead bias."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows, fetch_sql_rows
from tests.samples import DAY, after_open, day, make_tick, ticks, write_table
from tickloom.models import liquidity, regimes
from tickloom.models.next_window import SpikeRisk, VolumeForecast
from tickloom.plans import learning
from tickloom.plans.inputs import read_usable_ticks
from tickloom.plans.statements import render_statement
from tickloom.sources.tables import RAW_TICKS

HELD_OUT_EXAMPLES_SQL = """
    WITH bars AS (
        SELECT symbol, bar, ln(1 + sum(volume)) AS log_volume,
               count(*) FILTER (prev_units > 0 AND abs(units - prev_units) * 50 >= prev_units) > 0 AS spiked
        FROM price_steps GROUP BY symbol, bar
    )
    SELECT a.symbol, make_timestamp(a.bar * 10000000) AS window_start, b.spiked, a.log_volume, b.log_volume
    FROM bars a JOIN bars b ON b.symbol = a.symbol AND b.bar = a.bar + 1
    WHERE window_start >= DATE '2025-03-20'
"""


@pytest.fixture(scope="module")
def examples(medium_dir):
    return fetch_sql_rows(render_statement(HELD_OUT_EXAMPLES_SQL), medium_dir)


def generate_random_walk(rng, seconds, symbol="AAA", stress_factor=lambda second: 1):
    """Yield one tick per given second, scaling volatility, spread and volume by ``stress_factor``."""
    price = 100.0
    for second in seconds:
        price *= 1 + rng.gauss(0, 0.0003 * stress_factor(second))
        half_spread = 0.01 * stress_factor(second) * rng.uniform(0.8, 1.2)
        volume = round(rng.lognormvariate(5, 0.2) * stress_factor(second))
        quote = {
            "bid": round(price - half_spread, 4),
            "ask": round(price + half_spread, 4),
        }
        yield make_tick(second, round(price, 4), volume, symbol=symbol, **quote)


def test_spike_risk_meets_minimum_auc_on_holdout(spark, medium_dir, examples, folder):
    model = SpikeRisk(spark, str(folder))
    scored = collect_rows(
        model.backtest(
            read_usable_ticks(spark, medium_dir), learning.HOLDOUT_START_DATE
        )
    )
    assert_same_rows([row[:3] for row in scored], [row[:3] for row in examples])
    assert all(0 <= row[3] <= 1 for row in scored)
    positive_scores, negative_scores = (
        np.array([row[3] for row in scored if row[2] == label])
        for label in (True, False)
    )
    auc = (positive_scores[:, None] > negative_scores[None, :]).mean()
    assert auc >= 0.65
    assert model.held_out_metrics()["area_under_roc"] == pytest.approx(auc, abs=0.01)


def test_volume_forecast_beats_naive_baseline(spark, medium_dir, examples):
    scored = collect_rows(learning.volume_forecast(spark, medium_dir))
    assert_same_rows(
        [row[:4] for row in scored], [(*row[:2], *row[3:]) for row in examples]
    )
    baseline, actual, predicted = np.array([row[2:] for row in scored]).T
    assert np.linalg.norm(predicted - actual) <= 0.9 * np.linalg.norm(baseline - actual)


@pytest.mark.parametrize("model", [SpikeRisk, VolumeForecast])
def test_predictions_have_no_lookahead_and_cover_unseen_symbols(spark, folder, model):
    rng = Random(0)
    past_ticks = [*generate_random_walk(rng, range(0, 600, 3)), make_tick(100, 110)]
    symbols = ("AAA", "NEW")
    for symbol in symbols:
        past_ticks += generate_random_walk(rng, range(DAY, DAY + 100, 3), symbol)

    def predict(name, price, volume):
        future_ticks = [
            make_tick(DAY + second, price, volume, symbol=key)
            for second in (100, 115)
            for key in symbols
        ]
        scored_df = model(spark, str(folder / name)).backtest(
            ticks(spark, *past_ticks, *future_ticks), day(1)
        )
        return {
            row[:2]: row[-1]
            for row in collect_rows(scored_df)
            if row[1] < after_open(DAY + 100)
        }

    baseline = predict("calm", 100, 100)
    assert len(baseline) == 20 and min(baseline.values()) >= 0
    assert predict("wild", 900, 10**9) == pytest.approx(baseline, abs=1e-6)


def test_liquidity_clusters_are_compact_and_stable_when_scoring_one_day(
    spark, medium_dir, folder
):
    features_df = liquidity.compute_liquidity_features(
        read_usable_ticks(spark, medium_dir)
    )
    liquidity.fit_clusters(features_df, str(folder / "model"))
    assignments = collect_rows(
        liquidity.assign_clusters(features_df, str(folder / "model"))
    )

    points, labels = np.array([row[2:5] for row in assignments]), np.array(
        [row[5] for row in assignments]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.55 * (points**2).sum()

    single_day_df = liquidity.assign_clusters(
        features_df.filter(F.col("trade_date") == day(0)), str(folder / "model")
    )
    assert_same_rows(single_day_df, [row for row in assignments if row[1] == day(0)])


def test_anomaly_scores_detect_outliers_missed_by_thresholds(spark, tmp_path):
    rng = Random(0)
    rows = [
        *generate_random_walk(rng, range(1_000)),
        *generate_random_walk(rng, range(1_000), "WILD", lambda second: 4),
    ]
    anomaly_ids = {200, 500, 800}
    for row in map(rows.__getitem__, anomaly_ids):
        row.update(
            volume=600,
            bid=round(row["price"] - 0.04, 4),
            ask=round(row["price"] + 0.04, 4),
        )
    rows.append(make_tick(price=0, volume=0, symbol="ALONE"))
    data_dir = write_table(
        tmp_path, RAW_TICKS, ({**row, "tick_id": n} for n, row in enumerate(rows))
    )

    scored_df = learning.tick_anomaly_scores(spark, data_dir)
    scores = collect_rows(scored_df, "score", "tick_id", "missed_by_thresholds")
    assert len(scores) == len(rows)
    assert {row[1:] for row in sorted(scores)[-3:]} == {
        (tick_id, True) for tick_id in anomaly_ids
    }
    assert sum(row[2] for row in scores) < 0.01 * len(rows)


def test_regimes_detect_injected_stress_periods(spark, tmp_path):
    rng = Random(0)

    def is_stressed(second):
        return second // 600 % 3 == 1

    rows = [
        *generate_random_walk(
            rng, range(3_600), "AAA", lambda second: 3 if is_stressed(second) else 1
        ),
        *generate_random_walk(
            rng, range(3_600), "WILD", lambda second: 12 if is_stressed(second) else 4
        ),
        make_tick(price=0, volume=0, symbol="ALONE"),
    ]
    data_dir = write_table(
        tmp_path, RAW_TICKS, ({**row, "tick_id": n} for n, row in enumerate(rows))
    )
    regimes_df = learning.volatility_regimes(spark, data_dir)
    labels = collect_rows(regimes_df, "window_start", "regime", "price_move_threshold")

    assert len(labels) == 721
    ground_truth = np.array(
        [is_stressed((start - after_open(0)).seconds) for start, _, _ in labels]
    )
    assert (
        np.mean(ground_truth == [regime == regimes.STRESSED for _, regime, _ in labels])
        >= 0.9
    )
    assert all(
        (threshold > 0.02) == (regime == regimes.STRESSED)
        for _, regime, threshold in labels
    )


def test_regimes_label_all_windows_calm_without_stress(spark, tmp_path):
    rows = [
        row
        for symbol in ("AAA", "BBB")
        for row in generate_random_walk(Random(symbol), range(3_600), symbol)
    ]
    data_dir = write_table(
        tmp_path, RAW_TICKS, ({**row, "tick_id": n} for n, row in enumerate(rows))
    )
    labels = collect_rows(
        learning.volatility_regimes(spark, data_dir), "regime", "price_move_threshold"
    )
    assert labels == [(regimes.CALM, 0.02)] * 720
