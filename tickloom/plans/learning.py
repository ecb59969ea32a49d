"""Queries that fit a model, save it, and score data with the saved model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.models import anomaly, liquidity, regimes
from tickloom.models.next_window import SpikeRisk, VolumeForecast
from tickloom.plans.inputs import read_usable_ticks
from tickloom.session import create_empty_dataframe
from tickloom.storage import materialize, new_workspace

# Default split date between the training and holdout periods.
HOLDOUT_START_DATE = dt.date(2025, 3, 20)


def spike_risk_model(
    spark: SparkSession, data_dir: str, split: dt.date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the probability of a price spike in the next window, for windows from ``split`` onwards."""
    model = SpikeRisk(spark, new_workspace(spark, "spike-risk"))
    return model.backtest(read_usable_ticks(spark, data_dir), split)


def volume_forecast(
    spark: SparkSession, data_dir: str, split: dt.date = HOLDOUT_START_DATE
) -> DataFrame:
    """Forecast the next window's volume, for windows from ``split`` onwards."""
    model = VolumeForecast(spark, new_workspace(spark, "volume-forecast"))
    return model.backtest(read_usable_ticks(spark, data_dir), split)


def liquidity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute liquidity features for each symbol-day and assign it to one of four clusters."""
    features = materialize(
        liquidity.compute_liquidity_features(read_usable_ticks(spark, data_dir)),
        "symbol-days",
    )
    if features.isEmpty():
        return features.withColumn("cluster_id", F.lit(0))
    model_dir = new_workspace(spark, "liquidity-classes")
    liquidity.fit_clusters(features, model_dir)
    return liquidity.assign_clusters(features, model_dir)


def tick_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tick by its distance from the symbol's baseline, and flag anomalies the alerts miss."""
    features = materialize(
        anomaly.compute_tick_features(read_usable_ticks(spark, data_dir)),
        "tick-features",
    )
    model_dir = new_workspace(spark, "tick-patterns")
    anomaly.fit_baselines(features, model_dir)
    return anomaly.score_ticks(features, model_dir)


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each symbol's windows as calm or stressed, with a regime-specific alert threshold."""
    bars = materialize(
        regimes.build_regime_bars(read_usable_ticks(spark, data_dir)), "regime-bars"
    )
    if bars.isEmpty():
        return create_empty_dataframe(spark, regimes.REGIME_SCHEMA)
    model_dir = new_workspace(spark, "regimes")
    regimes.fit_regimes(bars, model_dir)
    return regimes.label_regimes(bars, model_dir)
