"""Per-symbol multivariate anomaly detection on a tick's price move, volume and spread.

A symbol's baseline is the mean and covariance of the three log-scaled features, and a tick's score
is its Mahalanobis distance from that baseline. The baseline is fitted twice, with the second pass
excluding the anomalies found by the first, so that outliers do not inflate the covariance.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.exact import BASIS_POINTS, ratio
from tickloom.operators.alerts import (
    is_price_spike,
    is_volume_spike,
    with_detector_state,
)
from tickloom.operators.lookup import join_lookup
from tickloom.operators.moving_average import build_ema_timeline
from tickloom.operators.ticks import quoted_spread_bps
from tickloom.settings import EVENT_ORDER
from tickloom.storage import materialize

# Exceeded by 0.1% of normal ticks (chi-squared with three degrees of freedom).
ANOMALY_THRESHOLD = math.sqrt(16.27)

_FEATURES = ("log_move", "log_volume", "log_spread")
_FEATURE_PAIRS = tuple(itertools.combinations(_FEATURES, 2))
# These keep the distance finite when a feature is constant or two are perfectly correlated.
_MIN_STDDEV = 0.05
_CORRELATION_SHRINK_FACTOR = 0.95


def compute_tick_features(ticks: DataFrame) -> DataFrame:
    """Compute each tick's three features (null if unavailable) and whether it raises a fixed-threshold alert."""
    move_bps = (
        ratio(F.col("price") - F.col("prev_price"), F.col("prev_price")) * BASIS_POINTS
    )
    return with_detector_state(
        ticks, build_ema_timeline(ticks, ["symbol"], EVENT_ORDER)
    ).select(
        "tick_id",
        "symbol",
        "event_ts",
        F.log1p(F.abs(move_bps)).alias("log_move"),
        F.log1p("volume").alias("log_volume"),
        F.log1p(quoted_spread_bps()).alias("log_spread"),
        (is_price_spike() | is_volume_spike()).eqNullSafe(True).alias("raises_alert"),
    )


def fit_baselines(features: DataFrame, folder: str) -> None:
    """Fit each symbol's baseline and save it to ``folder``."""
    initial_baselines = materialize(_compute_baselines(features), "tick-patterns")
    inliers = _with_score(features, initial_baselines).filter(
        F.col("score") <= ANOMALY_THRESHOLD
    )
    _compute_baselines(inliers).write.parquet(folder)


def score_ticks(
    features: DataFrame, folder: str, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each tick against the saved baselines and report the feature with the largest absolute z-score."""
    is_anomaly = F.col("score") > threshold
    abs_z_scores = (
        F.struct(
            F.abs(f"z_{name}").alias("size"),
            F.lit(name.removeprefix("log_")).alias("feature"),
        )
        for name in _FEATURES
    )
    return _with_score(features, features.sparkSession.read.parquet(folder)).select(
        "tick_id",
        "symbol",
        "event_ts",
        "score",
        F.greatest(*abs_z_scores).feature.alias("leading_feature"),
        is_anomaly.alias("is_anomaly"),
        (is_anomaly & ~F.col("raises_alert")).alias("missed_by_thresholds"),
    )


def _compute_baselines(features: DataFrame) -> DataFrame:
    """Compute per-symbol means, standard deviations and correlations.

    Correlations use only ticks with no missing features, so they are mutually consistent.
    """
    is_complete = F.col("log_move").isNotNull() & F.col("log_spread").isNotNull()

    def correlation(first: str, second: str) -> Column:
        a, b = (F.when(is_complete, F.col(name)) for name in (first, second))
        return F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))

    return features.groupBy("symbol").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in _FEATURES),
        *(F.stddev_pop(name).alias(f"deviation_{name}") for name in _FEATURES),
        *(
            correlation(*pair).alias(f"correlation_{index}")
            for index, pair in enumerate(_FEATURE_PAIRS)
        ),
    )


def _with_score(features: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add the Mahalanobis distance as ``score``. A missing feature or baseline yields a z-score of 0."""

    def z_score(name: str) -> Column:
        stddev = F.greatest(f"deviation_{name}", F.lit(_MIN_STDDEV))
        return F.zeroifnull((F.col(name) - F.col(f"mean_{name}")) / stddev)

    x, y, z = (F.col(f"z_{name}") for name in _FEATURES)
    xy, xz, yz = (
        F.zeroifnull(f"correlation_{index}") * _CORRELATION_SHRINK_FACTOR
        for index in range(3)
    )
    # Decorrelate the features: each contributes only its residual after regressing on the previous ones.
    y_resid, y_variance = y - xy * x, 1 - xy * xy
    z_on_y = (yz - xy * xz) / y_variance
    z_resid = z - xz * x - z_on_y * y_resid
    z_variance = 1 - xz * xz - z_on_y * z_on_y * y_variance
    return (
        join_lookup(features, baselines, ["symbol"])
        .withColumns({f"z_{name}": z_score(name) for name in _FEATURES})
        .withColumn(
            "score",
            F.sqrt(
                x * x + y_resid * y_resid / y_variance + z_resid * z_resid / z_variance
            ),
        )
    )
