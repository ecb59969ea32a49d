"""Detection of calm and stressed market regimes, with a regime-dependent alert threshold.

Each bar is represented by the z-scores of its recent price moves, spread and volume relative to its
symbol's baselines. A one-minute rolling mean separates sustained conditions from single-bar noise.
K-means then fits two centroids across all symbols. The one with larger moves and wider spreads is
the stressed regime, provided the centroids are well separated.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.models import features
from tickloom.operators.bars import bar_start
from tickloom.operators.lookup import join_lookup
from tickloom.session import cached
from tickloom.settings import DEFAULT_THRESHOLDS

CALM, STRESSED = "calm", "stressed"
REGIME_SCHEMA = (
    "symbol string, window_start timestamp, regime string, move_z double, spread_z double, "
    "volume_z double, price_move_threshold double"
)

# Minimum centroid separation, averaged over move and spread, in single-bar standard deviations.
# Splitting pure noise into two clusters gives centroids at most 1.6 / sqrt(_SMOOTHING_BARS) = 0.65 apart.
MIN_SEPARATION = 0.8

_MEASURES = {"log_move": "move_z", "log_spread": "spread_z", "log_volume": "volume_z"}
_SMOOTHING_BARS = 6


def build_regime_bars(
    ticks: DataFrame, max_move: float = DEFAULT_THRESHOLDS.price_move
) -> DataFrame:
    bars = features.build_activity_bars(ticks, max_move)
    return features.with_rolling_means(
        bars, list(_MEASURES), {"recent": _SMOOTHING_BARS}
    )


def fit_regimes(bars: DataFrame, folder: str) -> None:
    """Fit and save the per-symbol baselines and the two regime centroids."""
    features.compute_symbol_baselines(bars, list(_MEASURES)).write.parquet(
        f"{folder}/norms"
    )
    with cached(_standardize(bars, folder).select("features")) as vectors:
        KMeans(k=2, seed=0, maxIter=50, tol=0.01).fit(vectors).save(f"{folder}/centres")


def label_regimes(
    bars: DataFrame,
    folder: str,
    calm_threshold: float = DEFAULT_THRESHOLDS.price_move,
    min_separation: float = MIN_SEPARATION,
) -> DataFrame:
    """Label each bar with its regime and price-move alert threshold, using the saved model.

    In the stressed regime, the threshold scales by the same factor as the symbol's typical move.
    Centroids less than ``min_separation`` apart count as one regime, and all bars are labelled calm.
    """
    model = KMeansModel.load(f"{folder}/centres")
    centroids = model.clusterCenters()
    ids_by_stress = sorted(
        range(len(centroids)), key=lambda index: centroids[index][:2].sum()
    )
    calm_id = ids_by_stress[0]
    stressed_id = ids_by_stress[-1]
    move_separation = max(0.0, float(centroids[stressed_id][0] - centroids[calm_id][0]))
    stress_multiplier = F.exp(F.zeroifnull("deviation_log_move") * move_separation)
    is_single_regime = bool(
        (centroids[stressed_id] - centroids[calm_id])[:2].mean() < min_separation
    )
    is_calm = (F.col("prediction") == calm_id) | F.lit(is_single_regime)
    return model.transform(_standardize(bars, folder)).select(
        "symbol",
        bar_start(),
        F.when(is_calm, CALM).otherwise(STRESSED).alias("regime"),
        *_MEASURES.values(),
        (F.when(is_calm, 1.0).otherwise(stress_multiplier) * calm_threshold).alias(
            "price_move_threshold"
        ),
    )


def _standardize(bars: DataFrame, folder: str) -> DataFrame:
    def z_score(measure: str) -> Column:
        offset = F.col(f"recent_{measure}") - F.col(f"usual_{measure}")
        return F.zeroifnull(F.try_divide(offset, F.round(f"deviation_{measure}", 10)))

    return (
        join_lookup(bars, bars.sparkSession.read.parquet(f"{folder}/norms"), ["symbol"])
        .withColumns({name: z_score(measure) for measure, name in _MEASURES.items()})
        .withColumn(
            "features",
            features.feature_vector([F.col(name) for name in _MEASURES.values()]),
        )
    )
