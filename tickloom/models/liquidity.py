"""Liquidity classes: symbol-days clustered by activity, trade size and spread."""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.models.features import feature_vector
from tickloom.operators.ticks import has_valid_quote, quoted_spread_bps, with_trade_date
from tickloom.session import cached, run_concurrently

N_CLUSTERS = 4
MIN_TICKS = 5

_FEATURES = ("activity", "trade_size", "spread_level")
_KMEANS_RUNS = 3


def compute_liquidity_features(
    ticks: DataFrame, min_ticks: int = MIN_TICKS
) -> DataFrame:
    """Compute three log-scaled features for each symbol-day that has at least ``min_ticks`` valid quotes."""
    return (
        with_trade_date(ticks.filter(has_valid_quote()))
        .groupBy("symbol", "trade_date")
        .agg(
            F.count("*").alias("ticks"),
            F.log(F.count("*")).alias("activity"),
            F.avg(F.log1p("volume")).alias("trade_size"),
            F.avg(F.log1p(quoted_spread_bps())).alias("spread_level"),
        )
        .filter(F.col("ticks") >= min_ticks)
        .drop("ticks")
    )


def fit_clusters(
    symbol_days: DataFrame, folder: str, n_clusters: int = N_CLUSTERS
) -> None:
    """Fit and save the scaler and the lowest-cost model from several k-means runs."""
    vectors = _with_feature_vector(symbol_days)
    scaler = StandardScaler(
        inputCol="unscaled", outputCol="features", withMean=True
    ).fit(vectors)
    with cached(scaler.transform(vectors).select("features")) as scaled:
        estimators = (
            KMeans(
                k=n_clusters,
                seed=seed,
                maxIter=100,
                tol=0.01,
                predictionCol="cluster_id",
            )
            for seed in range(_KMEANS_RUNS)
        )
        models = run_concurrently(
            symbol_days.sparkSession,
            *(partial(kmeans.fit, scaled) for kmeans in estimators),
        )
    PipelineModel(
        [scaler, min(models, key=lambda model: model.summary.trainingCost)]
    ).save(folder)


def assign_clusters(symbol_days: DataFrame, folder: str) -> DataFrame:
    """Add ``cluster_id``, the nearest centroid in the saved model."""
    return (
        PipelineModel.load(folder)
        .transform(_with_feature_vector(symbol_days))
        .select(*symbol_days.columns, "cluster_id")
    )


def _with_feature_vector(symbol_days: DataFrame) -> DataFrame:
    # Round so that floating-point noise in a constant feature is not scaled up to unit variance.
    return symbol_days.withColumn(
        "unscaled", feature_vector([F.round(name, 10) for name in _FEATURES])
    )
