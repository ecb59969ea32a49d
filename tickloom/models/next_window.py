"""Models that predict price spikes and traded volume in a symbol's next window.

Both models pool all symbols. Features are relative to per-symbol baselines, which are learned from
the training period and saved with the model. A symbol without a baseline falls back to its own
rolling mean over the last few minutes.
"""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.models import features
from tickloom.operators.bars import bar_start
from tickloom.operators.lookup import join_lookup
from tickloom.session import cached
from tickloom.storage import SharedPath, materialize

log = logging.getLogger(__name__)

_SPANS = {"recent": 4, "longer": 30}
_REGULARIZATION = 0.01


class NextWindowModel:
    """Base class with shared training, persistence and scoring logic. ``folder`` holds one trained model."""

    measures: tuple[str, ...]
    target: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = SharedPath(spark, folder)

    def bars(self, ticks: DataFrame) -> DataFrame:
        """Build bars with rolling means, and a ``label`` where the next bar has ticks."""
        return features.with_rolling_means(
            self._plain_bars(ticks), self.measures, _SPANS, self.target
        )

    def train(self, bars: DataFrame, cutoff_date: dt.date) -> None:
        """Fit and save the model. Ticks on or after ``cutoff_date`` are excluded from both features and labels."""
        cutoff_bar = features.first_bar_of(cutoff_date)
        baselines = features.compute_symbol_baselines(
            bars.filter(F.col("bar") < cutoff_bar), self.measures
        )
        baselines.write.parquet(str(self._folder / "norms"))
        examples = self._with_features(
            bars.filter(F.col("bar") + 1 < cutoff_bar).dropna(subset="label")
        )
        # Two neutral examples keep the fit well defined when there is little or no training data.
        prior = self._spark.range(0, 2, numPartitions=1).select(
            features.feature_vector([F.lit(0)] * len(self._features())).alias(
                "features"
            ),
            F.col("id").cast("double").alias("label"),
        )
        with cached(examples.select("features", "label").union(prior)) as training:
            self._estimator().fit(training).save(str(self._folder / "model"))

    def backtest(self, ticks: DataFrame, split_date: dt.date) -> DataFrame:
        """Train on data before ``split_date``, score the held-out examples, and save and log the metrics."""
        bars = materialize(self.bars(ticks), "bars")
        self.train(bars, split_date)
        held_out = bars.filter(
            F.col("bar") >= features.first_bar_of(split_date)
        ).dropna(subset="label")
        predictions = self.score(held_out)
        metrics = self.evaluate(predictions)
        (self._folder / "held_out.json").create_text(json.dumps(metrics))
        log.info("%s, held out from %s: %s", type(self).__name__, split_date, metrics)
        return predictions

    def held_out_metrics(self) -> dict[str, float | None]:
        return json.loads((self._folder / "held_out.json").read_text())

    def score(self, bars: DataFrame) -> DataFrame:
        """Return predictions from the saved model."""
        raise NotImplementedError

    def evaluate(self, predictions: DataFrame) -> dict[str, float | None]:
        raise NotImplementedError

    def _with_features(self, bars: DataFrame) -> DataFrame:
        baselines = self._spark.read.parquet(str(self._folder / "norms"))
        filled_baselines = {
            f"usual_{name}": F.coalesce(f"usual_{name}", f"longer_{name}")
            for name in self.measures
        }
        return (
            join_lookup(bars, baselines, ["symbol"])
            .withColumns(filled_baselines)
            .withColumn("features", features.feature_vector(self._features()))
        )

    def _features(self) -> list[Column]:
        """Return, per measure, the symbol's baseline and the offsets of the bar and its rolling means from it."""
        columns = []
        for name in self.measures:
            baseline = F.col(f"usual_{name}")
            input_cols = (name, *(f"{span}_{name}" for span in _SPANS))
            columns += [
                baseline,
                *(F.col(input_col) - baseline for input_col in input_cols),
            ]
        return columns

    def _plain_bars(self, ticks: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _estimator(self) -> GeneralizedLinearRegression | LinearRegression:
        raise NotImplementedError


class SpikeRisk(NextWindowModel):
    """Logistic regression model for the probability of a price spike in the next window."""

    measures = ("log_ticks", "log_spread", "log_move", "spiked")
    target = "spiked"

    def score(self, bars: DataFrame) -> DataFrame:
        model = GeneralizedLinearRegressionModel.load(str(self._folder / "model"))
        return model.transform(self._with_features(bars)).select(
            "symbol",
            bar_start(),
            (F.col("label") > 0).alias("spiked"),
            F.col("prediction").alias("probability"),
        )

    def evaluate(self, predictions: DataFrame) -> dict[str, float | None]:
        labelled = predictions.withColumn("label", F.col("spiked").cast("double"))
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
        return {"area_under_roc": evaluator.evaluate(labelled)}

    def _plain_bars(self, ticks: DataFrame) -> DataFrame:
        return features.build_activity_bars(ticks)

    def _estimator(self) -> GeneralizedLinearRegression:
        # With so few features, iteratively reweighted least squares needs far fewer passes than L-BFGS.
        return GeneralizedLinearRegression(
            family="binomial", regParam=_REGULARIZATION, tol=1e-4
        )


class VolumeForecast(NextWindowModel):
    """Ridge regression model for the next window's ``ln(1 + volume)``."""

    measures = ("log_volume", "log_ticks")
    target = "log_volume"

    def score(self, bars: DataFrame) -> DataFrame:
        model = LinearRegressionModel.load(str(self._folder / "model"))
        return model.transform(self._with_features(bars)).select(
            "symbol",
            bar_start(),
            "log_volume",
            F.col("label").alias("next_log_volume"),
            F.greatest("prediction", F.lit(0.0)).alias("predicted"),
        )

    def evaluate(self, predictions: DataFrame) -> dict[str, float | None]:
        """Return the RMSE of the model and of a persistence forecast that repeats the last volume."""
        rmse_aggs = (
            F.sqrt(
                F.avg(F.pow(F.col(forecast_col) - F.col("next_log_volume"), 2))
            ).alias(name)
            for name, forecast_col in (
                ("model_rmse", "predicted"),
                ("persistence_rmse", "log_volume"),
            )
        )
        return predictions.agg(*rmse_aggs).first().asDict()

    def _plain_bars(self, ticks: DataFrame) -> DataFrame:
        return features.build_volume_bars(ticks)

    def _estimator(self) -> LinearRegression:
        return LinearRegression(regParam=_REGULARIZATION, solver="normal")
