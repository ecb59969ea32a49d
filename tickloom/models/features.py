"""Bar-level features for the window models. No feature looks ahead past the end of its bar."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import DAY_SECONDS, window_index
from tickloom.functions.exact import BASIS_POINTS, ratio
from tickloom.operators.alerts import is_price_spike, with_previous_price
from tickloom.operators.bars import with_bounded_window_columns
from tickloom.operators.ticks import quoted_spread_bps
from tickloom.settings import DEFAULT_THRESHOLDS, WINDOW_SECONDS


def build_volume_bars(ticks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ticks by symbol and bar into ``log_volume``, ``log_ticks`` and any ``extra_aggs``."""
    return ticks.groupBy(
        "symbol", window_index("event_ts", WINDOW_SECONDS).alias("bar")
    ).agg(
        F.log1p(F.sum(F.col("volume").cast("double"))).alias("log_volume"),
        F.log(F.count("*")).alias("log_ticks"),
        *extra_aggs,
    )


def build_activity_bars(
    ticks: DataFrame, max_move: float = DEFAULT_THRESHOLDS.price_move
) -> DataFrame:
    """Build volume bars with ``log_spread``, ``log_move`` and a 0/1 ``spiked`` indicator.

    Relative price moves are clipped at ``max_move``, so that a single outlier trade is not mistaken
    for high volatility. Pass infinity to disable clipping.
    """
    move = F.abs(ratio(F.col("price") - F.col("prev_price"), F.col("prev_price")))
    clipped_move = F.when(move.isNotNull(), F.least(move, F.lit(max_move)))
    return build_volume_bars(
        with_previous_price(ticks),
        F.avg(F.log1p(quoted_spread_bps())).alias("log_spread"),
        F.log1p(F.avg(clipped_move) * BASIS_POINTS).alias("log_move"),
        (F.count_if(is_price_spike()) > 0).cast("double").alias("spiked"),
    )


def with_rolling_means(
    bars: DataFrame,
    measures: Sequence[str],
    spans: Mapping[str, int],
    target: str | None = None,
) -> DataFrame:
    """Add ``<span>_<measure>``, the trailing mean over each span, including the current bar.

    If ``target`` is given, also add ``label``: its value in the next consecutive bar, or null if there is none.
    """

    def build_means(window: WindowSpec) -> dict[str, Column]:
        return {
            f"{span}_{measure}": F.avg(measure).over(window.rangeBetween(1 - length, 0))
            for span, length in spans.items()
            for measure in measures
        }

    def build_label(window: WindowSpec) -> dict[str, Column]:
        is_adjacent = F.lead("bar").over(window) == F.col("bar") + 1
        return {"label": F.when(is_adjacent, F.lead(target).over(window))}

    smoothed = with_bounded_window_columns(bars, max(spans.values()), build_means)
    return (
        with_bounded_window_columns(smoothed, -1, build_label) if target else smoothed
    )


def compute_symbol_baselines(bars: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute each symbol's mean (``usual_<measure>``) and standard deviation (``deviation_<measure>``)."""
    return bars.groupBy("symbol").agg(
        *(F.avg(measure).alias(f"usual_{measure}") for measure in measures),
        *(F.stddev_pop(measure).alias(f"deviation_{measure}") for measure in measures),
    )


def first_bar_of(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * DAY_SECONDS // WINDOW_SECONDS


def feature_vector(values: Sequence[Column]) -> Column:
    """Assemble the values into a feature vector, replacing nulls with 0."""
    return array_to_vector(
        F.array(*(F.zeroifnull(value.cast("double")) for value in values))
    )
