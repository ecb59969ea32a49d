"""Return statistics: per-symbol volatility and drift, market beta and pairwise correlation.

All statistics are computed from the output of :func:`tickloom.operators.bars.compute_bar_returns`.
"""

from __future__ import annotations

import math

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import moments
from tickloom.settings import WINDOW_SECONDS
from tickloom.storage import materialize

cloudpickle.register_pickle_by_value(moments)

# A trading year is 252 days of 6.5 hours.
TRADING_SECONDS_PER_YEAR = 252 * 6.5 * 3600

# Each task holds two symbol blocks over one range of bars, giving matrices of about 16 MB.
SYMBOLS_PER_BLOCK = 512
BARS_PER_TILE = 2_048

# Floating-point noise tolerances for variance (relative to the sum of squares) and market return range.
_RELATIVE_VARIANCE_TOLERANCE = 1e-13
_RANGE_TOLERANCE = 1e-16


def estimate_gbm_parameters(
    returns: DataFrame, min_returns: int, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Estimate each symbol's annualized volatility and drift under geometric Brownian motion."""
    step_years = seconds / TRADING_SECONDS_PER_YEAR
    annual_variance = F.var_pop("log_return") / step_years
    return (
        returns.groupBy("symbol")
        .agg(
            F.count("*").alias("return_count"),
            F.sqrt(annual_variance).alias("volatility"),
            (F.avg("log_return") / step_years + annual_variance / 2).alias("drift"),
        )
        .filter(F.col("return_count") >= min_returns)
    )


def compute_betas(returns: DataFrame, min_observations: int) -> DataFrame:
    """Regress each symbol's returns on the mean return of all other symbols.

    This leave-one-out mean subtracts the symbol's return from the bar's sum, avoiding a pairwise join.
    """
    symbol_return = F.col("log_return")
    market_return = F.col("market_return")
    bar_sums = (
        returns.groupBy("bar")
        .agg(F.sum(symbol_return).alias("bar_sum"), F.count("*").alias("bar_symbols"))
        .filter(F.col("bar_symbols") > 1)
    )
    market_varies = F.max(market_return) - F.min(market_return) > _RANGE_TOLERANCE
    covariance = F.covar_pop(symbol_return, market_return)
    r_squared = F.try_divide(
        covariance * covariance, F.var_pop(symbol_return) * F.var_pop(market_return)
    )
    return (
        returns.join(bar_sums, "bar")
        .withColumn(
            "market_return",
            F.try_divide(F.col("bar_sum") - symbol_return, F.col("bar_symbols") - 1),
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("observations"),
            F.when(
                market_varies, F.try_divide(covariance, F.var_pop(market_return))
            ).alias("beta"),
            F.when(
                market_varies & (F.max(symbol_return) > F.min(symbol_return)), r_squared
            ).alias("r_squared"),
        )
        .filter(F.col("observations") >= min_observations)
    )


def compute_correlations(
    returns: DataFrame, min_common_bars: int, symbols_per_block: int = SYMBOLS_PER_BLOCK
) -> DataFrame:
    """Compute the Pearson correlation of each symbol pair over the bars where both have a return.

    A self-join on the bar would produce one row per pair per bar. This uses a blocked matrix
    product instead: each return is replicated to one tile per symbol block, and each tile emits
    one row of partial sums per pair. Returns are first centred on their symbol's mean, which
    leaves correlations unchanged and keeps the sums well conditioned.
    """
    returns = materialize(returns, "returns")
    symbol_stats = (
        returns.groupBy("symbol")
        .agg(F.avg("log_return").alias("centre"), F.count("*").alias("bars"))
        .filter(F.col("bars") >= min_common_bars)
    )
    num_blocks = max(1, math.ceil(symbol_stats.count() / symbols_per_block))
    tiled = (
        returns.join(symbol_stats, "symbol")
        .withColumn("block", F.pmod(F.hash("symbol"), F.lit(num_blocks)))
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        .select(
            F.least("block", "other_block").alias("low_block"),
            F.greatest("block", "other_block").alias("high_block"),
            F.floor(F.col("bar") / BARS_PER_TILE).alias("period"),
            "symbol",
            "block",
            "bar",
            (F.col("log_return") - F.col("centre")).alias("deviation"),
        )
    )
    return (
        tiled.groupBy("low_block", "high_block", "period")
        .applyInArrow(moments.tile_moments, moments.MOMENT_SCHEMA)
        .groupBy("symbol_a", "symbol_b")
        .agg(
            *(F.sum(name).alias(name) for name in ("common_windows", *moments.MOMENTS))
        )
        .filter(F.col("common_windows") >= min_common_bars)
        .select(
            "symbol_a", "symbol_b", "common_windows", _pearson().alias("correlation")
        )
    )


def cluster_by_top_correlation(pairs: DataFrame) -> DataFrame:
    """Link each symbol to its most correlated partner and label the connected components.

    ``pairs`` is the output of :func:`compute_correlations`. A component's ID is its smallest symbol.
    """
    score = F.round("correlation", 6)
    bidirectional_edges = F.array(
        F.struct(F.col("symbol_a").alias("symbol"), F.col("symbol_b").alias("partner")),
        F.struct(F.col("symbol_b").alias("symbol"), F.col("symbol_a").alias("partner")),
    )
    edges = (
        pairs.filter(score > 0)
        .select(F.inline(bidirectional_edges), (-score).alias("distance"))
        .groupBy("symbol")
        .agg(F.min(F.struct("distance", "partner")).partner.alias("partner"))
    )
    nodes = _with_component_root(edges)
    components = nodes.groupBy("core").agg(
        F.min("symbol").alias("group_id"), F.count("*").alias("group_size")
    )
    return nodes.join(components, "core").select(
        "symbol", "partner", "group_id", "group_size"
    )


def _with_component_root(edges: DataFrame) -> DataFrame:
    """Add the component root as ``core``: the smaller symbol of the mutual pair ending each path.

    Scores are symmetric and non-decreasing along a path, and ties are broken consistently, so every
    path ends in a mutual pair. Pointer jumping doubles the distance traversed in each iteration.
    """

    def join_grandparent(df: DataFrame) -> DataFrame:
        parents = df.select(
            F.col("symbol").alias("core"), F.col("core").alias("further")
        )
        return df.join(parents, "core")

    symbol = F.col("symbol")
    parent = F.col("core")
    grandparent = F.col("further")
    nodes = materialize(edges.withColumn("core", F.col("partner")), "partners")
    new_parent = F.when(grandparent == symbol, F.least(symbol, parent)).otherwise(
        grandparent
    )
    while True:
        updated_nodes = join_grandparent(nodes).select(
            "symbol",
            "partner",
            new_parent.alias("core"),
            (new_parent != parent).alias("moved"),
        )
        nodes = materialize(updated_nodes, "partners")
        if nodes.filter("moved").isEmpty():
            return nodes


def _pearson() -> Column:
    def co_moment(left: str, right: str) -> Column:
        mean_correction = (
            F.col(f"sum_{left}") * F.col(f"sum_{right}") / F.col("common_windows")
        )
        return F.col(f"sum_{left}{right}") - mean_correction

    def has_variance(side: str) -> Column:
        return (
            co_moment(side, side)
            > F.col(f"sum_{side}{side}") * _RELATIVE_VARIANCE_TOLERANCE
        )

    correlation = F.try_divide(
        co_moment("a", "b"), F.sqrt(co_moment("a", "a") * co_moment("b", "b"))
    )
    return F.when(
        has_variance("a") & has_variance("b"),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)),
    )
