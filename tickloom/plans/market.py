"""Market-wide queries: daily metrics, sector rollups, risk and correlations between symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.activity import read_activity, store_daily_sketches
from tickloom.operators import comovement, daily, sectors, sketches
from tickloom.operators.bars import compute_bar_returns
from tickloom.operators.order_flow import compute_trading_costs
from tickloom.plans.inputs import (
    read_priced_ticks,
    read_published_records,
    read_usable_ticks,
)
from tickloom.settings import ALERT_TOPIC, ENRICHED_TOPIC, WINDOW_SECONDS
from tickloom.sources.tables import LISTED_SYMBOLS
from tickloom.storage import new_workspace


def sector_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume, turnover and market share per sector."""
    return sectors.compute_sector_turnover(
        read_usable_ticks(spark, data_dir), LISTED_SYMBOLS.read(spark, data_dir)
    )


def sector_alert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily alert counts and alerts per thousand published ticks for each sector."""
    return sectors.compute_alert_rates(
        read_published_records(spark, data_dir, ENRICHED_TOPIC),
        read_published_records(spark, data_dir, ALERT_TOPIC, "severity"),
        LISTED_SYMBOLS.read(spark, data_dir),
    )


def top_movers(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Return each day's top gainers and losers among the listed symbols."""
    return daily.rank_top_movers(
        read_priced_ticks(spark, data_dir), LISTED_SYMBOLS.read(spark, data_dir), places
    )


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overnight gap, close-to-close return, five-day average close and relative volume."""
    return daily.compute_interday_returns(read_priced_ticks(spark, data_dir))


def daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return realized volatility and maximum drawdown per symbol and day."""
    return daily.compute_risk_metrics(read_priced_ticks(spark, data_dir))


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's volume curve by minute of the day, for scheduling order execution."""
    return daily.compute_volume_profile(read_usable_ticks(spark, data_dir))


def time_weighted_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily time-weighted price and spread per symbol, which are robust to tick bursts."""
    return daily.compute_time_weighted_averages(read_priced_ticks(spark, data_dir))


def order_flow_costs(
    spark: SparkSession, data_dir: str, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return daily buyer- and seller-initiated volume, effective spread and price impact."""
    return compute_trading_costs(read_priced_ticks(spark, data_dir), seconds)


def return_correlations(
    spark: SparkSession, data_dir: str, min_common: int = 12
) -> DataFrame:
    """Correlate 10-second returns for each symbol pair with enough overlapping observations."""
    return comovement.compute_correlations(
        compute_bar_returns(read_priced_ticks(spark, data_dir)), min_common
    )


def comovement_groups(
    spark: SparkSession, data_dir: str, min_common: int = 12
) -> DataFrame:
    """Cluster symbols by linking each one to its most correlated peer."""
    return comovement.cluster_by_top_correlation(
        return_correlations(spark, data_dir, min_common)
    )


def market_beta(
    spark: SparkSession, data_dir: str, min_observations: int = 20
) -> DataFrame:
    """Compute each symbol's beta against all other symbols, using 10-second returns."""
    return comovement.compute_betas(
        compute_bar_returns(read_priced_ticks(spark, data_dir)), min_observations
    )


def price_model_fit(
    spark: SparkSession, data_dir: str, min_returns: int = 20
) -> DataFrame:
    """Estimate each symbol's annualized volatility and drift from its 10-second returns."""
    return comovement.estimate_gbm_parameters(
        compute_bar_returns(read_priced_ticks(spark, data_dir)), min_returns
    )


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median and tail spreads per symbol, which a daily mean does not capture."""
    return sketches.compute_spread_quantiles(read_usable_ticks(spark, data_dir))


def approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trade and price level counts by day and week from stored daily sketches."""
    root = new_workspace(spark, "activity")
    store_daily_sketches(read_usable_ticks(spark, data_dir), root)
    return read_activity(spark, root)
