"""Candle analytics: technical indicators, price ranges, risk metrics and correlations."""

from pyspark.sql import DataFrame, SparkSession

from wickline.analytics import (
    backtest,
    comovement,
    factors,
    indicators,
    patterns,
    ranges,
    risk,
)
from wickline.plans import LEADER
from wickline.sources.tables import read_current_candles


def candle_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing minutes in each product's series with the previous close."""
    return indicators.fill_gaps(read_current_candles(spark, data_dir))


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-candle moving average with Bollinger Bands at two standard deviations."""
    return indicators.moving_average_bands(read_current_candles(spark, data_dir))


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and MACD lines over each product's full history."""
    return indicators.macd(read_current_candles(spark, data_dir))


def rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-candle relative strength index and average true range."""
    return indicators.rsi_atr(read_current_candles(spark, data_dir))


def rolling_24h_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each product's rolling 24-hour range to validate the feed's values."""
    return ranges.rolling_day_range(read_current_candles(spark, data_dir))


def range_extreme_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a product's price stayed near its 24-hour high or low."""
    return ranges.extreme_runs(read_current_candles(spark, data_dir))


def range_position_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize forward returns by the price's position in its 24-hour range."""
    return ranges.forward_returns_by_position(read_current_candles(spark, data_dir))


def indicator_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying near the 24-hour low and selling near the high; list trades net of spread."""
    return backtest.backtest_band_strategy(read_current_candles(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's hourly realized volatility from one-minute returns and ranges."""
    return risk.realized_volatility(read_current_candles(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown per product and day."""
    return risk.max_drawdown(read_current_candles(spark, data_dir))


def tail_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by one-minute expected shortfall and report their value at risk."""
    return risk.tail_risk(read_current_candles(spark, data_dir))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute advancers, decliners and an equal-weighted market index per minute."""
    return comovement.market_index(read_current_candles(spark, data_dir))


def leader_beta(spark: SparkSession, data_dir: str, leader: str = LEADER) -> DataFrame:
    """Measure each product's contemporaneous and lagged sensitivity to the benchmark `leader`."""
    return comovement.leader_beta(read_current_candles(spark, data_dir), leader)


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's five most correlated peers by one-minute returns."""
    return comovement.correlated_peers(read_current_candles(spark, data_dir))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components linked by strongly correlated returns."""
    return comovement.comovement_groups(read_current_candles(spark, data_dir))


def correlation_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the spanning forest that connects products by their strongest correlations."""
    return comovement.correlation_tree(read_current_candles(spark, data_dir))


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three factors of one-minute returns by explained variance, with loadings."""
    return factors.market_factors(read_current_candles(spark, data_dir))


def similar_price_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest matches to each product's latest pattern in other products' history."""
    return patterns.similar_patterns(read_current_candles(spark, data_dir))
