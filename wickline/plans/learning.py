"""Machine learning jobs that fit and apply a model in a single run."""

from pyspark.sql import DataFrame, SparkSession

from wickline.models import anomalies, forecasts, regimes, tiers
from wickline.sources.tables import read_archived_ticks, read_current_candles


def liquidity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into four tiers by relative spread, turnover and trading frequency."""
    return tiers.liquidity_tiers(read_current_candles(spark, data_dir))


def spread_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's relative spread one minute ahead, over the last day."""
    return forecasts.spread_forecast(read_current_candles(spark, data_dir))


def direction_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each product's next minute closes higher, over the last day."""
    return forecasts.direction_forecast(read_current_candles(spark, data_dir))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the magnitude of each product's next one-minute return, over the last day."""
    return forecasts.volatility_forecast(read_current_candles(spark, data_dir))


def tick_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score archived ticks for per-product anomalies in price change, spread and timing."""
    return anomalies.anomaly_scores(read_archived_ticks(spark, data_dir))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the market regime per product and minute as calm, trending or stressed."""
    return regimes.market_regimes(read_current_candles(spark, data_dir))
