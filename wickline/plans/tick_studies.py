"""Analytics on archived ticks: bars, trading costs, spreads and price levels."""

from pyspark.sql import DataFrame, SparkSession

from wickline.analytics import activity, bars, baselines, prices, spreads, trading
from wickline.analytics.range_bars import build_range_bars
from wickline.plans import LEADER
from wickline.sources.tables import read_archived_ticks
from wickline.storage import new_workspace_path


def tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 50-tick bars, sampling by activity rather than time."""
    return bars.tick_bars(read_archived_ticks(spark, data_dir))


def range_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars that close when their price range reaches 0.5%."""
    return build_range_bars(read_archived_ticks(spark, data_dir))


def time_weighted_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average price and spread per minute, weighted by quote duration."""
    return bars.time_weighted_candles(read_archived_ticks(spark, data_dir))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample ticks for a price chart, preserving peaks, troughs and endpoints."""
    return bars.downsample(read_archived_ticks(spark, data_dir))


def candle_tick_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candle's ordered tick prices and their path efficiency."""
    return bars.price_paths(read_archived_ticks(spark, data_dir))


def traded_volume_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's hourly traded volume and volume-weighted average price (VWAP)."""
    return trading.traded_volume(read_archived_ticks(spark, data_dir))


def trade_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure buy and sell pressure, effective spread and price impact per product and day."""
    return trading.trade_costs(read_archived_ticks(spark, data_dir))


def cross_rates(spark: SparkSession, data_dir: str, leader: str = LEADER) -> DataFrame:
    """Compute each tick's cross rate against the latest price of the benchmark `leader`."""
    return trading.cross_rates(read_archived_ticks(spark, data_dir), leader)


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag price outliers relative to the median of neighboring ticks."""
    return prices.detect_price_spikes(read_archived_ticks(spark, data_dir))


def frequent_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently traded prices per product and day."""
    return prices.frequent_levels(read_archived_ticks(spark, data_dir))


def balanced_tick_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible stratified sample so that high-activity products do not dominate."""
    return prices.stratified_sample(read_archived_ticks(spark, data_dir), seed=seed)


def liquidity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate relative spreads by product and hour of day, with subtotals."""
    return spreads.liquidity_profile(read_archived_ticks(spark, data_dir))


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of relative spread per product and day."""
    return spreads.spread_quantiles(read_archived_ticks(spark, data_dir))


def normal_spread_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's baseline spread for alerting, excluding outliers."""
    return baselines.compute_spread_baselines(read_archived_ticks(spark, data_dir))


def approx_market_activity(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert hourly sketches and use them to estimate distinct product and price level counts."""
    work_dir = work_dir or new_workspace_path(spark, "activity")
    table = activity.summary_table(spark, f"{work_dir}/activity_summaries")
    table.upsert(activity.hourly_summaries(read_archived_ticks(spark, data_dir)))
    return activity.activity_by_period(table.read())
