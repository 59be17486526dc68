"""Per-product risk measures: volatility, drawdown and tail risk."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.timestamps import HOUR_MS, bucket_start, utc_date
from wickline.operators.candles import start_ms
from wickline.operators.minutes import minute_returns, return_step, with_bounded_windows
from wickline.operators.ranking import (
    magnitude_bin,
    order_statistics,
    percentile_position,
)
from wickline.operators.series import Series
from wickline.storage import materialize


def realized_volatility(candles: DataFrame) -> DataFrame:
    """Compute hourly volatility from minute returns and from minute ranges (Parkinson)."""
    range_variance = F.log(F.col("price_high") / F.col("price_low")) ** 2 / (
        4 * math.log(2)
    )
    return (
        with_bounded_windows(candles, return_step, back=1)
        .groupBy("product_id", bucket_start(start_ms(), HOUR_MS).alias("hour_start"))
        .agg(
            F.count("*").alias("candle_count"),
            F.count("log_return").alias("return_count"),
            F.sqrt(F.sum(F.col("log_return") ** 2)).alias("realized_vol"),
            F.sqrt(F.sum(range_variance)).alias("range_vol"),
        )
    )


def max_drawdown(candles: DataFrame) -> DataFrame:
    """Compute the maximum drawdown per product and day, breaking ties by earliest time."""
    keys = ["product_id", "candle_date"]
    running_window = Window.partitionBy(*keys).orderBy("window_start")
    tiebreaker = (-F.unix_micros("window_start")).alias("earliness")
    peak = F.max(F.struct("price_close", tiebreaker, "window_start")).over(
        running_window
    )
    drawdown = (F.col("peak.price_close") - F.col("price_close")) / F.col(
        "peak.price_close"
    )
    drawdown_struct = F.struct(
        drawdown.alias("max_drawdown"),
        tiebreaker,
        F.col("peak.window_start").alias("peak_at"),
        F.col("window_start").alias("trough_at"),
    )
    return (
        candles.withColumn("candle_date", utc_date(start_ms()))
        .withColumn("peak", peak)
        .groupBy(*keys)
        .agg(F.max(drawdown_struct).alias("worst"))
        .select(*keys, "worst.*")
        .drop("earliness")
    )


def tail_risk(
    candles: DataFrame, tail_percent: int = 5, min_returns: int = 20
) -> DataFrame:
    """Compute exact one-minute VaR and expected shortfall per product, ranked riskiest first."""
    tail_size = percentile_position(tail_percent)
    returns = materialize(minute_returns(candles).drop("window_start"))
    return_count = F.col("value_count")
    tail_stats = materialize(
        order_statistics(returns, ["product_id"], "log_return", tail=tail_size)
        .filter(return_count >= min_returns)
        .withColumn(
            "tail_mean", F.least(F.col("tail_sum") / tail_size(return_count), "tail")
        )
    )
    risk_bin = magnitude_bin(F.col("tail_mean"))
    by_risk = Series.by_size(tail_stats, [], ["tail_mean", "product_id"], risk_bin)
    return by_risk.numbered("rank_no").rows.select(
        "product_id",
        return_count.alias("return_count"),
        (0.0 - F.col("tail")).alias("value_at_risk"),
        (0.0 - F.col("tail_mean")).alias("expected_shortfall"),
        F.col("rank_no").cast("int"),
    )
