"""Compute dashboard chart data from candles. All means weight each candle equally."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.timestamps import HOUR_MS, MINUTE_MS, bucket_start, floor_to
from wickline.operators.candles import ohlc_rollup_aggregates, start_ms
from wickline.operators.joins import prepare_lookup_side
from wickline.operators.ranking import top_k
from wickline.schemas import CANDLE_KEY, OHLC
from wickline.storage import materialize

# Maps each ranked metric to the candle column it averages.
METRICS = {"spread": "avg_spread", "price": "avg_price", "volatility": "ind_vlty"}
TOP_K = 5

# Maps each chart line to the candle column it averages.
_LINE_METRICS = {
    "avg_price": "avg_price",
    "avg_spread": "avg_spread",
    "avg_ind_vlty": "ind_vlty",
}
_POINT_KEY = ("grain_minutes", "product_id", "bucket_start")


def top_products(candles: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the `k` products with the highest mean for each metric."""
    ranked = top_k(_metric_means(candles), ["metric"], _ranking_order(), k)
    return ranked.select(
        "metric", "rank_no", "product_id", "metric_value", "candle_count"
    )


def hourly_leaders(candles: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top `k` products per hour and metric, with their rank in the previous hour.

    To avoid a full sort, the previous rank is the count of products that ranked at least as high.
    """
    means = materialize(
        _metric_means(candles, floor_to(start_ms(), HOUR_MS).alias("hour_ms"))
    )
    group_keys = ["metric", "hour_ms"]
    previous_hour = means.select(
        "metric",
        (F.col("hour_ms") + HOUR_MS).alias("hour_ms"),
        "product_id",
        F.struct((-F.col("metric_value")).alias("deficit"), "product_id").alias(
            "standing"
        ),
    )
    leaders = top_k(means, group_keys, _ranking_order(), k)
    leader_sort_keys = prepare_lookup_side(
        leaders.join(previous_hour, [*group_keys, "product_id"])
    )
    previous_ranks = (
        previous_hour.select(*group_keys, F.col("standing").alias("rival"))
        .join(leader_sort_keys, group_keys)
        .filter(F.col("rival") <= F.col("standing"))
        .groupBy(*group_keys, "rank_no")
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    return leaders.join(previous_ranks, [*group_keys, "rank_no"], "left").select(
        "metric",
        F.timestamp_millis("hour_ms").alias("hour_start"),
        "rank_no",
        "product_id",
        "metric_value",
        "previous_rank",
    )


def metric_series(
    candles: DataFrame, grains: Sequence[int] = (1, 60, 1440)
) -> DataFrame:
    """Average price, spread and range position per product and bucket, for each grain in minutes."""
    return _aggregate_by_grain(candles, grains).select(
        *_POINT_KEY, *_LINE_METRICS, "candle_count"
    )


def ohlc_series(
    candles: DataFrame, grains: Sequence[int] = (1, 5, 60, 1440)
) -> DataFrame:
    """Return OHLC prices per product and bucket, for each grain in minutes."""
    return _aggregate_by_grain(candles, grains).select(
        *_POINT_KEY, *OHLC, "candle_count"
    )


def product_chart(candles: DataFrame, bucket_minutes: int) -> DataFrame:
    """Return OHLC prices and the three line metrics per product and bucket."""
    return _aggregate_by_grain(candles, [bucket_minutes]).drop("grain_minutes")


def _ranking_order() -> list[Column]:
    return [F.desc("metric_value"), F.asc("product_id")]


def _metric_means(candles: DataFrame, *periods: Column) -> DataFrame:
    """Return the non-null means per product, period and metric, aggregating before unpivoting."""
    means = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.avg(column).alias("metric_value"),
            F.count(column).alias("candle_count"),
        )
        for metric, column in METRICS.items()
    ]
    wide = candles.groupBy("product_id", *periods).agg(F.array(*means).alias("means"))
    return wide.select(*wide.columns[:-1], F.inline("means")).filter(
        F.col("candle_count") > 0
    )


def _aggregate_by_grain(candles: DataFrame, grains: Sequence[int]) -> DataFrame:
    """Compute all chart measures at each grain.

    The one-minute grain uses the candles directly. For coarser grains, candles are pre-aggregated
    once to the grains' greatest common divisor, and only those buckets are exploded per grain.
    """
    if not grains or min(grains) < 1:
        raise ValueError("a chart needs buckets of at least one minute")
    minute_buckets = candles.select(
        F.lit(1).alias("grain_minutes"),
        *CANDLE_KEY,
        *OHLC,
        *[
            F.col(column).alias(f"total_{metric}")
            for metric, column in _LINE_METRICS.items()
        ],
        *[
            F.isnotnull(column).cast("long").alias(f"n_{metric}")
            for metric, column in _LINE_METRICS.items()
        ],
        F.lit(1).cast("long").alias("candle_count"),
    )
    rollups = [minute_buckets] if 1 in grains else []
    if coarse_grains := sorted(set(grains) - {1}):
        base = _roll_up_buckets(minute_buckets, F.lit(math.gcd(*coarse_grains)))
        rollups.append(
            _roll_up_buckets(base, F.explode(F.lit(coarse_grains)))
            if len(coarse_grains) > 1
            else base
        )
    return reduce(DataFrame.unionByName, rollups).select(
        "grain_minutes",
        "product_id",
        F.col("window_start").alias("bucket_start"),
        *OHLC,
        *[
            F.try_divide(f"total_{metric}", f"n_{metric}").alias(metric)
            for metric in _LINE_METRICS
        ],
        "candle_count",
    )


def _roll_up_buckets(buckets: DataFrame, grain: Column) -> DataFrame:
    start = bucket_start(start_ms(), F.col("grain_minutes").cast("long") * MINUTE_MS)
    sum_columns = buckets.drop("grain_minutes", *CANDLE_KEY, *OHLC).columns
    return (
        buckets.withColumn("grain_minutes", grain)
        .groupBy("grain_minutes", "product_id", start.alias("bucket_start"))
        .agg(
            *ohlc_rollup_aggregates(),
            *[F.sum(name).alias(name) for name in sum_columns],
        )
        .withColumnRenamed("bucket_start", "window_start")
    )
