"""Tick aggregations for charts: tick bars, time-weighted candles, downsampling and price paths."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions import market
from wickline.functions.timestamps import MINUTE_MS, bucket_start, floor_div, floor_to
from wickline.operators.series import SLICE
from wickline.operators.ticks import TICK_ORDER, filter_valid_ticks, tick_series


def tick_bars(ticks: DataFrame, ticks_per_bar: int = 50) -> DataFrame:
    """Aggregate each product's ticks into consecutive fixed-size bars; the last may be partial."""
    numbered = tick_series(ticks, "price", market.spread().alias("spread")).numbered(
        "position"
    )
    bar_no = floor_div(F.col("position") - 1, ticks_per_bar) + 1
    return numbered.rows.groupBy("product_id", bar_no.alias("bar_no")).agg(
        F.min("event_ms").alias("first_ms"),
        F.max("event_ms").alias("last_ms"),
        F.min_by("price", "position").alias("price_open"),
        F.max_by("price", "position").alias("price_close"),
        F.max("price").alias("price_high"),
        F.min("price").alias("price_low"),
        F.avg("spread").alias("avg_spread"),
        F.count("*").alias("tick_count"),
    )


def time_weighted_candles(
    ticks: DataFrame, max_duration_ms: int = MINUTE_MS
) -> DataFrame:
    """Average price and spread per minute, weighting each tick by its duration in that minute."""
    valid_from = F.col("event_ms")
    valid_to = F.col("until_ms")
    minute = F.col("minute_ms")
    intervals = tick_series(
        ticks, "price", market.spread().alias("spread")
    ).with_neighbours(
        lambda window: {
            "until_ms": F.least(
                F.lead(valid_from).over(window), valid_from + max_duration_ms
            )
        },
        after=1,
    )
    covered_minutes = F.sequence(
        floor_to(valid_from, MINUTE_MS), valid_to - 1, F.lit(MINUTE_MS)
    )
    weight = F.least(valid_to, minute + MINUTE_MS) - F.greatest(valid_from, minute)
    return (
        intervals.rows.filter(valid_to > valid_from)
        .withColumn("minute_ms", F.explode(covered_minutes))
        .groupBy("product_id", F.timestamp_millis(minute).alias("window_start"))
        .agg(
            F.sum(weight).alias("covered_ms"),
            (F.sum(weight * F.col("price")) / F.sum(weight)).alias("tw_price"),
            (F.sum(weight * F.col("spread")) / F.sum(weight)).alias("tw_spread"),
        )
    )


def downsample(ticks: DataFrame, bucket_ms: int = 5 * MINUTE_MS) -> DataFrame:
    """Keep each bucket's first, last, highest and lowest tick (M4), preserving the plotted line."""
    tick = F.struct(*TICK_ORDER, "price")
    extrema = {
        "is_first": F.min(tick),
        "is_last": F.max(tick),
        "is_high": F.min(F.struct(-F.col("price"), tick.alias("tick")))["tick"],
        "is_low": F.min(F.struct("price", tick.alias("tick")))["tick"],
    }
    bucket = bucket_start(F.col("event_ms"), bucket_ms).alias("bucket_start")
    return (
        filter_valid_ticks(ticks)
        .groupBy("product_id", bucket)
        .agg(*[expr.alias(name) for name, expr in extrema.items()])
        .select("*", F.inline(F.array_distinct(F.array(*extrema))))
        .withColumns({name: F.col(name)["seq"] == F.col("seq") for name in extrema})
        .select("seq", "product_id", "bucket_start", "event_ms", "price", *extrema)
    )


def price_paths(ticks: DataFrame) -> DataFrame:
    """Return the ordered prices, path length and efficiency ratio per product and minute.

    Each row holds all prices for its product and minute, so row size grows with the busiest minute.
    Ticks are sorted per slice, and only the resulting price arrays are merged in a single task.
    """
    prices = F.col("prices")
    num_steps = F.size("prices") - 1
    deltas = F.zip_with(
        F.slice(prices, 1, num_steps), F.slice(prices, 2, num_steps), lambda a, b: b - a
    )
    path_length = F.aggregate(deltas, F.lit(0.0), lambda acc, delta: acc + F.abs(delta))
    net_change = F.abs(F.element_at(prices, -1) - F.element_at(prices, 1))
    minute = bucket_start(F.col("event_ms"), MINUTE_MS).alias("window_start")
    return (
        tick_series(ticks, "price")
        .sliced.groupBy("product_id", minute, SLICE)
        .agg(_collect_ordered_list(TICK_ORDER, "price").alias("stretch"))
        .groupBy("product_id", "window_start")
        .agg(F.flatten(_collect_ordered_list([SLICE], "stretch")).alias("prices"))
        .withColumn("path_length", path_length)
        .withColumn("efficiency", F.try_divide(net_change, "path_length"))
    )


def _collect_ordered_list(order_cols: Sequence[str], value_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*order_cols, value_col)))[value_col]
