"""Tick-level price analytics: spike detection, frequent price levels and stratified sampling."""

import math

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from wickline.functions.logic import with_pushdown_barrier
from wickline.functions.timestamps import HOUR_MS, MINUTE_MS, bucket_start, utc_date
from wickline.operators.ranking import top_k
from wickline.operators.ticks import filter_valid_ticks, tick_series


def detect_price_spikes(
    ticks: DataFrame,
    threshold: float = 0.05,
    half_window: int = 10,
    within_ms: int = 5 * MINUTE_MS,
    min_neighbours: int = 4,
) -> DataFrame:
    """Return ticks that deviate by more than `threshold` from their neighbours' median price.

    Neighbours are up to `half_window` ticks on either side that are at most `within_ms` away.
    Medians are expensive, so segments with little price movement are filtered out first.
    """
    price = F.col("price")
    neighbours = F.col("nearby")

    def find_spike_candidates(df: DataFrame, window: WindowSpec) -> DataFrame:
        # A spike differs sharply from at least one neighbour. Both ticks are within 2 * half_window
        # rows of all the spike's neighbours, so filtering out stable segments drops none of them.
        narrow_frame, wide_frame = (
            window.rowsBetween(-n, n) for n in (half_window, 2 * half_window)
        )
        is_high = price >= (1 + threshold) * F.min(price).over(narrow_frame)
        is_low = price <= (1 - threshold) * F.max(price).over(narrow_frame)
        is_volatile = F.max(price).over(wide_frame) >= (1 + threshold) * F.min(
            price
        ).over(wide_frame)
        neighbour_lists = [
            F.collect_list(F.struct("event_ms", price)).over(
                window.rowsBetween(*bounds)
            )
            for bounds in ((-half_window, -1), (1, half_window))
        ]
        return (
            df.withColumns({"is_rough": is_volatile, "is_suspect": is_high | is_low})
            .filter("is_rough")
            .withColumn("nearby", F.concat(*neighbour_lists))
            .filter("is_suspect")
        )

    in_time_range = F.filter(
        neighbours,
        lambda tick: F.abs(tick["event_ms"] - F.col("event_ms")) <= within_ms,
    )
    count = F.size(neighbours)
    median = (
        F.get(neighbours, F.shiftright(count - 1, 1))
        + F.get(neighbours, F.shiftright(count, 1))
    ) / 2
    tick_cols = ["seq", "product_id", "event_ms", "price"]
    return (
        tick_series(ticks, "price")
        .padded(find_spike_candidates, before=half_window, after=half_window)
        .rows.select(
            *tick_cols,
            with_pushdown_barrier(F.sort_array(in_time_range["price"]).alias("nearby")),
        )
        .select(
            *tick_cols,
            median.alias("local_median"),
            ((price - median) / median).alias("deviation"),
            count.alias("neighbour_count"),
        )
        .filter(
            (F.col("neighbour_count") >= min_neighbours)
            & (F.abs("deviation") > threshold)
        )
    )


def frequent_levels(
    ticks: DataFrame, min_percent: float = 2, min_ticks: int = 50
) -> DataFrame:
    """Return exact counts for prices that make up at least `min_percent` of a product's daily ticks.

    At most 100 / `min_percent` prices can qualify, so only that many are joined to the daily total.
    """
    keys = ["product_id", "tick_date"]
    valid_ticks = filter_valid_ticks(ticks).withColumn(
        "tick_date", utc_date(F.col("event_ms"))
    )
    level_counts = valid_ticks.groupBy(*keys, "price").agg(
        F.count("*").alias("level_ticks")
    )
    daily_totals = level_counts.groupBy(*keys).agg(
        F.sum("level_ticks").alias("tick_count")
    )
    return (
        top_k(
            level_counts,
            keys,
            [F.desc("level_ticks"), "price"],
            math.ceil(100 / min_percent),
        )
        .join(daily_totals.filter(F.col("tick_count") >= min_ticks), keys)
        .filter(100 * F.col("level_ticks") >= min_percent * F.col("tick_count"))
        .drop("rank_no")
    )


def stratified_sample(
    ticks: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to `per_stratum` ticks per product and hour, each with its sampling `weight`.

    The ticks with the lowest hash of `seed` and `seq` are selected, so the sample is independent
    of input order and partitioning.
    """
    keys = ["product_id", "hour_start"]
    bucketed = filter_valid_ticks(ticks).withColumn(
        "hour_start", bucket_start(F.col("event_ms"), HOUR_MS)
    )
    weight = F.count("*") / F.least(F.count("*"), F.lit(per_stratum))
    hashed = bucketed.withColumn("lot", F.xxhash64(F.lit(seed), "seq"))
    return (
        top_k(hashed, keys, ["lot", "seq"], per_stratum)
        .join(bucketed.groupBy(*keys).agg(weight.alias("weight")), keys)
        .select("seq", *keys, "event_ms", "price", "weight")
    )
