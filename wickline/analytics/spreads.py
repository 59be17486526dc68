"""Relative spread distributions: exact profiles and approximate quantiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.market import spread_bps
from wickline.functions.timestamps import floor_div, utc_date, utc_hour_of_day
from wickline.operators.ranking import order_statistics
from wickline.operators.ticks import filter_valid_ticks

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_SKETCH_ACCURACY = 2000
_GROUPING_LEVELS = ("product_hour", "product", "hour", "all")


def liquidity_profile(ticks: DataFrame) -> DataFrame:
    """Compute mean, exact median and maximum spread by product and hour of day, with subtotals."""
    hour = utc_hour_of_day(F.col("event_ms")).alias("hour_of_day")
    spreads = filter_valid_ticks(ticks).select(
        "product_id", hour, spread_bps().alias("bps")
    )

    def build_group_key(key: Column, level: str) -> Column:
        return F.struct(
            F.lit(level).alias("group_level"),
            F.when(F.lit("product" in level), key["product_id"]).alias("product_id"),
            F.when(F.lit("hour" in level), key["hour_of_day"]).alias("hour_of_day"),
        )

    keys = ["product_id", "hour_of_day"]
    spread_stats = order_statistics(
        spreads,
        keys,
        "bps",
        subtotals=lambda key: F.array(
            *[build_group_key(key, level) for level in _GROUPING_LEVELS]
        ),
        lower=lambda size: floor_div(size + 1, 2),
        upper=lambda size: floor_div(size + 2, 2),
    )
    return spread_stats.select(
        "group_level",
        *keys,
        F.col("value_count").alias("tick_count"),
        (F.col("value_sum") / F.col("value_count")).alias("avg_bps"),
        ((F.col("lower") + F.col("upper")) / 2).alias("median_bps"),
        F.col("value_max").alias("max_bps"),
    )


def spread_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 spread per product and day using mergeable sketches."""
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        spread_bps(), [p / 100 for p in percentiles], _SKETCH_ACCURACY
    )
    by_day = filter_valid_ticks(ticks).groupBy(
        "product_id", utc_date(F.col("event_ms")).alias("tick_date")
    )
    return by_day.agg(
        F.count("*").alias("tick_count"),
        *[
            estimates[i].alias(f"p{percentile}_bps")
            for i, percentile in enumerate(percentiles)
        ],
    )
