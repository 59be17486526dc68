"""Trading metrics derived from ordered ticks: volume, transaction costs and cross rates."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wickline.functions import market
from wickline.functions.timestamps import (
    HOUR_MS,
    MINUTE_MS,
    bucket_start,
    floor_div,
    utc_date,
)
from wickline.operators.series import Series, latest
from wickline.operators.ticks import tick_series

# Ticks older than this are stale; the collector may have paused.
MAX_AGE_MS = MINUTE_MS


def traded_volume(ticks: DataFrame) -> DataFrame:
    """Estimate hourly volume and VWAP from increases in the rolling 24-hour volume."""

    def estimate_trade_size(window: WindowSpec) -> dict[str, Column]:
        age_ms = F.col("event_ms") - F.lag("event_ms").over(window)
        delta = F.col("volume_24h") - F.lag("volume_24h").over(window)
        return {
            "size": F.when((age_ms <= MAX_AGE_MS) & (delta > 0), delta).otherwise(0.0)
        }

    return (
        tick_series(ticks, "price", "volume_24h")
        .with_neighbours(estimate_trade_size, before=1)
        .rows.groupBy(
            "product_id", bucket_start(F.col("event_ms"), HOUR_MS).alias("hour_start")
        )
        .agg(
            F.count("*").alias("tick_count"),
            F.sum("size").alias("traded_volume"),
            F.sum(F.col("size") * F.col("price")).alias("turnover"),
        )
        .withColumn("vwap", F.try_divide("turnover", "traded_volume"))
    )


def trade_costs(ticks: DataFrame, impact_after_ms: int = MINUTE_MS) -> DataFrame:
    """Compute buy and sell counts, effective spread and price impact per product and day.

    A trade is an update that follows a recent tick. It is a buy if priced above that tick's mid.
    Each tick appears twice in one series: as a quote at its event time, and as a delayed copy
    (`is_echo`) at the time its impact is measured. For each delayed copy, the previous delayed copy
    gives the prior tick, and the latest quote gives the mid at the impact horizon.
    """
    is_delayed = F.col("is_echo")
    mid = F.col("mid")
    side = F.col("side")
    prior_mid = F.col("prior.mid")
    exploded = ticks.withColumn("is_echo", F.explode(F.lit([False, True]))).withColumn(
        "at_ms", F.col("event_ms") + F.when(is_delayed, impact_after_ms).otherwise(0)
    )
    is_update = (F.col("tick_type") == "update").alias("is_update")
    series = Series.by_size(
        exploded, ["product_id"], ["at_ms", "is_echo", "seq"]
    ).narrowed(
        market.is_valid_tick(), "price", market.mid_price().alias("mid"), is_update
    )
    delayed = series.running(
        include_own_row=False,
        prior=latest(F.when(is_delayed, F.struct("at_ms", mid))),
        later_mid=latest(F.when(~is_delayed, mid)),
    ).rows.filter(is_delayed)

    def mean_cost_bps(price_column: str) -> Column:
        return F.avg(2 * side * market.change_bps(F.col(price_column), prior_mid))

    return (
        delayed.filter(
            F.col("is_update") & (F.col("at_ms") - F.col("prior.at_ms") <= MAX_AGE_MS)
        )
        .withColumn("side", F.signum(F.col("price") - prior_mid))
        .groupBy(
            "product_id", utc_date(F.col("at_ms") - impact_after_ms).alias("trade_date")
        )
        .agg(
            F.count("*").alias("trade_count"),
            F.count_if(side > 0).alias("buy_count"),
            F.count_if(side < 0).alias("sell_count"),
            mean_cost_bps("price").alias("effective_bps"),
            mean_cost_bps("later_mid").alias("impact_bps"),
        )
    )


def cross_rates(ticks: DataFrame, leader: str) -> DataFrame:
    """Compute cross rates against the leader's latest price for ticks in the same quote currency.

    The leader's price is forward-filled over a single series of all ticks, which avoids a
    self-join. Within a millisecond, the leader's ticks sort first.
    """
    product = F.col("product_id")
    is_follower = F.col("follows")
    same_currency = product.endswith("-" + leader.rpartition("-")[2])
    series = Series.by_size(
        ticks.withColumn("follows", product != leader),
        keys=[],
        order=["event_ms", "follows", "seq"],
        span=floor_div(F.col("event_ms"), HOUR_MS),
    ).narrowed(market.is_valid_tick() & same_currency, product, "price")
    filled = series.running(
        lead=latest(F.when(~is_follower, F.struct("event_ms", "price")))
    ).rows
    age_ms = F.col("event_ms") - F.col("lead.event_ms")
    return (
        filled.filter(is_follower)
        .withColumn("lead", F.when(age_ms <= MAX_AGE_MS, F.col("lead")))
        .select(
            "seq",
            "product_id",
            "event_ms",
            F.col("lead.price").alias("leader_price"),
            age_ms.alias("age_ms"),
            (F.col("price") / F.col("lead.price")).alias("cross_rate"),
        )
    )
