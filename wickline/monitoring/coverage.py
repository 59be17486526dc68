"""Coverage checks that reconcile received ticks against the product catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.timestamps import DAY_MS, HOUR_MS, MINUTE_MS, floor_div
from wickline.operators import catalog
from wickline.operators.joins import prepare_lookup_side
from wickline.operators.series import Series
from wickline.operators.ticks import filter_valid_ticks
from wickline.storage import materialize


def product_coverage(ticks: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Report each product's status (ticking, silent or unsubscribed) and coverage.

    Coverage is the fraction of minutes with any market activity in which the product had a tick.
    """
    minute = floor_div(F.col("event_ms"), MINUTE_MS).alias("minute")
    minute_stats_df = materialize(
        ticks.groupBy("product_id", minute).agg(
            F.count("*").alias("ticks"), F.max("event_ms").alias("last_ms")
        )
    )
    market_minutes = minute_stats_df.agg(F.count_distinct("minute")).scalar()
    activity_df = minute_stats_df.groupBy("product_id").agg(
        F.sum("ticks").alias("ticks"),
        F.count("*").alias("minutes"),
        F.timestamp_millis(F.max("last_ms")).alias("last_tick_at"),
    )
    status = (
        F.when(F.col("ticks").isNull(), "silent")
        .when(F.col("is_subscribed"), "ticking")
        .otherwise("unsubscribed")
    )
    subscribed_df = subscriptions.select(
        "product_id", F.lit(True).alias("is_subscribed")
    )
    return activity_df.join(subscribed_df, "product_id", "full").select(
        "product_id",
        status.alias("status"),
        F.zeroifnull("ticks").alias("tick_count"),
        F.zeroifnull("minutes").alias("minute_count"),
        F.zeroifnull(F.try_divide("minutes", market_minutes)).alias("coverage"),
        "last_tick_at",
    )


def inactive_product_ticks(ticks: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ticks whose product was not active in the latest complete snapshot at event time."""
    parsed_df = materialize(catalog.parse_pages(pages))
    listings_df = (
        catalog.explode_entries(parsed_df)
        .groupBy(F.col("fetched_at").alias("snapshot_at"), "product_id")
        .agg(F.bool_or(catalog.is_active()).alias("is_active"))
    )
    reason = (
        F.when(F.col("snapshot_at").isNull(), "no_snapshot")
        .when(F.col("is_active").isNull(), "not_listed")
        .otherwise("inactive")
    )
    return (
        _with_snapshot(
            filter_valid_ticks(ticks),
            catalog.summarize_snapshots(parsed_df).filter("is_complete"),
        )
        .join(prepare_lookup_side(listings_df), ["snapshot_at", "product_id"], "left")
        .filter(~F.col("is_active").eqNullSafe(True))
        .select("seq", "product_id", "event_ms", "snapshot_at", reason.alias("reason"))
    )


def _with_snapshot(ticks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add `snapshot_at` with an as-of join.

    Snapshot validity intervals are exploded into an hourly lookup table to avoid shuffling ticks.
    """

    def to_epoch_hour(timestamp_col: str) -> Column:
        return floor_div(F.unix_millis(timestamp_col), HOUR_MS)

    snapshot_times_df = materialize(
        snapshots.select(F.col("fetched_at").alias("snapshot_at"))
    )
    last_hour = snapshot_times_df.agg(F.max(to_epoch_hour("snapshot_at"))).first()[0]
    intervals_df = (
        Series.by_span(
            snapshot_times_df,
            [],
            ["snapshot_at"],
            floor_div(F.unix_millis("snapshot_at"), DAY_MS),
        )
        .with_neighbours(
            lambda window: {"until": F.lead("snapshot_at").over(window)}, after=1
        )
        .rows.withColumn(
            "final_hour",
            F.coalesce(to_epoch_hour("until"), to_epoch_hour("snapshot_at")),
        )
        .withColumn(
            "hour", F.explode(F.sequence(to_epoch_hour("snapshot_at"), "final_hour"))
        )
    )
    tick_time = F.col("tick_time")
    join_condition = (
        (F.least(to_epoch_hour("tick_time"), F.lit(last_hour)) == F.col("hour"))
        & (F.col("snapshot_at") <= tick_time)
        & (F.col("until").isNull() | (tick_time < F.col("until")))
    )
    timestamped_df = ticks.withColumn("tick_time", F.timestamp_millis("event_ms"))
    return timestamped_df.join(
        prepare_lookup_side(intervals_df), join_condition, "left"
    ).select(*ticks.columns, "snapshot_at")
