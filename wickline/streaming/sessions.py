"""Detect trading bursts and the inactivity gaps between them using session windows.

Sessions are merged within each task before the shuffle (see `wickline.session`), so a continuously
traded product sends only a few rows to its state store rather than all of its ticks.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators.ticks import ALLOWED_DISORDER_MS, TICK_ORDER, log_ticks
from wickline.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from wickline.sinks.partitioned import PartitionedTable, partition_by_hour
from wickline.sources.logs import TickLogSource
from wickline.storage import cached
from wickline.streaming.job import (
    Batch,
    StreamJob,
    idempotent_append_writer,
    foreach_batch_writer,
    with_event_time,
)

_BURST = build_schema(
    product_id=STRING,
    first_tick_at=TIMESTAMP,
    last_tick_at=TIMESTAMP,
    tick_count=LONG,
    price_open=DOUBLE,
    price_close=DOUBLE,
)
_STALE_ALERT = build_schema(
    product_id=STRING, last_tick_at=TIMESTAMP, stale_at=TIMESTAMP, last_price=DOUBLE
)
_KEY = ("product_id", "last_tick_at")


def burst_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, _BURST, _KEY, partition_by_hour("last_tick_at", "hour")
    )


def trading_bursts_job(
    source: TickLogSource,
    table: PartitionedTable,
    checkpoint: str,
    quiet_seconds: int = 30,
) -> StreamJob:
    """Append one row per closed session of ticks that are at most `quiet_seconds` apart."""
    ticks_df = log_ticks(source.stream(table.spark, checkpoint))
    bursts_df = _sessionize(ticks_df, quiet_seconds, ALLOWED_DISORDER_MS).select(
        *_BURST.names
    )
    return StreamJob(
        table.spark,
        checkpoint,
        {"trading_bursts": idempotent_append_writer(table, bursts_df)},
    )


def stale_alert_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, _STALE_ALERT, _KEY, partition_by_hour("last_tick_at", "hour")
    )


def stale_products_job(
    source: TickLogSource,
    table: PartitionedTable,
    checkpoint: str,
    quiet_seconds: int = 120,
) -> StreamJob:
    """Append one alert for each inactivity gap longer than `quiet_seconds`.

    Other products' ticks advance the watermark, so the session closes even if the product never
    ticks again. A late tick within an already reported gap does not raise a duplicate alert.
    """
    ticks_df = log_ticks(source.stream(table.spark, checkpoint))
    # A tick exactly at the deadline still counts, so delay the watermark by one more millisecond.
    alerts_df = _sessionize(ticks_df, quiet_seconds, ALLOWED_DISORDER_MS + 1).select(
        *_KEY,
        F.col("session_window.end").alias("stale_at"),
        F.col("price_close").alias("last_price"),
    )

    def append_new_alerts(batch_df: DataFrame, _: Batch) -> None:
        last_tick_at = F.col("last_tick_at")
        with cached(batch_df):
            lookback_df = batch_df.withColumn(
                "last_tick_at", last_tick_at - timedelta(seconds=quiet_seconds)
            )
            existing_df = table.read_span_of(batch_df.union(lookback_df))
            existing_df = existing_df.select(*_KEY, "stale_at").toDF(
                "silent_product", "since", "until"
            )
            is_duplicate = (
                F.col("product_id") == F.col("silent_product")
            ) & last_tick_at.between(F.col("since"), F.col("until"))
            table.append_new(batch_df.join(existing_df, is_duplicate, "left_anti"))

    return StreamJob(
        table.spark,
        checkpoint,
        {"stale_products": foreach_batch_writer(alerts_df, append_new_alerts)},
    )


def _sessionize(ticks_df: DataFrame, gap_seconds: int, disorder_ms: int) -> DataFrame:
    order_key = F.struct(*TICK_ORDER)
    return (
        with_event_time(ticks_df, disorder_ms)
        .groupBy("product_id", F.session_window("event_time", f"{gap_seconds} seconds"))
        .agg(
            F.timestamp_millis(F.min("event_ms")).alias("first_tick_at"),
            F.timestamp_millis(F.max("event_ms")).alias("last_tick_at"),
            F.count("*").alias("tick_count"),
            F.min_by("price", order_key).alias("price_open"),
            F.max_by("price", order_key).alias("price_close"),
        )
    )
