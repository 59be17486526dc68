"""Delivery metrics: consumer lag on the log and candle ingestion latency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.timestamps import HOUR_MS, bucket_start
from wickline.operators.candles import start_ms
from wickline.operators.joins import prepare_lookup_side
from wickline.operators.positions import committed_offsets
from wickline.operators.ranking import order_statistics, percentile_position
from wickline.schemas import CANDLE_KEY
from wickline.storage import materialize

_LOG_START = -(2**63)


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the lag, in records and in seconds, for each consumer group and partition.

    The log is scanned once regardless of the number of groups, and payloads are not read.
    """
    offsets = materialize(committed_offsets(commits))
    backlogs = materialize(_compute_backlogs(records, offsets))
    groups = offsets.agg(F.collect_set("consumer_group")).scalar()
    return (
        backlogs.filter(F.col("lag_records") > 0)
        .groupBy("log_partition")
        .agg(F.min("mark").alias("first_mark"), F.max("newest_at").alias("log_end_at"))
        .withColumn("groups", groups)
        .withColumn("consumer_group", F.explode("groups"))
        .join(offsets, ["consumer_group", "log_partition"], "left")
        .withColumn("mark", F.coalesce("next_offset", "first_mark"))
        .join(backlogs, ["log_partition", "mark"])
        .select(
            *offsets.columns,
            "lag_records",
            "oldest_waiting_at",
            F.zeroifnull(_seconds_between("oldest_waiting_at", "log_end_at")).alias(
                "lag_seconds"
            ),
        )
    )


def candle_latency(stored_candles: DataFrame) -> DataFrame:
    """Summarize hourly latency from a candle's window end to its first insert. Percentiles are exact."""
    first_insert = F.min(F.struct("inserted_at", "insert_id", "window_end")).alias(
        "first"
    )
    latencies = materialize(
        stored_candles.groupBy(*CANDLE_KEY)
        .agg(first_insert)
        .select(
            bucket_start(start_ms(), HOUR_MS).alias("hour_start"),
            _seconds_between("first.window_end", "first.inserted_at").alias("seconds"),
        )
    )
    percentiles = order_statistics(
        latencies,
        ["hour_start"],
        "seconds",
        p50=percentile_position(50),
        p95=percentile_position(95),
    )
    shares = latencies.groupBy("hour_start").agg(
        (F.count_if(F.col("seconds") < 60) / F.count("*")).alias("share_under_60s")
    )
    return percentiles.join(shares, "hour_start").select(
        "hour_start",
        F.col("value_count").alias("candle_count"),
        F.col("p50").alias("p50_seconds"),
        F.col("p95").alias("p95_seconds"),
        F.col("value_max").alias("max_seconds"),
        "share_under_60s",
    )


def _compute_backlogs(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Compute the backlog from each `mark`, which is a committed offset or the start of the log."""
    partition_offsets = offsets.groupBy("log_partition").agg(
        F.collect_set("next_offset").alias("marks")
    )
    segment_start = F.array_max(
        F.filter("marks", lambda offset: offset <= F.col("log_offset"))
    )
    segments = (
        records.join(prepare_lookup_side(partition_offsets), "log_partition", "left")
        .select(
            "log_partition",
            F.coalesce(segment_start, F.lit(_LOG_START)).alias("mark"),
            "appended_at",
        )
        .union(offsets.select("log_partition", "next_offset", F.lit(None)))
        .groupBy("log_partition", "mark")
        .agg(
            F.count("appended_at").alias("records"),
            F.min("appended_at").alias("oldest_at"),
            F.max("appended_at").alias("newest_at"),
        )
    )
    offset_desc_window = Window.partitionBy("log_partition").orderBy(F.desc("mark"))
    return segments.withColumns(
        {
            "lag_records": F.sum("records").over(offset_desc_window),
            "oldest_waiting_at": F.min("oldest_at").over(offset_desc_window),
        }
    )


def _seconds_between(start_col: str, end_col: str) -> Column:
    return (F.unix_micros(end_col) - F.unix_micros(start_col)) / 1e6
