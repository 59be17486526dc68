"""Streaming candle jobs: final candles at one or more grains, or continuously revised candles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.timestamps import MINUTE_MS, floor_to
from wickline.operators import ticks
from wickline.operators.candles import (
    LOG_ORDER,
    finalize_candles,
    merge_aggregates,
    partial_candles,
)
from wickline.operators.ticks import ALLOWED_DISORDER_MS
from wickline.schemas import CANDLE_KEY, DOUBLE, INT, LONG, STRING
from wickline.sinks.candle_table import candle_table
from wickline.sinks.partitioned import PartitionedTable, VersionedTable
from wickline.sinks.warehouse import Warehouse
from wickline.sources.logs import TickLogSource
from wickline.storage import Folder, cached
from wickline.streaming.job import Batch, StreamJob, foreach_batch_writer
from wickline.streaming.minutes import MinuteStream

GRAINS_MINUTES = (1, 5, 15)

# Stored in addition to the 13 candle columns, so later ticks can be merged into a candle.
_REVISION_COLUMNS = {
    "tick_count": LONG,
    "first_tick": LOG_ORDER,
    "last_tick": LOG_ORDER,
    "total_price": DOUBLE,
    "total_volume": DOUBLE,
    "total_spread": DOUBLE,
    "insert_id": LONG,
    "batch_name": STRING,
}


def candle_job(
    source: TickLogSource,
    table: PartitionedTable,
    checkpoint: str,
    bad_records: str | None = None,
    *,
    strict: bool = False,
    max_ahead_ms: int | None = None,
    warehouse: Warehouse | None = None,
    disorder_ms: int = ALLOWED_DISORDER_MS,
    **constant_columns: Column,
) -> StreamJob:
    """Append one final candle per product and minute to `table`, dropping late ticks.

    See `MinuteStream` for `bad_records`, `strict` and `max_ahead_ms`. Candles are also delivered
    to `warehouse` at least once, and `constant_columns` populate any additional table columns.
    An incrementally written hour partition is compacted once a later hour has a candle.
    """
    latest_hour = ""

    def append_and_compact(batch_df: DataFrame) -> None:
        nonlocal latest_hour
        written_hours = table.append_new(batch_df)
        if written_hours and written_hours[-1] > latest_hour:
            latest_hour = written_hours[-1]
            table.compact(
                [hour for hour in table.labels() if hour < latest_hour][
                    -len(written_hours) :
                ]
            )

    def write_batch(batch_df: DataFrame) -> None:
        if warehouse is None:
            append_and_compact(batch_df)
            return
        with cached(batch_df):
            append_and_compact(batch_df)
            warehouse.append(batch_df)

    Folder(table.spark, table.path).create()
    validation_options = {
        "bad_records": bad_records,
        "strict": strict,
        "max_ahead_ms": max_ahead_ms,
    }
    stream = MinuteStream(
        table.spark, source, checkpoint, "candles", **validation_options
    )
    return stream.job(
        finalize_candles(stream.closing_minutes(disorder_ms)).withColumns(
            constant_columns
        ),
        write_batch,
    )


def multi_grain_table(spark: SparkSession, path: str) -> PartitionedTable:
    table = candle_table(spark, path, tick_count=LONG)
    return table.keyed_also_by(grain_minutes=INT)


def multi_grain_job(
    source: TickLogSource,
    table: PartitionedTable,
    checkpoint: str,
    grains: Sequence[int] = GRAINS_MINUTES,
) -> StreamJob:
    """Append final candles at several grains, in minutes, decoding and grouping each tick once.

    Closed one-minute candles are re-aggregated over a sliding window. Of the windows containing a
    minute, each grain keeps the one ending when its candle ends, so both close at the same time.
    """
    stream = MinuteStream(table.spark, source, checkpoint, "multi_grain_candles")
    # Tick order keys are only comparable within a minute, so order minutes by their window start.
    order_columns = dict.fromkeys(
        ("first_tick", "last_tick"), F.unix_millis("window_start")
    )
    minutes_df = stream.closing_minutes().withColumns(order_columns)
    width_ms = F.col("grain_minutes").cast("long") * MINUTE_MS
    sliding_window = F.window("window", f"{max(grains)} minutes", "1 minute")
    window_end_ms = F.unix_millis("window.end")
    candles_df = (
        minutes_df.select(
            *[name for name in minutes_df.columns if name != "window"], sliding_window
        )
        .withColumn("grain_minutes", F.explode(F.lit(list(grains))))
        .filter(
            window_end_ms
            == floor_to(F.unix_millis("window_start"), width_ms) + width_ms
        )
        .groupBy("grain_minutes", "product_id", "window")
        .agg(*merge_aggregates())
        .withColumn("window_start", F.timestamp_millis(window_end_ms - width_ms))
        .withColumn("window_end", F.col("window.end"))
    )
    return stream.job(
        finalize_candles(candles_df, "grain_minutes", "tick_count"), table.append_new
    )


def revision_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(**vars(candle_table(spark, path, **_REVISION_COLUMNS)))


def revision_job(
    source: TickLogSource, table: VersionedTable, checkpoint: str
) -> StreamJob:
    """Keep every one-minute candle up to date, including open ones, however late ticks arrive.

    Windows never close, so a state store would grow without bound. Instead, each table row holds
    mergeable aggregates and records the last batch applied to it.
    """
    ticks_df = ticks.log_ticks(source.stream(table.spark, checkpoint, in_portions=True))
    writer = foreach_batch_writer(
        ticks_df, lambda batch_df, batch: revise_candles(table, batch_df, batch)
    )
    return StreamJob(table.spark, checkpoint, {"candle_revisions": writer})


def revise_candles(table: VersionedTable, ticks_df: DataFrame, batch: Batch) -> None:
    """Append a new version of each affected candle, unless the batch was already applied to it."""
    table.recover()
    with cached(partial_candles(ticks_df)) as partials_df:
        existing_df = table.read_span_of(partials_df)
        merged_df = (
            partials_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*CANDLE_KEY, "window_end")
            .agg(
                *merge_aggregates(),
                (F.zeroifnull(F.max("insert_id")) + 1).alias("insert_id"),
                F.bool_or(F.isnull("batch_name")).alias("has_new_ticks"),
                F.bool_or(F.col("batch_name").eqNullSafe(batch.name)).alias(
                    "is_applied"
                ),
            )
            .filter("has_new_ticks AND NOT is_applied")
            .withColumn("batch_name", F.lit(batch.name))
        )
        table.append_versions(finalize_candles(merged_df, *_REVISION_COLUMNS))
