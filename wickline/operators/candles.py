"""Build candles from ticks, merge partial candles, and deduplicate the append-only candle table.

Ticks are first aggregated into *partial candles* of sums, min/max and first/last values. These are
fixed-size and mergeable, so each task pre-aggregates before the shuffle, streaming state is one
small row per open candle, and rollups and revisions never need to reread the ticks.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wickline.functions import market
from wickline.functions.timestamps import MINUTE_MS, floor_to
from wickline.operators.ticks import TICK_ORDER, filter_valid_ticks
from wickline.schemas import CANDLE, CANDLE_KEY

VALUE_COLUMNS = tuple(name for name in CANDLE.names if name not in CANDLE_KEY)
# Sort key type for log ticks within a minute: 16 bits of time, 64 of offset and 46 of partition.
LOG_ORDER = DecimalType(38, 0)
_PARTITION_BITS = 46


def partial_aggregates(order_key: Column) -> list[Column]:
    """Return the aggregate expressions that reduce ticks to a partial candle."""
    return [
        F.min_by("price", order_key).alias("price_open"),
        F.max_by("price", order_key).alias("price_close"),
        F.min(order_key).alias("first_tick"),
        F.max(order_key).alias("last_tick"),
        F.max("price").alias("price_high"),
        F.min("price").alias("price_low"),
        F.max("high_24h").alias("high_24h"),
        F.min("low_24h").alias("low_24h"),
        F.sum("price").alias("total_price"),
        F.sum("volume_24h").alias("total_volume"),
        F.sum(market.spread()).alias("total_spread"),
        F.count("*").alias("tick_count"),
    ]


def merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial candles into one."""
    sum_columns = ("total_price", "total_volume", "total_spread", "tick_count")
    return [
        F.min_by("price_open", "first_tick").alias("price_open"),
        F.max_by("price_close", "last_tick").alias("price_close"),
        *[F.min(name).alias(name) for name in ("first_tick", "price_low", "low_24h")],
        *[F.max(name).alias(name) for name in ("last_tick", "price_high", "high_24h")],
        *[F.sum(name).alias(name) for name in sum_columns],
    ]


def finalize_candles(partials: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert partial candles to the 13 candle columns, followed by `extra_columns`.

    `avg_volume` is the mean of the rolling 24-hour volume, not a volume traded in the window, and
    `ind_vlty` is the position of the mean price in the 24-hour range, not a variance.
    """
    means = {
        f"avg_{measure}": F.col(f"total_{measure}") / F.col("tick_count")
        for measure in ("price", "volume", "spread")
    }
    return (
        partials.withColumns(means)
        .withColumn("ind_vlty", market.range_position("avg_price"))
        .select(*CANDLE.names, *extra_columns)
    )


def partial_candles(
    ticks: DataFrame, *extra_aggs: Column, width_ms: int = MINUTE_MS
) -> DataFrame:
    """Aggregate valid ticks into one partial candle per product and window, plus `extra_aggs`."""
    window_start_ms = F.col("start_ms")
    return (
        filter_valid_ticks(ticks)
        .withColumn("tick_order", tick_order_key(ticks, width_ms))
        .groupBy("product_id", floor_to(F.col("event_ms"), width_ms).alias("start_ms"))
        .agg(*partial_aggregates(F.col("tick_order")), *extra_aggs)
        .withColumn("window_start", F.timestamp_millis(window_start_ms))
        .withColumn("window_end", F.timestamp_millis(window_start_ms + width_ms))
        .drop("start_ms")
    )


def build_candles(ticks: DataFrame, width_ms: int = MINUTE_MS) -> DataFrame:
    """Build a candle per product and window from valid ticks, including duplicates and snapshots."""
    return finalize_candles(partial_candles(ticks, width_ms=width_ms))


def extra_measures(ticks: DataFrame) -> DataFrame:
    """Return summed volume readings and the close's 24-hour range position per product and minute."""
    return partial_candles(ticks).select(
        *CANDLE_KEY,
        "tick_count",
        "total_volume",
        market.range_position("price_close").alias("close_position"),
    )


def tick_order_key(ticks: DataFrame, width_ms: int) -> Column:
    """Return a sort key that orders these ticks within a window.

    Spark uses hash aggregation only with fixed-width buffers; the sort-based fallback takes about
    three times as long. Time and `seq` are therefore packed into one number: a long if the
    observed range of a numeric `seq` fits, or a decimal for a log offset and partition.
    """
    elapsed_ms = F.pmod("event_ms", F.lit(width_ms))
    if ticks.schema["seq"].dataType.typeName() == "long":
        min_seq, max_seq = ticks.agg(F.min("seq"), F.max("seq")).first()
        if min_seq is not None and (max_seq - min_seq + 1) * width_ms < 2**63:
            return elapsed_ms * (max_seq - min_seq + 1) + (F.col("seq") - min_seq)
    elif width_ms <= 2**16:
        return _log_order_key(
            elapsed_ms, F.col("seq.log_offset"), F.col("seq.log_partition")
        )
    return F.struct(*TICK_ORDER)


def _log_order_key(elapsed_ms: Column, offset: Column, partition: Column) -> Column:
    """Build a decimal sort key, packing each half as a long because decimal arithmetic is slow."""
    error_message = F.format_string("log partition %d is out of range", partition)
    partition = F.when(
        partition.between(0, 2**_PARTITION_BITS - 1), partition
    ).otherwise(F.raise_error(error_message))
    split_bit = 63 - _PARTITION_BITS
    high_bits = F.shiftleft(elapsed_ms, 64 - split_bit) + F.shiftright(
        offset, split_bit
    )
    low_bits = (
        F.shiftleft(offset.bitwiseAND(2**split_bit - 1), _PARTITION_BITS) + partition
    )
    return (high_bits.cast("decimal(19, 0)") * F.lit(Decimal(2**63)) + low_bits).cast(
        LOG_ORDER
    )


def latest_candles(candles: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the row with the highest `insert_id` per product and minute, plus `extra_aggs`.

    Each column is aggregated separately so that unused ones are pruned from the scan and shuffle.
    """
    latest_values = [F.max_by(name, "insert_id").alias(name) for name in VALUE_COLUMNS]
    return candles.groupBy(*CANDLE_KEY).agg(*latest_values, *extra_aggs)


def current_candles(stored_candles: DataFrame) -> DataFrame:
    """Return the latest row per product and minute, omitting the candle if that row is invalid."""
    is_valid = F.max_by(market.is_valid_candle(), "insert_id").alias("is_sound")
    return latest_candles(stored_candles, is_valid).filter("is_sound").drop("is_sound")


def compact_candles(stored_candles: DataFrame) -> DataFrame:
    """Deduplicate to the latest row per product and minute, adding a row count and conflict flag."""
    row_hash = F.xxhash64(*VALUE_COLUMNS)
    return latest_candles(
        stored_candles,
        F.max("insert_id").alias("insert_id"),
        F.count("*").alias("copy_count"),
        (F.min(row_hash) != F.max(row_hash)).alias("had_conflict"),
    )


def ohlc_rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up the OHLC prices of finalized candles."""
    return [
        F.min_by("price_open", "window_start").alias("price_open"),
        F.max_by("price_close", "window_start").alias("price_close"),
        F.max("price_high").alias("price_high"),
        F.min("price_low").alias("price_low"),
    ]


def start_ms() -> Column:
    """Return a candle's window start in epoch milliseconds."""
    return F.unix_millis("window_start")
