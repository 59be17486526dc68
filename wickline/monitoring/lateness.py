"""Measure the ticks that arrive after their window closes, and correct the affected candles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.timestamps import (
    DAY_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_div,
    floor_to,
)
from wickline.operators.candles import finalize_candles, partial_candles
from wickline.operators.joins import prepare_lookup_side
from wickline.operators.series import Series, greatest, least
from wickline.operators.ticks import ALLOWED_DISORDER_MS, TICK_ORDER, filter_valid_ticks
from wickline.session import SLICE_ROWS
from wickline.storage import materialize, stored

CANDIDATE_DELAYS_SECONDS = (0, 1, 2, 5, 10, 30, 60, 300)


def late_ticks(
    ticks: DataFrame, watermark_delay_ms: int = ALLOWED_DISORDER_MS
) -> DataFrame:
    """Return the log ticks that arrived after their partition's watermark closed their window."""
    id_columns = ["log_partition", "log_offset", "product_id", "event_ms"]
    return (
        _with_partition_watermark(ticks.select(*id_columns), watermark_delay_ms)
        .filter(F.col("missed_by_ms") >= 0)
        .withColumn("window_start", F.timestamp_millis(_minute_ms()))
        .select(*id_columns, "window_start", "clock_ms", "missed_by_ms")
    )


def corrected_candles(
    ticks: DataFrame, watermark_delay_ms: int = ALLOWED_DISORDER_MS
) -> DataFrame:
    """Rebuild candles that have late ticks from all their ticks, also reporting the on-time close."""
    watermarked = _with_partition_watermark(
        ticks.drop("appended_at", "tick_type"), watermark_delay_ms
    )
    is_late = (F.col("missed_by_ms") >= 0).eqNullSafe(True)
    extra_aggs = {
        "late_count": F.count_if(is_late),
        "on_time_count": F.count_if(~is_late),
        "on_time_close": F.max_by("price", F.when(~is_late, F.struct(*TICK_ORDER))),
    }
    partials = partial_candles(
        watermarked, *[agg.alias(name) for name, agg in extra_aggs.items()]
    )
    return finalize_candles(partials.filter(F.col("late_count") > 0), *extra_aggs)


def delay_tradeoff(
    ticks: DataFrame, delays_seconds: Sequence[int] = CANDIDATE_DELAYS_SECONDS
) -> DataFrame:
    """Count the late ticks and affected candles for each candidate watermark delay.

    This avoids sorting ticks by arrival time. A window closes at the earliest arrival of any tick
    with an event time at or past the window end plus the delay; ticks arriving after that are late.
    """
    arrival_micros = F.col("arrived")
    ticks = filter_valid_ticks(ticks).withColumn("arrived", F.unix_micros("arrived_at"))
    ticks = ticks.filter(arrival_micros.isNotNull())
    per_candle = (
        ticks.withColumn("minute_ms", _minute_ms())
        .join(
            prepare_lookup_side(_window_close_times(ticks, delays_seconds)), "minute_ms"
        )
        .groupBy("product_id", "minute_ms")
        .agg(
            F.count("*").alias("ticks"),
            *[
                F.count_if(arrival_micros > F.col(str(d))).alias(f"late_{d}")
                for d in delays_seconds
            ],
        )
    )
    delay_metrics = [
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.zeroifnull(F.sum(f"late_{delay}")).alias("late_count"),
            F.try_divide(F.sum(f"late_{delay}"), F.sum("ticks")).alias("late_share"),
            F.count_if(F.col(f"late_{delay}") > 0).alias("candles_affected"),
        )
        for delay in delays_seconds
    ]
    return per_candle.agg(F.array(*delay_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def _minute_ms() -> Column:
    return floor_to(F.col("event_ms"), MINUTE_MS)


def _with_partition_watermark(ticks: DataFrame, watermark_delay_ms: int) -> DataFrame:
    """Add the partition's maximum preceding event time and how far it is past the window deadline."""
    span = floor_div(F.col("log_offset"), SLICE_ROWS.of(ticks.sparkSession))
    series = Series.by_span(stored(ticks), ["log_partition"], ["log_offset"], span)
    watermarked = series.running(
        include_own_row=False, clock_ms=greatest(F.col("event_ms"))
    ).rows
    deadline_ms = _minute_ms() + MINUTE_MS + watermark_delay_ms
    return watermarked.withColumn("missed_by_ms", F.col("clock_ms") - deadline_ms)


def _window_close_times(ticks: DataFrame, delays_seconds: Sequence[int]) -> DataFrame:
    """Return the arrival time, if any, that closes each non-empty window, in one column per delay."""
    first_arrivals = materialize(
        ticks.groupBy(floor_to(F.col("event_ms"), SECOND_MS).alias("event_ms")).agg(
            F.min("arrived").alias("arrived")
        )
    )
    deadlines = (
        first_arrivals.select(_minute_ms().alias("minute_ms"))
        .distinct()
        .withColumn("delay", F.explode(F.lit(list(delays_seconds))))
        .withColumn(
            "event_ms", F.col("minute_ms") + MINUTE_MS + F.col("delay") * SECOND_MS
        )
    )
    timeline = first_arrivals.unionByName(
        deadlines, allowMissingColumns=True
    ).withColumns(
        {"age_ms": -F.col("event_ms"), "is_deadline": F.col("delay").isNotNull()}
    )
    newest_first = Series.by_span(
        timeline, [], ["age_ms", "is_deadline"], floor_div(F.col("age_ms"), DAY_MS)
    )
    return (
        newest_first.running(closed=least(F.col("arrived")))
        .rows.filter("is_deadline")
        .groupBy("minute_ms")
        .agg(
            *[
                F.min(F.when(F.col("delay") == delay, F.col("closed"))).alias(
                    str(delay)
                )
                for delay in delays_seconds
            ]
        )
    )
