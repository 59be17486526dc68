"""Gap filling and technical indicators for per-product candles: Bollinger Bands, MACD, RSI, ATR."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wickline.functions.timestamps import floor_div
from wickline.operators.decay import Decaying, decayed_sums
from wickline.operators.minutes import (
    MINUTE_MICROS,
    candle_series,
    with_bounded_windows,
)
from wickline.schemas import CANDLE_KEY, OHLC
from wickline.storage import stored


def fill_gaps(candles: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """Forward-fill the close over gaps up to `max_gap_minutes`. Longer gaps are pauses and stay empty."""
    start = F.unix_micros("window_start")
    gap = F.col("gap")
    age = F.col("age_minutes")
    gaps = with_bounded_windows(
        candles.select(*CANDLE_KEY, *OHLC),
        lambda window: {"gap": F.lead(start).over(window) - start},
        ahead=max_gap_minutes,
    )
    fill_count = F.when(
        gap <= max_gap_minutes * MINUTE_MICROS, floor_div(gap - 1, MINUTE_MICROS)
    )
    exploded = gaps.withColumn(
        "age_minutes", F.explode(F.sequence(F.lit(0), F.zeroifnull(fill_count)))
    )
    return exploded.select(
        "product_id",
        F.timestamp_micros(start + age * MINUTE_MICROS).alias("window_start"),
        *[
            F.when(age > 0, F.col("price_close")).otherwise(F.col(name)).alias(name)
            for name in OHLC
        ],
        (age > 0).alias("is_filled"),
        age.cast("int"),
    )


def moving_average_bands(
    candles: DataFrame, length: int = 20, sigmas: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands: the mean of the last `length` closes +/- `sigmas` standard deviations."""
    close = F.col("price_close")
    stddev = F.col("deviation")

    def build_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - length, 0)
        is_full_window = F.row_number().over(window) >= length
        return {
            "mean": F.avg(close).over(frame),
            "deviation": F.when(is_full_window, F.stddev_pop(close).over(frame)),
        }

    series = candle_series(candles.select(*CANDLE_KEY, close))
    # Summing equal closes can introduce rounding error; a flat series must return the exact close.
    moving_avg = F.when(stddev == 0, close).when(stddev > 0, F.col("mean"))
    return series.with_neighbours(build_rolling_stats, before=length - 1).rows.select(
        *CANDLE_KEY,
        close,
        moving_avg.alias("moving_avg"),
        (moving_avg + sigmas * stddev).alias("upper_band"),
        (moving_avg - sigmas * stddev).alias("lower_band"),
    )


def macd(
    candles: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line and the signal line.

    Each EMA is tracked as an offset from the close, which preserves precision and is exactly 0 for
    a flat series. An EMA of an EMA is a fixed linear combination of the two single EMAs, so the
    signal line needs no second pass over the series.
    """
    if len({fast, slow, signal}) < 3:
        raise ValueError("the three spans must differ")
    close = F.col("price_close")
    decay = {span: 1 - 2 / (span + 1) for span in (fast, slow, signal)}
    series = candle_series(stored(candles.select(*CANDLE_KEY, close))).with_neighbours(
        lambda window: {"fall": F.lag(close).over(window) - close}, before=1
    )
    smoothed = decayed_sums(
        series,
        **{f"lag_{span}": Decaying(d * F.col("fall"), d) for span, d in decay.items()},
    )
    offsets = {span: F.col(f"lag_{span}") for span in decay}

    def build_signal_term(span: int) -> Column:
        weight = (1 - decay[signal]) * decay[span] / (decay[span] - decay[signal])
        return weight * (offsets[span] - offsets[signal])

    return smoothed.select(
        *CANDLE_KEY,
        (close + offsets[fast]).alias(f"ema_{fast}"),
        (close + offsets[slow]).alias(f"ema_{slow}"),
        (offsets[fast] - offsets[slow]).alias("macd"),
        (build_signal_term(fast) - build_signal_term(slow)).alias("signal_line"),
    )


def rsi_atr(candles: DataFrame, length: int = 14) -> DataFrame:
    """Compute Wilder's RSI and average true range; both are null until `length` price changes exist."""
    close = F.col("price_close")
    prev_close = F.col("previous")
    warmup_left = F.col("wait")
    decay = (length - 1) / length

    def build_lookback_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous": F.lag(close).over(window),
            "wait": F.greatest(length + 1 - F.row_number().over(window), F.lit(0)),
        }

    def smooth(value: Column) -> Decaying:
        """Build Wilder's recurrence, cancelling warm-up decay so the first result is a simple mean."""
        return Decaying(
            F.when(prev_close.isNotNull(), value / length / F.pow(decay, warmup_left)),
            decay,
        )

    series = candle_series(
        stored(candles.select(*CANDLE_KEY, close, "price_high", "price_low"))
    )
    averages = decayed_sums(
        series.with_neighbours(build_lookback_columns, before=length),
        gain=smooth(F.greatest(close - prev_close, F.lit(0.0))),
        loss=smooth(F.greatest(prev_close - close, F.lit(0.0))),
        true_range=smooth(
            F.greatest("price_high", prev_close) - F.least("price_low", prev_close)
        ),
    )
    rsi = F.coalesce(
        100 * F.try_divide("gain", F.col("gain") + F.col("loss")), F.lit(50.0)
    )
    return averages.select(
        *CANDLE_KEY,
        F.when(warmup_left == 0, rsi).alias("rsi"),
        F.when(warmup_left == 0, F.col("true_range")).alias("atr"),
    )
