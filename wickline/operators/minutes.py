"""Window functions over minute candles, partitioned by product and day.

With one candle per product and minute, a product has at most 1,440 rows per day, regardless of its
trading activity or the length of its history.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickline.functions.timestamps import DAY_MS, MINUTE_MS, floor_div
from wickline.operators.candles import start_ms
from wickline.operators.series import Series
from wickline.schemas import CANDLE_KEY

WindowStep = Callable[[WindowSpec], Mapping[str, Column]]

MINUTE_MICROS = 1000 * MINUTE_MS


def candle_day(shift_minutes: int = 0) -> Column:
    """Return the UTC epoch day of a candle's start time, shifted by `shift_minutes`."""
    return floor_div(start_ms() + shift_minutes * MINUTE_MS, DAY_MS)


def candle_series(candles: DataFrame, keys: Sequence[str] = ("product_id",)) -> Series:
    """Build a series sliced by day for row-based windows, which ignore gaps between candles."""
    return Series.by_span(candles, keys, ["window_start"], candle_day())


def with_bounded_windows(
    candles: DataFrame, *steps: WindowStep, back: int = 0, ahead: int = 0
) -> DataFrame:
    """Add window columns with a combined lookback of `back` and lookahead of `ahead` minutes at most.

    Candles near midnight are replicated to the adjacent day, so all steps share one shuffle.
    """
    df = candles.withColumn("_micros", F.unix_micros("window_start")).withColumn(
        "_day", F.explode(F.sequence(candle_day(-ahead), candle_day(back)))
    )
    window = Window.partitionBy("product_id", "_day").orderBy("_micros")
    for step in steps:
        df = df.withColumns(dict(step(window)))
    return df.filter(F.col("_day") == candle_day()).drop("_day", "_micros")


def minute_range_window(window: WindowSpec, start: int, end: int) -> WindowSpec:
    """Return a range frame from `start` to `end` minutes after the current candle, inclusive.

    For use within `with_bounded_windows`.
    """
    return window.rangeBetween(start * MINUTE_MICROS, end * MINUTE_MICROS)


def at_minute(value: Column | str, window: WindowSpec, offset: int) -> Column:
    """Return `value` from the candle exactly `offset` minutes after the current one.

    For use within `with_bounded_windows`.
    """
    return F.first(value).over(minute_range_window(window, offset, offset))


def return_step(window: WindowSpec) -> dict[str, Column]:
    """Compute `log_return` against the candle exactly one minute earlier; null if it is missing."""
    return {
        "log_return": F.log(F.col("price_close") / at_minute("price_close", window, -1))
    }


def minute_returns(candles: DataFrame) -> DataFrame:
    """Compute each candle's one-minute `log_return`, dropping rows where it is null."""
    returns = with_bounded_windows(candles, return_step, back=1)
    return returns.filter(F.col("log_return").isNotNull()).select(
        *CANDLE_KEY, "log_return"
    )
