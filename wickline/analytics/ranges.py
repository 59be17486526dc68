"""24-hour range analytics: rolling highs and lows, runs at the extremes and forward returns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickline.functions.market import BASIS_POINTS, range_position
from wickline.functions.timestamps import DAY_MS
from wickline.operators.minutes import (
    at_minute,
    candle_day,
    candle_series,
    with_bounded_windows,
)
from wickline.operators.series import greatest
from wickline.schemas import CANDLE_KEY


def rolling_day_range(candles: DataFrame) -> DataFrame:
    """Compute each candle's trailing 24-hour high and low, flagging those outside the feed's range.

    The window covers today up to the candle's time of day, and yesterday after it. Each candle is
    therefore exploded into its own day and the next, and two running aggregates replace a sliding
    frame, which Spark would recompute from 1,440 rows for every candle.
    """
    is_today = F.col("days_ago") == 0
    by_day = Window.partitionBy("product_id", "day")
    today_window = by_day.orderBy("time_of_day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    yesterday_window = by_day.orderBy(F.desc("time_of_day"), "days_ago").rowsBetween(
        Window.unboundedPreceding, 0
    )

    def aggregate_by_day(
        aggregate: Callable[[Column], Column], column: str
    ) -> list[Column]:
        return [
            aggregate(F.when(is_today, F.col(column))).over(today_window),
            aggregate(F.when(~is_today, F.col(column))).over(yesterday_window),
        ]

    today_count, yesterday_count = aggregate_by_day(F.count, "price_high")
    high = F.col("rolling_high")
    low = F.col("rolling_low")
    rolling_columns = {
        "candle_count": today_count + yesterday_count,
        "rolling_high": F.greatest(*aggregate_by_day(F.max, "price_high")),
        "rolling_low": F.least(*aggregate_by_day(F.min, "price_low")),
    }
    return (
        candles.withColumn("days_ago", F.explode(F.lit([0, 1])))
        .withColumn("day", candle_day() + F.col("days_ago"))
        .withColumn(
            "time_of_day", F.pmod(F.unix_micros("window_start"), F.lit(1000 * DAY_MS))
        )
        .withColumns(rolling_columns)
        .filter(is_today)
        .select(
            *CANDLE_KEY,
            *rolling_columns,
            range_position("avg_price", "rolling_low", "rolling_high").alias(
                "range_position"
            ),
            ((high > F.col("high_24h")) | (low < F.col("low_24h"))).alias(
                "exceeds_feed"
            ),
        )
    )


def extreme_runs(
    candles: DataFrame, low: float = 0.1, high: float = 0.9, min_candles: int = 3
) -> DataFrame:
    """Find runs of consecutive minutes that a product spent at one end of its 24-hour range."""
    position, side = F.col("ind_vlty"), F.col("side")
    side_label = F.when(position >= high, "high").when(position <= low, "low")
    extremes = candles.select(*CANDLE_KEY, position, side_label.alias("side")).filter(
        side.isNotNull()
    )
    extreme_position = F.when(side == "high", F.max(position)).otherwise(
        F.min(position)
    )
    with_start_flags = with_bounded_windows(
        extremes,
        lambda window: {"opens": ~side.eqNullSafe(at_minute(side, window, -1))},
        back=1,
    )
    return (
        candle_series(with_start_flags)
        .running(run_start=greatest(F.when(F.col("opens"), F.col("window_start"))))
        .rows.groupBy("product_id", "run_start", "side")
        .agg(
            F.max("window_start").alias("last_start"),
            F.count("*").alias("candle_count"),
            extreme_position.alias("extreme_position"),
        )
        .filter(F.col("candle_count") >= min_candles)
        .select(
            "product_id",
            "run_start",
            "last_start",
            "side",
            "candle_count",
            "extreme_position",
        )
    )


def forward_returns_by_position(
    candles: DataFrame, horizons: Sequence[int] = (1, 5, 15)
) -> DataFrame:
    """Summarize forward returns by horizon (minutes) and starting range position (10 bands)."""
    forward_return = F.col("outcome")

    def build_forward_returns(window: WindowSpec) -> dict[str, Column]:
        def compute_return(horizon: int) -> Column:
            price_ratio = at_minute("price_close", window, horizon) / F.col(
                "price_close"
            )
            return F.struct(
                F.lit(horizon).alias("horizon_minutes"),
                (BASIS_POINTS * F.log(price_ratio)).alias("outcome"),
            )

        return {"outcomes": F.array(*map(compute_return, horizons))}

    band = F.least(F.greatest(10 * F.col("ind_vlty"), F.lit(0.0)), F.lit(9.0)).cast(
        "int"
    )
    return (
        with_bounded_windows(candles, build_forward_returns, ahead=max(horizons))
        .filter(F.col("ind_vlty").isNotNull())
        .select(band.alias("band"), F.inline("outcomes"))
        .filter(forward_return.isNotNull())
        .groupBy("horizon_minutes", "band")
        .agg(
            F.count("*").alias("outcome_count"),
            F.avg(forward_return).alias("mean_bps"),
            F.stddev_samp(forward_return).alias("stddev_bps"),
            (F.count_if(forward_return > 0) / F.count("*")).alias("up_share"),
        )
    )
