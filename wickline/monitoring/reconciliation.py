"""Reconcile stored candles against candles rebuilt from ticks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.market import change_bps
from wickline.functions.timestamps import MINUTE_MS, bucket_start
from wickline.operators.candles import build_candles
from wickline.operators.joins import prepare_lookup_side
from wickline.operators.ticks import filter_valid_ticks
from wickline.schemas import CANDLE, CANDLE_KEY

TOLERANCE_BPS = 10.0


def compare_with_ticks(
    stored_candles: DataFrame, ticks: DataFrame, tolerance_bps: float = TOLERANCE_BPS
) -> DataFrame:
    """Compare stored and rebuilt candles for the minutes both sources cover, adding a `status`.

    The shared minutes are computed first, so ticks outside them are never aggregated.
    """
    ticks = ticks.withColumn("window_start", bucket_start(F.col("event_ms"), MINUTE_MS))
    tick_minutes = filter_valid_ticks(ticks).select("window_start").distinct()
    stored_minutes = stored_candles.select("window_start").distinct()
    shared_minutes = prepare_lookup_side(
        stored_minutes.join(tick_minutes, "window_start")
    )

    rebuilt_candles = build_candles(
        ticks.join(shared_minutes, "window_start", "left_semi")
    )
    stored_closes = stored_candles.join(
        shared_minutes, "window_start", "left_semi"
    ).select(*CANDLE_KEY, F.col("price_close").alias("stored_close"))
    status = (
        F.when(F.col("stored_close").isNull(), "missing_in_store")
        .when(F.col("price_close").isNull(), "missing_in_archive")
        .when(F.abs("diff_bps") > tolerance_bps, "differs")
        .otherwise("agrees")
    )
    return (
        rebuilt_candles.join(stored_closes, list(CANDLE_KEY), "full")
        .withColumn("diff_bps", change_bps(F.col("stored_close"), F.col("price_close")))
        .withColumn("status", status)
    )


def select_findings(comparison: DataFrame) -> DataFrame:
    rebuilt_close = F.col("price_close").alias("rebuilt_close")
    return comparison.select(
        *CANDLE_KEY, "status", "stored_close", rebuilt_close, "diff_bps"
    )


def missing_candles(comparison: DataFrame) -> DataFrame:
    """Return the rebuilt candles that are missing from the store."""
    return comparison.filter(F.col("status") == "missing_in_store").select(
        *CANDLE.names
    )
