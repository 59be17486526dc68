"""Backtest of a range-trading strategy that buys near the low and sells near the high."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.logic import any_of
from wickline.operators.minutes import candle_series
from wickline.operators.series import latest
from wickline.schemas import CANDLE_KEY
from wickline.storage import stored


def backtest_band_strategy(
    candles: DataFrame, bands_pct: Sequence[int] = (10, 20, 30, 40)
) -> DataFrame:
    """Backtest each band width in `bands_pct` and return one row per trade.

    A price in the lower band of the 24-hour range is a buy signal, and one in the upper band is a
    sell signal. Orders execute at the open of the product's next candle and cost half of that
    candle's spread. Trades that are still open have null exit and return columns.
    """
    orders = candle_series(
        stored(_generate_orders(candles, bands_pct)), keys=("band_pct", "product_id")
    )
    execution = F.struct("window_start", "price_open", "cost")
    paired = orders.with_neighbours(
        lambda window: {"sale": F.lead(execution).over(window)}, after=1
    )
    gross_return = F.col("sale.price_open") / F.col("price_open") - 1
    return paired.rows.filter("is_buy").select(
        "band_pct",
        "product_id",
        F.col("window_start").alias("entry_at"),
        F.col("price_open").alias("entry_price"),
        F.col("sale.window_start").alias("exit_at"),
        F.col("sale.price_open").alias("exit_price"),
        gross_return.alias("gross_return"),
        (gross_return - F.col("cost") - F.col("sale.cost")).alias("net_return"),
    )


def _generate_orders(candles: DataFrame, bands_pct: Sequence[int]) -> DataFrame:
    """Generate alternating buy and sell orders for each band and product.

    A position is open if and only if the latest preceding signal was a buy, so there is no
    sequential dependency on earlier trades and all bands are evaluated in one pass.
    """
    range_position = F.col("ind_vlty")
    cost = F.greatest("avg_spread", F.lit(0.0)) / F.col("avg_price") / 2
    inputs = stored(
        candles.select(*CANDLE_KEY, "price_open", range_position, cost.alias("cost"))
    )

    def signal(band: int) -> Column:
        return F.when(range_position <= band / 100, True).when(
            range_position >= 1 - band / 100, False
        )

    def has_position_changed(band: int) -> Column:
        return F.col(f"held_{band}").eqNullSafe(True) != F.col(
            f"before_{band}"
        ).eqNullSafe(True)

    def build_order(band: int) -> Column:
        fields = F.lit(band).alias("band_pct"), F.col(f"held_{band}").alias("is_buy")
        return F.when(has_position_changed(band), F.struct(*fields))

    current_states = {f"held_{band}": latest(signal(band)) for band in bands_pct}
    previous_states = {
        f"before_{band}": latest(F.col(f"held_{band}")) for band in bands_pct
    }
    positions = stored(
        candle_series(inputs).running(include_own_row=False, **current_states).rows
    )
    return (
        candle_series(positions)
        .running(include_own_row=False, **previous_states)
        .rows.filter(any_of(map(has_position_changed, bands_pct)))
        .withColumn("orders", F.array_compact(F.array(*map(build_order, bands_pct))))
        .select(*CANDLE_KEY, "price_open", "cost", F.inline("orders"))
    )
