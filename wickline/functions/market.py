"""Market measures and validation rules for ticks and candles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions.logic import is_finite
from wickline.schemas import (
    CANDLE_MEASURES,
    CANDLE_PRICES,
    POSITIVE_TICK_COLUMNS,
    TICK_NUMERIC_COLUMNS,
)

BASIS_POINTS = 10_000


def spread() -> Column:
    """A tick's ask minus its bid; negative for a crossed quote."""
    return F.col("best_ask") - F.col("best_bid")


def mid_price() -> Column:
    return (F.col("best_ask") + F.col("best_bid")) / 2


def spread_bps() -> Column:
    """Return a tick's spread in basis points of its mid price."""
    return 2 * BASIS_POINTS * spread() / (F.col("best_ask") + F.col("best_bid"))


def candle_spread_bps() -> Column:
    """Return a candle's mean spread in basis points of its mean price."""
    return BASIS_POINTS * F.col("avg_spread") / F.col("avg_price")


def change_bps(value: Column, base: Column) -> Column:
    return BASIS_POINTS * (value - base) / base


def range_position(price: str, low: str = "low_24h", high: str = "high_24h") -> Column:
    """Scale a price to 0 at the low and 1 at the high, unclamped; null if the range is zero."""
    return F.try_divide(F.col(price) - F.col(low), F.col(high) - F.col(low))


def range_width() -> Column:
    """Return the width of the 24-hour range as a fraction of its low."""
    return F.try_divide(F.col("high_24h") - F.col("low_24h"), F.col("low_24h"))


def numeric_error_reason(values: Column, non_finite_reason: str) -> Column:
    """Validate an array in `TICK_NUMERIC_COLUMNS` order and return the error reason, or null."""
    signed_indices = [
        i
        for i, name in enumerate(TICK_NUMERIC_COLUMNS)
        if name not in POSITIVE_TICK_COLUMNS
    ]
    unsigned = F.filter(values, lambda _, i: ~i.isin(signed_indices))
    all_finite = F.forall(values, is_finite).eqNullSafe(True)
    return F.when(~all_finite, non_finite_reason).when(
        F.array_min(unsigned) <= 0, "non_positive"
    )


def flawless_number_pattern(name: str) -> str:
    """Build a regex that matches only valid values of a numeric tick column, in common formats.

    Digit and exponent limits rule out overflow and underflow, so a match needs no further check.
    """
    sign = r"(?=[0.]*+[1-9])" if name in POSITIVE_TICK_COLUMNS else "-?+"
    return sign + r"(?:0|[1-9]\d{0,99}+)(?:\.\d{1,99}+)?+(?:[eE][+-]?+\d\d?+)?+"


def is_valid_tick() -> Column:
    """Check for a product id and finite values, all positive except the percent change."""
    return _all_of_sql(
        "product_id IS NOT NULL",
        *(f"abs({name}) < double('inf')" for name in TICK_NUMERIC_COLUMNS),
        *(f"{name} > 0" for name in POSITIVE_TICK_COLUMNS),
    )


def is_valid_candle() -> Column:
    """Check that all measures are finite or null, and all prices are positive."""
    return _all_of_sql(
        *(f"coalesce(abs({name}), 0) < double('inf')" for name in CANDLE_MEASURES),
        *(f"{name} > 0" for name in CANDLE_PRICES),
    )


def _all_of_sql(*conditions: str) -> Column:
    return F.expr(" AND ".join(conditions))
