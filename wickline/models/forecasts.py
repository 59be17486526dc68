"""One-minute-ahead forecasts of spread, price direction and volatility.

Each model is trained on all but the last UTC day and predicts that held-out day. A candle's
features come only from earlier candles. Features are relative to the product's own baseline, so
one model serves all products, including those not seen in training.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wickline.functions.market import candle_spread_bps
from wickline.models.linear import LinearModel
from wickline.operators.joins import prepare_lookup_side
from wickline.operators.minutes import (
    at_minute,
    candle_day,
    minute_range_window,
    return_step,
    with_bounded_windows,
)
from wickline.schemas import CANDLE_KEY
from wickline.storage import materialize

# Window lengths, in minutes, of the trailing mean features.
_LOOKBACKS = (3, 10, 30)
# Shrinkage strength: a per-product estimate based on this many candles gets half weight.
_BASELINE_CANDLES = 50


def spread_forecast(candles: DataFrame) -> DataFrame:
    """Predict a candle's relative spread from recent and mean spreads, by least absolute error."""
    actual = F.col("actual_bps")

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        means = {
            f"mean_{n}": F.avg(actual).over(minute_range_window(window, -n, -1))
            for n in _LOOKBACKS
        }
        return {"previous_bps": at_minute(actual, window, -1), **means}

    spreads_df = candles.select(*CANDLE_KEY, candle_spread_bps().alias("actual_bps"))
    df, is_test = _train_test_split(
        with_bounded_windows(spreads_df, build_lag_features, back=max(_LOOKBACKS))
    )
    baselines_df = (
        df.filter(~is_test)
        .groupBy("product_id")
        .agg(_round_aggregate(F.avg(actual)).alias("usual"))
    )
    df = (
        df.filter(F.col("previous_bps").isNotNull())
        .join(prepare_lookup_side(baselines_df), "product_id", "left")
        .withColumn("usual", F.coalesce("usual", f"mean_{max(_LOOKBACKS)}"))
    )
    features = ["previous_bps", *(f"mean_{n}" for n in _LOOKBACKS), "usual"]
    model = LinearModel(
        features, [1 / len(features)] * len(features)
    ).fit_absolute_error(
        df.filter(~is_test), actual, negligible=0.1 * F.abs("usual") + 1e-6
    )
    return df.filter(is_test).select(
        *CANDLE_KEY, actual, "previous_bps", model.score().alias("predicted_bps")
    )


def direction_forecast(candles: DataFrame) -> DataFrame:
    """Predict the probability that the close rises, given that it changes, by logistic regression.

    The features are the product's and the market's lagged moves, plus those moves weighted by the
    product's historical momentum and its tendency to follow the market.
    """
    log_return = F.col("log_return")
    direction = F.col("direction")

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        scale = F.sqrt(
            F.avg(log_return * log_return).over(
                minute_range_window(window, -max(_LOOKBACKS), -1)
            )
        )
        return {
            f"own_{lag}": F.zeroifnull(
                F.tanh(F.try_divide(at_minute(log_return, window, -lag), scale))
            )
            for lag in (1, 2)
        }

    closes_df = candles.select(*CANDLE_KEY, "price_close")
    df, is_test = _train_test_split(
        with_bounded_windows(
            closes_df, return_step, build_lag_features, back=max(_LOOKBACKS) + 1
        )
    )
    df = df.filter(log_return.isNotNull()).withColumn(
        "direction", F.signum(log_return).cast("int")
    )
    df = _with_market_means(df, direction, "market", ages=(1, 2), default=0.0)

    def estimate_sensitivity(feature: str) -> Column:
        return _round_aggregate(
            F.sum(direction * F.col(feature)) / (F.count("*") + _BASELINE_CANDLES)
        )

    sensitivities_df = (
        df.filter(~is_test)
        .groupBy("product_id")
        .agg(
            estimate_sensitivity("own_1").alias("momentum"),
            estimate_sensitivity("market_1").alias("following"),
        )
    )
    derived_features = {
        "constant": F.lit(1.0),
        "continued": F.zeroifnull("momentum") * F.col("own_1"),
        "followed": F.zeroifnull("following") * F.col("market_1"),
    }
    df = df.join(
        prepare_lookup_side(sensitivities_df), "product_id", "left"
    ).withColumns(derived_features)
    model = LinearModel.starting_at(
        ["own_1", "own_2", "market_1", "market_2", *derived_features]
    )
    model = model.fit_logistic(df.filter(~is_test & (direction != 0)), direction > 0)
    return df.filter(is_test).select(
        *CANDLE_KEY, direction, model.probability().alias("up_probability")
    )


def volatility_forecast(candles: DataFrame) -> DataFrame:
    """Predict a candle's absolute log return, by least squares.

    The product's baseline volatility is adjusted by its recent absolute returns, and by its recent
    spread and recent market-wide volatility relative to their baselines.
    """
    actual = F.col("actual_move")
    baseline = F.col("baseline_move")
    spread = F.col("spread")

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        abs_return = F.abs("log_return")
        means = {
            f"mean_{n}": F.avg(abs_return).over(minute_range_window(window, -n, -1))
            for n in _LOOKBACKS
        }
        recent_spread = F.avg(spread).over(
            minute_range_window(window, -min(_LOOKBACKS), -1)
        )
        return {"actual_move": abs_return, "recent_spread": recent_spread, **means}

    closes_df = candles.select(
        *CANDLE_KEY, "price_close", F.abs(candle_spread_bps()).alias("spread")
    )
    df, is_test = _train_test_split(
        with_bounded_windows(
            closes_df, return_step, build_lag_features, back=max(_LOOKBACKS) + 1
        )
    )
    df = df.filter(actual.isNotNull())
    global_mean = (
        df.filter(~is_test)
        .agg(F.zeroifnull(_round_aggregate(F.avg(actual))))
        .first()[0]
    )
    baselines_df = (
        df.filter(~is_test)
        .groupBy("product_id")
        .agg(
            _round_aggregate(F.avg(actual)).alias("baseline_move"),
            _round_aggregate(F.avg(spread)).alias("usual_spread"),
        )
    )
    df = df.join(prepare_lookup_side(baselines_df), "product_id", "left").fillna(
        {"baseline_move": global_mean}
    )
    lags = (1, 2, 3)
    df = _with_market_means(
        df, _capped_ratio(actual, baseline), "market", lags, default=1.0
    )

    derived_features = {
        **{f"mean_{n}": F.coalesce(f"mean_{n}", baseline) for n in _LOOKBACKS},
        **{f"market_{lag}": baseline * F.col(f"market_{lag}") for lag in lags},
        "stress": baseline
        * _capped_ratio(F.col("recent_spread"), F.col("usual_spread")),
    }
    df = df.withColumns(derived_features)
    model = LinearModel.starting_at(
        ["baseline_move", *derived_features], baseline_move=1.0
    )
    model = model.fit_squared_error(df.filter(~is_test), actual)
    predicted = F.greatest(model.score(), F.lit(0.0)).alias("predicted_move")
    return df.filter(is_test).select(*CANDLE_KEY, actual, baseline, predicted)


def _train_test_split(rows: DataFrame) -> tuple[DataFrame, Column]:
    """Return the materialized rows and a predicate that selects the last day as the test set."""
    rows = materialize(rows)
    last_day = rows.agg(F.zeroifnull(F.max(candle_day()))).first()[0]
    return rows, candle_day() == last_day


def _with_market_means(
    rows: DataFrame, value: Column, name: str, ages: tuple[int, ...], default: float
) -> DataFrame:
    """Add `<name>_<age>` columns: the mean `value` across products, lagged by `age` minutes."""
    lag = F.col("age")
    means_df = (
        rows.groupBy("window_start")
        .agg(_round_aggregate(F.avg(value)).alias("mean"))
        .withColumn("age", F.explode(F.lit(list(ages))))
        .groupBy(
            (F.col("window_start") + F.make_dt_interval(mins=lag)).alias("window_start")
        )
        .agg(
            *[F.max(F.when(lag == n, F.col("mean"))).alias(f"{name}_{n}") for n in ages]
        )
    )
    return rows.join(prepare_lookup_side(means_df), "window_start", "left").fillna(
        default, means_df.columns[1:]
    )


def _capped_ratio(value: Column, baseline: Column) -> Column:
    """Return `value / baseline` (1 if undefined), capped at 5 so no outlier product dominates."""
    return F.least(F.coalesce(F.try_divide(value, baseline), F.lit(1.0)), F.lit(5.0))


def _round_aggregate(aggregate: Column) -> Column:
    """Round to 12 significant digits, since the remaining ones depend on task completion order."""
    return F.format_string("%.11e", aggregate).try_cast("double")
