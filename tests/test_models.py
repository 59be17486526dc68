"""Evaluate models on held-out days and on synthetic series with known ground truth."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tests.rows import MINUTE_MS, at, make_candle, create_df, naive_datetime, make_tick
from wickline.models import anomalies, forecasts, linear, regimes, tiers
from wickline.models.linear import LinearModel
from wickline.plans import learning
from wickline.sources.tables import read_current_candles


def split_last_day_returns(data_dir):
    last_day = max(fetch_sql_rows(data_dir, "current_candles", "window_start"))[
        0
    ].date()
    returns = fetch_sql_rows(data_dir, "minute_returns")
    test_rows = [row for row in returns if row[1].date() == last_day]
    return test_rows, [row for row in returns if row[1].date() < last_day]


def test_spread_forecast_beats_previous_minute_baseline(spark, medium_data):
    predictions = learning.spread_forecast(spark, medium_data).toPandas()
    assert len(predictions) == len(split_last_day_returns(medium_data)[0])
    errors = (
        predictions[["predicted_bps", "previous_bps"]]
        .sub(predictions.actual_bps, axis=0)
        .abs()
    )
    assert errors.predicted_bps.mean(skipna=False) <= 0.95 * errors.previous_bps.mean()


def test_direction_forecast_meets_auc_threshold(spark, medium_data):
    predictions = collect_rows(learning.direction_forecast(spark, medium_data))
    expected = [
        (*row[:2], int(np.sign(row[2])))
        for row in split_last_day_returns(medium_data)[0]
    ]
    assert_same_rows([row[:3] for row in predictions], expected)
    assert all(0 < row[3] < 1 for row in predictions)
    up_scores, down_scores = (
        np.array([row[3] for row in predictions if row[2] == label])
        for label in (1, -1)
    )
    assert (up_scores[:, None] > down_scores).mean() >= 0.56


def test_volatility_forecast_beats_historical_mean_baseline(spark, medium_data):
    predictions = collect_rows(learning.volatility_forecast(spark, medium_data))
    test_rows, train_rows = split_last_day_returns(medium_data)
    product_means = {
        p: np.mean([abs(r[2]) for r in train_rows if r[0] == p])
        for p in {r[0] for r in train_rows}
    }
    global_mean = np.mean([abs(row[2]) for row in train_rows])
    expected = [
        (p, time, abs(change), product_means.get(p, global_mean))
        for p, time, change in test_rows
    ]
    assert_same_rows([row[:4] for row in predictions], expected)
    actual, baseline, predicted = np.array([row[2:] for row in predictions]).T
    assert predicted.min() >= 0
    assert np.mean((predicted - actual) ** 2) < np.mean((baseline - actual) ** 2)


@pytest.mark.parametrize(
    "case", ["spread_forecast", "direction_forecast", "volatility_forecast"]
)
def test_forecasts_have_no_lookahead_bias(side_by_side, odd_data, case):
    def check(spark, name):
        product = F.col("product_id")
        start = F.col("window_start")
        candles = read_current_candles(spark, odd_data).where(
            start < at(1440 * MINUTE_MS)
        )
        is_unseen = (product == "BBB-USD") & (start >= at(0))
        candles = candles.withColumn(
            "product_id", F.when(is_unseen, "NEW").otherwise(product)
        )
        factor = F.when(start >= at(12 * MINUTE_MS), 3).otherwise(1)
        perturbed_df = candles.withColumns(
            {c: F.col(c) * factor for c in ("price_close", "avg_spread")}
        )
        before, after = (
            {row[:2]: row[-1] for row in collect_rows(getattr(forecasts, name)(df))}
            for df in (candles, perturbed_df.repartition(5))
        )
        assert all(map(math.isfinite, before.values())) and "NEW" in dict(list(before))
        assert min(
            key[1] for key in before if before[key] != after[key]
        ) > naive_datetime(12 * MINUTE_MS)

    side_by_side(check)


def test_linear_fits_recover_known_weights(spark):
    x = F.col("x")
    noise = F.pmod(F.xxhash64("id"), F.lit(1000)) / 1000
    df = spark.range(20_000).withColumns({"x": F.sin("id"), "one": F.lit(1.0)})
    initial_model = LinearModel.starting_at(["x", "one"])
    y_true = 2 * x - 1
    y_with_outliers = y_true + F.when(noise < 0.05, 10).otherwise(0)
    fitted_models = [
        initial_model.fit_squared_error(df, y_true + noise - 0.5),
        initial_model.fit_absolute_error(df, y_with_outliers, F.lit(0.01)),
        initial_model.fit_logistic(df, noise < 1 / (1 + F.exp(-y_true))),
    ]
    assert [model.weights for model in fitted_models] == [
        pytest.approx([2, -1], abs=0.1)
    ] * 3


def test_fit_raises_on_overflow_or_non_convergence(spark, monkeypatch):
    df = spark.range(9).withColumn("x", F.col("id") * 1e200)
    with pytest.raises(ArithmeticError, match="too large"):
        LinearModel.starting_at(["x"]).fit_squared_error(df, F.col("x"))
    monkeypatch.setattr(linear, "_MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        LinearModel.starting_at(["id"]).fit_logistic(df, F.col("id") > 2)
    with pytest.raises(ArithmeticError, match="did not settle"):
        regimes.market_regimes(
            create_df(spark, "candles", [make_candle(0), make_candle(1, 11)]),
            max_passes=1,
        )


def test_tiers_are_compact_clusters_ordered_by_spread(spark, medium_data):
    actual = learning.liquidity_tiers(spark, medium_data).toPandas()
    log_features = np.log(actual[["spread_bps", "turnover", "candle_count"]])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(actual.tier).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4]
    assert actual.groupby("tier").spread_bps.mean().is_monotonic_increasing
    assert (sq_distances.argmin(axis=1) + 1 == actual.tier).all()
    assert sq_distances.min(axis=1).sum() <= (points.to_numpy() ** 2).sum() / 2


def test_identical_products_share_a_tier_with_fewer_points_than_clusters(spark):
    spreads = {"A": 0.9, "B": 0.1, "C": 0.1, "CROSSED": -0.1}
    rows = [
        make_candle(0, product=name, avg_spread=spread)
        for name, spread in spreads.items()
    ]
    actual = tiers.liquidity_tiers(create_df(spark, "candles", rows)).select(
        "product_id", "tier"
    )
    assert dict(actual.collect()) == {"A": 2, "B": 1, "C": 1}


def test_flags_exactly_the_injected_anomalies(spark, any_limits):
    rng = Random(9)
    rows, ms, price = [], 0, 100.0
    for n in range(400):
        ms += 600_000 if n == 300 else rng.randint(500, 1500)
        price *= math.exp(rng.gauss(0, 0.0005))
        spread = 3 if n == 200 else rng.uniform(0.02, 0.06)
        trade_price = price * (1.1 if n == 100 else 1)
        rows.append(make_tick(ms, trade_price, best_bid=price, best_ask=price + spread))
    rows += [make_tick(1000 * n, 1, "PEG-USD") for n in range(50)] + [
        make_tick(0, 5, "ONCE-USD")
    ]
    scored = anomalies.anomaly_scores(create_df(spark, "tick_archive", rows)).collect()
    assert len(scored) == len(rows) and all(
        math.isfinite(row.anomaly_score) for row in scored
    )
    assert {row.seq for row in scored if row.is_anomaly} == {100, 101, 200, 300}


def test_recovers_simulated_regimes(spark):
    rng = Random(10)
    # (drift, noise, spread) for each regime.
    regime_params = {"calm": (0, 1, 1), "trending": (2, 0.5, 1), "stressed": (0, 6, 4)}
    rows = [make_candle(0, product="ONCE")]
    true_labels = {}
    for product in "ABCD":
        close = 10.0 ** rng.randint(-3, 3)
        regime_sequence = [
            regime for _ in range(3) for regime in rng.sample(list(regime_params), 3)
        ]
        for minute, regime in enumerate(np.repeat(regime_sequence, 40), start=-150):
            drift, noise, spread = regime_params[regime]
            close *= math.exp(rng.gauss(drift, noise) / 1000)
            rows.append(
                make_candle(minute, close, product, avg_spread=close * spread / 1000)
            )
            true_labels[product, naive_datetime(minute * MINUTE_MS)] = regime
    predictions = collect_rows(
        regimes.market_regimes(create_df(spark, "candles", rows))
    )
    assert len(predictions) == len(rows) and all(
        1 / 3 <= row[3] <= 1 for row in predictions
    )
    correct_counts = Counter(
        row[2] for row in predictions if true_labels.get(row[:2]) == row[2]
    )
    assert all(
        correct_counts[regime] >= 0.85 * len(true_labels) / 3
        for regime in regime_params
    )
