"""Test analytics that SQL cannot express against row-by-row reference implementations."""

import math
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tests.rows import make_candle, create_df, make_quote, make_tick, write_table
from wickline.analytics import baselines, prices, spreads
from wickline.analytics.range_bars import build_range_bars
from wickline.operators.forest import maximum_spanning_forest
from wickline.plans import candle_studies, tick_studies


def group_rows(rows, num_key_columns=1):
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[0] if num_key_columns == 1 else row[:num_key_columns]].append(
            row[num_key_columns:]
        )
    return groups


def kruskal(edges):
    components, forest_edges = {}, []
    for edge in sorted(edges, key=lambda e: (-e[2], e[0], e[1])):
        a, b = (components.setdefault(node, node) for node in edge[:2])
        if a != b:
            components = {
                node: a if root == b else root for node, root in components.items()
            }
            forest_edges.append(edge)
    return forest_edges, components


def test_macd(spark, odd_data):
    def ema(values, span):
        return list(
            accumulate(
                values, lambda mean, value: mean + 2 / (span + 1) * (value - mean)
            )
        )

    expected = []
    closes = fetch_sql_rows(
        odd_data, "current_candles", "product_id, window_start, price_close"
    )
    for product, rows in group_rows(closes).items():
        times, values = zip(*rows)
        fast, slow = ema(values, 12), ema(values, 26)
        macd = [a - b for a, b in zip(fast, slow)]
        expected += [
            (product, *row) for row in zip(times, fast, slow, macd, ema(macd, 9))
        ]
    assert_same_rows(candle_studies.macd_lines(spark, odd_data), expected)


def test_rsi_and_atr(spark, odd_data):
    expected = []
    columns = "product_id, window_start, price_close, price_high, price_low"
    for product, rows in group_rows(
        fetch_sql_rows(odd_data, "current_candles", columns)
    ).items():
        changes = np.array(
            [
                (
                    max(close - prev, 0),
                    max(prev - close, 0),
                    max(high, prev) - min(low, prev),
                )
                for (_, prev, *_), (_, close, high, low) in pairwise(rows)
            ]
        )
        initial = changes[:14].mean(axis=0)
        smoothed = accumulate(
            changes[14:], lambda acc, x: (13 * acc + x) / 14, initial=initial
        )
        metrics = [
            (100 * gain / (gain + loss) if gain + loss else 50.0, atr)
            for gain, loss, atr in smoothed
        ]
        metrics = [(None, None)] * 14 + metrics
        expected += [(product, row[0], *pair) for row, pair in zip(rows, metrics)]
    assert_same_rows(candle_studies.rsi_atr(spark, odd_data), expected)


def test_range_bars(spark, any_limits):
    rng = Random(6)
    price_paths = {
        "walk": list(accumulate((rng.gauss(0, 0.1) for _ in range(900)), initial=100)),
        "creep": [100 + n / 200 for n in range(300)],
        "zigzag": [100 + n % 2 for n in range(101)],
        "flat": [1.0] * 70,
        "single": [5.0],
    }
    expected = []
    for product, path in price_paths.items():
        bars = [[]]
        for n, price in enumerate(path):
            bars[-1].append(make_tick(n // 3, price, product))
            bar_prices = [row["price"] for row in bars[-1]]
            is_complete = max(bar_prices) >= 1.005 * min(bar_prices)
            if is_complete or n == len(path) - 1:
                times = bars[-1][0]["event_ms"], bars[-1][-1]["event_ms"]
                metrics = (
                    bar_prices[0],
                    bar_prices[-1],
                    max(bar_prices),
                    min(bar_prices),
                    len(bar_prices),
                    is_complete,
                )
                expected.append((product, len(bars), *times, *metrics))
                bars.append([])
    rows = [
        make_tick(n // 3, p, name)
        for name, path in price_paths.items()
        for n, p in enumerate(path)
    ]
    rows.append(make_tick(5, math.inf, "walk"))
    assert_same_rows(build_range_bars(create_df(spark, "tick_archive", rows)), expected)


def test_spread_baselines_match_iterative_sigma_clipping(spark, any_limits):
    rng = Random(7)
    samples = {
        "tailed": [round(rng.gauss(5, 1), 1) for _ in range(200)]
        + [9.5, 12, 40, 900, -30],
        "dense": [100 + rng.paretovariate(3) / 1000 for _ in range(5000)] + [101],
        "even": list(range(20)),
        "constant": [0.3] * 30,
        "single": [2],
    }
    rows = [
        make_quote(n, bps, name)
        for name, sample in samples.items()
        for n, bps in enumerate(sample)
    ]
    expected = []
    for product, values in samples.items():
        inliers = values
        for passes in range(len(values)):
            mean, stddev = statistics.fmean(inliers), float(statistics.pstdev(inliers))
            next_inliers = [
                value for value in inliers if abs(value - mean) <= 3 * stddev + 1e-6
            ]
            if next_inliers == inliers:
                break
            inliers = next_inliers
        expected.append(
            (product, mean, stddev, len(inliers), len(values) - len(inliers), passes)
        )
    assert expected[0][-1] > 2
    assert_same_rows(
        baselines.compute_spread_baselines(create_df(spark, "tick_archive", rows)),
        expected,
    )


def test_spanning_forest_with_ties_chains_and_disconnected_components(
    spark, any_limits
):
    rng = Random(8)
    pairs = {tuple(sorted(rng.sample(range(60), 2))) for _ in range(200)}
    edges = [(f"a{a:02}", f"a{b:02}", rng.randint(-3, 3) / 4) for a, b in sorted(pairs)]
    edges += [(f"c{n:02}", f"c{n + 1:02}", n / 50) for n in range(12)] + [
        ("x", "é", 0.0)
    ]
    edges_df = spark.createDataFrame(
        edges, "product_a string, product_b string, weight double"
    )
    forest = maximum_spanning_forest(edges_df, "weight").collect()
    expected_edges, components = kruskal(edges)
    assert sorted(row[:3] for row in forest) == sorted(expected_edges)
    labels = {(components[row.product_a], row.tree) for row in forest}
    assert (
        len(labels)
        == len(set(components.values()))
        == len({row.tree for row in forest})
    )


def test_correlation_tree(spark, small_data, any_limits):
    edges = [
        edge for edge in fetch_sql_rows(small_data, "correlations") if edge[0] < edge[1]
    ]
    assert_same_rows(
        candle_studies.correlation_tree(spark, small_data), kruskal(edges)[0]
    )


def check_factors(spark, data_dir):
    series = group_rows(fetch_sql_rows(data_dir, "minute_returns"))
    eligible = {p: dict(rows) for p, rows in series.items() if len(rows) >= 20}
    eligible = {
        p: returns for p, returns in eligible.items() if len(set(returns.values())) > 1
    }
    times = sorted({time for returns in eligible.values() for time in returns})
    raw = np.array(
        [[returns.get(time, np.nan) for time in times] for returns in eligible.values()]
    ).T
    z_scores = np.nan_to_num((raw - np.nanmean(raw, axis=0)) / np.nanstd(raw, axis=0))
    gram_matrix = z_scores.T @ z_scores
    eigenvalues = np.linalg.eigvalsh(gram_matrix)[::-1][:3]

    actual = group_rows(collect_rows(candle_studies.market_factors(spark, data_dir)))
    assert list(actual) == list(eligible)
    _, loadings, variance_ratios = np.array(list(actual.values())).transpose(2, 0, 1)
    assert np.allclose(variance_ratios, eigenvalues / np.trace(gram_matrix), atol=1e-5)
    assert np.allclose(loadings.T @ loadings, np.eye(len(eigenvalues)), atol=1e-6)
    assert (
        np.linalg.norm(gram_matrix @ loadings - loadings * eigenvalues, axis=0).max()
        <= 1e-3 * eigenvalues[0]
    )
    assert (loadings.sum(axis=0) >= -1e-9).all()


def test_market_factors(spark, small_data, any_limits):
    check_factors(spark, small_data)


@pytest.mark.parametrize("products", [2, 10])
def test_market_factors_with_perfectly_correlated_products(
    spark, work, tiny_limits, products
):
    rows = [
        make_candle(n, 2**p * (10 + n % 3), f"P{p}")
        for p in range(products)
        for n in range(30)
    ]
    write_table(work, "candles", rows + [make_candle(n, 1, "PEG") for n in range(30)])
    check_factors(spark, work)


@pytest.mark.parametrize("source", ["recorded", "thinly traded", "too few"])
def test_similar_patterns_match_brute_force_search(spark, medium_data, work, source):
    data_dir = medium_data if source == "recorded" else work
    lengths = {"thinly traded": [150, 90, 90, 12], "too few": [11, 10]}.get(source, [])
    rows = [
        make_candle(n, 50 + (-1) ** p * (n // 9), f"P{p}")
        for p, end in enumerate(lengths)
        for n in range(end)
    ]
    write_table(work, "candles", rows)

    patterns = {}
    for product, returns in group_rows(
        fetch_sql_rows(data_dir, "minute_returns")
    ).items():
        for start in range(len(returns) - 7):
            times, values = zip(*returns[start : start + 8])
            if (times[-1] - times[0]).total_seconds() == 7 * 60 and any(values):
                patterns[product, times[-1]] = np.array(values) / np.linalg.norm(values)

    actual = group_rows(
        collect_rows(candle_studies.similar_price_patterns(spark, data_dir))
    )
    latest_end_times = dict(list(patterns))
    assert list(actual) == list(latest_end_times)
    for product, end in latest_end_times.items():
        query = patterns[product, end]
        similarities = {
            key: candidate @ query
            for key, candidate in patterns.items()
            if key[0] != product
        }
        top_scores = sorted(similarities.values(), reverse=True)[:5]
        assert [row[:2] for row in actual[product]] == [
            (n + 1, end) for n in range(len(top_scores))
        ]
        assert [row[4] for row in actual[product]] == pytest.approx(top_scores)
        assert [similarities.pop(row[2:4]) for row in actual[product]] == pytest.approx(
            top_scores
        )


def test_spread_quantiles_are_within_rank_error_bound(spark):
    ticks = create_df(spark, "tick_archive", [make_quote(0, 0)]).withColumn(
        "n", F.explode(F.sequence(F.lit(1), F.lit(100_000)))
    )
    # The n-th smallest spread is n / 1000 basis points.
    half_spread = F.col("n") / 200_000
    ticks = ticks.withColumns(
        {"best_ask": 100 + half_spread, "best_bid": 100 - half_spread}
    ).repartition(7)
    (daily_stats,) = spreads.spread_quantiles(ticks).collect()
    assert daily_stats.tick_count == 100_000
    assert [
        daily_stats.p50_bps,
        daily_stats.p90_bps,
        daily_stats.p99_bps,
    ] == pytest.approx([50, 90, 99], abs=0.1)


def test_approx_activity_is_within_tolerance_at_every_grain(spark, medium_data):
    periods = defaultdict(list)
    columns = "date_trunc('hour', epoch_ms(event_ms)), product_id, price"
    for hour, product, price in fetch_sql_rows(medium_data, "valid_ticks", columns):
        for period in [("hour", hour), ("day", hour.replace(hour=0)), ("all", None)]:
            periods[period].append((product, price))
    actual = collect_rows(tick_studies.approx_market_activity(spark, medium_data))
    assert len(actual) == len(periods)
    for grain, start, tick_count, *estimates in actual:
        price_levels = periods[grain, start]
        assert tick_count == len(price_levels)
        assert estimates == pytest.approx(
            [len(dict(price_levels)), len(set(price_levels))], rel=0.03, abs=1
        )


def test_stratified_sample_is_unbiased_and_deterministic(spark):
    rows = [make_tick(n, product=f"P{p}") for p in range(60) for n in range(100)]
    rows += [make_tick(n, product="QUIET") for n in range(3)] + [
        make_tick(4, math.nan, "QUIET")
    ]
    ticks = create_df(spark, "tick_archive", rows)
    sample = prices.stratified_sample(ticks).collect()

    sample_counts = Counter((row.product_id, row.weight) for row in sample)
    assert sample_counts == {("QUIET", 1.0): 3} | {
        (f"P{p}", 5.0): 20 for p in range(60)
    }
    positions = [row.seq % 100 for row in sample if row.weight > 1]
    assert statistics.fmean(positions) == pytest.approx(49.5, abs=3)
    assert sorted(
        prices.stratified_sample(ticks.orderBy(F.desc("seq"))).collect()
    ) == sorted(sample)
    assert sorted(prices.stratified_sample(ticks, seed=1).collect()) != sorted(sample)
