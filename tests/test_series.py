"""Test skew-resistant operators against naive single-task reference implementations."""

from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from wickline.operators import series
from wickline.operators.decay import Decaying, decayed_sums
from wickline.operators.ranking import order_statistics, percentile_position
from wickline.operators.series import Series
from wickline.session import SLICE_FAN_OUT, overridden


@pytest.fixture(scope="module")
def points(spark):
    """Return skewed data with null values: a hot key, a sparse key and a single-row key.

    Half of the hot key's rows share one timestamp.
    """
    rng = Random(3)
    rows = [("hot", 50 if n % 2 else rng.randint(-90, 90), n) for n in range(600)]
    rows += [("sparse", 17 * n, n) for n in range(30)] + [("", 0, 0)]
    data = [(*row, rng.choice([None, None, rng.randint(-9, 9)])) for row in rows]
    return spark.createDataFrame(
        data, "key string, time long, seq long, value long"
    ).cache()


@pytest.fixture(params=["by size", "by span", "by both without keys"])
def sliced(points, tiny_limits, request):
    order_cols = ["time", "seq", "key"]
    span = F.floor(F.col("time") / 20)
    if request.param == "by size":
        return Series.by_size(points, ["key"], order_cols[:2])
    if request.param == "by span":
        return Series.by_span(points, ["key"], order_cols[:2], span)
    return Series.by_size(points, [], order_cols, span)


def reference_window(sliced_series):
    return Window.partitionBy(*sliced_series.keys).orderBy(*sliced_series.order)


@pytest.mark.parametrize("include_own_row", [True, False])
def test_running_aggregates_match_window_functions(points, sliced, include_own_row):
    value = F.col("value")
    frame_end = 0 if include_own_row else -1
    window = reference_window(sliced).rowsBetween(Window.unboundedPreceding, frame_end)
    aggregates = [series.total, series.greatest, series.least, series.latest]
    assert_same_rows(
        sliced.running(
            include_own_row, **{agg.__name__: agg(value) for agg in aggregates}
        ).rows,
        points.select(
            "*",
            F.zeroifnull(F.sum(value).over(window)),
            F.max(value).over(window),
            F.min(value).over(window),
            F.last(value, ignorenulls=True).over(window),
        ),
    )


def test_sliding_window_spans_multiple_short_slices(points, sliced):
    def build_window_columns(window):
        return {"around": F.collect_list("seq").over(window.rowsBetween(-20, 3))}

    assert_same_rows(
        sliced.with_neighbours(build_window_columns, before=20, after=3).rows,
        points.withColumns(build_window_columns(reference_window(sliced))),
    )


def test_rows_with_same_timestamp_are_split_across_slices(points, tiny_limits):
    sliced_series = Series.by_size(points, ["key"], ["time", "seq"])
    assert (
        max(
            Counter(
                sliced_series.sliced.select(*sliced_series.slice_keys).collect()
            ).values()
        )
        <= 16
    )


def test_multi_pass_slicing_keeps_slices_bounded_and_ordered(
    spark, points, tiny_limits
):
    with overridden(spark, {SLICE_FAN_OUT.key: "3"}):
        sliced_series = Series.by_size(points, ["key"], ["time", "seq"])
    slice_ids = (
        sliced_series.sliced.orderBy("key", "time", "seq")
        .select(*sliced_series.slice_keys)
        .collect()
    )
    assert slice_ids == sorted(slice_ids) and len(slice_ids) == points.count()
    assert max(Counter(slice_ids).values()) <= 16


def test_decayed_sums_match_recurrence_across_long_and_short_slices(spark):
    rng = Random(4)
    terms = [1e9, *(rng.uniform(-1, 1) for _ in range(1500))]
    df = spark.createDataFrame(list(enumerate(terms)), ["n", "x"]).withColumn(
        "key", F.lit("k")
    )
    span = F.when(F.col("n") < 40, F.col("n")).otherwise(40 + F.floor(F.col("n") / 700))
    decays = {"fast": 0.05, "slow": 0.99}
    actual = decayed_sums(
        Series.by_span(df, ["key"], ["n"], span),
        **{name: Decaying(F.col("x"), decay) for name, decay in decays.items()},
    )

    def evaluate_recurrence(decay):
        return accumulate(terms, lambda acc, x: decay * acc + x)

    expected = zip(range(len(terms)), *map(evaluate_recurrence, decays.values()))
    assert_same_rows(actual.select("n", *decays), expected)


def test_order_statistics_are_exact(spark, any_limits):
    rng = Random(5)
    groups = {
        "spread out": [rng.gauss(0, 1) * 10 ** rng.randint(-12, 6) for _ in range(300)],
        "one cell": [1 + rng.random() / 1e6 for _ in range(201)],
        "ties": [rng.choice([-0.0, 0.0, -2.5, 7.0]) for _ in range(100)],
        None: [3.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    actual = order_statistics(
        spark.createDataFrame(rows, "name string, x double"),
        ["name"],
        "x",
        low=percentile_position(5),
        middle=percentile_position(50),
    )
    expected = []
    for name, values in groups.items():
        prefixes = [
            sorted(values)[: -(-len(values) * percentile // 100)]
            for percentile in (5, 50)
        ]
        percentile_stats = [
            stat for prefix in prefixes for stat in (prefix[-1], sum(prefix))
        ]
        expected.append(
            (name, len(values), sum(values), max(values), *percentile_stats)
        )
    assert_same_rows(actual, expected)
