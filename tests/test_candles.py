import math

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import MINUTE_MS, make_candle, create_df, naive_datetime, make_tick
from wickline.operators import candles
from wickline.schemas import CANDLE
from wickline.sources.tables import read_logged_ticks

FIELDS = ("volume_24h", "low_24h", "high_24h", "best_ask", "best_bid")
TICKS = [
    make_tick(ms, price, product, **dict(zip(FIELDS, map(float, field_values))))
    for ms, product, price, *field_values in [
        (10_000, "AAA-USD", 10, 100, 8, 16, 10.25, 9.75),
        (50_000, "AAA-USD", 12, 104, 8, 16, 12.5, 11.5),
        (0, "AAA-USD", 9, 96, 8, 15, 9.25, 9),
        (59_999, "AAA-USD", 14, 108, 7, 16, 14.25, 14),
        (59_999, "AAA-USD", 11, 112, 7, 17, 11.25, 10.75),
        (60_000, "AAA-USD", 20, 120, 7, 17, 19.75, 20.25),
        (30_000, "BBB-USD", 1, 500, 1, 1, 1, 1),
        (180_000, "BBB-USD", 2, 510, 1, 3, 2.125, 1.875),
        (180_001, "BBB-USD", math.nan, 510, 1, 3, 2, 2),
        (180_002, None, 2, 510, 1, 3, 2, 2),
    ]
]
EXPECTED = [
    (
        product,
        naive_datetime(minute * MINUTE_MS),
        naive_datetime((minute + 1) * MINUTE_MS),
        *measures,
    )
    for product, minute, *measures in [
        ("AAA-USD", 0, 9.0, 11.0, 14.0, 9.0, 11.2, 104.0, 0.5, 0.42, 17.0, 7.0),
        ("AAA-USD", 1, 20.0, 20.0, 20.0, 20.0, 20.0, 120.0, -0.5, 1.3, 17.0, 7.0),
        ("BBB-USD", 0, 1.0, 1.0, 1.0, 1.0, 1.0, 500.0, 0.0, None, 1.0, 1.0),
        ("BBB-USD", 3, 2.0, 2.0, 2.0, 2.0, 2.0, 510.0, 0.25, 0.5, 3.0, 1.0),
    ]
]


@pytest.mark.parametrize(
    "step", [1, 2**63 // MINUTE_MS // 10, 2**60], ids=["dense", "wide", "huge"]
)
def test_build_candles_handles_any_sequence_number_range(spark, step):
    rows = [row | {"seq": (index - 5) * step} for index, row in enumerate(TICKS)]
    assert_same_rows(
        candles.build_candles(create_df(spark, "tick_archive", rows)), EXPECTED
    )


def test_merged_partial_candles_match_full_aggregation(spark, odd_data):
    ticks = read_logged_ticks(spark, odd_data)
    is_low_price = F.col("price") < 100
    partials = [
        candles.partial_candles(ticks.filter(predicate))
        for predicate in (is_low_price, ~is_low_price)
    ]
    merged_df = (
        partials[0]
        .union(partials[1])
        .groupBy(*CANDLE.names[:3])
        .agg(*candles.merge_aggregates())
    )
    assert_same_rows(
        candles.finalize_candles(merged_df), candles.build_candles(ticks.repartition(7))
    )


def test_invalid_latest_row_does_not_fall_back_to_older_versions(spark):
    rows = [
        make_candle(0, 1),
        make_candle(0, 2, ind_vlty=None),
        make_candle(1),
        make_candle(1, ind_vlty=math.nan),
    ]
    current_df = candles.current_candles(create_df(spark, "candles", rows))
    assert current_df.select("price_close", "ind_vlty").collect() == [(2.0, None)]


def test_duplicate_conflict_detection_is_null_and_nan_safe(spark):
    pairs = [
        (None, None),
        (math.nan, math.nan),
        (0.0, -0.0),
        (None, 0.5),
        (0.5, math.nan),
    ]
    rows = [
        make_candle(minute, ind_vlty=value)
        for minute, pair in enumerate(pairs)
        for value in pair
    ]
    compacted_df = candles.compact_candles(create_df(spark, "candles", rows)).orderBy(
        "window_start"
    )
    assert [row.had_conflict for row in compacted_df.collect()] == [
        False,
        False,
        False,
        True,
        True,
    ]
