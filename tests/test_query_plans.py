"""Tests for physical plan properties that determine job performance at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from wickline.analytics import indicators
from wickline.operators import candles, feed, ticks
from wickline.operators.joins import prepare_lookup_side
from wickline.plans.index import PLANS
from wickline.session import BROADCAST_BYTES, overridden
from wickline.sources.tables import read_current_candles, read_table
from wickline.streaming import minutes


def get_query_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def test_build_candles_uses_hash_aggregation_one_shuffle_and_column_pruning(
    spark, small_data
):
    candles_df = candles.build_candles(read_table(spark, small_data, "tick_archive"))
    expensive_ops = [
        op
        for op in get_plan_operators(candles_df)
        if re.search("Aggregate|Exchange|Sort|Python", op)
    ]
    assert expensive_ops == ["HashAggregate", "Exchange", "HashAggregate"]
    assert "arrived_at" not in get_query_plan(
        candles_df
    ) and "GreaterThan(price,0.0)" in get_query_plan(candles_df)


def test_stream_hash_aggregates_ticks_and_retains_bad_records_in_one_scan(
    spark, small_data
):
    validated_df = ticks.validate_records(read_table(spark, small_data, "tick_log"))
    pre_aggregated_df = minutes.pre_aggregate_records(
        minutes.to_ticks_or_bad_records(validated_df)
    )
    merged_df = pre_aggregated_df.groupBy("product_id", "minute_ms").agg(
        *candles.merge_aggregates()
    )
    expensive_ops = [
        op
        for op in get_plan_operators(merged_df)
        if re.search("Scan|Aggregate|Sort|Python", op)
    ]
    assert expensive_ops == ["Scan", *["HashAggregate"] * 4]


@pytest.mark.parametrize("name", ["dashboard_metric_series", "dashboard_ohlc_series"])
def test_dashboard_series_aggregate_before_explode(spark, small_data, name):
    operators = get_plan_operators(
        PLANS[name](spark, small_data).filter("grain_minutes > 1")
    )
    assert operators[: operators.index("Generate")].count("Exchange") == 2


@pytest.mark.parametrize("indicator", [indicators.macd, indicators.rsi_atr])
def test_indicators_scan_candles_once(spark, small_data, indicator):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    candles_df = read_current_candles(spark, small_data)
    output_rows = indicator(
        candles_df.mapInArrow(count_rows, candles_df.schema)
    ).collect()
    assert rows_read.value == len(output_rows)


def test_json_is_parsed_once_without_shuffle_or_python(spark, small_data):
    accepted_df = feed.accepted_ticks(
        feed.classify_messages(read_table(spark, small_data, "feed_messages"))
    )
    decoded_df = ticks.log_ticks(read_table(spark, small_data, "tick_log"))
    for df in (accepted_df, decoded_df):
        filtered_df = df.filter("price > 1 AND product_id <> ''")
        assert get_query_plan(filtered_df).count("from_json(") == 1
        assert not re.search(
            "Exchange|Python", " ".join(get_plan_operators(filtered_df))
        )


@pytest.mark.parametrize(
    "name", ["dashboard_top_five", "balanced_tick_sample", "frequent_price_levels"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_data, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(PLANS[name](spark, small_data))
    )


def test_lookup_broadcast_depends_on_measured_bytes_not_row_count(spark):
    def is_broadcast(text_length):
        lookup_df = prepare_lookup_side(
            spark.range(3).selectExpr("id", f"repeat('x', {text_length}) AS text")
        )
        return "BroadcastHashJoin" in get_plan_operators(
            spark.range(10).join(lookup_df, "id")
        )

    with overridden(spark, {BROADCAST_BYTES.key: "1000"}):
        assert is_broadcast(10) and not is_broadcast(400)
