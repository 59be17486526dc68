"""Test the tick log format and per-tick indicators. Malformed payloads are synthetic."""

import json
import math
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_same_rows, fetch_sql_rows
from tests.counters import with_row_counter
from tests.rows import (
    ABSENT,
    create_df,
    make_log_records,
    naive_datetime,
    numbered,
    payload,
    make_tick,
    write_table,
)
from wickline.functions.timestamps import DAY_MS
from wickline.operators import ticks
from wickline.plans.ticks import republish_ticks
from wickline.schemas import TICK, TICK_NUMERIC_COLUMNS, TICK_PAYLOAD
from wickline.session import overridden
from wickline.sinks.logs import publish_tick_lines

TICK_ROW = make_tick(0)
VALID_PAYLOAD = payload(TICK_ROW)

CASES = {
    "plain": (VALID_PAYLOAD, "valid"),
    "other order and layout": (
        json.dumps(json.loads(VALID_PAYLOAD), sort_keys=True, indent=1),
        "valid",
    ),
    "integers and exponents": (
        payload(TICK_ROW, volume_24h=10**30, best_bid=1e-300),
        "valid",
    ),
    "time zero": (payload(TICK_ROW, timestamp=0), "valid"),
    "any type text": (payload(TICK_ROW, type=""), "valid"),
    "NaN inside text": (payload(TICK_ROW, product_id='NaN "Infinity" -0'), "valid"),
    "repeated key": (
        '{"price": {"x": NaN}, "timestamp": "a", ' + VALID_PAYLOAD[1:],
        "valid",
    ),
    "null": (None, "undecodable"),
    "empty": ("", "undecodable"),
    "cut off": (VALID_PAYLOAD[:-1], "undecodable"),
    "array": (f"[{VALID_PAYLOAD}]", "undecodable"),
    "text after": (VALID_PAYLOAD + "}", "undecodable"),
    "single quotes": (VALID_PAYLOAD.replace('"', "'"), "undecodable"),
    "leading zero": (VALID_PAYLOAD.replace("16.0", "-016.0"), "undecodable"),
    "minus NaN": (VALID_PAYLOAD.replace("16.0", "-NaN"), "undecodable"),
    "plus Infinity": (VALID_PAYLOAD.replace("16.0", "+Infinity"), "undecodable"),
    "long junk": ('{"a": "' + 'x\\"' * 50_000, "undecodable"),
    "key absent": (payload(TICK_ROW, best_bid=ABSENT), "wrong_keys"),
    "key too many": (payload(TICK_ROW, spread=math.nan), "wrong_keys"),
    "key in capitals": (VALID_PAYLOAD.replace("type", "Type"), "wrong_keys"),
    **{
        f"timestamp {value!r}": (payload(TICK_ROW, timestamp=value), "bad_value")
        for value in [10**13, -1, 1000.0, "1000", None, True]
    },
    "timestamp minus zero": (
        payload(TICK_ROW, timestamp="?").replace('"?"', "-0"),
        "bad_value",
    ),
    **{
        f"price {value!r}": (payload(TICK_ROW, price=value, best_bid=0), "bad_value")
        for value in [math.nan, math.inf, -math.inf, "10", "NaN", None, [1], False]
    },
    "overflow": (VALID_PAYLOAD.replace("16.0", "1e999"), "bad_value"),
    "product a number": (payload(TICK_ROW, product_id=7), "bad_value"),
    "zero": (payload(TICK_ROW, low_24h=0), "non_positive"),
    "underflow": (VALID_PAYLOAD.replace("16.0", "1e-999"), "non_positive"),
}


@pytest.fixture(scope="module")
def decoded(spark):
    log_df = create_df(
        spark,
        "tick_log",
        make_log_records(raw_payload for raw_payload, _ in CASES.values()),
    )
    return dict(zip(CASES, ticks.decode(log_df).orderBy("log_offset").collect()))


@pytest.mark.parametrize("name", CASES)
def test_decode_returns_expected_status_and_values(decoded, name):
    raw_payload, status = CASES[name]
    assert decoded[name].status == status
    expected = json.loads(raw_payload, parse_int=float) if status == "valid" else {}
    assert [decoded[name][c] for c in TICK.names] == [
        expected.get(k) for k in TICK_PAYLOAD.names
    ]


def test_strict_decode_reports_partition_and_offset_of_bad_record(spark):
    log_df = create_df(
        spark, "tick_log", make_log_records([TICK_ROW, "{}"], first=40, partition=3)
    )
    with pytest.raises(
        PySparkException, match="wrong_keys record at partition 3, offset 41"
    ):
        ticks.decode(log_df, strict=True).count()


def test_encode_decode_round_trip_is_lossless(spark):
    rng = Random(2)
    product_ids = ["A\n\t\"\\'", " é‑鎖🙂 ", "", "NaN"]
    rows = [
        make_tick(n, product=rng.choice(product_ids))
        | {
            column: rng.random() * 10.0 ** rng.randint(-300, 300)
            for column in TICK_NUMERIC_COLUMNS
        }
        for n in range(500)
    ]
    encoded_df = create_df(spark, "tick_archive", rows).select(
        ticks.encode_payload().alias("payload")
    )
    actual = sorted(ticks.decode(encoded_df).select(*TICK.names).collect())
    assert actual == [tuple(row[column] for column in TICK.names) for row in rows]


def test_tick_table_indicators(spark):
    rows = [
        make_tick(10_999),
        make_tick(
            60_000, 20, low_24h=7.0, high_24h=17.0, best_ask=0.1, best_bid=0.300000004
        ),
        make_tick(-1, 1, low_24h=1.0, high_24h=1.0),
    ]
    ticks_df = ticks.tick_table_rows(
        ticks.log_ticks(create_df(spark, "tick_log", make_log_records(rows)))
    )
    assert_same_rows(
        ticks_df.select("tick_time", "spread", "day_vlty", "ind_vlty"),
        [
            (naive_datetime(10_000), 0.5, 1.0, 0.25),
            (naive_datetime(60_000), -0.2, 10 / 7, 1.3),
            (naive_datetime(-1000), 0.5, 0.0, None),
        ],
    )


def test_republish_is_idempotent(spark, odd_data, work):
    republish_ticks(spark, odd_data, work)
    result_df = republish_ticks(spark, odd_data, work)
    columns = ["seq", *TICK.names]
    expected = fetch_sql_rows(odd_data, "valid_ticks", ", ".join(columns))
    assert sorted(result_df.select(*columns).collect()) == sorted(expected)
    files = Path(work, "tick_lines").rglob("part-*")
    published_lines = [
        line for file in files for line in file.read_text("utf-8").splitlines()
    ]
    assert sorted(published_lines) == sorted(row.payload for row in result_df.collect())


@pytest.fixture
def four_tasks(spark):
    coalesce_key = "spark.sql.adaptive.coalescePartitions.enabled"
    with overridden(
        spark, {"spark.sql.shuffle.partitions": "4", coalesce_key: "false"}
    ):
        yield


def read_published_files(work):
    files = Path(work, "tick_lines").rglob("part-*")
    return [
        list(map(json.loads, file.read_text("utf-8").splitlines())) for file in files
    ]


def test_publishing_few_days_scans_input_twice_and_writes_sorted_files(
    spark, work, four_tasks
):
    rows = numbered(
        [make_tick(n % 3 * DAY_MS + n % 4, price=n + 1) for n in range(60)], "seq"
    )
    archive_df, rows_read = with_row_counter(
        create_df(spark, "tick_archive", rows[::-1])
    )
    publish_tick_lines(archive_df, f"{work}/tick_lines")
    assert rows_read.value == 2 * len(rows)
    files = [
        [(t["timestamp"], t["price"]) for t in file]
        for file in read_published_files(work)
    ]
    assert sorted(sum(files, [])) == sorted(
        (row["event_ms"], row["price"]) for row in rows
    )
    assert all(file == sorted(file) for file in files)
    assert sum(len(dict(file)) for file in files) == len(
        {row["event_ms"] for row in rows}
    )


def test_incremental_publish_avoids_extra_scans(spark, work):
    rows = numbered([make_tick(n, price=n + 1) for n in range(10)], "seq")
    publish_tick_lines(create_df(spark, "tick_archive", rows[:6]), f"{work}/tick_lines")
    for expected_scans in (2, 1):
        archive_df, rows_read = with_row_counter(create_df(spark, "tick_archive", rows))
        publish_tick_lines(archive_df, f"{work}/tick_lines")
        assert rows_read.value == expected_scans * len(rows)
        assert sorted(
            t["price"] for file in read_published_files(work) for t in file
        ) == [*range(1, 11)]
        for output_dir in ("tick_lines", "tick_lines_ledger"):
            assert len(list(Path(work, output_dir).glob("batch=*"))) == 2


def test_publishing_many_days_limits_output_file_count(spark, work, four_tasks):
    rows = numbered(
        [make_tick(day * DAY_MS + ms) for day in range(20) for ms in range(10)], "seq"
    )
    publish_tick_lines(create_df(spark, "tick_archive", rows), f"{work}/tick_lines")
    files = read_published_files(work)
    assert sum(map(len, files)) == len(rows) and len(files) < 20 + 4


def test_republish_handles_empty_archive_nulls_and_duplicates(spark, work):
    write_table(work, "tick_archive", [])
    assert (
        republish_ticks(spark, work, work).collect() == read_published_files(work) == []
    )
    edge_cases = [
        make_tick(0, 1),
        make_tick(0, 1, seq=0),
        make_tick(0, 2, event_ms=None),
        make_tick(0, 3, tick_type=None),
    ]
    edge_cases += [make_tick(0, 4, seq=None), make_tick(0, 5, product=None)]
    write_table(work, "tick_archive", numbered(edge_cases, "seq"))
    result = republish_ticks(spark, work, work).collect()
    assert sorted(row.price for row in result) == [1, 1, 2, 3, 4]
    assert sorted(t["price"] for file in read_published_files(work) for t in file) == [
        1,
        1,
        2,
        3,
        4,
    ]
