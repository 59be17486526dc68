"""Test table storage layout, write idempotency and recovery from interrupted writes."""

import json
import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.rows import (
    MINUTE_MS,
    at,
    make_candle,
    create_df,
    make_message,
    numbered,
    make_insert_request,
    make_ticker,
    write_table,
)
from wickline.operators import candle_records
from wickline.plans import dashboard, feed, upkeep
from wickline.schemas import CANDLE, CANDLE_KEY
from wickline.sinks import candle_table as tables
from wickline.sinks import catalog_history, logs, recovery
from wickline.sinks.folders import read_folders, write_once
from wickline.sinks.partitioned import PartitionedTable
from wickline.sources.tables import (
    MissingColumnError,
    read_with_table_schema,
    read_candle_table,
    read_chart,
    read_table,
)


@pytest.fixture
def table(spark, work):
    return tables.candle_table(spark, f"{work}/candles")


def read_close_prices(table):
    return sorted(row.price_close for row in table.read().collect())


def list_partition_files(table, hour):
    return sorted(
        Path(table.path, f"window_hour=2025-03-10-{hour:02}").glob("*.parquet")
    )


def test_partition_overwrite_writes_one_sorted_file_and_preserves_other_partitions(
    spark, table
):
    rows = [
        make_candle(minute, 1, product) for minute in (61, 1, 0) for product in "CAB"
    ]
    table.replace_partitions(create_df(spark, "candles", rows))
    (first_hour_file,) = list_partition_files(table, 0)
    assert pq.read_table(first_hour_file)["product_id"].to_pylist() == list("AABBCC")

    table.replace_partitions(create_df(spark, "candles", [make_candle(62, 2)]))
    assert list_partition_files(table, 0) == [first_hour_file]
    assert read_close_prices(table) == [1] * 6 + [2]


def test_upsert_retains_superseded_files_only_from_other_runs(spark, table):
    table.replace_partitions(create_df(spark, "candles", [make_candle(0, 1)]))
    (original_file,) = list_partition_files(table, 0)
    original_file.rename(
        original_file.with_name("part-that-another-run-wrote-just-now.parquet")
    )
    for close_price in (2, 3):
        table.upsert(create_df(spark, "candles", [make_candle(0, close_price)]))
    (superseded_file,) = Path(f"{table.path}_superseded").rglob("*.parquet")
    assert (
        read_close_prices(table),
        pq.read_table(superseded_file)["price_close"].to_pylist(),
    ) == ([3], [1])


def test_recovered_ticks_are_evenly_partitioned_with_unique_offsets(spark, work):
    messages = [*[make_message()] * 800, make_message(*[make_ticker()] * 40)]
    dead_letters = numbered(
        ({"raw_message": message, "failed_at": ""} for message in messages), "letter_id"
    )
    log = recovery.recovered_log_table(spark, f"{work}/log")
    unresolved_table = recovery.unresolved_dead_letters_table(
        spark, f"{work}/unresolved"
    )
    recovery.replay_dead_letters(
        create_df(spark, "dead_letters", dead_letters), log, unresolved_table
    )
    partition_offsets = log.read().select("log_partition", "log_offset").collect()
    assert len(set(partition_offsets)) == len(partition_offsets) == 840
    assert max(Counter(partition for partition, _ in partition_offsets).values()) < 84


def test_null_in_required_column_aborts_write(spark, table):
    table.append_new(create_df(spark, "candles", [make_candle(0, ind_vlty=None)]))
    with pytest.raises(Exception, match="null in required column avg_volume"):
        table.upsert(
            create_df(
                spark, "candles", [make_candle(0, 2), make_candle(1, avg_volume=None)]
            )
        )
    table.recover()
    assert read_close_prices(table) == [10]


def test_append_new_skips_existing_keys(spark, table):
    table.append_new(create_df(spark, "candles", [make_candle(0, 1)]))
    table.append_new(
        create_df(
            spark, "candles", [make_candle(0, 9), make_candle(1, 2), make_candle(60, 3)]
        )
    )
    assert read_close_prices(table) == [1, 2, 3]


def test_append_does_not_commit_orphaned_task_output(spark, table):
    candles_df = create_df(spark, "candles", [make_candle(0, 1)])
    orphaned_task_dir = (
        f"{table.path}/_temporary/0/task_202503100000000000_0001_m_000000"
    )
    tables.candle_table(spark, orphaned_task_dir).append_new(candles_df)
    table.append_new(candles_df)
    assert read_close_prices(table) == [1]


def test_merge_applies_newer_base_rows_and_skips_unchanged_partitions(spark, work):
    table = tables.merged_table(spark, work)
    initial_rows = [make_candle(0, 1, insert_id=5), make_candle(60, 2, insert_id=6)]
    tables.merge_candles(table, create_df(spark, "candles", initial_rows))
    unchanged_files = list_partition_files(table, 1)
    incoming_rows = [
        make_candle(0, 3, insert_id=7),
        make_candle(1, 4, insert_id=1),
        make_candle(60, 9, insert_id=2),
    ]
    tables.merge_candles(table, create_df(spark, "candles", incoming_rows))
    assert read_close_prices(table) == [2, 3, 4]
    assert list_partition_files(table, 1) == unchanged_files


def test_upsert_recovers_from_failure_after_partition_delete(spark, table, monkeypatch):
    table.append_new(
        create_df(
            spark, "candles", [make_candle(0, 1), make_candle(1, 2), make_candle(60, 3)]
        )
    )
    unchanged_files = list_partition_files(table, 1)
    updates_df = create_df(spark, "candles", [make_candle(1, 5), make_candle(2, 6)])

    def delete_partition_and_fail(*_):
        shutil.rmtree(list_partition_files(table, 0)[0].parent)
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "_publish", delete_partition_and_fail)
        table.upsert(updates_df)
    table.upsert(updates_df)
    assert read_close_prices(table) == [1, 3, 5, 6]

    table.upsert(create_df(spark, "candles", [make_candle(1, 7)]))
    table.recover()
    assert read_close_prices(table) == [1, 3, 6, 7]
    assert list_partition_files(table, 1) == unchanged_files


def test_lookup_prunes_partitions_outside_time_range(spark, table):
    rows = [
        make_candle(m, m, product)
        for m in (59, 60, 61, 119, 120)
        for product in ("A", "a")
    ]
    table.append_new(create_df(spark, "candles", rows))
    for hour in (0, 2):
        list_partition_files(table, hour)[0].write_text(
            "made-up junk that no reader could open"
        )
    filter_args = "A", at(61 * MINUTE_MS), at(120 * MINUTE_MS)
    candles_df = read_candle_table(spark, table.path, *filter_args)
    assert sorted(row.price_close for row in candles_df.collect()) == [61, 119]
    chart_df = read_chart(spark, table.path, 60, *filter_args)
    assert chart_df.select("price_open", "avg_price", "candle_count").collect() == [
        (61, 90, 2)
    ]
    assert (
        dashboard.dashboard_ohlc_series(spark, "", table.path, *filter_args).count()
        == 6
    )


def test_lookup_handles_open_ended_ranges_and_no_matching_partitions(spark, table):
    table.append_new(
        create_df(spark, "candles", [make_candle(m, m) for m in (59, 60, 120)])
    )
    assert read_candle_table(spark, table.path, start=at(60 * MINUTE_MS)).count() == 2
    assert read_candle_table(spark, table.path, end=at(60 * MINUTE_MS)).count() == 1
    assert (
        read_candle_table(spark, table.path, None, at(-9 * MINUTE_MS), at(0)).count()
        == 0
    )


def test_missing_required_column_raises(spark, work):
    create_df(spark, "candles", [make_candle(0)]).drop("insert_id").write.parquet(
        f"{work}/candles.parquet"
    )
    with pytest.raises(MissingColumnError, match="lacks insert_id"):
        dashboard.dashboard_top_five(spark, work)


def test_write_once_is_atomic_and_idempotent(spark, work):
    df = spark.range(3)
    with pytest.raises(Exception, match="broken"):
        write_once(
            df.filter(F.assert_true(F.col("id") < 2, "broken").isNull()), work, "a"
        )
    assert read_folders(spark, work, df.schema).count() == 0
    for batch_id in "aab":
        write_once(df, work, batch_id)
    assert read_folders(spark, work, df.schema).count() == 6


def test_strict_insert_records_rejection_and_inserts_nothing(spark, work):
    write_table(
        work,
        "candle_inserts",
        [make_insert_request(0), make_insert_request(1, window_end="soon")],
    )
    with pytest.raises(
        tables.RefusedRequestError, match="1 .* bad_timestamp in window_end"
    ):
        upkeep.candle_insert_check(spark, work, work, strict=True)
    inserted_table = tables.candle_table(spark, f"{work}/inserted_candles")
    assert read_close_prices(inserted_table) == []

    for _ in range(2):
        upkeep.candle_insert_check(spark, work, work)
    assert read_close_prices(inserted_table) == [10]
    rejected_df = tables.rejected_requests_table(
        spark, f"{work}/refused_requests"
    ).read()
    assert rejected_df.select("window_end", "status").collect() == [
        ("soon", "bad_timestamp")
    ]


def test_export_writes_explicit_nulls_and_overwrites_previous_export(spark, work):
    export_path = f"{work}/export"
    logs.export_candles(
        create_df(spark, "candles", [make_candle(5), make_candle(6)]), export_path
    )
    logs.export_candles(
        create_df(spark, "candles", [make_candle(0, ind_vlty=None)]), export_path
    )
    assert (
        spark.read.json(export_path).count()
        == logs.read_candle_export(spark, export_path).count()
        == 1
    )
    files = Path(export_path).rglob("part-*")
    (record,) = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert list(record) == CANDLE.names
    assert (record["window_start"], record["ind_vlty"]) == (
        "2025-03-10T00:00:00+00:00",
        None,
    )


def refreshing_twice_changes_nothing(spark, data_dir, work):
    """The hourly rollup refresh is idempotent."""
    upkeep.hourly_rollup_refresh(spark, data_dir, work)
    rollup_df = upkeep.hourly_rollup_refresh(spark, data_dir, work)
    assert_matches_sql(rollup_df, data_dir, "hourly_rollup_refresh")
    expected = fetch_sql_rows(data_dir, "candle_upsert", "* EXCLUDE (action)")
    assert_same_rows(tables.candle_table(spark, f"{work}/candles").read(), expected)


def an_older_request_cannot_replace_a_newer_one(spark, _, work):
    for request_id in (9, 3):
        write_table(f"{work}/{request_id}", "candles", [make_candle(0, 1)])
        write_table(
            f"{work}/{request_id}",
            "candle_inserts",
            [make_insert_request(0, request_id, request_id=request_id)],
        )
        merged_df = upkeep.candle_upsert(spark, f"{work}/{request_id}", work)
        assert merged_df.select("price_close", "action").collect() == [(9, "updated")]


def a_request_from_before_the_year_one_is_merged(spark, _, work):
    write_table(work, "candles", [make_candle(0, 1)])
    for request_id in (2, 3):
        request = make_insert_request(
            0,
            request_id,
            request_id=request_id,
            window_start="0001-01-01T00:00:00+01:00",
        )
        write_table(work, "candle_inserts", [request])
        merged_df = upkeep.candle_upsert(spark, work, work).select(
            "price_close", "action"
        )
        assert sorted(merged_df.collect()) == [(1, "kept"), (request_id, "inserted")]


def results_equal_a_rebuild_after_the_input_has_changed(spark, _, work):
    """Incremental upserts and rollups match a full recomputation after each input batch."""
    batches = [
        (
            [make_candle(0, 1), make_candle(60, 2), make_candle(120, 3)],
            [make_insert_request(1, 4), make_insert_request(60, 5)],
        ),
        (
            [
                make_candle(0, 6),
                make_candle(1, 7),
                make_candle(2, 8),
                make_candle(120, 0),
            ],
            [make_insert_request(61, 9)],
        ),
    ]
    for batch_index, (base_rows, requests) in enumerate(batches):
        write_table(work, "candles", numbered(base_rows, "insert_id", 10 * batch_index))
        write_table(
            work, "candle_inserts", numbered(requests, "request_id", 10 * batch_index)
        )
        for name in ("candle_upsert", "hourly_rollup_refresh"):
            assert_matches_sql(getattr(upkeep, name)(spark, work, work), work, name)


def a_lookup_sees_revised_new_and_spoiled_candles(spark, _, work):
    """A lookup reflects updates and inserts, and omits candles whose latest version is invalid."""

    def append_and_read_close_prices(first_id, *new_candles):
        write_table(work, "candles", numbered(new_candles, "insert_id", first_id))
        filter_args = "AAA-USD", at(0), at(9 * MINUTE_MS)
        candles_df = dashboard.candles_by_product_and_time(
            spark, work, work, *filter_args
        )
        return sorted(row.price_close for row in candles_df.collect())

    assert append_and_read_close_prices(0, make_candle(0, 1), make_candle(5, 9)) == [
        1,
        9,
    ]
    assert append_and_read_close_prices(
        2, make_candle(0, 2), make_candle(1, 3), make_candle(5, 0)
    ) == [2, 3]


def history_merged_in_steps_equals_a_full_build(spark, data_dir, work):
    """Merging catalog snapshots incrementally produces the same history as a full rebuild."""
    history = catalog_history.history_table(spark, work)
    pages_df = read_table(spark, data_dir, "catalog_pages")
    for minute in (1, 200, 9999, 9999):
        fetched_df = pages_df.filter(F.col("fetched_at") <= at(minute * MINUTE_MS))
        catalog_history.merge_snapshots(history, fetched_df)
    assert_matches_sql(history.read().drop("last_seen"), data_dir, "catalog_history")


def letters_are_replayed_once_and_failures_kept(spark, data_dir, work):
    """Dead-letter replay is idempotent and stores records that still fail as unresolved."""
    feed.dead_letter_replay(spark, data_dir, work)
    recovered_df = feed.dead_letter_replay(spark, data_dir, work)
    assert_matches_sql(recovered_df, data_dir, "dead_letter_replay")
    errors = fetch_sql_rows(data_dir, "message_shapes", "origin, id, shape_error")
    errors += fetch_sql_rows(data_dir, "checked_tickers", "origin, id, ticker_error")
    failed_ids = {
        (letter_id,)
        for origin, letter_id, error in errors
        if origin == "letters" and error
    }
    unresolved_df = recovery.unresolved_dead_letters_table(
        spark, f"{work}/unresolved_letters"
    ).read()
    assert_same_rows(unresolved_df.select("letter_id"), failed_ids)


def corrections_are_requests_that_the_upsert_accepts(spark, data_dir, work):
    corrected_df = upkeep.late_tick_corrections(spark, data_dir, work)
    requests_df = read_with_table_schema(
        spark, f"{work}/correction_requests", "candle_inserts"
    )
    table = tables.merged_table(spark, f"{work}/candles")
    tables.merge_candles(table, checked=candle_records.validate_requests(requests_df))
    assert not corrected_df.isEmpty()
    assert_same_rows(
        table.read().select(*CANDLE.names), corrected_df.select(*CANDLE.names)
    )


def the_backfill_holds_the_rebuilt_candles_that_the_store_lacks(spark, data_dir, work):
    upkeep.candle_reconcile(spark, data_dir, work)
    status_by_key = {
        row[:2]: row[2] for row in fetch_sql_rows(data_dir, "candle_reconcile")
    }
    rebuilt_rows = fetch_sql_rows(data_dir, "ohlcv_1m")
    missing_rows = [
        row
        for row in rebuilt_rows
        if status_by_key.get(row[: len(CANDLE_KEY)]) == "missing_in_store"
    ]
    assert missing_rows
    assert_same_rows(
        tables.candle_table(spark, f"{work}/backfill_candles").read(), missing_rows
    )


@pytest.mark.parametrize(
    "case",
    [
        refreshing_twice_changes_nothing,
        results_equal_a_rebuild_after_the_input_has_changed,
        an_older_request_cannot_replace_a_newer_one,
        a_request_from_before_the_year_one_is_merged,
        a_lookup_sees_revised_new_and_spoiled_candles,
        history_merged_in_steps_equals_a_full_build,
        letters_are_replayed_once_and_failures_kept,
        corrections_are_requests_that_the_upsert_accepts,
        the_backfill_holds_the_rebuilt_candles_that_the_store_lacks,
    ],
)
def test_table_maintenance_scenario(side_by_side, odd_data, work, case):
    side_by_side(
        lambda spark, scenario: scenario(spark, odd_data, f"{work}/{scenario.__name__}")
    )
