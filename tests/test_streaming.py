"""Test streaming jobs with restarts, failures and late ticks. Malformed input is synthetic."""

import json
import time
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import rows
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)
from tests.rows import (
    MINUTE_MS,
    make_log_records,
    naive_datetime,
    make_quote,
    make_tick,
    write_table,
)
from wickline.plans import candles, dashboard, feed, live, monitoring, ticks, upkeep
from wickline.plans.index import PLANS
from wickline.schemas import BAD_RECORD, TICK
from wickline.sinks.candle_table import candle_table
from wickline.sinks.folders import read_folders
from wickline.sources.logs import FeedSource, TickLogSource
from wickline.sources.tables import read_with_table_schema
from wickline.streaming.candles import candle_job, revision_job, revision_table
from wickline.streaming.ingest import ingest_job
from wickline.streaming.tick_table import tick_table_job

FINAL_RESULTS = [
    "stream_spread_alerts",
    "stream_multi_grain_candles",
    "stream_ohlcv",
    "stream_sliding_metrics",
    "stream_widest_spreads",
    "stream_relative_strength",
    "stream_stale_products",
    "stream_trading_bursts",
]
REVISED_RESULTS = [
    "stream_feed_health",
    "stream_latest_quotes",
    "stream_dedup_ticks",
    "tick_table_load",
]


class AppendableTickLog:
    """Test helper that appends records to the tick log in a data directory."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.source = TickLogSource.within(data_dir)
        self.length = 0

    def append(self, *records):
        write_table(self.data_dir, "tick_log", make_log_records(records, self.length))
        self.length += len(records)


def delete_last_commit(work):
    """Simulate each query crashing after writing its last batch but before committing it."""
    for commits_dir in Path(work, "checkpoint").glob("*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.glob("[0-9]*") if file.name.isdigit()
        )
        for file in [
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f"*{last_batch_id}.crc"),
        ]:
            file.unlink()


@pytest.fixture(scope="module")
def ordered_ticks(odd_data):
    """Return ticks reordered by up to the watermark delay, so that none arrive late."""
    tick_rows = sorted(fetch_sql_rows(odd_data, "logged_ticks", ", ".join(TICK.names)))
    rng = Random(3)
    tick_rows.sort(key=lambda row: row[0] + rng.randrange(5000))
    ordered = [dict(zip(TICK.names, row)) for row in tick_rows]
    return [
        row | {"arrived_at": rows.at(row["event_ms"] - rows.BASE_TIME_MS)}
        for row in ordered
    ]


@pytest.mark.parametrize("case", [*FINAL_RESULTS, *REVISED_RESULTS])
def test_restarts_and_batch_replays_are_idempotent(
    side_by_side, ordered_ticks, work, case
):
    def check_plan(spark, name):
        plan_dir = f"{work}/{name}"
        log = AppendableTickLog(plan_dir)
        # The batches overlap by one tick to create a duplicate across the restart.
        for batch in (ordered_ticks[:181], ordered_ticks[180:]):
            log.append(*batch)
            PLANS[name](spark, plan_dir, plan_dir)
            delete_last_commit(plan_dir)
        assert_matches_sql(PLANS[name](spark, plan_dir, plan_dir), plan_dir, name)

    side_by_side(check_plan)


@pytest.mark.parametrize("case", [*FINAL_RESULTS, *REVISED_RESULTS])
def test_late_ticks_after_restart_update_only_revisable_results(
    side_by_side, work, case
):
    def check_plan(spark, name):
        plan_dir = f"{work}/{name}"
        log = AppendableTickLog(plan_dir)
        log.append(
            make_quote(1000, 60), make_quote(2000, 10), make_quote(40 * MINUTE_MS, 10)
        )
        initial_rows = collect_rows(PLANS[name](spark, plan_dir, plan_dir))
        log.append(make_quote(1500, 90), make_quote(0, 70, "LATE-USD"))
        result_df = PLANS[name](spark, plan_dir, plan_dir)
        assert initial_rows
        if name in FINAL_RESULTS:
            assert_same_rows(result_df, initial_rows)
        else:
            assert_matches_sql(result_df, plan_dir, name)

    side_by_side(check_plan)


def a_minute_closes_five_seconds_after_its_end_and_then_drops_ticks(spark, work):
    """A window is finalized after the five-second watermark delay, and late ticks are dropped."""
    log = AppendableTickLog(work)

    def append_and_run(*records):
        log.append(*records)
        candles_df = candles.stream_ohlcv(spark, work, work)
        return sorted(
            candles_df.select("price_open", "price_close", "price_high").collect()
        )

    assert (
        append_and_run(
            make_tick(10_000, 10), make_tick(50_000, 12), "junk", make_tick(64_999, 20)
        )
        == []
    )
    assert append_and_run(make_tick(5000, 9), make_tick(65_000, 21)) == [(9, 12, 12)]
    late_ticks = [make_tick(20_000, 100), make_tick(30_000, 5, "NEW-USD")]
    assert append_and_run(*late_ticks, make_tick(61_000, 19), make_tick(125_000)) == [
        (9, 12, 12),
        (19, 21, 21),
    ]
    bad_records_df = read_folders(spark, f"{work}/bad_records", BAD_RECORD)
    assert bad_records_df.drop("appended_at").collect() == [
        (0, 2, "junk", "undecodable")
    ]


def a_job_killed_within_a_backlog_resumes_and_calls_nothing_late(spark, work):
    """A job that fails partway through a backlog resumes without dropping ticks as late."""
    log = AppendableTickLog(work)
    table = candle_table(spark, f"{work}/t")
    for batch in (
        [make_tick(9 * MINUTE_MS), make_tick(2, 5)],
        ["junk", make_tick(1, 4)],
        [make_tick(3, 9)],
    ):
        log.append(*batch)
        time.sleep(0.02)
    source = TickLogSource(log.source.location, max_files_per_batch=1)
    with pytest.raises(StreamingQueryException):
        candle_job(source, table, f"{work}/c", strict=True).drain()
    Path(source.location, "part-0.parquet").write_text(
        "made-up junk in a file that is done"
    )
    candle_job(source, table, f"{work}/c").drain()
    assert table.read().select("price_open", "avg_price", "price_close").collect() == [
        (4, 6, 9)
    ]


def a_live_job_stores_a_candle_within_a_minute_of_the_tick_that_closes_it(spark, work):
    log = AppendableTickLog(work)
    table = candle_table(spark, f"{work}/t")
    log.append(make_tick(0))
    with candle_job(log.source, table, f"{work}/c").running() as queries:
        arrival_time = time.time()
        log.append(make_tick(65_000))
        for query in queries:
            query.processAllAvailable()
    insert_times = (
        read_with_table_schema(spark, table.path, "candles")
        .selectExpr("double(inserted_at)")
        .collect()
    )
    assert [0 < insert_time - arrival_time < 60 for (insert_time,) in insert_times] == [
        True
    ]


def a_closed_hour_ends_as_one_sorted_file_and_merged_partials_go(spark, work):
    """A closed hour is compacted to one sorted file, and merged partial aggregates are deleted."""
    log = AppendableTickLog(work)
    table = candle_table(spark, f"{work}/t")
    log.append()
    with candle_job(log.source, table, f"{work}/c").running(
        trigger_seconds=0.1
    ) as queries:
        for minute in (56, 58, 62, 64):
            log.append(
                *[
                    make_tick(minute * MINUTE_MS, product=product_id)
                    for product_id in "BA"
                ]
            )
            for query in queries:
                query.processAllAvailable()
    (compacted_file,) = Path(table.path, "window_hour=2025-03-10-00").glob("*.parquet")
    assert pq.read_table(compacted_file)["product_id"].to_pylist() == list("AABB")
    assert table.read().count() == 6
    assert len(list(Path(work, "c", "candles_partials").glob("batch=*"))) <= 3


def copies_are_known_and_stragglers_kept_however_late(spark, work):
    """Deduplication drops duplicates and keeps unique ticks, regardless of lateness."""
    log = AppendableTickLog(work)
    log.append(make_tick(0, 1), make_tick(180 * MINUTE_MS, 2))
    ticks.stream_dedup_ticks(spark, work, work)
    log.append(
        make_tick(0, 1, arrived_at=rows.at(181 * MINUTE_MS)),
        make_tick(60 * MINUTE_MS, 7),
    )
    deduplicated_rows = ticks.stream_dedup_ticks(spark, work, work).collect()
    assert sorted(row.price for row in deduplicated_rows) == [1, 2, 7]


def a_strict_job_fails_on_a_bad_record(spark, work):
    log = AppendableTickLog(work)
    log.append(make_tick(0), "{}")
    job = candle_job(
        log.source, candle_table(spark, f"{work}/t"), f"{work}/c", strict=True
    )
    with pytest.raises(
        StreamingQueryException, match="wrong_keys record at partition 0, offset 1"
    ):
        job.drain()
    assert spark.streams.active == []


def a_tick_from_a_wrong_clock_can_be_kept_from_closing_minutes(spark, work):
    """`max_ahead_ms` quarantines future-dated ticks so they do not advance the watermark."""
    log = AppendableTickLog(work)
    table = candle_table(spark, f"{work}/t")
    log.append(make_tick(0, 1), make_tick(9000 * MINUTE_MS, arrived_at=rows.BASE_TIME))
    job = candle_job(
        log.source, table, f"{work}/c", f"{work}/bad", max_ahead_ms=MINUTE_MS
    )
    job.drain()
    log.append(make_tick(1, 2), make_tick(2 * MINUTE_MS))
    job.drain()
    assert table.read().select("price_open", "price_close").collect() == [(1, 2)]
    bad_records_df = read_folders(spark, f"{work}/bad", BAD_RECORD)
    assert bad_records_df.select("log_offset", "status").collect() == [
        (1, "ahead_of_arrival")
    ]


def the_latest_position_is_fixed_at_the_first_start(spark, work):
    """The "latest" starting offset is resolved on the first run and reused on restart."""
    log = AppendableTickLog(work)
    table = candle_table(spark, f"{work}/t")
    source = TickLogSource(log.source.location, start="latest")
    log.append(make_tick(0, 1))
    candle_job(source, table, f"{work}/c").drain()
    log.append(make_tick(1, 2), make_tick(2 * MINUTE_MS))
    candle_job(source, table, f"{work}/c").run(seconds=0.5)
    assert table.read().select("price_open", "price_low").collect() == [(2, 2)]


def a_timed_run_that_ends_between_two_batches_stores_what_has_closed(spark, work):
    """A timed run that stops between triggers still writes the finalized candles."""
    log = AppendableTickLog(work)
    table = candle_table(spark, f"{work}/t")
    log.append(make_tick(0, 1))
    candle_job(log.source, table, f"{work}/c").drain()
    log.append(make_tick(2 * MINUTE_MS))
    # Triggers fire at multiples of their interval, so start just after one.
    time.sleep(-time.time() % 7)
    candle_job(log.source, table, f"{work}/c").run(seconds=3, trigger_seconds=7)
    assert table.read().select("price_open").collect() == [(1,)]


def a_very_late_tick_revises_its_candle_once(spark, work):
    log = AppendableTickLog(work)
    table = revision_table(spark, f"{work}/t")
    log.append(make_tick(9, 4), make_tick(MINUTE_MS, 7), make_tick(9000 * MINUTE_MS, 8))
    job = revision_job(log.source, table, f"{work}/checkpoint")
    job.drain()
    log.append(make_tick(1, 2))
    job.drain()
    delete_last_commit(work)
    job.drain()
    revised_df = table.read().select("price_open", "avg_price", "tick_count")
    assert sorted(revised_df.collect()) == [(2, 3, 2), (7, 7, 1), (8, 8, 1)]

    other_log = AppendableTickLog(f"{work}/other")
    other_log.append(make_tick(MINUTE_MS + 1, 9))
    revision_job(other_log.source, table, f"{work}/new_checkpoint").drain()
    table.compact(table.labels())
    compacted_df = spark.read.parquet(table.path).select(
        "price_open", "avg_price", "tick_count"
    )
    assert sorted(compacted_df.collect()) == [(2, 3, 2), (7, 8, 2), (8, 8, 1)]


def a_silence_is_reported_only_beyond_its_limits(spark, work):
    """A product is reported stale only once its inactivity threshold and watermark delay pass."""
    log = AppendableTickLog(work)
    log.append(
        make_tick(0, 1),
        make_tick(120_000, 2),
        make_tick(120_000, 3),
        make_tick(245_000, product="B"),
    )
    assert live.stream_stale_products(spark, work, work).isEmpty()
    log.append(make_tick(245_001, product="B"))
    expected_alert = ("AAA-USD", naive_datetime(120_000), naive_datetime(240_000), 3.0)
    assert_same_rows(live.stream_stale_products(spark, work, work), [expected_alert])
    log.append(make_tick(200_000, 4), make_tick(340_000, product="B"))
    assert_same_rows(live.stream_stale_products(spark, work, work), [expected_alert])


def a_burst_spans_a_gap_of_exactly_thirty_seconds(spark, work):
    AppendableTickLog(work).append(
        make_tick(0, 1),
        make_tick(30_000, 2),
        make_tick(30_001, product="B"),
        make_tick(65_000),
    )
    expected_burst = ("AAA-USD", naive_datetime(0), naive_datetime(30_000), 2, 1.0, 2.0)
    assert_same_rows(live.stream_trading_bursts(spark, work, work), [expected_burst])


def an_episode_waits_for_stragglers_and_survives_quiet_batches(spark, work):
    """Spread alerts include out-of-order ticks and keep state while their product is idle."""
    log = AppendableTickLog(work)
    batches = [
        [
            make_quote(0, 60),
            make_quote(1000, 10),
            make_quote(2000, 70),
            make_quote(3000, 30),
            make_quote(12_000, 10),
        ],
        [make_quote(11_000, 90), make_quote(4000, 999), make_quote(17_000, 1, "B")],
        [make_quote(17_001, 1, "B")],
    ]
    for batch_index, batch in enumerate(batches):
        log.append(*batch)
        alerts_df = live.stream_spread_alerts(spark, work, work)
        assert alerts_df.count() == (1 if batch_index < 2 else 2)
    expected = [
        (1, naive_datetime(0), naive_datetime(1000), 60.0, 1),
        (2, naive_datetime(2000), naive_datetime(12_000), 90.0, 3),
    ]
    assert_same_rows(alerts_df.drop("product_id"), expected)


def a_group_moves_past_skipped_records_and_needs_no_checkpoint_to_resume(spark, work):
    """A consumer group commits offsets past skipped records and resumes without a checkpoint."""
    commit = {
        "consumer_group": "other",
        "next_offset": 1,
        "committed_at": rows.BASE_TIME,
    }
    write_table(work, "offset_commits", [commit])
    AppendableTickLog(work).append(make_tick(0, 1), make_tick(1, 2), None)
    ticks.tick_table_resume(spark, work, work, "other")
    commits_df = read_with_table_schema(
        spark, f"{work}/offset_commits", "offset_commits"
    ).drop("committed_at")
    assert commits_df.collect() == [(0, "other", 3)]

    Path(work, "checkpoint").rename(Path(work, "old_checkpoint"))
    assert ticks.tick_table_resume(spark, work, work, "other").select(
        "price"
    ).collect() == [(2,)]


def republished_lines_can_feed_the_candle_job(spark, work):
    write_table(
        work, "tick_archive", [make_tick(-2, 1), make_tick(-1, 3), make_tick(MINUTE_MS)]
    )
    ticks.republish_ticks(spark, work, work)
    table = candle_table(spark, f"{work}/t")
    candle_job(
        TickLogSource(f"{work}/tick_lines", json_lines=True), table, f"{work}/c"
    ).drain()
    assert table.read().select("price_open", "price_close").collect() == [(1, 3)]


def a_resuming_reader_gets_each_republished_tick_once_and_ties_in_order(spark, work):
    """Republished ticks load exactly once across restarts, with timestamp ties in `seq` order."""
    source = TickLogSource(f"{work}/tick_lines", json_lines=True)

    def republish_and_load(first_seq, *prices):
        new_ticks = [make_tick(first_seq, price) for price in prices]
        write_table(
            work, "tick_archive", rows.numbered(new_ticks, "seq", first_seq)[::-1]
        )
        ticks.republish_ticks(spark, work, work)
        tick_table_job(spark, source, f"{work}/t", f"{work}/bad", f"{work}/c").drain()
        return spark.read.parquet(f"{work}/t").select(
            "log_offset", "log_partition", "price"
        )

    assert [
        row.price for row in sorted(republish_and_load(0, 3, 1, 1, 2).collect())
    ] == [3, 1, 1, 2]
    assert republish_and_load(4).count() == 4
    result_df = republish_and_load(4, 5)
    assert result_df.count() == result_df.drop("price").distinct().count() == 5


def ingest_fills_partitions_evenly_at_rising_offsets_whatever_the_ids(spark, work):
    """Ingestion balances partitions and assigns increasing offsets regardless of message IDs."""

    def ingest(first_id, minutes):
        messages = [
            rows.make_message(timestamp=rows.at(m * MINUTE_MS).isoformat())
            for m in minutes
        ]
        write_table(work, "feed_messages", rows.make_feed_rows(messages, first_id))
        feed.ingest_dead_letters(spark, work, work)
        return read_with_table_schema(spark, f"{work}/tick_log", "tick_log").collect()

    assert set(
        Counter(row.log_partition for row in ingest(1000, [0] * 32)).values()
    ) == {2}
    table = candle_table(spark, f"{work}/t")
    source = TickLogSource(f"{work}/tick_log", "latest")
    candle_job(source, table, f"{work}/c").drain()
    assert sorted(row.log_offset for row in ingest(0, range(1, 6))) == list(range(37))
    candle_job(source, table, f"{work}/c").drain()
    assert table.read().count() == 3


def the_letters_that_ingest_wrote_can_be_replayed_and_summarised(spark, work):
    """Dead letters from ingestion are valid input for the replay and summary plans."""
    messages = [
        "junk",
        rows.make_message(rows.make_ticker(price="0"), rows.make_ticker(price="7")),
    ]
    write_table(work, "feed_messages", rows.make_feed_rows(messages))
    feed.ingest_dead_letters(spark, work, work)
    recovered_df = feed.dead_letter_replay(
        spark, work, work, letters=f"{work}/dead_letters"
    )
    assert recovered_df.select("letter_id", "ticker_pos", "price").collect() == [
        (1, 1, 7)
    ]
    summary_df = monitoring.dead_letter_summary(
        spark, work, letters=f"{work}/dead_letters"
    )
    error_counts_df = summary_df.dropna().select("error_class", "letter_count")
    assert sorted(error_counts_df.collect()) == [
        ("malformed_json", 1),
        ("non_positive", 1),
    ]


def one_candle_table_serves_the_stream_and_all_its_readers(spark, work):
    """Dashboard, monitoring and compaction plans can read the streaming job's candle table."""
    prices = {0: "2", 30_000: "4", MINUTE_MS: "9", 5 * MINUTE_MS: "1"}
    messages = [
        rows.make_message(
            rows.make_ticker(price=price), timestamp=rows.at(ms).isoformat()
        )
        for ms, price in prices.items()
    ]
    write_table(work, "feed_messages", rows.make_feed_rows(messages))
    write_table(
        work, "catalog_pages", [rows.make_catalog_page(0, rows.product("AAA-USD"))]
    )
    feed.feed_to_dashboard(spark, work, work)
    source_kwargs = {"data_dir": work, "table": f"{work}/candles"}

    top_five_df = dashboard.dashboard_top_five(spark, **source_kwargs).select(
        "metric", "metric_value"
    )
    assert dict(top_five_df.collect()) == {
        "price": 6,
        "spread": 0.5,
        "volatility": -0.25,
    }
    metrics_df = dashboard.dashboard_metric_series(spark, **source_kwargs).select(
        "grain_minutes", "avg_price"
    )
    assert sorted(metrics_df.collect()) == [(1, 3), (1, 9), (60, 6), (1440, 6)]
    ohlc_df = dashboard.dashboard_ohlc_series(spark, **source_kwargs).filter(
        "grain_minutes = 5"
    )
    assert ohlc_df.select("price_open", "price_close", "candle_count").collect() == [
        (2, 9, 2)
    ]
    assert monitoring.candle_latency(spark, **source_kwargs).first().candle_count == 2
    assert upkeep.candle_compaction(spark, **source_kwargs).select(
        "copy_count"
    ).collect() == [(1,), (1,)]


def charts_show_new_candles_at_the_next_refresh(spark, work):
    log = AppendableTickLog(work)
    for minute, expected_count in ((2, 1), (4, 2)):
        log.append(make_tick((minute - 2) * MINUTE_MS), make_tick(minute * MINUTE_MS))
        charts_df = dashboard.stream_to_product_charts(spark, work, work, "AAA-USD")
        actual = sorted(charts_df.select("request_name", "candle_count").collect())
        assert actual == [("all", expected_count), *[("selected", 1)] * expected_count]


def dead_letters_keep_their_text_and_are_written_once(spark, work):
    messages = [
        None,
        "",
        " {'é':\n1} ",
        rows.make_message(),
        rows.make_message(rows.make_ticker(price="0")),
    ]
    for first_id in (0, 10):
        write_table(work, "feed_messages", rows.make_feed_rows(messages, first_id))
        dead_letters = feed.ingest_dead_letters(spark, work, work).collect()
        delete_last_commit(work)
    error_codes = ["malformed_json"] * 3 + [None, "non_positive"]
    expected = [
        (first_id + n, messages[n], error_codes[n])
        for first_id in (0, 10)
        for n in (0, 1, 2, 4)
    ]
    assert sorted(record[:3] for record in dead_letters) == expected
    assert all(record.error_text for record in dead_letters)
    assert read_with_table_schema(spark, f"{work}/tick_log", "tick_log").count() == 2

    files = Path(work, "dead_letters").glob("batch=*/part-*")
    for record in [
        json.loads(line) for f in files for line in f.read_text("utf-8").splitlines()
    ]:
        assert {"raw_message", "error"} <= set(record)
        written_at = datetime.fromisoformat(record["timestamp"]).replace(tzinfo=UTC)
        assert abs(datetime.now(UTC) - written_at) < timedelta(minutes=30)


def the_whole_system_adds_nothing_without_new_messages(spark, work):
    """Rerunning the end-to-end pipeline without new messages writes no new data files."""
    timestamps = [rows.at(ms).isoformat() for ms in (0, MINUTE_MS, 3 * MINUTE_MS)]
    tickers = rows.make_ticker(), rows.make_ticker(product_id="OTHER-USD")
    messages = [
        rows.make_message(*tickers, timestamp=timestamp) for timestamp in timestamps
    ]
    write_table(work, "feed_messages", rows.make_feed_rows(messages))
    write_table(
        work, "catalog_pages", [rows.make_catalog_page(0, rows.product("AAA-USD"))]
    )
    feed.feed_to_dashboard(spark, work, work)
    initial_files = set(Path(work).rglob("part-*"))
    charts_df = feed.feed_to_dashboard(spark, work, work)
    assert set(Path(work).rglob("part-*")) == initial_files
    assert set(charts_df.select("product_id", "candle_count").collect()) == {
        ("AAA-USD", 2)
    }


def the_archive_resumes_and_can_be_ingested(spark, work):
    for first_id in (0, 10):
        write_table(
            work,
            "feed_messages",
            rows.make_feed_rows([rows.make_message(), None], first_id),
        )
        archive_df = feed.archive_raw_feed(spark, work, work)
        delete_last_commit(work)
    assert sorted(row.message_id for row in archive_df.collect()) == [0, 1, 10, 11]
    output_paths = f"{work}/log", f"{work}/letters", f"{work}/c"
    ingest_job(spark, FeedSource(f"{work}/archive"), None, *output_paths).drain()
    assert read_with_table_schema(spark, f"{work}/log", "tick_log").count() == 2


@pytest.mark.parametrize(
    "case",
    [
        a_minute_closes_five_seconds_after_its_end_and_then_drops_ticks,
        an_episode_waits_for_stragglers_and_survives_quiet_batches,
        the_whole_system_adds_nothing_without_new_messages,
        a_closed_hour_ends_as_one_sorted_file_and_merged_partials_go,
        one_candle_table_serves_the_stream_and_all_its_readers,
        ingest_fills_partitions_evenly_at_rising_offsets_whatever_the_ids,
        a_job_killed_within_a_backlog_resumes_and_calls_nothing_late,
        a_live_job_stores_a_candle_within_a_minute_of_the_tick_that_closes_it,
        copies_are_known_and_stragglers_kept_however_late,
        a_resuming_reader_gets_each_republished_tick_once_and_ties_in_order,
        the_letters_that_ingest_wrote_can_be_replayed_and_summarised,
        charts_show_new_candles_at_the_next_refresh,
        a_strict_job_fails_on_a_bad_record,
        a_tick_from_a_wrong_clock_can_be_kept_from_closing_minutes,
        the_latest_position_is_fixed_at_the_first_start,
        a_timed_run_that_ends_between_two_batches_stores_what_has_closed,
        a_very_late_tick_revises_its_candle_once,
        a_silence_is_reported_only_beyond_its_limits,
        a_burst_spans_a_gap_of_exactly_thirty_seconds,
        a_group_moves_past_skipped_records_and_needs_no_checkpoint_to_resume,
        republished_lines_can_feed_the_candle_job,
        dead_letters_keep_their_text_and_are_written_once,
        the_archive_resumes_and_can_be_ingested,
    ],
)
def test_streaming_scenario(side_by_side, work, case):
    side_by_side(lambda spark, scenario: scenario(spark, f"{work}/{scenario.__name__}"))
