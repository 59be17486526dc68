"""Jobs that process the raw feed and its dead letters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators import catalog, dashboard, feed
from wickline.sinks import logs, recovery
from wickline.sinks.candle_table import candle_table
from wickline.sinks.folders import read_folders
from wickline.sources.logs import FeedSource, TickLogSource
from wickline.sources.tables import read_table, table_path
from wickline.storage import Folder, new_workspace_path
from wickline.streaming.candles import candle_job
from wickline.streaming.ingest import archive_job, ingest_job, read_archive


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed message as accepted, ignored or rejected, with the reason."""
    return feed.message_outcomes(
        feed.classify_messages(read_table(spark, data_dir, "feed_messages"))
    )


def ingest_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the feed for active products and return the ticks written to the log."""
    work_dir = work_dir or new_workspace_path(spark, "ingest")
    _run_ingest(spark, data_dir, work_dir, _read_subscribed_products(spark, data_dir))
    log_df = read_folders(spark, f"{work_dir}/tick_log", logs.PUBLISHED_TICK)
    return logs.decode_tick_records(log_df, "message_id")


def ingest_dead_letters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the feed for all products and return the resulting dead letters."""
    work_dir = work_dir or new_workspace_path(spark, "ingest")
    _run_ingest(spark, data_dir, work_dir, subscribed=None)
    return logs.read_dead_letters(spark, f"{work_dir}/dead_letters").select(
        "message_id", "raw_message", "error_code", F.col("error").alias("error_text")
    )


def feed_to_dashboard(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline: ingest the feed, build candles, rank the top five products."""
    work_dir = work_dir or new_workspace_path(spark, "system")
    _run_ingest(spark, data_dir, work_dir, _read_subscribed_products(spark, data_dir))
    table = candle_table(spark, f"{work_dir}/candles")
    candle_job(
        TickLogSource(f"{work_dir}/tick_log"), table, f"{work_dir}/checkpoint"
    ).drain()
    return dashboard.top_products(table.read())


def archive_raw_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive every feed message by date for later replay, and return the archive."""
    work_dir = work_dir or new_workspace_path(spark, "archive")
    source = FeedSource(table_path(data_dir, "feed_messages"))
    archive_job(spark, source, f"{work_dir}/archive", f"{work_dir}/checkpoint").drain()
    return read_archive(spark, f"{work_dir}/archive")


def dead_letter_replay(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    letters: str | None = None,
) -> DataFrame:
    """Recover and publish valid ticks from dead letters, and return the published ticks."""
    work_dir = work_dir or new_workspace_path(spark, "replay")
    recovered_table = recovery.recovered_log_table(spark, f"{work_dir}/recovered_ticks")
    unresolved_table = recovery.unresolved_dead_letters_table(
        spark, f"{work_dir}/unresolved_letters"
    )
    dead_letters_df = logs.read_dead_letter_table(
        spark, letters or table_path(data_dir, "dead_letters")
    )
    recovery.replay_dead_letters(dead_letters_df, recovered_table, unresolved_table)
    return logs.decode_tick_records(
        recovered_table.read(), "letter_id", "whole_message"
    )


def _read_subscribed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.active_products(read_table(spark, data_dir, "catalog_pages"))


def _run_ingest(
    spark: SparkSession, data_dir: str, work_dir: str, subscribed: DataFrame | None
) -> None:
    Folder(spark, f"{work_dir}/tick_log").create()
    ingest_job(
        spark,
        FeedSource(table_path(data_dir, "feed_messages")),
        subscribed,
        tick_log=f"{work_dir}/tick_log",
        dead_letters=f"{work_dir}/dead_letters",
        checkpoint=f"{work_dir}/checkpoint",
    ).drain()
