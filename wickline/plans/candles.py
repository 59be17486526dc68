"""Jobs that build candles from the tick archive or the tick log."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.timestamps import MINUTE_MS
from wickline.operators import candles
from wickline.schemas import CANDLE, INT
from wickline.sinks.candle_table import candle_table
from wickline.sources.logs import TickLogSource
from wickline.sources.replay import compute_delivery_start_times, replay
from wickline.sources.tables import read_archived_ticks, read_table
from wickline.storage import new_workspace_path
from wickline.streaming import candles as jobs

RESTART_AT = datetime(2025, 3, 10, tzinfo=UTC)


def ohlcv_1m(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the candle table's hourly partitions from archived ticks and return the table."""
    work_dir = work_dir or new_workspace_path(spark, "candles")
    table = candle_table(spark, f"{work_dir}/candles")
    table.replace_partitions(
        candles.build_candles(read_archived_ticks(spark, data_dir))
    )
    return table.read()


def ohlcv_extra_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summed volume readings and the close's range position for each archived minute."""
    return candles.extra_measures(read_archived_ticks(spark, data_dir))


def stream_ohlcv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the tick log into finalized one-minute candles and return the candle table."""
    work_dir = work_dir or new_workspace_path(spark, "candles")
    table = candle_table(spark, f"{work_dir}/candles")
    source = TickLogSource.within(data_dir)
    jobs.candle_job(
        source, table, f"{work_dir}/checkpoint", f"{work_dir}/bad_records"
    ).drain()
    return table.read()


def stream_ohlcv_restart(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    restart_at: datetime = RESTART_AT,
) -> DataFrame:
    """Replay the log, restarting the candle job from its checkpoint; `run_no` labels each run."""
    work_dir = work_dir or new_workspace_path(spark, "candles")
    table = candle_table(spark, f"{work_dir}/candles", run_no=INT)
    source = TickLogSource(f"{work_dir}/replayed_log")
    split_times_ms = [int(restart_at.timestamp() * 1000)]
    for run_no in replay(
        read_table(spark, data_dir, "tick_log"), source.location, split_times_ms
    ):
        jobs.candle_job(
            source, table, f"{work_dir}/checkpoint", run_no=F.lit(run_no)
        ).drain()
    return table.read()


def stream_ohlcv_live(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Replay the log into a long-running candle job that starts from the latest offset.

    The log's first minute is written before the job starts and is skipped. The rest arrives while
    the job runs, so late ticks for windows closed by an earlier delivery are dropped.
    """
    work_dir = work_dir or new_workspace_path(spark, "candles")
    table = candle_table(spark, f"{work_dir}/candles")
    source = TickLogSource(f"{work_dir}/replayed_log", start="latest")
    log_df = read_table(spark, data_dir, "tick_log")
    replay_steps = replay(
        log_df,
        source.location,
        compute_delivery_start_times(log_df, deliveries, MINUTE_MS),
    )
    next(replay_steps)
    job = jobs.candle_job(
        source, table, f"{work_dir}/checkpoint", f"{work_dir}/bad_records"
    )
    with job.running(trigger_seconds=0.1) as queries:
        for _ in replay_steps:
            for query in queries:
                query.processAllAvailable()
    return table.read()


def stream_candle_revisions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Replay the log, updating candles as more ticks arrive, and return their latest state."""
    work_dir = work_dir or new_workspace_path(spark, "candles")
    table = jobs.revision_table(spark, f"{work_dir}/revised_candles")
    source = TickLogSource(f"{work_dir}/replayed_log")
    log_df = read_table(spark, data_dir, "tick_log")
    for _ in replay(
        log_df, source.location, compute_delivery_start_times(log_df, deliveries)[1:]
    ):
        jobs.revision_job(source, table, f"{work_dir}/checkpoint").drain()
    table.compact(table.labels())
    return table.read().select(*CANDLE.names, "tick_count")
