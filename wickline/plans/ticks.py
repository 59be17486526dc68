"""Jobs that move ticks between the log, the tick table and the archive."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import ticks
from wickline.sinks.folders import read_folders
from wickline.sinks.logs import publish_tick_lines
from wickline.sources.logs import TickLogSource
from wickline.sources.tables import read_table
from wickline.storage import new_workspace_path
from wickline.streaming import tick_table


def decode_tick_log(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Decode each log record into a typed tick, or report why it is invalid."""
    log_df = read_table(spark, data_dir, "tick_log")
    return ticks.decode(log_df, strict).drop("appended_at", "payload")


def tick_table_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the full log into the tick table, with per-tick indicators, and return the table."""
    return _load_tick_table(
        spark, data_dir, work_dir or new_workspace_path(spark, "ticks"), group=None
    )


def tick_table_resume(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    consumer_group: str = "tick-loader",
) -> DataFrame:
    """Resume loading from a consumer group's committed offsets and return the tick table."""
    work_dir = work_dir or new_workspace_path(spark, "ticks")
    commits_df = read_table(spark, data_dir, "offset_commits")
    group = tick_table.ConsumerGroup(
        consumer_group, commits_df, f"{work_dir}/offset_commits"
    )
    return _load_tick_table(spark, data_dir, work_dir, group)


def stream_dedup_ticks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the log into a deduplicated tick table and return the table."""
    work_dir = work_dir or new_workspace_path(spark, "ticks")
    table = tick_table.distinct_tick_table(spark, f"{work_dir}/distinct_ticks")
    source = TickLogSource.within(data_dir)
    tick_table.distinct_ticks_job(source, table, f"{work_dir}/checkpoint").drain()
    return table.read()


def republish_ticks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish valid archived ticks as log-format JSON lines; return payloads and parsed fields."""
    work_dir = work_dir or new_workspace_path(spark, "ticks")
    valid_df = ticks.filter_valid_ticks(read_table(spark, data_dir, "tick_archive"))
    publish_tick_lines(valid_df, f"{work_dir}/tick_lines")
    payloads_df = valid_df.select("seq", ticks.encode_payload().alias("payload"))
    return payloads_df.select("*", ticks.payload_fields())


def _load_tick_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    group: tick_table.ConsumerGroup | None,
) -> DataFrame:
    path = f"{work_dir}/tick_table"
    tick_table.tick_table_job(
        spark,
        TickLogSource.within(data_dir),
        path,
        bad_records=f"{work_dir}/skipped_records",
        checkpoint=f"{work_dir}/checkpoint",
        group=group,
    ).drain()
    return read_folders(spark, path, tick_table.TICK_TABLE).drop("tick_date")
