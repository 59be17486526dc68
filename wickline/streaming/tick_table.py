"""Streaming jobs that ingest the tick log: all ticks with indicators, or deduplicated ticks."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.timestamps import hour_label, utc_date
from wickline.operators import positions, ticks
from wickline.schemas import (
    BAD_RECORD,
    DATE,
    DOUBLE,
    LONG,
    OFFSET_COMMITS,
    STRING,
    TICK,
    TIMESTAMP,
    build_schema,
)
from wickline.sinks.folders import load_or_create_snapshot, read_folders, write_once
from wickline.sinks.partitioned import PartitionedTable, Partitioning
from wickline.sources.logs import TickLogSource
from wickline.storage import cached
from wickline.streaming.job import (
    Batch,
    StreamJob,
    idempotent_append_writer,
    foreach_batch_writer,
)

logger = logging.getLogger(__name__)

TICK_TABLE = build_schema(
    log_partition=LONG,
    log_offset=LONG,
    product_id=STRING,
    tick_time=TIMESTAMP,
    **dict.fromkeys(
        (*ticks.TICK_TABLE_NUMBERS, "spread", "day_vlty", "ind_vlty"), DOUBLE
    ),
    tick_date=DATE,
)


@dataclass(frozen=True)
class ConsumerGroup:
    """A named log consumer with `inherited` offset commits and a path for storing new commits."""

    name: str
    inherited: DataFrame
    commits_path: str

    def positions(self) -> DataFrame:
        stored_df = read_folders(
            self.inherited.sparkSession, self.commits_path, OFFSET_COMMITS
        )
        commits = self.inherited.unionByName(stored_df).filter(
            F.col("consumer_group") == self.name
        )
        return positions.committed_offsets(commits)

    def commit(self, records: DataFrame, batch: Batch) -> None:
        commits = positions.end_offsets(records).withColumns(
            {"consumer_group": F.lit(self.name), "committed_at": F.current_timestamp()}
        )
        write_once(commits.select(*OFFSET_COMMITS.names), self.commits_path, batch.name)


def tick_table_job(
    spark: SparkSession,
    source: TickLogSource,
    table: str,
    bad_records: str,
    checkpoint: str,
    group: ConsumerGroup | None = None,
) -> StreamJob:
    """Build a job that appends valid ticks to `table` and invalid records to `bad_records`.

    Ticks are written without a shuffle. If a consumer `group` is given, a new checkpoint starts
    from its committed offsets. After each batch is written, offsets are committed for all of its
    records, including skipped ones.
    """
    is_valid = F.col("status") == ticks.VALID

    def write_batch(decoded_df: DataFrame, batch: Batch) -> None:
        with cached(decoded_df):
            valid_df = ticks.tick_table_rows(decoded_df.filter(is_valid))
            valid_df = valid_df.withColumn(
                "tick_date", utc_date(F.unix_millis("tick_time"))
            )
            write_once(valid_df, table, batch.name, partition_by=["tick_date"])
            invalid_df = decoded_df.filter(~is_valid).select(*BAD_RECORD.names)
            if invalid_count := invalid_df.count():
                write_once(invalid_df, bad_records, batch.name)
                logger.warning(
                    "skipped %d bad records, kept in %s", invalid_count, bad_records
                )
            if group:
                group.commit(decoded_df, batch)

    records = source.stream(spark, checkpoint, in_portions=True)
    if group:
        starting_offsets = load_or_create_snapshot(
            group.positions(), f"{checkpoint}/taken_over"
        )
        records = positions.unread_records(records, starting_offsets)
    payload_if_invalid = F.when(~is_valid, F.col("payload"))
    writer = foreach_batch_writer(
        ticks.decode(records).withColumn("payload", payload_if_invalid), write_batch
    )
    return StreamJob(spark, checkpoint, {"tick_table": writer})


def distinct_tick_table(spark: SparkSession, path: str) -> PartitionedTable:
    hourly_partitioning = Partitioning("tick_hour", "event_ms", hour_label)
    return PartitionedTable(spark, path, TICK, TICK.names, hourly_partitioning)


def distinct_ticks_job(
    source: TickLogSource, table: PartitionedTable, checkpoint: str
) -> StreamJob:
    """Build a job that appends distinct ticks, dropping duplicates caused by producer retries.

    A duplicate has the same event time as the original, so each batch is deduplicated against the
    stored ticks in its event-time range. The job is stateless and detects duplicates no matter how
    late they arrive.
    """
    stream = ticks.log_ticks(source.stream(table.spark, checkpoint, in_portions=True))
    writer = idempotent_append_writer(
        table, stream.select(*TICK.names), lambda df: df.distinct()
    )
    return StreamJob(table.spark, checkpoint, {"distinct_ticks": writer})
