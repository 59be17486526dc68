"""Recover valid ticks from messages that were dead-lettered because another tick was invalid."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.timestamps import floor_to
from wickline.operators import feed
from wickline.schemas import BOOLEAN, DEAD_LETTERS, STRING, TIMESTAMP, build_schema
from wickline.sinks.logs import LOG_PARTITIONS, PUBLISHED_TICK, encode_tick_records
from wickline.sinks.partitioned import (
    PartitionedTable,
    partition_by_day,
    partition_by_hash,
)
from wickline.storage import cached


def recovered_log_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of recovered ticks, which any tick log reader can read from the start.

    Log positions are deterministic, derived from the dead letter's ID and the tick's index in it.
    """
    schema = build_schema(PUBLISHED_TICK, whole_message=BOOLEAN, tick_time=TIMESTAMP)
    key_cols = ["source_id", "event_pos", "ticker_pos"]
    return PartitionedTable(
        spark, path, schema, key_cols, partition_by_day("tick_time")
    )


def unresolved_dead_letters_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of dead letters that still fail, fully or partly, with their first error."""
    schema = build_schema(DEAD_LETTERS, error_code=STRING)
    return PartitionedTable(
        spark, path, schema, ["letter_id"], partition_by_hash("letter_id", 4)
    )


def replay_dead_letters(
    dead_letters: DataFrame, recovered: PartitionedTable, unresolved: PartitionedTable
) -> None:
    """Publish every individually valid ticker. Replaying a dead letter is idempotent."""
    with cached(
        feed.classify_messages(dead_letters.dropDuplicates(["letter_id"]))
    ) as classified:
        ticks = feed.explode_valid_tickers(
            classified, "letter_id", "status"
        ).withColumns(
            {
                "log_partition": _log_partition(),
                "log_offset": F.col("letter_id"),
                "whole_message": F.col("status") == "accepted",
                "tick_time": F.timestamp_millis("event_ms"),
            }
        )
        recovered.append_new(
            encode_tick_records(ticks, "letter_id", "whole_message", "tick_time")
        )
        unresolved.append_new(
            classified.filter(F.col("status") == "rejected").select(
                *unresolved.schema.names
            )
        )


def _log_partition() -> Column:
    """Assign log partitions round-robin, starting from a hash of the dead letter's ID.

    Ticks from the same dead letter share an offset, so each needs a distinct partition.
    """
    index = F.col("tick_pos").cast("long")
    return floor_to(index, LOG_PARTITIONS) + F.pmod(
        F.hash("letter_id") + index, LOG_PARTITIONS
    )
