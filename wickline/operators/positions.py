"""Consumer offsets for the tick log. `next_offset` is the first unread offset in a partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.joins import prepare_lookup_side


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset per consumer group and partition.

    This is not necessarily the highest offset, because consumer groups can rewind.
    """
    latest_commit = F.max(F.struct("committed_at", "next_offset"))
    return commits.groupBy("consumer_group", "log_partition").agg(
        latest_commit["next_offset"].alias("next_offset")
    )


def end_offsets(records: DataFrame) -> DataFrame:
    """Return the exclusive end offset of the given records for each partition."""
    return records.groupBy("log_partition").agg(
        (F.max("log_offset") + 1).alias("next_offset")
    )


def unread_records(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return each partition's records from `next_offset` onward, or all if it has no offset."""
    start_offsets = prepare_lookup_side(offsets.select("log_partition", "next_offset"))
    return (
        records.join(start_offsets, "log_partition", "left")
        .filter(
            F.col("next_offset").isNull()
            | (F.col("log_offset") >= F.col("next_offset"))
        )
        .select(*records.columns)
    )
