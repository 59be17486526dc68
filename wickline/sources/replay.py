"""Replay a recorded tick log in arrival order to rerun a past session through a streaming job."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.sinks.folders import write_once


def compute_delivery_start_times(
    records: DataFrame, num_batches: int, delay_ms: int = 0
) -> list[int]:
    """Return the start times, in epoch milliseconds, of `num_batches` equal-duration batches.

    The batches span from `delay_ms` after the log's first arrival to its last arrival.
    """
    arrival = F.unix_millis("appended_at")
    min_ms, max_ms = records.agg(
        F.zeroifnull(F.min(arrival)), F.zeroifnull(F.max(arrival))
    ).first()
    start_ms = min(min_ms + delay_ms, max_ms)
    return [
        start_ms + (max_ms - start_ms) * i // num_batches for i in range(num_batches)
    ]


def replay(
    records: DataFrame, landing_path: str, boundaries_ms: Sequence[int]
) -> Iterator[int]:
    """Split records at `boundaries_ms`, writing one batch per step and yielding its 1-based number."""
    for batch_num, (start_ms, end_ms) in enumerate(
        pairwise([None, *boundaries_ms, None]), start=1
    ):
        batch_df = records
        if start_ms is not None:
            batch_df = batch_df.filter(
                F.col("appended_at") >= F.timestamp_millis(F.lit(start_ms))
            )
        if end_ms is not None:
            batch_df = batch_df.filter(
                F.col("appended_at") < F.timestamp_millis(F.lit(end_ms))
            )
        write_once(batch_df, landing_path, f"delivery-{batch_num:05d}")
        yield batch_num
