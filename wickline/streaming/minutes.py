"""Pre-aggregate the tick log into a stream of partial one-minute candles for the windowed jobs.

Each job runs as two queries. The first reads the log once, in rate-limited batches, and writes each
batch's partial candles under the checkpoint directory. It is stateless and has no watermark, so it
can checkpoint after every batch, however large the backlog. The second merges the partial candles
with a watermark. It starts after the backlog is pre-aggregated, so none of it is dropped as late.
"""

from collections import deque
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.timestamps import MINUTE_MS, floor_to
from wickline.operators import ticks
from wickline.operators.candles import (
    merge_aggregates,
    tick_order_key,
    partial_aggregates,
)
from wickline.schemas import BAD_RECORD, TICK
from wickline.sinks.folders import write_once
from wickline.sources.logs import TickLogSource
from wickline.storage import Folder, ScratchFolder, cached
from wickline.streaming.job import (
    Batch,
    StreamJob,
    foreach_batch_writer,
    with_event_time,
)


class MinuteStream:
    """The pre-aggregation query of the job `name`, and the stream of partial candles it produces.

    Invalid records are quarantined in `bad_records`, or fail the job if `strict`. Ticks whose event
    time is more than `max_ahead_ms` after their arrival are also quarantined. `extra` lists
    additional aggregates for each partial candle.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: TickLogSource,
        checkpoint: str,
        name: str,
        *,
        bad_records: str | None = None,
        strict: bool = False,
        max_ahead_ms: int | None = None,
        extra: Sequence[Column] = (),
    ):
        self._spark = spark
        self._checkpoint = checkpoint
        self._name = name
        self._bad_records = bad_records
        self._extra = extra
        self._folder = Folder(spark, f"{checkpoint}/{name}_partials")
        self._folder.create()
        self._made: deque[ScratchFolder] = deque()
        self._aging: deque[tuple[int, ScratchFolder]] = deque()

        @cache
        def read_records(rate_limited: bool) -> DataFrame:
            validated_df = ticks.validate_records(
                source.stream(spark, checkpoint, rate_limited), strict
            )
            if max_ahead_ms is not None:
                validated_df = ticks.flag_ahead_of_arrival(validated_df, max_ahead_ms)
            if not bad_records:
                validated_df = validated_df.filter(F.col("status") == ticks.VALID)
            return to_ticks_or_bad_records(validated_df)

        self._records = read_records

    def partials(self, disorder_ms: int = ticks.ALLOWED_DISORDER_MS) -> DataFrame:
        """Stream the partial candles, using each one's latest tick timestamp as `event_time`."""
        schema = (
            pre_aggregate_records(self._records(True), *self._extra)
            .drop(*BAD_RECORD.names)
            .schema
        )
        reader = self._spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        return with_event_time(reader.parquet(self._folder.path), disorder_ms)

    def closing_minutes(
        self, disorder_ms: int = ticks.ALLOWED_DISORDER_MS
    ) -> DataFrame:
        """Merge partial candles per product and minute, with a watermark delay of `disorder_ms`.

        All candles for a minute are emitted in the same micro-batch, once the watermark passes it.
        """
        return (
            self.partials(disorder_ms)
            .groupBy("product_id", F.window("event_time", "1 minute"))
            .agg(*merge_aggregates())
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
        )

    def job(
        self, closed: DataFrame, write_batch: Callable[[DataFrame], object]
    ) -> StreamJob:
        """Build both queries. `write_batch` gets each batch of `closed` and must be idempotent."""

        def process_batch(batch_df: DataFrame, batch: Batch) -> None:
            self._remove_merged_partials(batch)
            write_batch(batch_df)

        def build_feeder(in_portions: bool) -> StreamJob:
            writer = foreach_batch_writer(self._records(in_portions), self._reduce)
            return StreamJob(
                self._spark, self._checkpoint, {f"{self._name}_portions": writer}
            )

        outputs = {self._name: foreach_batch_writer(closed, process_batch)}
        return StreamJob(self._spark, self._checkpoint, outputs, build_feeder)

    def _reduce(self, records_df: DataFrame, batch: Batch) -> None:
        aggregated_df = pre_aggregate_records(records_df, *self._extra)
        is_bad = F.col("status").isNotNull()
        with cached(aggregated_df) if self._bad_records else nullcontext():
            if self._bad_records:
                bad_records_df = aggregated_df.filter(is_bad).select(*BAD_RECORD.names)
                write_once(bad_records_df, self._bad_records, batch.name)
            partials_df = aggregated_df.filter(~is_bad).drop(*BAD_RECORD.names)
            if folder := write_once(partials_df, self._folder.path, batch.name):
                self._made.append(folder)

    def _remove_merged_partials(self, current_batch: Batch) -> None:
        """Delete partials written by this run and already merged into state to keep listings small.

        A directory is listed no later than the second batch that starts after it is written, and
        that batch is committed when the third starts. The latest directory is always retained, in
        case the pre-aggregation query retries its last batch.
        """
        while len(self._made) > 1:
            self._aging.append((current_batch.number, self._made.popleft()))
        while self._aging and self._aging[0][0] + 2 <= current_batch.number:
            self._aging.popleft()[1].remove()


def to_ticks_or_bad_records(validated_df: DataFrame) -> DataFrame:
    """Project each validated record to tick or bad-record columns, leaving the other set null."""
    is_valid = F.col("status") == ticks.VALID
    decoded_df = validated_df.select(
        "*", ticks.payload_fields(F.when(is_valid, F.col("payload")))
    )
    bad_record_columns = [
        F.when(~is_valid, F.col(name)).alias(name) for name in BAD_RECORD.names
    ]
    return decoded_df.select(*TICK.names, ticks.log_position(), *bad_record_columns)


def pre_aggregate_records(records_df: DataFrame, *extra: Column) -> DataFrame:
    """Aggregate `to_ticks_or_bad_records` output in one pass; each bad record keeps its own row."""
    minute = floor_to(F.col("event_ms"), MINUTE_MS).alias("minute_ms")
    return (
        records_df.withColumn("tick_order", tick_order_key(records_df, MINUTE_MS))
        .groupBy("product_id", minute, *BAD_RECORD.names)
        .agg(
            *partial_aggregates(F.col("tick_order")),
            F.max("event_ms").alias("event_ms"),
            *extra,
        )
    )
