"""Run streaming jobs over the available backlog, for a fixed duration, or until stopped."""

import logging
import math
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wickline.operators.ticks import ALLOWED_DISORDER_MS
from wickline.session import is_local, overridden, configure_session
from wickline.sinks.folders import PARQUET_SETTINGS
from wickline.sinks.partitioned import PartitionedTable

logger = logging.getLogger(__name__)

# Default trigger interval: how often a live job reads, writes and checkpoints.
TRIGGER_SECONDS = 5.0

# All windows in a backlog stay open until its batch ends, so keep that state off the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_POLL_SECONDS = 0.2


@dataclass(frozen=True)
class Batch:
    """A micro-batch identifier that is stable across retries."""

    query_id: str
    number: int

    @property
    def name(self) -> str:
        return f"{self.query_id}-{self.number:010d}"


@dataclass(frozen=True)
class StreamJob:
    """Streaming queries that run together, each checkpointing under `checkpoint`.

    `feeder(in_portions)` builds the upstream job that writes these queries' input. It drains its
    backlog in rate-limited batches before they start, so they receive the whole backlog at once.
    While they run, it reads all available data in each batch, since a rate-limited batch could
    advance the watermark past records in the next one.
    """

    spark: SparkSession
    checkpoint: str
    outputs: Mapping[str, DataStreamWriter]
    feeder: "Callable[..., StreamJob] | None" = None

    def drain(self) -> None:
        """Process all available data, then stop."""
        if self.feeder:
            self.feeder(in_portions=True).drain()
        with self._started(availableNow=True) as queries:
            _await_termination(queries, math.inf)

    def run(
        self, seconds: float = math.inf, trigger_seconds: float = TRIGGER_SECONDS
    ) -> None:
        """Run for `seconds`, then complete any interrupted batch and drain the remaining data."""
        with self.running(trigger_seconds) as queries:
            _await_termination(queries, seconds)
            if self.feeder:
                # Windows are emitted one batch after they close, and a restarted query runs that
                # batch only if it has new data. Stop the feeder first so waiting for it terminates.
                for upstream_query in queries[: -len(self.outputs)]:
                    upstream_query.stop()
                for downstream_query in queries[-len(self.outputs) :]:
                    downstream_query.processAllAvailable()
        self.drain()

    @contextmanager
    def running(
        self, trigger_seconds: float = TRIGGER_SECONDS
    ) -> Iterator[list[StreamingQuery]]:
        """Run the queries in the background until the context exits."""
        interval = f"{int(trigger_seconds * 1000)} milliseconds"
        with ExitStack() as stack:
            queries = []
            if self.feeder:
                self.feeder(in_portions=True).drain()
                feeder_context = self.feeder(in_portions=False).running(trigger_seconds)
                queries = stack.enter_context(feeder_context)
            yield queries + stack.enter_context(self._started(processingTime=interval))

    @contextmanager
    def _started(self, **trigger: bool | str) -> Iterator[list[StreamingQuery]]:
        queries = {}
        try:
            with overridden(configure_session(self.spark), self._settings()):
                for name, writer in self.outputs.items():
                    writer = writer.option(
                        "checkpointLocation", f"{self.checkpoint}/{name}"
                    )
                    queries[name] = writer.trigger(**trigger).start()
            yield list(queries.values())
        finally:
            for name, query in queries.items():
                query.stop()
                _report_late_rows(name, query)

    def _settings(self) -> dict[str, str]:
        """Return defaults for unset session configs. A query keeps the values it started with."""
        defaults = {**PARQUET_SETTINGS, **_ROCKSDB_STATE_SETTINGS}
        if is_local(self.spark):
            # In local mode, the overhead of Spark's default 200 state stores would dominate.
            cores = self.spark.sparkContext.defaultParallelism
            defaults["spark.sql.shuffle.partitions"] = str(cores)
        return {
            key: value
            for key, value in defaults.items()
            if not self.spark.conf.get(key, None)
        }


def with_event_time(
    ticks_df: DataFrame, disorder_ms: int = ALLOWED_DISORDER_MS
) -> DataFrame:
    """Add a watermarked `event_time` column from each tick's timestamp, not its arrival time."""
    timestamped_df = ticks_df.withColumn("event_time", F.timestamp_millis("event_ms"))
    return timestamped_df.withWatermark("event_time", f"{disorder_ms} milliseconds")


def foreach_batch_writer(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, Batch], None]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch to `process_batch`, which must be idempotent."""

    def process_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch = Batch(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )
        # Stateful streams disable adaptive query execution; re-enable it to handle skew.
        with overridden(spark, {"spark.sql.adaptive.enabled": "true"}):
            process_batch(batch_df, batch)

    return stream_df.writeStream.foreachBatch(process_with_aqe)


def idempotent_append_writer(
    table: PartitionedTable,
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Return a writer that applies `transform` to each micro-batch and appends only new keys."""
    return foreach_batch_writer(
        stream_df, lambda batch_df, _: table.append_new(transform(batch_df))
    )


def _await_termination(queries: Sequence[StreamingQuery], seconds: float) -> None:
    """Wait up to `seconds` for all queries to terminate, raising the first failure immediately."""
    deadline = time.monotonic() + seconds
    active_queries = list(queries)
    while active_queries and time.monotonic() < deadline:
        active_queries = [
            query
            for query in active_queries
            if not query.awaitTermination(_POLL_SECONDS)
        ]


def _report_late_rows(name: str, query: StreamingQuery) -> None:
    batches = query.recentProgress
    dropped_count = sum(
        op.numRowsDroppedByWatermark for batch in batches for op in batch.stateOperators
    )
    if dropped_count:
        logger.warning(
            "%s dropped %d late updates in its recent batches", name, dropped_count
        )
