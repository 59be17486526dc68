"""Alerts for episodes in which a product's spread widened and then recovered.

Episode detection depends on the exact order of a product's ticks. A stateful function keyed by
product would process the busiest product's entire backlog in one task, so each micro-batch is
instead processed as a `Series` split into slices. State is persisted between batches in a table
under the checkpoint directory. It holds the ticks at or after the watermark, whose order is not yet
final, and each product's latest episode.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions import market
from wickline.operators.series import Series, latest, total
from wickline.operators.ticks import ALLOWED_DISORDER_MS, TICK_ORDER, log_ticks
from wickline.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from wickline.sinks.folders import read_folders
from wickline.sinks.partitioned import PartitionedTable, partition_by_hour
from wickline.sources.logs import TickLogSource
from wickline.storage import Folder, ScratchFolder, cached
from wickline.streaming.job import Batch, StreamJob, foreach_batch_writer

WIDE_BPS = 50.0
RECOVERED_BPS = 25.0

_ALERT = build_schema(
    product_id=STRING,
    episode_no=LONG,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    peak_bps=DOUBLE,
    tick_count=LONG,
)


def alert_table(spark: SparkSession, path: str) -> PartitionedTable:
    key_columns = ["product_id", "episode_no"]
    return PartitionedTable(
        spark, path, _ALERT, key_columns, partition_by_hour("ended_at", "hour")
    )


def spread_alerts_job(
    source: TickLogSource,
    table: PartitionedTable,
    checkpoint: str,
    wide_bps: float = WIDE_BPS,
    recovered_bps: float = RECOVERED_BPS,
) -> StreamJob:
    """Build a job that appends an alert to `table` for each completed wide-spread episode.

    An episode starts when the spread reaches `wide_bps` and ends when it falls below
    `recovered_bps`.
    """
    if recovered_bps > wide_bps:
        raise ValueError("a spread cannot count as both wide and recovered")
    quotes = log_ticks(source.stream(table.spark, checkpoint)).select(
        "product_id",
        *TICK_ORDER,
        market.spread_bps().alias("spread_bps"),
        F.lit(1).cast("long").alias("ticks"),
        F.lit(0).cast("long").alias("earlier_episodes"),
    )
    tracker = _EpisodeTracker(table, f"{checkpoint}/carried", wide_bps, recovered_bps)
    writer = foreach_batch_writer(quotes, tracker.advance)
    return StreamJob(table.spark, checkpoint, {"spread_alerts": writer})


class _EpisodeTracker:
    """Tracks wide-spread episodes across micro-batches of quotes.

    In each quote, `ticks` is the number of ticks the row represents, and `earlier_episodes` is an
    offset that continues the episode numbering from previous batches.
    """

    def __init__(
        self, alerts: PartitionedTable, path: str, wide_bps: float, recovered_bps: float
    ):
        self._alerts = alerts
        self._path = path
        self._wide_bps = wide_bps
        self._recovered_bps = recovered_bps
        self._written: list[ScratchFolder] = []

    def advance(self, batch_df: DataFrame, batch: Batch) -> None:
        """Append alerts for the episodes finalized by this batch and save the updated state.

        Ticks older than the previous watermark are dropped as late data.
        """
        prev_state_path = f"{self._path}/{batch.number - 1}"
        state_df = read_folders(batch_df.sparkSession, prev_state_path, batch_df.schema)
        prev_watermark = _compute_watermark(state_df)
        with cached(
            batch_df.filter(F.col("event_ms") >= prev_watermark).union(state_df)
        ) as quotes:
            is_final = F.col("event_ms") < _compute_watermark(quotes)
            with cached(self._episodes(quotes.filter(is_final))) as episodes:
                self._alerts.append_new(
                    episodes.filter(F.col("ended_ms") >= prev_watermark)
                    .withColumn("started_at", F.timestamp_millis("started_ms"))
                    .withColumn("ended_at", F.timestamp_millis("ended_ms"))
                )
                self._carry(
                    quotes.filter(~is_final).unionByName(
                        _latest_episodes_to_quotes(episodes)
                    ),
                    batch,
                )

    def _episodes(self, quotes: DataFrame) -> DataFrame:
        bps = F.col("spread_bps")
        was_wide = F.col("was_wide").eqNullSafe(True)
        signal = F.when(bps >= self._wide_bps, True).when(
            bps < self._recovered_bps, False
        )
        is_wide = F.coalesce(signal, was_wide)
        episode_increment = (is_wide & ~was_wide).cast("long") + F.col(
            "earlier_episodes"
        )
        return (
            Series.by_size(quotes, ["product_id"], TICK_ORDER)
            .running(include_own_row=False, was_wide=latest(signal))
            .running(episode_no=total(episode_increment))
            .rows.filter(is_wide | was_wide)
            .groupBy("product_id", "episode_no")
            .agg(
                F.min("event_ms").alias("started_ms"),
                F.max(F.when(~is_wide, F.col("event_ms"))).alias("ended_ms"),
                F.max(bps).alias("peak_bps"),
                F.sum(F.when(is_wide, F.col("ticks"))).alias("tick_count"),
            )
        )

    def _carry(self, quotes: DataFrame, batch: Batch) -> None:
        """Persist this batch's state, retaining the previous batch's state in case of a retry."""
        target = Folder(quotes.sparkSession, f"{self._path}/{batch.number}")
        if target.exists():
            return
        staging_folder = ScratchFolder(quotes.sparkSession, self._path)
        quotes.write.parquet(staging_folder.path)
        staging_folder.move_to(target)
        self._written.append(staging_folder)
        while len(self._written) > 2:
            self._written.pop(0).remove()


def _compute_watermark(quotes: DataFrame) -> int:
    """Return the event time, in epoch milliseconds, before which no more ticks are expected."""
    return (quotes.agg(F.max("event_ms")).first()[0] or 0) - ALLOWED_DISORDER_MS


def _latest_episodes_to_quotes(episodes: DataFrame) -> DataFrame:
    """Encode each product's latest episode as up to two synthetic quotes.

    The first summarizes the episode's ticks. The second marks its end, if it has ended.
    """

    def build_quote(
        seq: int, time_col: str, bps: Column, ticks: Column, earlier_episodes: Column
    ) -> Column:
        seq_fields = [
            F.lit(seq).cast("long").alias(c) for c in ("log_offset", "log_partition")
        ]
        return F.struct(
            F.col(time_col).alias("event_ms"),
            F.struct(*seq_fields).alias("seq"),
            bps.alias("spread_bps"),
            ticks.cast("long").alias("ticks"),
            earlier_episodes.cast("long").alias("earlier_episodes"),
        )

    latest_episode = F.max(
        F.struct("episode_no", "started_ms", "ended_ms", "peak_bps", "tick_count")
    )
    start = build_quote(
        0, "started_ms", F.col("peak_bps"), F.col("tick_count"), F.col("episode_no") - 1
    )
    end = build_quote(1, "ended_ms", F.lit(float("-inf")), F.lit(1), F.lit(0))
    return (
        episodes.groupBy("product_id")
        .agg(latest_episode.alias("newest"))
        .select("product_id", "newest.*")
        .select("product_id", F.inline(F.array(start, end)))
        .filter(F.col("event_ms").isNotNull())
    )
