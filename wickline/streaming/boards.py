"""Live tables maintained by upsert: feed health metrics and the latest quote per product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions import market
from wickline.functions.timestamps import MINUTE_MS, bucket_start
from wickline.operators import ticks
from wickline.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from wickline.sinks.partitioned import (
    PartitionedTable,
    partition_by_hash,
    partition_by_hour,
)
from wickline.sources.logs import TickLogSource
from wickline.storage import cached
from wickline.streaming.job import Batch, StreamJob, foreach_batch_writer

_HEALTH = build_schema(
    minute_start=TIMESTAMP,
    record_count=LONG,
    valid_count=LONG,
    product_count=LONG,
    avg_lag_ms=DOUBLE,
    max_lag_ms=LONG,
)
_QUOTE = build_schema(
    product_id=STRING,
    event_ms=LONG,
    **dict.fromkeys(("price", "best_ask", "best_bid", "spread", "ind_vlty"), DOUBLE),
    tick_count=LONG,
)


def health_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark,
        path,
        _HEALTH,
        ["minute_start"],
        partition_by_hour("minute_start", "hour"),
    )


def feed_health_job(
    source: TickLogSource, table: PartitionedTable, checkpoint: str
) -> StreamJob:
    """Track throughput, bad records and lag per arrival minute, never dropping late records.

    Distinct product counts are not additive across batches, so each batch stores its counts per
    minute and product under the checkpoint directory, and the affected minutes are re-aggregated.
    """

    def upsert_metrics(decoded_df: DataFrame, batch: Batch) -> None:
        with cached(
            _aggregate_record_counts(decoded_df).withColumn(
                "batch_name", F.lit(batch.name)
            )
        ) as counts_df:
            key_columns = ["minute_start", "product_id", "batch_name"]
            counts_table = PartitionedTable(
                table.spark,
                f"{checkpoint}/tallies",
                counts_df.schema,
                key_columns,
                table.partitioning,
            )
            counts_table.append_new(counts_df)
            table.upsert(_compute_health_metrics(counts_table.read_span_of(counts_df)))

    decoded_df = ticks.decode(source.stream(table.spark, checkpoint, in_portions=True))
    writer = foreach_batch_writer(
        decoded_df.select("appended_at", "product_id", "event_ms"), upsert_metrics
    )
    return StreamJob(table.spark, checkpoint, {"feed_health": writer})


def quote_board(spark: SparkSession, path: str, buckets: int = 4) -> PartitionedTable:
    return PartitionedTable(
        spark, path, _QUOTE, ["product_id"], partition_by_hash("product_id", buckets)
    )


def latest_quotes_job(
    source: TickLogSource, board: PartitionedTable, checkpoint: str
) -> StreamJob:
    """Upsert each product's latest tick by event time. The state holds one row per product."""
    quote = F.struct(
        *ticks.TICK_ORDER,
        "price",
        "best_ask",
        "best_bid",
        market.spread().alias("spread"),
        market.range_position("price").alias("ind_vlty"),
    )
    quotes_df = (
        ticks.log_ticks(source.stream(board.spark, checkpoint, in_portions=True))
        .groupBy("product_id")
        .agg(F.max(quote).alias("newest"), F.count("*").alias("tick_count"))
        .select("product_id", "newest.*", "tick_count")
    )
    writer = foreach_batch_writer(
        quotes_df, lambda updates_df, _: board.upsert(updates_df)
    ).outputMode("update")
    return StreamJob(board.spark, checkpoint, {"latest_quotes": writer})


def _aggregate_record_counts(decoded_df: DataFrame) -> DataFrame:
    """Aggregate counts and lag per minute and product. Invalid records have no product or lag."""
    arrival_ms = F.unix_millis("appended_at")
    lag_ms = arrival_ms - F.col("event_ms")
    minute = bucket_start(arrival_ms, MINUTE_MS).alias("minute_start")
    return decoded_df.groupBy(minute, "product_id").agg(
        F.count("*").alias("records"),
        F.count(lag_ms).alias("valid_records"),
        F.sum(lag_ms.cast("double")).alias("total_lag_ms"),
        F.max(lag_ms).alias("max_lag_ms"),
    )


def _compute_health_metrics(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("minute_start").agg(
        F.sum("records").alias("record_count"),
        F.sum("valid_records").alias("valid_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.try_divide(F.sum("total_lag_ms"), F.sum("valid_records")).alias("avg_lag_ms"),
        F.max("max_lag_ms").alias("max_lag_ms"),
    )
