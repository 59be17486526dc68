"""Streaming jobs that ingest the raw feed into the tick log and archive it unmodified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.timestamps import utc_date
from wickline.operators import feed
from wickline.operators.joins import prepare_lookup_side
from wickline.schemas import DATE, FEED_MESSAGES, build_schema
from wickline.sinks.folders import read_folders
from wickline.sinks.logs import TickLogWriter, publish_dead_letters, encode_tick_records
from wickline.sources.logs import FeedSource
from wickline.storage import cached
from wickline.streaming.job import Batch, StreamJob, foreach_batch_writer


def ingest_job(
    spark: SparkSession,
    source: FeedSource,
    subscriptions_df: DataFrame | None,
    tick_log: str,
    dead_letters: str,
    checkpoint: str,
) -> StreamJob:
    """Publish ticks from valid messages to `tick_log`, and rejected messages to `dead_letters`.

    Only ticks for products in `subscriptions_df` are published; None subscribes to all. The product
    list is fixed when the job is built. Each message is parsed once for both outputs.
    """
    products_df = (
        None
        if subscriptions_df is None
        else prepare_lookup_side(subscriptions_df.select("product_id"))
    )
    log_writer = TickLogWriter(spark, tick_log)

    def publish_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            ticks_df = log_writer.positioned(feed.accepted_ticks(batch_df))
            if products_df is not None:
                ticks_df = ticks_df.join(products_df, "product_id", "left_semi")
            log_writer.publish(encode_tick_records(ticks_df, "message_id"), batch.name)
            publish_dead_letters(
                feed.rejected_messages(batch_df), dead_letters, batch.name
            )

    classified_df = feed.classify_messages(
        source.stream(spark).select("message_id", "raw_message")
    )
    raw_if_rejected = F.when(F.col("status") == "rejected", F.col("raw_message"))
    writer = foreach_batch_writer(
        classified_df.withColumn("raw_message", raw_if_rejected), publish_batch
    )
    return StreamJob(spark, checkpoint, {"ingest": writer})


def archive_job(
    spark: SparkSession, source: FeedSource, archive_path: str, checkpoint: str
) -> StreamJob:
    """Archive all messages unvalidated, by UTC date. Replay with `FeedSource(archive_path)`."""
    writer = (
        source.stream(spark)
        .withColumn("ingest_date", utc_date(F.unix_millis("received_at")))
        .writeStream.format("parquet")
        .partitionBy("ingest_date")
        .option("path", archive_path)
    )
    return StreamJob(spark, checkpoint, {"archive": writer})


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    return read_folders(
        spark, archive_path, build_schema(FEED_MESSAGES, ingest_date=DATE)
    )
