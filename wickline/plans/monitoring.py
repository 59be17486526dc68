"""Reports on the health of the feed, the log and the candle table."""

from pyspark.sql import DataFrame, SparkSession

from wickline.monitoring import coverage, delivery, feed_quality, lateness
from wickline.operators.catalog import active_products
from wickline.sinks.logs import read_dead_letter_table
from wickline.sources.tables import (
    read_archived_ticks,
    read_with_table_schema,
    read_logged_ticks,
    read_table,
    table_path,
)


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List logged ticks that arrived after their one-minute window had closed."""
    return lateness.late_ticks(read_logged_ticks(spark, data_dir))


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped ticks and lost or incomplete candles for each candidate watermark delay."""
    return lateness.delay_tradeoff(read_archived_ticks(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lag per consumer group and log partition."""
    log_df = read_table(spark, data_dir, "tick_log")
    return delivery.consumer_lag(log_df, read_table(spark, data_dir, "offset_commits"))


def candle_latency(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Report candle latency from window end to table insert, by hour."""
    stored_df = read_with_table_schema(
        spark, table or table_path(data_dir, "candles"), "candles"
    )
    return delivery.candle_latency(stored_df)


def dead_letter_summary(
    spark: SparkSession, data_dir: str, letters: str | None = None
) -> DataFrame:
    """Count dead letters by hour and error type."""
    path = letters or table_path(data_dir, "dead_letters")
    return feed_quality.error_summary(read_dead_letter_table(spark, path))


def ticker_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ticker fields to detect schema drift in the feed."""
    return feed_quality.field_profile(read_table(spark, data_dir, "feed_messages"))


def feed_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each feed connection's message sequence."""
    return feed_quality.sequence_gaps(read_table(spark, data_dir, "feed_messages"))


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, crossed, out-of-range and duplicate ticks per product and day."""
    return feed_quality.tick_anomaly_counts(read_archived_ticks(spark, data_dir))


def product_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the subscription list with the products present in the tick log."""
    subscribed_df = active_products(read_table(spark, data_dir, "catalog_pages"))
    return coverage.product_coverage(read_logged_ticks(spark, data_dir), subscribed_df)


def inactive_product_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived ticks of products that the catalog did not list as active at the time."""
    pages_df = read_table(spark, data_dir, "catalog_pages")
    return coverage.inactive_product_ticks(
        read_archived_ticks(spark, data_dir), pages_df
    )
