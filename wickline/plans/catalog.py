"""Jobs that process the product catalog."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import catalog
from wickline.sinks.catalog_history import history_table, merge_snapshots
from wickline.sources.tables import read_table
from wickline.storage import materialize, new_workspace_path

logger = logging.getLogger(__name__)


def active_usd_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products to subscribe to, by the newest complete catalog snapshot."""
    return catalog.active_products(read_table(spark, data_dir, "catalog_pages"))


def catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten catalog pages into typed product entries and log counts of skipped pages."""
    parsed_df = _read_parsed_pages(spark, data_dir)
    for reason, count in (
        catalog.unusable_pages(parsed_df).groupBy("problem").count().collect()
    ):
        logger.warning("skipped %d %s catalog pages", count, reason)
    return catalog.explode_entries(parsed_df)


def unusable_catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failed or unparseable catalog pages, which invalidate their snapshots."""
    return catalog.unusable_pages(catalog.parse_pages(_read_pages(spark, data_dir)))


def count_active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active products per snapshot and flag incomplete snapshots."""
    return catalog.active_counts(_read_parsed_pages(spark, data_dir))


def catalog_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge catalog snapshots into the product history table and return the table."""
    work_dir = work_dir or new_workspace_path(spark, "catalog")
    history = history_table(spark, f"{work_dir}/catalog_history")
    merge_snapshots(history, _read_pages(spark, data_dir))
    return history.read().drop("last_seen")


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_pages")


def _read_parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(catalog.parse_pages(_read_pages(spark, data_dir)))
