"""The product catalog history table (SCD Type 2), updated from landed snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators import catalog
from wickline.schemas import BOOLEAN, STRING, TIMESTAMP, build_schema
from wickline.sinks.partitioned import PartitionedTable, partition_by_day
from wickline.storage import materialize

_HISTORY = build_schema(
    product_id=STRING,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    quote_currency_id=STRING,
    status=STRING,
    is_disabled=BOOLEAN,
    last_seen=TIMESTAMP,
)


def history_table(spark: SparkSession, path: str) -> PartitionedTable:
    key_cols = ["product_id", "valid_from"]
    return PartitionedTable(
        spark, path, _HISTORY, key_cols, partition_by_day("valid_from")
    )


def merge_snapshots(history: PartitionedTable, pages: DataFrame) -> None:
    """Merge snapshots newer than the history's high-water mark, or all of them if it is empty."""
    history.recover()
    stored = history.read()
    watermark_us = stored.agg(
        F.unix_micros(F.max(F.greatest("last_seen", "valid_to")))
    ).first()[0]
    if watermark_us is not None:
        pages = pages.filter(
            F.col("fetched_at") > F.timestamp_micros(F.lit(watermark_us))
        )
    parsed = materialize(catalog.parse_pages(pages))
    history.upsert(
        catalog.history_changes(parsed, stored.filter(F.col("valid_to").isNull()))
    )
