"""Readers for the `NAME.parquet` tables in a data directory, using their declared schemas."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators.candles import current_candles
from wickline.operators.dashboard import product_chart
from wickline.operators.ticks import log_ticks
from wickline.schemas import HOUR_COLUMN, TABLES
from wickline.session import configure_session
from wickline.storage import Folder

_HOUR = timedelta(hours=1)
_MAX_DIRECT_READ_RANGE = timedelta(days=31)


class MissingColumnError(ValueError):
    """Raised when a table is missing a declared column, which would otherwise be read as null."""


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_with_table_schema(spark, table_path(data_dir, table_name), table_name)


def read_with_table_schema(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    """Read a Parquet file or directory, which must contain every column of `table_name`."""
    return _read_paths(spark, [path], table_name)


def read_archived_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archived ticks. Each operator is responsible for filtering out invalid ones."""
    return read_table(spark, data_dir, "tick_archive")


def read_logged_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid ticks from the tick log."""
    return log_ticks(read_table(spark, data_dir, "tick_log"))


def read_current_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest valid candle per product and minute from the candle table in `data_dir`."""
    return read_candle_table(spark, table_path(data_dir, "candles"))


def read_candle_table(
    spark: SparkSession,
    path: str,
    product_id: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read the current candles at `path`, optionally filtered by product and to `[start, end)`.

    If the table is partitioned by hour, partitions outside the range are pruned.
    """
    if any(bound and bound.tzinfo is None for bound in (start, end)):
        raise ValueError("the bounds of a range need a time zone")
    can_prune = (start or end) and is_partitioned_by_hour(spark, path)
    paths = (
        _hour_partition_paths(Folder(spark, path), start, end) if can_prune else [path]
    )
    df = _read_paths(spark, paths, "candles")
    if product_id is not None:
        df = df.filter(F.col("product_id") == product_id)
    if start:
        df = df.filter(F.col("window_start") >= start)
    if end:
        df = df.filter(F.col("window_start") < end)
    return current_candles(df)


def read_chart(
    spark: SparkSession,
    path: str,
    bucket_minutes: int,
    product_id: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return the product page's line and candlestick series from the current candles at `path`."""
    return product_chart(
        read_candle_table(spark, path, product_id, start, end), bucket_minutes
    )


def is_partitioned_by_hour(spark: SparkSession, path: str) -> bool:
    """Return whether a candle table is partitioned by hour, as all written by this library are."""
    return Folder(spark, path).has_child(f"{HOUR_COLUMN}=")


def _hour_partition_paths(
    table_dir: Folder, start: datetime | None, end: datetime | None
) -> list[str]:
    """Return the partition paths in a range. Short ranges avoid listing the table directory."""

    def partition_name(timestamp: datetime) -> str:
        utc_time = timestamp.astimezone(UTC)
        return f"{HOUR_COLUMN}={utc_time.date()}-{utc_time.hour:02}"

    first = partition_name(start) if start else f"{HOUR_COLUMN}="
    last = partition_name(end - end.resolution) if end else f"{HOUR_COLUMN}=~"
    if start and end and end - start <= _MAX_DIRECT_READ_RANGE:
        hour_offsets = range((end - start) // _HOUR + 2)
        folders = [
            table_dir / partition_name(start.astimezone(UTC) + offset * _HOUR)
            for offset in hour_offsets
        ]
    else:
        folders = table_dir.children()
    return [
        folder.path
        for folder in folders
        if first <= folder.name <= last and folder.exists()
    ]


def _read_paths(
    spark: SparkSession, paths: Sequence[str], table_name: str
) -> DataFrame:
    schema = TABLES[table_name]
    if paths and (sample_file := Folder(spark, paths[0]).any_data_file()):
        file_columns = sample_file.parquet_columns()
        if missing := [column for column in schema.names if column not in file_columns]:
            raise MissingColumnError(
                f"{sample_file.path} lacks {', '.join(missing)} of {table_name}"
            )
    return (
        configure_session(spark)
        .read.schema(schema)
        .parquet(*paths)
        .select(*schema.names)
    )
