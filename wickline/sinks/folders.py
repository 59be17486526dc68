"""Append-only outputs with one directory per named batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.session import overridden
from wickline.storage import Folder, ScratchFolder

# Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def write_once(
    df: DataFrame,
    path: str,
    batch_id: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> ScratchFolder | None:
    """Write `df` to the directory for `batch_id`, unless that batch already exists.

    Files are staged and then committed with a single rename, so readers never see a partial batch
    on file systems with atomic renames. Returns the new directory, or None if it already existed.
    """
    spark = df.sparkSession
    target_dir = Folder(spark, path) / f"batch={batch_id}"
    if target_dir.exists():
        return None
    staging_dir = ScratchFolder(spark, f"{path}/_pending")
    with overridden(spark, PARQUET_SETTINGS):
        df.write.format(file_format).partitionBy(*partition_by).save(staging_dir.path)
    staging_dir.move_to(target_dir)
    return staging_dir


def read_folders(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read all rows at `path`, or return an empty DataFrame if the path does not exist."""
    if not Folder(spark, path).exists():
        return create_empty_df(spark, schema)
    return (
        spark.read.format(file_format).schema(schema).load(path).select(*schema.names)
    )


def load_or_create_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Return the snapshot at `path`, creating it from `df` on the first call."""
    write_once(df, path, "first")
    return read_folders(df.sparkSession, path, df.schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)
