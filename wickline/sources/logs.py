"""Streaming sources for the raw feed and the tick log."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.operators.positions import end_offsets, unread_records
from wickline.schemas import FEED_MESSAGES, STRING, TICK_LOG, build_schema
from wickline.session import BATCH_BYTES
from wickline.sinks.folders import load_or_create_snapshot, read_folders
from wickline.sources import kafka
from wickline.sources.tables import table_path
from wickline.storage import Folder

START_POSITIONS = ("earliest", "latest")

# Kafka limits batches by record count, so the byte limit is divided by this high size estimate.
_RECORD_BYTES = 1024


@dataclass(frozen=True)
class FeedSource:
    """Raw messages from a Parquet file, an append-only Parquet directory, or a `kafka://` topic."""

    location: str
    max_files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        if topic := kafka.KafkaTopic.at(self.location):
            return kafka.as_feed_messages(
                topic.stream(spark, "earliest", _max_records_per_batch(spark))
            )
        rate_limit = _rate_limit_options(
            spark, self.max_files_per_batch, in_portions=True
        )
        return _stream_parquet(spark, self.location, FEED_MESSAGES, rate_limit)


@dataclass(frozen=True)
class TickLogSource:
    """Tick records from Parquet, JSON lines (`json_lines`), or a `kafka://` topic.

    `start` only applies to a job's first run; later runs resume from the checkpoint.
    """

    location: str
    start: str = "earliest"
    json_lines: bool = False
    max_files_per_batch: int | None = None

    def __post_init__(self) -> None:
        if self.start not in START_POSITIONS:
            raise ValueError(
                f"start must be one of {START_POSITIONS}, got {self.start!r}"
            )
        if self.json_lines and self.start == "latest":
            raise ValueError(
                "JSON lines have no offsets, so they can only be read from the start"
            )

    @classmethod
    def within(cls, data_dir: str) -> "TickLogSource":
        """Create a source for the entire tick log in `data_dir`."""
        return cls(table_path(data_dir, "tick_log"))

    def stream(
        self, spark: SparkSession, checkpoint: str, in_portions: bool = False
    ) -> DataFrame:
        """Stream tick records. By default the backlog is one micro-batch, so none of it is late.

        Jobs that never treat ticks as late set `in_portions` to limit the micro-batch size and
        checkpoint progress incrementally.
        """
        if topic := kafka.KafkaTopic.at(self.location):
            max_records = _max_records_per_batch(spark) if in_portions else None
            return kafka.as_tick_log(topic.stream(spark, self.start, max_records))
        rate_limit = _rate_limit_options(spark, self.max_files_per_batch, in_portions)
        if self.json_lines:
            return _stream_lines(spark, self.location, rate_limit)
        records = _stream_parquet(spark, self.location, TICK_LOG, rate_limit)
        if self.start == "earliest":
            return records
        # Save the starting offsets with the checkpoint so a restart does not skip newer records.
        offsets = end_offsets(read_folders(spark, self.location, TICK_LOG))
        return unread_records(
            records, load_or_create_snapshot(offsets, f"{checkpoint}/start")
        )


def _max_records_per_batch(spark: SparkSession) -> int:
    return max(BATCH_BYTES.of(spark) // _RECORD_BYTES, 1)


def _rate_limit_options(
    spark: SparkSession, max_files: int | None, in_portions: bool
) -> dict[str, int]:
    if max_files:
        return {"maxFilesPerTrigger": max_files}
    return {"maxBytesPerTrigger": BATCH_BYTES.of(spark)} if in_portions else {}


def _stream_lines(
    spark: SparkSession, path: str, rate_limit: dict[str, int]
) -> DataFrame:
    """Stream whole text files, using each file as a log partition and line numbers as offsets.

    When Spark has rolled output over to further files (`.c001` and so on), offsets keep increasing.
    """
    files = _stream_files(
        spark,
        path,
        "text",
        build_schema(value=STRING),
        rate_limit | {"wholetext": True},
    )
    file_index = F.regexp_extract("_metadata.file_name", r"\.c(\d+)\.txt$", 1).try_cast(
        "long"
    )
    lines = files.select(
        F.shiftrightunsigned(F.xxhash64("_metadata.file_path"), 20).alias(
            "log_partition"
        ),
        F.shiftleft(F.zeroifnull(file_index), 32).alias("first_offset"),
        F.col("_metadata.file_modification_time").alias("appended_at"),
        F.posexplode(F.split("value", "\r?\n")).alias("line", "payload"),
    )
    records = lines.withColumn("log_offset", F.col("first_offset") + F.col("line"))
    return records.filter(F.col("payload") != "").select(*TICK_LOG.names)


def _stream_parquet(
    spark: SparkSession, path: str, schema: StructType, rate_limit: dict[str, int]
) -> DataFrame:
    return _stream_files(spark, path, "parquet", schema, rate_limit).select(
        *schema.names
    )


def _stream_files(
    spark: SparkSession, path: str, file_format: str, schema: StructType, options: dict
) -> DataFrame:
    if Folder(spark, path).is_file():
        # The file stream source rejects a single file path but accepts a glob that matches it.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return spark.readStream.load(
        path, file_format, schema, recursiveFileLookup=True, **options
    )
