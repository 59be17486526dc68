"""JSON sinks for the tick log, dead letters and exported candle records."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wickline.functions.timestamps import date_label, utc_date
from wickline.operators import candle_records
from wickline.operators.ticks import TICK_ORDER, encode_payload, payload_fields
from wickline.schemas import CANDLE_RECORD, INT, LONG, STRING, TICK_LOG, build_schema
from wickline.session import overridden
from wickline.sinks.folders import read_folders, write_once
from wickline.sources.kafka import KafkaTopic
from wickline.sources.tables import read_with_table_schema
from wickline.storage import FILE_PREFIX_OPTIONS, Folder, ScratchFolder

LOG_PARTITIONS = 16
# File-based tick records also identify the source message or dead letter and the ticker within it.
PUBLISHED_TICK = build_schema(TICK_LOG, source_id=LONG, event_pos=INT, ticker_pos=INT)
DEAD_LETTER = build_schema(
    raw_message=STRING,
    error=STRING,
    timestamp=STRING,
    error_code=STRING,
    message_id=LONG,
)

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Readers load a whole file to number its lines, so files are limited to tens of MB.
_FILE_SIZE_SETTINGS = {"spark.sql.files.maxRecordsPerFile": "100000"}
# A full task already writes about a dozen files, so splitting its output over a few days is cheap.
_FEW_DAYS_THRESHOLD = 7
_SEQ = build_schema(seq=LONG)


class TickLogWriter:
    """Appends to a tick log: exactly once for a directory, at least once for a `kafka://` topic."""

    def __init__(
        self, spark: SparkSession, location: str, num_partitions: int = LOG_PARTITIONS
    ):
        self._spark = spark
        self._location = location
        self._partitions = num_partitions
        self._topic = KafkaTopic.at(location)
        self._next_offset, self._unseen = 0, None if self._topic else location

    def positioned(self, ticks: DataFrame) -> DataFrame:
        """Assign the next batch's ticks round-robin log partitions and offsets past the log's end.

        Offsets are interleaved across tasks, preserving each task's row order without coordination.
        """
        if self._unseen:
            log_end = read_folders(self._spark, self._unseen, TICK_LOG).agg(
                F.max("log_offset") + 1
            )
            self._next_offset = max(self._next_offset, log_end.first()[0] or 0)
        row_index = F.col("_row")
        base_offset = F.spark_partition_id().cast("long") + self._next_offset
        position_cols = {
            "log_partition": F.pmod(base_offset + row_index, F.lit(self._partitions)),
            "log_offset": base_offset + row_index * ticks.rdd.getNumPartitions(),
        }
        row_in_task = F.monotonically_increasing_id() % 2**33
        return (
            ticks.withColumn("_row", row_in_task)
            .withColumns(position_cols)
            .drop("_row")
        )

    def publish(self, records: DataFrame, batch_id: str) -> None:
        if self._topic:
            self._topic.send(records)
        else:
            write_once(records, self._location, batch_id)
            self._unseen = f"{self._location}/batch={batch_id}"


def encode_tick_records(
    ticks: DataFrame, source_id_col: str, *extra_cols: str
) -> DataFrame:
    """Encode flattened feed ticks that have log positions as records, followed by `extra_cols`."""
    return ticks.select(
        "log_partition",
        "log_offset",
        F.current_timestamp().alias("appended_at"),
        encode_payload().alias("payload"),
        F.col(source_id_col).alias("source_id"),
        "event_pos",
        "ticker_pos",
        *extra_cols,
    )


def decode_tick_records(
    records: DataFrame, source_id_col: str, *extra_cols: str
) -> DataFrame:
    """Decode log records into ticks; the inverse of `encode_tick_records`."""
    source_id = F.col("source_id").alias(source_id_col)
    return records.select(
        source_id, "event_pos", "ticker_pos", payload_fields(), *extra_cols
    )


def publish_dead_letters(rejections: DataFrame, location: str, batch_id: str) -> None:
    """Publish one JSON dead letter per rejected message, with the UTC processing timestamp."""
    dead_letters = rejections.withColumns(
        {"error": F.col("error_text"), "timestamp": F.current_timestamp()}
    ).select(_json_line(*DEAD_LETTER.names))
    if topic := KafkaTopic.at(location):
        topic.send(dead_letters)
    else:
        write_once(dead_letters, location, batch_id, "text")


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    return read_folders(spark, path, DEAD_LETTER, "json")


def read_dead_letter_table(spark: SparkSession, path: str) -> DataFrame:
    """Read dead letters into their table schema, from Parquet or the ingest job's JSON output."""
    sample_file = Folder(spark, path).any_data_file()
    if not (sample_file and sample_file.name.endswith(".txt")):
        return read_with_table_schema(spark, path, "dead_letters")
    return read_dead_letters(spark, path).select(
        F.col("message_id").alias("letter_id"),
        "raw_message",
        F.col("error").alias("error_text"),
        F.col("timestamp").alias("failed_at"),
    )


def publish_tick_lines(ticks: DataFrame, path: str) -> None:
    """Append unpublished ticks as JSON lines, leaving existing files unchanged.

    The line format has no `seq` field, so each batch first records its `seq` values in a
    write-ahead ledger next to the output.
    """
    spark = ticks.sparkSession
    ledger = f"{path}_ledger"
    entries = [
        entry
        for entry in Folder(spark, ledger).children()
        if entry.name.startswith("batch=")
    ]
    if entries:
        last_batch = ticks.join(
            read_folders(spark, entries[-1].path, _SEQ), "seq", "left_semi"
        )
        _write_lines(last_batch, path, f"{len(entries):08d}")
        ticks = ticks.join(read_folders(spark, ledger, _SEQ), "seq", "left_anti")
    batch_id = f"{len(entries) + 1:08d}"
    metrics = Observation()
    day_count = F.approx_count_distinct(utc_date(F.col("event_ms"))).alias("days")
    entry = write_once(
        ticks.observe(metrics, day_count).select("seq"), ledger, batch_id
    )
    if entries and entry and read_folders(spark, entry.path, _SEQ).isEmpty():
        entry.remove()
        return
    _write_lines(
        ticks,
        path,
        batch_id,
        has_few_days=bool(entry) and metrics.get["days"] <= _FEW_DAYS_THRESHOLD,
    )


def export_candles(candles: DataFrame, path: str) -> None:
    """Overwrite the export at `path` with one JSON record per candle.

    The new export is fully staged before it replaces the old one, so readers of `path` never
    see a partial export or two versions at once.
    """
    spark = candles.sparkSession
    staging_dir = ScratchFolder(spark, f"{path}/_pending")
    records = candle_records.to_records(candles)
    records.write.options(**_JSON_OPTIONS, **FILE_PREFIX_OPTIONS).json(staging_dir.path)
    staging_dir.supersede(
        Folder(spark, f"{path}/edition=current"), f"{path}_superseded"
    )


def read_candle_export(spark: SparkSession, path: str) -> DataFrame:
    return read_folders(spark, path, CANDLE_RECORD, "json")


def _write_lines(
    ticks: DataFrame, path: str, batch_id: str, has_few_days: bool = False
) -> None:
    """Write JSON lines partitioned by UTC day, with each file sorted by time and then `seq`.

    Range partitioning by time prevents each task from writing files for every day. Computing the
    ranges requires an extra scan, which is only worthwhile for batches spanning many days.
    """
    repartition = ticks.repartition if has_few_days else ticks.repartitionByRange
    lines = (
        repartition("event_ms", "product_id")
        .withColumn("day", date_label(F.col("event_ms")))
        .sortWithinPartitions("day", *TICK_ORDER)
        .select(encode_payload().alias("payload"), "day")
    )
    with overridden(ticks.sparkSession, _FILE_SIZE_SETTINGS):
        write_once(lines, path, batch_id, "text", partition_by=["day"])


def _json_line(*columns: str) -> Column:
    return F.to_json(F.struct(*columns), _JSON_OPTIONS).alias("payload")
