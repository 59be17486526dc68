"""The candle table: partitioned by hour of `window_start` and clustered by `product_id`.

Charts query one product over a time range. Partition pruning limits the scan to the relevant
hours, and Parquet statistics on the sorted product IDs skip other products. Every writer stores
`insert_id` and `inserted_at`, so its output is compatible with every reader.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from wickline.functions.logic import all_of
from wickline.functions.market import is_valid_candle
from wickline.functions.timestamps import HOUR_MS, bucket_start
from wickline.operators import candle_records
from wickline.operators.candles import (
    VALUE_COLUMNS,
    ohlc_rollup_aggregates,
    compact_candles,
    start_ms,
)
from wickline.schemas import (
    BOOLEAN,
    CANDLE,
    CANDLE_INSERTS,
    CANDLE_KEY,
    DOUBLE,
    LONG,
    OHLC,
    REQUIRED_CANDLE_COLUMNS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from wickline.sinks.folders import create_empty_df
from wickline.sinks.partitioned import (
    PartitionedTable,
    partition_by_day,
    partition_by_hour,
)
from wickline.storage import materialize

# IDs of a merged candle's latest base table row and latest request; null if there is none.
_LINEAGE_COLUMNS = ("base_id", "request_id")
_HOURLY_KEY = ("product_id", "hour_start")
_HOURLY_CANDLE = build_schema(
    product_id=STRING,
    hour_start=TIMESTAMP,
    **dict.fromkeys((*OHLC, "avg_price", "avg_spread"), DOUBLE),
    candle_count=LONG,
    was_refreshed=BOOLEAN,
    built_from=LONG,
)


class RefusedRequestError(ValueError):
    """Raised when a candle record fails schema validation in strict mode."""


def candle_table(spark: SparkSession, path: str, **extra: DataType) -> PartitionedTable:
    """Return the candle table at `path`, with any `extra` columns after the 13 candle columns."""
    return PartitionedTable(
        spark,
        path,
        build_schema(CANDLE, **extra),
        CANDLE_KEY,
        partition_by_hour("window_start"),
        REQUIRED_CANDLE_COLUMNS,
        is_stamped=True,
    )


def merged_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return a candle table with the lineage columns used by `merge_candles`."""
    return candle_table(spark, path, **dict.fromkeys(_LINEAGE_COLUMNS, LONG))


def rejected_requests_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of rejected insert requests and their rejection reasons."""
    schema = build_schema(CANDLE_INSERTS, status=STRING, bad_column=STRING)
    return PartitionedTable(
        spark, path, schema, ["request_id"], partition_by_day("sent_at")
    )


def hourly_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the hourly candle table for the dashboard. Read it with `read_hourly`."""
    return PartitionedTable(
        spark, path, _HOURLY_CANDLE, _HOURLY_KEY, partition_by_day("hour_start")
    )


def validate_insert_requests(
    requests: DataFrame, rejected_table: PartitionedTable, strict: bool = False
) -> DataFrame:
    """Validate insert requests, store the rejected ones, and return all with their status.

    In `strict` mode, any rejection raises an error so that none of the requests are applied.
    """
    validated = materialize(candle_records.validate_requests(requests))
    rejected = candle_records.rejected_requests(validated)
    rejected_table.append_new(rejected)
    if strict and (first := rejected.orderBy("request_id").first()):
        raise RefusedRequestError(
            f"request {first.request_id} was refused: {first.status} in {first.bad_column}"
        )
    return validated


def merge_candles(
    table: PartitionedTable,
    base: DataFrame | None = None,
    checked: DataFrame | None = None,
) -> None:
    """Upsert append-only `base` rows and validated requests (`checked`) into a `merged_table`.

    Each candle takes its values from the accepted request with the highest `request_id` so far,
    falling back to the base row with the highest `insert_id`. The result is therefore independent
    of call order. Only hourly partitions with newer data are written.
    """
    table.recover()
    incoming = create_empty_df(table.spark, table.schema)
    if base is not None:
        source_df = base.select(*CANDLE.names, F.col("insert_id").alias("base_id"))
        incoming = incoming.unionByName(source_df, allowMissingColumns=True)
    if checked is not None:
        source_df = candle_records.accepted_candles(checked)
        incoming = incoming.unionByName(source_df, allowMissingColumns=True)
    stored = table.read_span_of(incoming).select(
        *table.schema.names, F.lit(True).alias("is_held")
    )

    def resolve_value(name: str) -> Column:
        request_value = F.when(
            F.max("request_id").isNotNull(), F.max_by(name, "request_id")
        )
        return request_value.otherwise(F.max_by(name, "base_id")).alias(name)

    def is_up_to_date(lineage_col: str) -> Column:
        return F.max(lineage_col).eqNullSafe(
            F.max(F.when(F.col("is_held"), F.col(lineage_col)))
        )

    merged = (
        incoming.unionByName(stored, allowMissingColumns=True)
        .groupBy(*CANDLE_KEY)
        .agg(
            *map(resolve_value, VALUE_COLUMNS),
            *[
                F.max(lineage_col).alias(lineage_col)
                for lineage_col in _LINEAGE_COLUMNS
            ],
            all_of(map(is_up_to_date, _LINEAGE_COLUMNS)).alias("is_unchanged"),
        )
    )
    table.upsert(merged.filter("NOT is_unchanged"))


def read_merged(table: PartitionedTable) -> DataFrame:
    """Read a `merged_table`, labeling each candle with its merge action."""
    action = (
        F.when(F.col("request_id").isNull(), "kept")
        .when(F.col("base_id").isNull(), "inserted")
        .otherwise("updated")
    )
    return table.read().select(*CANDLE.names, action.alias("action"))


def compact(candles: DataFrame, path: str) -> PartitionedTable:
    """Deduplicate append-only `candles` by key and write them to a separate table.

    The source is not modified, so an interrupted run is safe to retry.
    """
    table = candle_table(
        candles.sparkSession,
        path,
        insert_id=LONG,
        copy_count=LONG,
        had_conflict=BOOLEAN,
    )
    table.replace_partitions(compact_candles(candles))
    return table


def refresh_hourly(
    hour_table: PartitionedTable, minute_table: PartitionedTable
) -> None:
    """Recompute only the hourly candles whose minute candles in a `merged_table` have changed.

    Each hourly row stores a digest of its minute candles' lineage, so changes are detected
    regardless of which job merged them or where a previous refresh was interrupted.
    """
    hour_table.recover()
    candles = _with_hour_and_origin(minute_table.read())
    if not hour_table.is_empty():
        digests = candles.groupBy(*_HOURLY_KEY).agg(_lineage_digest())
        stale = materialize(
            digests.join(hour_table.read(), digests.columns, "left_anti")
        )
        candidates = minute_table.read_partitions_of(
            stale.withColumnRenamed("hour_start", "window_start")
        )
        candles = _with_hour_and_origin(candidates).join(
            stale, list(_HOURLY_KEY), "left_semi"
        )
    hour_table.upsert(_aggregate_hourly(candles))


def read_hourly(hour_table: PartitionedTable) -> DataFrame:
    """Read hourly candles, excluding the empty rows stored for hours with no valid candles."""
    return hour_table.read(F.col("candle_count") > 0).drop("built_from")


def _with_hour_and_origin(candles: DataFrame) -> DataFrame:
    lineage_hash = F.xxhash64("window_start", *_LINEAGE_COLUMNS, F.isnull("request_id"))
    return candles.withColumns(
        {"hour_start": bucket_start(start_ms(), HOUR_MS), "origin": lineage_hash}
    )


def _lineage_digest() -> Column:
    return F.bit_xor("origin").alias("built_from")


def _aggregate_hourly(candles: DataFrame) -> DataFrame:
    input_cols = ("window_start", *OHLC, "avg_price", "avg_spread", "request_id")
    return (
        candles.withColumn("is_sound", is_valid_candle())
        .withColumns(
            {name: F.when(F.col("is_sound"), F.col(name)) for name in input_cols}
        )
        .groupBy(*_HOURLY_KEY)
        .agg(
            *ohlc_rollup_aggregates(),
            F.avg("avg_price").alias("avg_price"),
            F.avg("avg_spread").alias("avg_spread"),
            F.count("window_start").alias("candle_count"),
            (F.count("request_id") > 0).alias("was_refreshed"),
            _lineage_digest(),
        )
    )
