"""Approximate distinct counts of products and price levels, rolled up from hourly HLL sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from wickline.functions.timestamps import DAY_MS, HOUR_MS, bucket_start
from wickline.operators.ticks import filter_valid_ticks
from wickline.schemas import LONG, TIMESTAMP, build_schema
from wickline.sinks.partitioned import PartitionedTable, partition_by_day

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_SUMMARY_SCHEMA = build_schema(
    hour_start=TIMESTAMP, ticks=LONG, products=BinaryType(), levels=BinaryType()
)


def summary_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, _SUMMARY_SCHEMA, ["hour_start"], partition_by_day("hour_start")
    )


def hourly_summaries(ticks: DataFrame) -> DataFrame:
    """Compute hourly tick counts and HyperLogLog sketches of products and price levels."""
    by_hour = filter_valid_ticks(ticks).groupBy(
        bucket_start(F.col("event_ms"), HOUR_MS).alias("hour_start")
    )
    return by_hour.agg(
        F.count("*").alias("ticks"),
        F.hll_sketch_agg(F.xxhash64("product_id"), _HLL_LG_CONFIG_K).alias("products"),
        F.hll_sketch_agg(F.xxhash64("product_id", "price"), _HLL_LG_CONFIG_K).alias(
            "levels"
        ),
    )


def activity_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up the summaries into hourly, daily and all-time estimates without rescanning ticks."""
    start_by_grain = {
        "hour": F.col("hour_start"),
        "day": bucket_start(F.unix_millis("hour_start"), DAY_MS),
        "all": F.lit(None).cast("timestamp"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in start_by_grain.items()
    ]
    return (
        summaries.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("ticks").alias("tick_count"),
            F.hll_sketch_estimate(F.hll_union_agg("products")).alias("product_count"),
            F.hll_sketch_estimate(F.hll_union_agg("levels")).alias("level_count"),
        )
    )
