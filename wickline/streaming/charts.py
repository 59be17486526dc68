"""Time series for the live charts, appended as their windows close."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions import market
from wickline.operators.candles import finalize_candles
from wickline.operators.dashboard import TOP_K
from wickline.operators.ranking import top_k
from wickline.schemas import (
    CANDLE_KEY,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from wickline.sinks.partitioned import PartitionedTable, partition_by_hour
from wickline.sources.logs import TickLogSource
from wickline.storage import cached
from wickline.streaming.job import StreamJob
from wickline.streaming.minutes import MinuteStream

_SLIDING_METRICS = build_schema(
    product_id=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    tick_count=LONG,
    **dict.fromkeys(
        ("avg_price", "avg_spread", "price_high", "price_low", "price_stddev"), DOUBLE
    ),
)
_WIDEST_SPREADS = build_schema(
    window_start=TIMESTAMP,
    rank_no=INT,
    product_id=STRING,
    avg_spread=DOUBLE,
    spread_bps=DOUBLE,
    tick_count=LONG,
)
_RELATIVE_STRENGTH = build_schema(
    product_id=STRING,
    window_start=TIMESTAMP,
    move_bps=DOUBLE,
    leader_bps=DOUBLE,
    excess_bps=DOUBLE,
)


def sliding_metrics_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, _SLIDING_METRICS, CANDLE_KEY, partition_by_hour("window_start")
    )


def sliding_metrics_job(
    source: TickLogSource,
    table: PartitionedTable,
    checkpoint: str,
    width_minutes: int = 5,
) -> StreamJob:
    """Append price and spread statistics per product over windows that slide by one minute.

    Ticks are pre-aggregated once, so only partial candles are replicated to overlapping windows.
    """
    moments = F.struct(
        F.count("*").alias("n"),
        F.avg("price").alias("mean"),
        F.var_pop("price").alias("variance"),
    )
    stream = MinuteStream(
        table.spark,
        source,
        checkpoint,
        "sliding_metrics",
        extra=[moments.alias("moments")],
    )

    def add_squared_deviations(acc: Column, partial: Column) -> Column:
        return acc + partial["n"] * (
            partial["variance"] + (partial["mean"] - F.col("avg_price")) ** 2
        )

    tick_count = F.sum("tick_count")
    sum_of_squares = F.aggregate("parts", F.lit(0.0), add_squared_deviations)
    sum_of_squares = F.when(
        F.col("price_high") > F.col("price_low"), sum_of_squares
    ).otherwise(0.0)
    metrics_df = (
        stream.partials()
        .groupBy(
            "product_id", F.window("event_time", f"{width_minutes} minutes", "1 minute")
        )
        .agg(
            tick_count.alias("tick_count"),
            (F.sum("total_price") / tick_count).alias("avg_price"),
            (F.sum("total_spread") / tick_count).alias("avg_spread"),
            F.max("price_high").alias("price_high"),
            F.min("price_low").alias("price_low"),
            F.collect_list("moments").alias("parts"),
        )
        .withColumn(
            "price_stddev",
            F.sqrt(F.try_divide(sum_of_squares, F.col("tick_count") - 1)),
        )
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
    )
    return stream.job(metrics_df.drop("parts"), table.append_new)


def widest_spreads_table(spark: SparkSession, path: str) -> PartitionedTable:
    key_columns = ["window_start", "rank_no"]
    return PartitionedTable(
        spark, path, _WIDEST_SPREADS, key_columns, partition_by_hour("window_start")
    )


def widest_spreads_job(
    source: TickLogSource, table: PartitionedTable, checkpoint: str, k: int = TOP_K
) -> StreamJob:
    """Append the top `k` products by mean spread relative to price for each closed minute."""
    stream = MinuteStream(table.spark, source, checkpoint, "widest_spreads")
    spreads_df = finalize_candles(stream.closing_minutes(), "tick_count").select(
        *CANDLE_KEY,
        "avg_spread",
        market.candle_spread_bps().alias("spread_bps"),
        "tick_count",
    )

    def rank_by_spread(batch_df: DataFrame) -> DataFrame:
        return top_k(
            batch_df, ["window_start"], [F.desc("spread_bps"), "product_id"], k
        )

    return stream.job(
        spreads_df, lambda batch_df: table.append_new(rank_by_spread(batch_df))
    )


def relative_strength_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, _RELATIVE_STRENGTH, CANDLE_KEY, partition_by_hour("window_start")
    )


def relative_strength_job(
    source: TickLogSource, table: PartitionedTable, checkpoint: str, leader: str
) -> StreamJob:
    """Compare every other product's return with that of `leader` for each closed minute.

    A minute closes for all products in the same micro-batch, so no stream-stream join is needed.
    """

    def append_excess_returns(batch_df: DataFrame) -> None:
        is_leader = F.col("product_id") == leader
        leader_df = batch_df.filter(is_leader).select(
            "window_start", F.col("move_bps").alias("leader_bps")
        )
        with cached(batch_df):
            table.append_new(
                batch_df.filter(~is_leader)
                .join(leader_df, "window_start", "left")
                .withColumn("excess_bps", F.col("move_bps") - F.col("leader_bps"))
            )

    move_bps = market.change_bps(F.col("price_close"), F.col("price_open")).alias(
        "move_bps"
    )
    stream = MinuteStream(table.spark, source, checkpoint, "relative_strength")
    return stream.job(
        stream.closing_minutes().select(*CANDLE_KEY, move_bps), append_excess_returns
    )
