"""Dashboard queries and lookups.

Queries read candles from `data_dir` or from another candle `table`, such as the streaming output.
Where they filter by product and time range `[start, end)`, an omitted filter matches all rows.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.timestamps import HOUR_MS, bucket_start
from wickline.operators import dashboard
from wickline.plans import LEADER
from wickline.plans.candles import stream_ohlcv
from wickline.sinks.candle_table import merge_candles, merged_table
from wickline.sources import tables
from wickline.storage import new_workspace_path

LOOKUP_START = datetime(2025, 3, 3, 23, 58, tzinfo=UTC)
LOOKUP_END = datetime(2025, 3, 4, 15, 3, tzinfo=UTC)
PAGE_START = datetime(2025, 3, 9, 23, 57, tzinfo=UTC)
PAGE_END = datetime(2025, 3, 10, 1, 3, tzinfo=UTC)


def dashboard_top_five(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Rank the top five products by mean spread, mean price and mean range position."""
    return dashboard.top_products(
        _read_candles(spark, data_dir, table, None, start, end)
    )


def dashboard_metric_series(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    product_id: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return each product's mean price, spread and range position by minute, hour and day."""
    return dashboard.metric_series(
        _read_candles(spark, data_dir, table, product_id, start, end)
    )


def dashboard_ohlc_series(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    product_id: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return each product's OHLC series at four time granularities."""
    return dashboard.ohlc_series(
        _read_candles(spark, data_dir, table, product_id, start, end)
    )


def hourly_leaderboard(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Rank the top five products per hour and include their rank in the previous hour."""
    return dashboard.hourly_leaders(_read_candles(spark, data_dir, table))


def candles_by_product_and_time(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    product_id: str = LEADER,
    start: datetime = LOOKUP_START,
    end: datetime = LOOKUP_END,
) -> DataFrame:
    """Look up one product's candles over a time range, using hourly partition pruning.

    If the source is not partitioned by hour, read from a partitioned copy in `work_dir`. Each
    lookup refreshes the partitions it needs in that copy.
    """
    path = tables.table_path(data_dir, "candles")
    if not tables.is_partitioned_by_hour(spark, path):
        lower_bound = bucket_start(F.unix_millis(F.lit(start)), HOUR_MS)
        upper_bound = bucket_start(
            F.unix_millis(F.lit(end - end.resolution)) + HOUR_MS, HOUR_MS
        )
        in_range = (F.col("window_start") >= lower_bound) & (
            F.col("window_start") < upper_bound
        )
        partitioned_table = merged_table(
            spark, f"{work_dir or new_workspace_path(spark, 'lookup')}/current_candles"
        )
        merge_candles(
            partitioned_table,
            base=tables.read_with_table_schema(spark, path, "candles").filter(in_range),
        )
        path = partitioned_table.path
    return tables.read_candle_table(spark, path, product_id, start, end)


def stream_to_product_charts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    product_id: str = LEADER,
    start: datetime = PAGE_START,
    end: datetime = PAGE_END,
) -> DataFrame:
    """Stream the log into candles; return a 5-minute overview and a filtered 1-minute series."""
    work_dir = work_dir or new_workspace_path(spark, "charts")
    stream_ohlcv(spark, data_dir, work_dir)
    overview_df = tables.read_chart(spark, f"{work_dir}/candles", 5)
    selected_df = tables.read_chart(
        spark, f"{work_dir}/candles", 1, product_id, start, end
    )
    return overview_df.select(F.lit("all").alias("request_name"), "*").union(
        selected_df.select(F.lit("selected"), "*")
    )


def _read_candles(
    spark: SparkSession, data_dir: str, table: str | None, *selection
) -> DataFrame:
    path = table or tables.table_path(data_dir, "candles")
    return tables.read_candle_table(spark, path, *selection)
