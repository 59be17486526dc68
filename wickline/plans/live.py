"""Live dashboards, charts and alerts. Each plan streams the tick log to a table and returns it."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wickline.plans import LEADER
from wickline.sinks.partitioned import PartitionedTable
from wickline.sources.logs import TickLogSource
from wickline.storage import new_workspace_path
from wickline.streaming import boards, candles, charts, sessions, spread_alerts
from wickline.streaming.job import StreamJob


class LiveTable(NamedTuple):
    """Factories for a sink table and the checkpointed streaming job that writes to it."""

    open: Callable[[SparkSession, str], PartitionedTable]
    job: Callable[..., StreamJob]


LIVE_TABLES = {
    "multi_grain_candles": LiveTable(
        candles.multi_grain_table, candles.multi_grain_job
    ),
    "revised_candles": LiveTable(candles.revision_table, candles.revision_job),
    "feed_health": LiveTable(boards.health_table, boards.feed_health_job),
    "latest_quotes": LiveTable(boards.quote_board, boards.latest_quotes_job),
    "sliding_metrics": LiveTable(
        charts.sliding_metrics_table, charts.sliding_metrics_job
    ),
    "widest_spreads": LiveTable(charts.widest_spreads_table, charts.widest_spreads_job),
    "relative_strength": LiveTable(
        charts.relative_strength_table,
        partial(charts.relative_strength_job, leader=LEADER),
    ),
    "spread_alerts": LiveTable(
        spread_alerts.alert_table, spread_alerts.spread_alerts_job
    ),
    "stale_products": LiveTable(
        sessions.stale_alert_table, sessions.stale_products_job
    ),
    "trading_bursts": LiveTable(sessions.burst_table, sessions.trading_bursts_job),
}


def stream_multi_grain_candles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build finalized 1-, 5- and 15-minute candles in a single job."""
    return _run_live_table("multi_grain_candles", spark, data_dir, work_dir)


def stream_feed_health(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track the log's throughput, bad records and lag per minute."""
    return _run_live_table("feed_health", spark, data_dir, work_dir)


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each product's latest price, quote and range position."""
    return _run_live_table("latest_quotes", spark, data_dir, work_dir)


def stream_sliding_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Average price and spread over five-minute windows that slide every minute."""
    return _run_live_table("sliding_metrics", spark, data_dir, work_dir)


def stream_widest_spreads(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rank the five widest relative spreads in each finalized one-minute window."""
    return _run_live_table("widest_spreads", spark, data_dir, work_dir)


def stream_relative_strength(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    leader: str = LEADER,
) -> DataFrame:
    """Compare each product's return against the benchmark `leader` for each finalized minute."""
    return _run_live_table(
        "relative_strength", spark, data_dir, work_dir, leader=leader
    )


def stream_spread_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each spread-widening episode once the product's spread has recovered."""
    return _run_live_table("spread_alerts", spark, data_dir, work_dir)


def stream_stale_products(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a product has had no ticks for more than two minutes."""
    return _run_live_table("stale_products", spark, data_dir, work_dir)


def stream_trading_bursts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each product's ticks into bursts separated by inactivity gaps."""
    return _run_live_table("trading_bursts", spark, data_dir, work_dir)


def _run_live_table(
    name: str, spark: SparkSession, data_dir: str, work_dir: str | None, **options: str
) -> DataFrame:
    work_dir = work_dir or new_workspace_path(spark, "live")
    spec = LIVE_TABLES[name]
    table = spec.open(spark, f"{work_dir}/{name}")
    spec.job(
        TickLogSource.within(data_dir), table, f"{work_dir}/checkpoint", **options
    ).drain()
    return table.read()
