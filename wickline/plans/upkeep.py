"""Candle table maintenance jobs: inserts, upserts, compaction, repair and export."""

import time

from pyspark.sql import DataFrame, SparkSession

from wickline.monitoring import lateness, reconciliation
from wickline.operators import candle_records
from wickline.schemas import LONG
from wickline.sinks import candle_table as tables
from wickline.sinks.folders import write_once
from wickline.sinks.logs import export_candles, read_candle_export
from wickline.sources.tables import (
    read_archived_ticks,
    read_with_table_schema,
    read_current_candles,
    read_logged_ticks,
    read_table,
    table_path,
)
from wickline.storage import materialize, new_workspace_path


def candle_insert_check(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append candle records that pass schema validation and return each request's status."""
    work_dir = work_dir or new_workspace_path(spark, "upkeep")
    validated_df = _read_validated_requests(spark, data_dir, work_dir, strict)
    table = tables.candle_table(spark, f"{work_dir}/inserted_candles")
    table.keyed_also_by(request_id=LONG).append_new(
        candle_records.accepted_candles(validated_df)
    )
    return candle_records.request_statuses(validated_df)


def candle_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert accepted candle records and return the table with each row's merge outcome."""
    work_dir = work_dir or new_workspace_path(spark, "upkeep")
    table = tables.merged_table(spark, f"{work_dir}/candles")
    base_df = read_table(spark, data_dir, "candles")
    tables.merge_candles(
        table, base_df, _read_validated_requests(spark, data_dir, work_dir)
    )
    return tables.read_merged(table)


def hourly_rollup_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert candle records, refresh the affected hourly rollups and return all hourly candles."""
    work_dir = work_dir or new_workspace_path(spark, "upkeep")
    minute_table = tables.merged_table(spark, f"{work_dir}/candles")
    hourly_table = tables.hourly_table(spark, f"{work_dir}/hourly_candles")
    tables.merge_candles(minute_table, base=read_table(spark, data_dir, "candles"))
    tables.refresh_hourly(hourly_table, minute_table)
    tables.merge_candles(
        minute_table, checked=_read_validated_requests(spark, data_dir, work_dir)
    )
    tables.refresh_hourly(hourly_table, minute_table)
    return tables.read_hourly(hourly_table)


def candle_compaction(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Deduplicate append-only candles by product and minute, flagging conflicting duplicates."""
    work_dir = work_dir or new_workspace_path(spark, "upkeep")
    stored_df = read_with_table_schema(
        spark, table or table_path(data_dir, "candles"), "candles"
    )
    return tables.compact(stored_df, f"{work_dir}/compacted_candles").read()


def candle_reconcile(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reconcile stored candles against the tick archive and write missing candles for backfill."""
    work_dir = work_dir or new_workspace_path(spark, "upkeep")
    stored_df = read_current_candles(spark, data_dir)
    ticks_df = read_archived_ticks(spark, data_dir)
    comparison_df = materialize(reconciliation.compare_with_ticks(stored_df, ticks_df))
    backfill_table = tables.candle_table(spark, f"{work_dir}/backfill_candles")
    backfill_table.replace_partitions(reconciliation.missing_candles(comparison_df))
    return reconciliation.select_findings(comparison_df)


def late_tick_corrections(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild candles affected by dropped late ticks and write them as upsert requests.

    Request IDs start at the current time in nanoseconds so they supersede earlier requests.
    """
    work_dir = work_dir or new_workspace_path(spark, "upkeep")
    corrected_df = materialize(
        lateness.corrected_candles(read_logged_ticks(spark, data_dir))
    )
    first_request_id = time.time_ns()
    requests_df = candle_records.to_requests(corrected_df, first_request_id)
    write_once(requests_df, f"{work_dir}/correction_requests", str(first_request_id))
    return corrected_df


def export_candle_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the current candles as JSON records for a warehouse, and read the export back."""
    work_dir = work_dir or new_workspace_path(spark, "upkeep")
    export_candles(read_current_candles(spark, data_dir), f"{work_dir}/candle_export")
    return read_candle_export(spark, f"{work_dir}/candle_export")


def _read_validated_requests(
    spark: SparkSession, data_dir: str, work_dir: str, strict: bool = False
) -> DataFrame:
    rejected_table = tables.rejected_requests_table(
        spark, f"{work_dir}/refused_requests"
    )
    return tables.validate_insert_requests(
        read_table(spark, data_dir, "candle_inserts"), rejected_table, strict
    )
