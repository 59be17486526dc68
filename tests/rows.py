"""Builders for test input rows. All products, prices and messages are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wickline.schemas import CANDLE_PRICES, TABLES, TICK_NUMERIC_COLUMNS

# Test timestamps are given as millisecond offsets from this base time (midnight UTC).
BASE_TIME = datetime(2025, 3, 10, tzinfo=UTC)
BASE_TIME_MS = int(BASE_TIME.timestamp()) * 1000
MINUTE_MS = 60_000
ABSENT = object()


def at(offset_ms: float) -> datetime:
    return BASE_TIME + timedelta(milliseconds=offset_ms)


def naive_datetime(offset_ms: float) -> datetime:
    return at(offset_ms).replace(tzinfo=None)


def make_tick(
    offset_ms: int, price: float = 10.0, product: str | None = "AAA-USD", **overrides
) -> dict:
    defaults = {
        "event_ms": BASE_TIME_MS + offset_ms,
        "tick_type": "update",
        "product_id": product,
        "price": float(price),
        "volume_24h": 100.0,
        "low_24h": 8.0,
        "high_24h": 16.0,
        "price_per_chg_24h": -1.5,
        "best_ask": 10.25,
        "best_bid": 9.75,
        "arrived_at": at(offset_ms),
    }
    return defaults | overrides


def make_quote(offset_ms: int, spread_bps: float, product: str = "AAA-USD") -> dict:
    half_spread = spread_bps / 200
    return make_tick(
        offset_ms,
        100.0,
        product,
        best_ask=100 + half_spread,
        best_bid=100 - half_spread,
    )


def numbered(rows: Iterable[dict], column: str, first: int = 0) -> list[dict]:
    return [{column: first + index} | row for index, row in enumerate(rows)]


def payload(tick: dict, **overrides) -> str:
    metadata = {
        "timestamp": tick["event_ms"],
        "type": tick["tick_type"],
        "product_id": tick["product_id"],
    }
    return json.dumps(
        _drop_absent_fields(
            metadata | {name: tick[name] for name in TICK_NUMERIC_COLUMNS} | overrides
        )
    )


def make_log_records(
    items: Iterable[dict | str | None], first: int = 0, partition: int = 0
) -> list[dict]:
    """Build log records with consecutive offsets in one partition from ticks or raw payloads."""
    records = [
        (
            {"appended_at": item["arrived_at"], "payload": payload(item)}
            if isinstance(item, dict)
            else {"appended_at": BASE_TIME, "payload": item}
        )
        for item in items
    ]
    return [
        row | {"log_partition": partition}
        for row in numbered(records, "log_offset", first)
    ]


def make_ticker(**overrides) -> dict:
    defaults = {
        "product_id": "AAA-USD",
        "price": "10",
        "volume_24_h": "100",
        "low_24_h": "8",
        "high_24_h": "16",
        "price_percent_chg_24_h": "-1.5",
        "best_ask": "10.25",
        "best_bid": "9.75",
    }
    return _drop_absent_fields(defaults | overrides)


def make_event(*tickers, **overrides) -> dict:
    return _drop_absent_fields({"type": "update", "tickers": list(tickers)} | overrides)


def make_message(*tickers, **overrides) -> str:
    defaults = {
        "channel": "ticker",
        "timestamp": "2025-03-10T00:00:01.123999999Z",
        "events": [make_event(*(tickers or [make_ticker()]))],
    }
    return json.dumps(_drop_absent_fields(defaults | overrides))


def make_feed_rows(raw_messages: Iterable[str | None], first: int = 0) -> list[dict]:
    rows = [
        {"connection_id": 1, "received_at": BASE_TIME, "raw_message": message}
        for message in raw_messages
    ]
    return numbered(rows, "message_id", first)


def product(product_id, **overrides) -> dict:
    defaults = {
        "product_id": product_id,
        "quote_currency_id": "USD",
        "status": "online",
    }
    return _drop_absent_fields(defaults | overrides)


def make_catalog_page(offset_ms: int, *products, **overrides) -> dict:
    body = json.dumps({"products": list(products)})
    return {
        "fetched_at": at(offset_ms),
        "http_status": 200,
        "payload": body,
    } | overrides


def make_candle(
    minute: int, close: float = 10.0, product: str = "AAA-USD", **overrides
) -> dict:
    defaults = {
        "product_id": product,
        "window_start": at(minute * MINUTE_MS),
        "window_end": at((minute + 1) * MINUTE_MS),
        **dict.fromkeys(CANDLE_PRICES, float(close)),
        "avg_volume": 100.0,
        "avg_spread": 0.5,
        "ind_vlty": 0.25,
        "high_24h": 16.0,
        "low_24h": 8.0,
        "inserted_at": at((minute + 1) * MINUTE_MS + 6000),
    }
    return defaults | overrides


def make_insert_request(
    minute: int, close: float = 10.0, product: str = "AAA-USD", **overrides
) -> dict:
    candle = make_candle(minute, close, product)
    window_bounds = {
        name: candle[name].isoformat() for name in ("window_start", "window_end")
    }
    return candle | window_bounds | {"sent_at": BASE_TIME} | overrides


def create_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of `table_name`. The first column defaults to the row index."""
    schema = to_arrow_schema(TABLES[table_name])
    return pa.Table.from_pylist(numbered(rows, schema.names[0]), schema)


def create_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table_name, rows)).repartition(3)


def write_table(data_dir: str | Path, table_name: str, rows: Iterable[dict]) -> None:
    """Atomically append a Parquet file to `table_name` in `data_dir`, as a collector would."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    target_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(create_arrow_table(table_name, rows), table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(target_path)


def _drop_absent_fields(fields: dict) -> dict:
    return {key: value for key, value in fields.items() if value is not ABSENT}
