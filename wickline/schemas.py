"""Explicit schemas for all records read or written. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema by concatenating `base_schemas` and appending `fields`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def _double_fields(names: tuple[str, ...]) -> dict[str, DataType]:
    return dict.fromkeys(names, DOUBLE)


# Maps each numeric tick column to its key in the feed payload.
FEED_KEYS = {
    "price": "price",
    "volume_24h": "volume_24_h",
    "low_24h": "low_24_h",
    "high_24h": "high_24_h",
    "price_per_chg_24h": "price_percent_chg_24_h",
    "best_ask": "best_ask",
    "best_bid": "best_bid",
}
TICK_NUMERIC_COLUMNS = tuple(FEED_KEYS)
POSITIVE_TICK_COLUMNS = tuple(
    name for name in TICK_NUMERIC_COLUMNS if name != "price_per_chg_24h"
)
TICK_TYPES = ("snapshot", "update")

TICK = build_schema(
    event_ms=LONG,
    tick_type=STRING,
    product_id=STRING,
    **_double_fields(TICK_NUMERIC_COLUMNS)
)
TICK_PAYLOAD = build_schema(
    timestamp=LONG,
    type=STRING,
    product_id=STRING,
    **_double_fields(TICK_NUMERIC_COLUMNS)
)

CANDLE_KEY = ("product_id", "window_start")
# Partition column of the candle table.
HOUR_COLUMN = "window_hour"
OHLC = ("price_open", "price_close", "price_high", "price_low")
CANDLE_PRICES = (*OHLC, "avg_price")
CANDLE_MEASURES = (
    *CANDLE_PRICES,
    "avg_volume",
    "avg_spread",
    "ind_vlty",
    "high_24h",
    "low_24h",
)
CANDLE = build_schema(
    product_id=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    **_double_fields(CANDLE_MEASURES)
)
REQUIRED_CANDLE_COLUMNS = tuple(name for name in CANDLE.names if name != "ind_vlty")
# Wire format of a candle, with window bounds as ISO 8601 strings.
CANDLE_RECORD = build_schema(
    product_id=STRING,
    window_start=STRING,
    window_end=STRING,
    **_double_fields(CANDLE_MEASURES)
)

FEED_MESSAGES = build_schema(
    message_id=LONG, connection_id=LONG, received_at=TIMESTAMP, raw_message=STRING
)
CATALOG_PAGES = build_schema(
    page_id=LONG, fetched_at=TIMESTAMP, http_status=INT, payload=STRING
)
TICK_LOG = build_schema(
    log_partition=LONG, log_offset=LONG, appended_at=TIMESTAMP, payload=STRING
)
BAD_RECORD = build_schema(TICK_LOG, status=STRING)
OFFSET_COMMITS = build_schema(
    log_partition=LONG, consumer_group=STRING, next_offset=LONG, committed_at=TIMESTAMP
)
TICK_ARCHIVE = build_schema(build_schema(seq=LONG), TICK, arrived_at=TIMESTAMP)
DEAD_LETTERS = build_schema(
    letter_id=LONG, raw_message=STRING, error_text=STRING, failed_at=STRING
)
STORED_CANDLES = build_schema(
    build_schema(insert_id=LONG), CANDLE, inserted_at=TIMESTAMP
)
CANDLE_INSERTS = build_schema(
    build_schema(request_id=LONG), CANDLE_RECORD, sent_at=TIMESTAMP
)

TABLES = {
    "feed_messages": FEED_MESSAGES,
    "catalog_pages": CATALOG_PAGES,
    "tick_log": TICK_LOG,
    "offset_commits": OFFSET_COMMITS,
    "tick_archive": TICK_ARCHIVE,
    "dead_letters": DEAD_LETTERS,
    "candles": STORED_CANDLES,
    "candle_inserts": CANDLE_INSERTS,
}
