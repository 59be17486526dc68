"""Encode, validate and decode the tick log's JSON payloads, and compute per-tick indicators.

A product's ticks are ordered by `event_ms`, with ties broken by `seq`, their position in the
source. `seq` can be any orderable type: the archive uses a row number and the log uses a struct.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions import market, strict_json
from wickline.functions.logic import with_pushdown_barrier, let
from wickline.functions.timestamps import SECOND_MS, bucket_start
from wickline.operators.series import Series
from wickline.schemas import TICK, TICK_NUMERIC_COLUMNS, TICK_PAYLOAD
from wickline.session import configure_session

TICK_ORDER = ("event_ms", "seq")
VALID = "valid"
# Allowed lateness: how far a tick may lag the latest event time before its window closes without it.
ALLOWED_DISORDER_MS = 5000
# Numeric tick columns, in the tick table's column order.
TICK_TABLE_NUMBERS = (
    "price",
    "low_24h",
    "high_24h",
    "price_per_chg_24h",
    "volume_24h",
    "best_ask",
    "best_bid",
)

_PAYLOAD_KEYS = dict(zip(TICK.names, TICK_PAYLOAD.names))
_TIMESTAMP_DIGITS = 13


def encode_payload() -> Column:
    """Serialize a tick as single-line JSON with exactly the ten keys of the payload schema."""
    return F.to_json(
        F.struct(*[F.col(name).alias(key) for name, key in _PAYLOAD_KEYS.items()])
    )


def payload_fields(payload: Column | str = "payload") -> Column:
    """Parse a known-valid payload into the ten tick columns; all are null for a null payload."""
    return F.inline(F.array(F.from_json(payload, TICK_PAYLOAD))).alias(*TICK.names)


def validate_records(records: DataFrame, strict: bool = False) -> DataFrame:
    """Add a validation `status` to each log record.

    The status is the first match among undecodable, wrong_keys, bad_value, non_positive and valid.
    With `strict`, an invalid record fails the job with an error reporting its partition and offset.
    """
    configure_session(records.sparkSession)
    payload = F.col("payload")
    error = _payload_error(payload)
    if strict:
        location = F.format_string(
            " record at partition %d, offset %d", "log_partition", "log_offset"
        )
        error = let(
            error, lambda code: F.assert_true(code.isNull(), F.concat(code, location))
        )
    status = F.when(payload.rlike(_canonical_payload_pattern()), VALID).otherwise(
        F.coalesce(error, F.lit(VALID))
    )
    return records.select("*", with_pushdown_barrier(status.alias("status")))


def flag_ahead_of_arrival(validated: DataFrame, max_ahead_ms: int) -> DataFrame:
    """Flag valid ticks timestamped more than `max_ahead_ms` after arrival as `ahead_of_arrival`.

    A stream's watermark follows the maximum event time seen, so a single tick from a skewed clock
    would make all subsequent ticks late.
    """
    tick_ms = F.from_json("payload", "timestamp long")["timestamp"]
    is_ahead = (F.col("status") == VALID) & (
        tick_ms - F.unix_millis("appended_at") > max_ahead_ms
    )
    status = F.when(is_ahead, "ahead_of_arrival").otherwise(F.col("status"))
    return validated.withColumn("status", status)


def decode(records: DataFrame, strict: bool = False) -> DataFrame:
    """Add `status` and the ten tick columns, which are null for invalid log records."""
    valid_payload = F.when(F.col("status") == VALID, F.col("payload"))
    return validate_records(records, strict).select("*", payload_fields(valid_payload))


def log_ticks(records: DataFrame) -> DataFrame:
    """Validate log records and return the valid ticks, with their log position as `seq`."""
    return extract_valid_ticks(validate_records(records))


def extract_valid_ticks(validated: DataFrame) -> DataFrame:
    """Parse ticks from the records whose `status` is valid."""
    valid_records = validated.filter(F.col("status") == VALID)
    return valid_records.select("*", log_position(), payload_fields()).drop(
        "status", "payload"
    )


def log_position() -> Column:
    """Build a record's `seq` struct from its log offset and partition."""
    return F.struct("log_offset", "log_partition").alias("seq")


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Filter typed ticks, such as the archive's, to those valid for computing metrics."""
    return ticks.filter(market.is_valid_tick())


def tick_series(ticks: DataFrame, *columns: Column | str) -> Series:
    """Build an ordered series of valid ticks per product, pruned to `columns` before shuffling."""
    series = Series.by_size(ticks, ["product_id"], TICK_ORDER)
    return series.narrowed(market.is_valid_tick(), *columns)


def tick_table_rows(ticks: DataFrame) -> DataFrame:
    """Project log ticks to the tick table schema, adding the spread and two range indicators."""
    return ticks.select(
        "log_partition",
        "log_offset",
        "product_id",
        bucket_start(F.col("event_ms"), SECOND_MS).alias("tick_time"),
        *TICK_TABLE_NUMBERS,
        F.bround(market.spread(), 8).alias("spread"),
        market.range_width().alias("day_vlty"),
        market.range_position("price").alias("ind_vlty"),
    )


def _canonical_payload_pattern() -> str:
    """Build a regex for valid payloads in the producers' format: ordered keys, no string escapes.

    Nearly all records match this fast path and skip the much slower full validation.
    """
    string_pattern = r'"[^"\\\x00-\x1f]*+"'
    field_patterns = {
        "timestamp": rf"[1-9]\d{{0,{_TIMESTAMP_DIGITS - 1}}}+",
        "type": string_pattern,
        "product_id": string_pattern,
        **{name: market.flawless_number_pattern(name) for name in TICK_NUMERIC_COLUMNS},
    }
    return (
        r"^\{"
        + ", ?+".join(f'"{key}": ?+{value}' for key, value in field_patterns.items())
        + r"\}\z"
    )


def _payload_error(payload: Column) -> Column:
    """Return the error code for a payload with any JSON formatting, or null if it is valid."""
    normalized_json = strict_json.rewrite_negative_zero(
        strict_json.rewrite_non_finite(payload)
    )

    def validate_fields(fields: Column) -> Column:
        numbers = F.transform(
            F.lit(list(TICK_NUMERIC_COLUMNS)), lambda name: fields[name]
        )
        has_valid_types = (
            F.forall(numbers, strict_json.is_number)
            & F.forall(
                F.array(fields["type"], fields["product_id"]), strict_json.is_text
            )
            & strict_json.is_unsigned(fields["timestamp"], _TIMESTAMP_DIGITS)
        )
        has_expected_keys = F.sort_array(F.map_keys(fields)) == F.lit(
            sorted(TICK_PAYLOAD.names)
        )
        return (
            F.when(fields.isNull(), "undecodable")
            .when(~has_expected_keys, "wrong_keys")
            .when(~has_valid_types, "bad_value")
            .otherwise(
                market.numeric_error_reason(
                    numbers.try_cast("array<double>"), "bad_value"
                )
            )
        )

    return let(strict_json.members(strict_json.parse(normalized_json)), validate_fields)
