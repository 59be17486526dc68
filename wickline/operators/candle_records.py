"""Serialize candles to records with ISO 8601 window bounds, and validate insert requests."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.logic import is_finite
from wickline.functions.timestamps import (
    HOUR_MS,
    ISO_WHOLE_SECONDS_WITH_ZONE,
    floor_div,
    format_iso_timestamp,
    iso_to_epoch_ms,
)
from wickline.operators.candles import start_ms
from wickline.operators.series import Series
from wickline.schemas import (
    CANDLE,
    CANDLE_INSERTS,
    CANDLE_MEASURES,
    REQUIRED_CANDLE_COLUMNS,
)

ACCEPTED = "accepted"

_WINDOW_BOUNDS = ("window_start", "window_end")


def to_records(candles: DataFrame) -> DataFrame:
    """Select the 13 candle columns, formatting the window bounds as UTC strings."""
    return _with_text_bounds(candles.select(*CANDLE.names))


def to_requests(candles: DataFrame, first_request_id: int) -> DataFrame:
    """Convert candles to insert requests with consecutive IDs starting at `first_request_id`."""
    with_start_ms = candles.withColumn("start_ms", start_ms())
    hour = floor_div(F.col("start_ms"), HOUR_MS)
    numbered = (
        Series.by_size(with_start_ms, [], ["start_ms", "product_id"], hour)
        .numbered("position")
        .rows
    )
    return (
        _with_text_bounds(numbered)
        .withColumn("request_id", F.col("position") + (first_request_id - 1))
        .withColumn("sent_at", F.current_timestamp())
        .select(*CANDLE_INSERTS.names)
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate and validate requests, adding a `status` and, if rejected, the first `bad_column`."""

    def find_first_invalid(
        columns: Sequence[str], is_invalid: Callable[[Column], Column]
    ) -> Column:
        return F.coalesce(*[F.when(is_invalid(F.col(name)), name) for name in columns])

    rules = {
        "missing_field": find_first_invalid(REQUIRED_CANDLE_COLUMNS, F.isnull),
        "bad_timestamp": find_first_invalid(
            _WINDOW_BOUNDS, lambda text: _parse_timestamp(text).isNull()
        ),
        "bad_number": find_first_invalid(
            CANDLE_MEASURES, lambda value: ~is_finite(value)
        ),
    }
    violations = [F.when(F.col(rule).isNotNull(), rule) for rule in rules]
    return (
        requests.dropDuplicates(["request_id"])
        .withColumns(rules)
        .select(
            *requests.columns,
            F.coalesce(*violations, F.lit(ACCEPTED)).alias("status"),
            F.coalesce(*rules).alias("bad_column"),
        )
    )


def accepted_candles(validated: DataFrame) -> DataFrame:
    """Return the accepted requests as typed candles, with their `request_id`."""
    return (
        validated.filter(F.col("status") == ACCEPTED)
        .withColumns({name: _parse_timestamp(F.col(name)) for name in _WINDOW_BOUNDS})
        .select(*CANDLE.names, "request_id")
    )


def rejected_requests(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("status") != ACCEPTED)


def request_statuses(validated: DataFrame) -> DataFrame:
    """Return each request's status, with the parsed `window_start` for accepted requests."""
    window_start = F.when(
        F.col("status") == ACCEPTED, _parse_timestamp(F.col("window_start"))
    )
    return validated.select(
        "request_id", "status", "bad_column", window_start.alias("window_start")
    )


def _with_text_bounds(candles: DataFrame) -> DataFrame:
    return candles.withColumns(
        {name: format_iso_timestamp(F.col(name)) for name in _WINDOW_BOUNDS}
    )


def _parse_timestamp(text: Column) -> Column:
    return F.timestamp_millis(iso_to_epoch_ms(text, ISO_WHOLE_SECONDS_WITH_ZONE))
