"""UTC bucketing and ISO 8601 conversion, using epoch arithmetic to ignore the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_DATE_TIME = r"(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_FRACTION = r"(?:\.\d+)"
_ZONE = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"

# Regex patterns for the accepted ISO 8601 formats.
ISO_ANY = f"{_DATE_TIME}{_FRACTION}?{_ZONE}?"
ISO_WITHOUT_ZONE = f"{_DATE_TIME}{_FRACTION}?"
ISO_WHOLE_SECONDS_WITH_ZONE = f"{_DATE_TIME}{_ZONE}"


def floor_to(value: Column, step: Column | int) -> Column:
    """Round the integer `value` down to a multiple of `step`."""
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column, step: Column | int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", floor_to(value, step), F.lit(step))


def bucket_start(epoch_ms: Column, step_ms: Column | int) -> Column:
    """Return the start timestamp of the epoch-aligned bucket containing `epoch_ms`."""
    return F.timestamp_millis(floor_to(epoch_ms, step_ms))


def utc_date(epoch_ms: Column) -> Column:
    return F.date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int"))


def utc_hour_of_day(epoch_ms: Column) -> Column:
    return _clock_field(epoch_ms, HOUR_MS, DAY_MS)


def date_label(epoch_ms: Column) -> Column:
    """Format the UTC date as `2025-03-06`."""
    return utc_date(epoch_ms).cast("string")


def hour_label(epoch_ms: Column) -> Column:
    """Format the UTC hour as `2025-03-06-14`, which sorts chronologically and is path-safe."""
    return F.concat(
        date_label(epoch_ms), F.lit("-"), _pad_two_digits(utc_hour_of_day(epoch_ms))
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp with second precision, as `2025-03-06T14:05:00+00:00`."""
    epoch_ms = F.unix_millis(timestamp)
    units = ((HOUR_MS, DAY_MS), (MINUTE_MS, HOUR_MS), (SECOND_MS, MINUTE_MS))
    time_part = F.concat_ws(
        ":", *[_pad_two_digits(_clock_field(epoch_ms, *unit)) for unit in units]
    )
    return F.concat(date_label(epoch_ms), F.lit("T"), time_part, F.lit("+00:00"))


def iso_to_epoch_ms(text: Column, pattern: str = ISO_ANY) -> Column:
    """Parse ISO 8601 text, truncating to epoch milliseconds. The time zone defaults to UTC.

    Return null unless the text matches `pattern` and is a valid date. A plain cast would also
    accept strings such as `2025`, and would reject offsets beyond 18 hours.
    """
    wall_clock = F.concat(F.substring(text, 1, 19), F.lit("Z")).try_cast("timestamp")
    millis = F.rpad(F.regexp_extract(text, r"\.(\d{1,3})", 1), 3, "0").cast("long")
    offset_sign = F.substring(text, -6, 1)
    offset_ms = (
        F.substring(text, -5, 2).cast("long") * HOUR_MS
        + F.substring(text, -2, 2).cast("long") * MINUTE_MS
    )
    to_utc = (
        F.when(offset_sign == "+", -offset_ms)
        .when(offset_sign == "-", offset_ms)
        .otherwise(0)
    )
    return F.when(
        text.rlike(rf"\A{pattern}\z"), F.unix_millis(wall_clock) + millis + to_utc
    )


def _clock_field(epoch_ms: Column, unit_ms: int, period_ms: int) -> Column:
    return floor_div(F.pmod(epoch_ms, F.lit(period_ms)), unit_ms).cast("int")


def _pad_two_digits(number: Column) -> Column:
    return F.lpad(number.cast("string"), 2, "0")
