"""Validate raw feed messages and flatten them into ticks, without a shuffle.

A message is an envelope of events, each with a list of tickers. It is validated before its tickers
are exploded, so one invalid ticker rejects the whole message and none of its ticks are published.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions import strict_json
from wickline.functions.logic import with_pushdown_barrier, let
from wickline.functions.market import flawless_number_pattern, numeric_error_reason
from wickline.functions.timestamps import iso_to_epoch_ms
from wickline.schemas import FEED_KEYS, TICK, TICK_NUMERIC_COLUMNS, TICK_TYPES
from wickline.session import configure_session

TICKER_CHANNEL = "ticker"

# All rejection reasons, in validation order.
ERROR_EXPLANATIONS = {
    "malformed_json": "the message is not one valid JSON value",
    "bad_shape": "the message is not an object whose events and tickers are arrays of objects",
    "missing_field": "a required field is absent or null, or the product id is not text",
    "bad_timestamp": "the envelope's timestamp is not a real ISO 8601 time",
    "bad_type": "the event's type is neither snapshot nor update",
    "bad_number": "a numeric field is not a finite decimal number",
    "non_positive": "a price, quote or volume is not above zero",
}

_TICKER_FIELDS = ", ".join(
    ["product_id: variant", *(f"{k}: string" for k in FEED_KEYS.values())]
)
_ENVELOPE_FIELDS = (
    "channel: string, timestamp: string, "
    f"events: array<struct<type: string, tickers: array<struct<{_TICKER_FIELDS}>>>>"
)


def classify_messages(messages: DataFrame) -> DataFrame:
    """Validate each `raw_message` and add these columns:

    * `status`: accepted, ignored (another channel, or no tickers) or rejected;
    * `error_code`: the first error of a rejected message, see `ERROR_EXPLANATIONS`;
    * `event_ms`: the envelope timestamp in epoch milliseconds;
    * `tickers`: the tickers in document order, each with its own `ticker_error`.
    """
    configure_session(messages.sparkSession)
    raw_message = F.col("raw_message")
    envelope = F.col("_envelope")
    validated = (
        messages.withColumn(
            "_envelope", strict_json.parse_object(raw_message, _ENVELOPE_FIELDS)
        )
        .withColumns(
            {
                "_shape_error": _shape_error(raw_message, envelope),
                "event_ms": iso_to_epoch_ms(envelope["timestamp"]),
            }
        )
        .withColumn("tickers", _validate_tickers(envelope))
    )
    first_ticker_error = F.get(F.array_compact(F.col("tickers.ticker_error")), 0)
    error_code = F.coalesce("_shape_error", first_ticker_error)
    status = (
        F.when(error_code.isNotNull(), "rejected")
        .when(F.size("tickers") > 0, "accepted")
        .otherwise("ignored")
    )
    classification = with_pushdown_barrier(
        status.alias("status"),
        error_code.alias("error_code"),
        F.col("event_ms"),
        F.col("tickers"),
    )
    return validated.select(*messages.columns, classification)


def message_outcomes(classified: DataFrame) -> DataFrame:
    """Return the status, first error and tick count of each classified message."""
    tick_count = F.when(F.col("status") == "accepted", F.size("tickers")).otherwise(0)
    return classified.select(
        "message_id", "status", "error_code", tick_count.alias("tick_count")
    )


def explode_valid_tickers(classified: DataFrame, *columns: str) -> DataFrame:
    """Return one row per individually valid ticker, retaining the given message `columns`.

    `tick_pos` is the ticker's index in the message, `event_pos` is its event's index, and
    `ticker_pos` is its index within that event.
    """
    numeric_columns = {
        name: F.col("numbers")[i].try_cast("double")
        for i, name in enumerate(TICK_NUMERIC_COLUMNS)
    }
    return (
        classified.select(
            *columns, "event_ms", F.posexplode("tickers").alias("tick_pos", "ticker")
        )
        .select(*columns, "event_ms", "tick_pos", "ticker.*")
        .filter(F.col("ticker_error").isNull())
        .withColumns(numeric_columns)
        .select(*columns, "tick_pos", "event_pos", "ticker_pos", *TICK.names)
    )


def accepted_ticks(classified: DataFrame) -> DataFrame:
    """Return the ticks from messages in which every ticker is valid."""
    return explode_valid_tickers(
        classified.filter(F.col("status") == "accepted"), "message_id"
    )


def rejected_messages(
    classified: DataFrame, id_column: str = "message_id"
) -> DataFrame:
    """Return each rejected raw message with the code and description of its first error."""
    explanations = F.create_map(
        *[F.lit(s) for pair in ERROR_EXPLANATIONS.items() for s in pair]
    )
    first_invalid = F.get(
        F.filter("tickers", lambda ticker: ticker["ticker_error"].isNotNull()), 0
    )
    location = F.format_string(
        " (event %d, ticker %d)",
        first_invalid["event_pos"],
        first_invalid["ticker_pos"],
    )
    error_text = F.concat(
        "error_code",
        F.lit(": "),
        explanations[F.col("error_code")],
        F.when(first_invalid.isNotNull(), location).otherwise(""),
    )
    return classified.filter(F.col("status") == "rejected").select(
        id_column, "raw_message", "error_code", error_text.alias("error_text")
    )


def _shape_error(raw_message: Column, envelope: Column) -> Column:
    """Return the error code for malformed JSON or an invalid message structure, otherwise null."""
    events = envelope["events"]
    is_well_formed = F.forall(
        events, lambda event: F.forall(event["tickers"], F.isnotnull)
    )
    parse_error = F.when(
        strict_json.parse(raw_message).isNull(), "malformed_json"
    ).otherwise("bad_shape")
    return (
        F.when(envelope.isNull(), parse_error)
        .when(~envelope["channel"].eqNullSafe(TICKER_CHANNEL) | is_well_formed, None)
        .when(let(strict_json.parse(raw_message), _has_malformed_list), "bad_shape")
    )


def _has_malformed_list(message: Column) -> Column:
    """Check whether `events` or `tickers` is present but not an array of objects.

    A missing field is treated as an empty array, whereas an explicit null is malformed.
    """

    def is_malformed(parent: Column, key: str) -> Column:
        elements = strict_json.member_elements(parent, key)
        all_objects = F.forall(
            elements, lambda value: strict_json.members(value).isNotNull()
        )
        return strict_json.member(parent, key).isNotNull() & ~all_objects.eqNullSafe(
            True
        )

    events = strict_json.member_elements(message, "events")
    return is_malformed(message, "events") | F.exists(
        events, lambda e: is_malformed(e, "tickers")
    )


def _validate_tickers(envelope: Column) -> Column:
    def validate_event(event: Column, event_pos: Column) -> Column:
        def validate_ticker(ticker: Column, ticker_pos: Column) -> Column:
            numbers = F.array(*[ticker[key] for key in FEED_KEYS.values()])
            return F.struct(
                event_pos.alias("event_pos"),
                ticker_pos.alias("ticker_pos"),
                event["type"].alias("tick_type"),
                ticker["product_id"].try_cast("string").alias("product_id"),
                numbers.alias("numbers"),
                _ticker_error(envelope, event, ticker, numbers).alias("ticker_error"),
            )

        return F.transform(F.coalesce(event["tickers"], F.array()), validate_ticker)

    tickers = F.flatten(F.transform(envelope["events"], validate_event))
    should_validate = F.col("_shape_error").isNull() & (
        envelope["channel"] == TICKER_CHANNEL
    )
    return F.coalesce(F.when(should_validate, tickers), F.array())


def _ticker_error(
    envelope: Column, event: Column, ticker: Column, numbers: Column
) -> Column:
    """Return a ticker's first validation error, or null if it is valid.

    A single regex validates all numeric fields of nearly every ticker. The fields are parsed
    individually only when this fast path does not match.
    """
    has_missing_field = (
        envelope["timestamp"].isNull()
        | event["type"].isNull()
        | ~strict_json.is_text(ticker["product_id"]).eqNullSafe(True)
        | F.exists(numbers, F.isnull)
    )
    valid_numbers_pattern = " ".join(map(flawless_number_pattern, TICK_NUMERIC_COLUMNS))
    return (
        F.when(has_missing_field, "missing_field")
        .when(F.col("event_ms").isNull(), "bad_timestamp")
        .when(~event["type"].isin(*TICK_TYPES), "bad_type")
        .when(F.array_join(numbers, " ").rlike(rf"^{valid_numbers_pattern}\z"), None)
        .otherwise(
            numeric_error_reason(
                F.transform(numbers, strict_json.decimal_to_double), "bad_number"
            )
        )
    )
