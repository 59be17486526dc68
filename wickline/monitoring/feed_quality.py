"""Feed quality metrics: dead letters, schema drift, sequence gaps and tick anomalies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions import strict_json
from wickline.functions.logic import let
from wickline.functions.market import is_valid_tick
from wickline.functions.timestamps import (
    HOUR_MS,
    ISO_WITHOUT_ZONE,
    bucket_start,
    floor_div,
    iso_to_epoch_ms,
    utc_date,
)
from wickline.operators.feed import TICKER_CHANNEL
from wickline.operators.joins import prepare_lookup_side
from wickline.operators.series import Series, greatest
from wickline.schemas import FEED_KEYS, TICK
from wickline.session import SLICE_ROWS, configure_session
from wickline.storage import materialize

_SEQUENCE_DIGITS = 18


def error_summary(dead_letters: DataFrame) -> DataFrame:
    """Count distinct dead letters per hour and error class (the text before the first colon)."""
    error_class = F.lower(F.trim(F.substring_index("error_text", ":", 1)))
    failed_ms = iso_to_epoch_ms(F.col("failed_at"), ISO_WITHOUT_ZONE)
    class_counts = materialize(
        dead_letters.select(
            "letter_id",
            bucket_start(failed_ms, HOUR_MS).alias("hour_start"),
            F.when(error_class != "", error_class)
            .otherwise("unknown")
            .alias("error_class"),
        )
        .groupBy("hour_start", "error_class")
        .agg(
            F.count_distinct("letter_id").alias("letter_count"),
            F.min("letter_id").alias("example_letter_id"),
        )
    )
    hourly_totals = class_counts.groupBy(F.col("hour_start").alias("hour")).agg(
        F.sum("letter_count").alias("all_letters")
    )
    return class_counts.join(
        prepare_lookup_side(hourly_totals),
        F.col("hour_start").eqNullSafe(F.col("hour")),
    ).select(
        "hour_start",
        "error_class",
        "letter_count",
        (F.col("letter_count") / F.col("all_letters")).alias("share_of_hour"),
        "example_letter_id",
    )


def field_profile(messages: DataFrame) -> DataFrame:
    """Count absent, null, empty and non-string values for every field seen in any ticker."""
    configure_session(messages.sparkSession)
    message = strict_json.parse(F.col("raw_message"))
    value = F.col("value")
    value_type = F.col("kind")
    # Each ticker has exactly one row at position 0, or one with a null position if it is empty.
    field_counts = materialize(
        messages.select(F.explode(let(message, _extract_tickers)).alias("ticker"))
        .select(F.posexplode_outer("ticker").alias("position", "field_name", "value"))
        .withColumn("kind", F.schema_of_variant(value))
        .groupBy("field_name")
        .agg(
            F.count("*").alias("present_count"),
            F.count_if(value_type == "VOID").alias("null_count"),
            F.count_if(
                (value_type == "STRING") & (value.try_cast("string") == "")
            ).alias("empty_count"),
            F.count_if(~value_type.isin("STRING", "VOID")).alias("non_text_count"),
            F.count_if(F.zeroifnull("position") == 0).alias("tickers_begun"),
        )
    )
    ticker_count = F.lit(field_counts.agg(F.sum("tickers_begun")).first()[0])
    return field_counts.filter(F.col("field_name").isNotNull()).select(
        "field_name",
        F.col("field_name")
        .isin("product_id", *FEED_KEYS.values())
        .alias("is_required"),
        "present_count",
        (ticker_count - F.col("present_count")).alias("absent_count"),
        "null_count",
        "empty_count",
        "non_text_count",
    )


def sequence_gaps(messages: DataFrame) -> DataFrame:
    """Return each connection's ranges of sequence numbers that have no parseable message."""
    spark = configure_session(messages.sparkSession)
    seq_num = F.col("number")
    prev_seq_num = F.col("previous")
    json_text = strict_json.rewrite_negative_zero(F.col("raw_message"))
    parsed_seq_num = let(
        strict_json.parse_object(json_text, "sequence_num: variant")["sequence_num"],
        lambda n: F.when(strict_json.is_unsigned(n, _SEQUENCE_DIGITS), n.cast("long")),
    )
    received = materialize(
        messages.groupBy("connection_id", parsed_seq_num.alias("number")).agg(
            F.min("received_at").alias("resumed_at")
        )
    ).filter(seq_num.isNotNull())
    return (
        Series.by_span(
            received,
            ["connection_id"],
            ["number"],
            floor_div(seq_num, SLICE_ROWS.of(spark)),
        )
        .running(include_own_row=False, previous=greatest(seq_num))
        .rows.filter(seq_num - prev_seq_num > 1)
        .select(
            "connection_id",
            (prev_seq_num + 1).alias("first_missing"),
            (seq_num - 1).alias("last_missing"),
            (seq_num - prev_seq_num - 1).alias("missing_count"),
            "resumed_at",
        )
    )


def tick_anomaly_counts(ticks: DataFrame) -> DataFrame:
    """Count invalid ticks, and anomalies among valid ticks, per product and day."""
    price, low, high, occurrences = map(
        F.col, ("price", "low_24h", "high_24h", "copies")
    )
    is_valid = F.col("is_valid")
    anomaly_checks = {
        "crossed_count": F.col("best_bid") > F.col("best_ask"),
        "locked_count": F.col("best_bid") == F.col("best_ask"),
        "inverted_range_count": low > high,
        "outside_range_count": (price < low) | (price > high),
    }

    def count_ticks_if(condition: Column, weight: Column = occurrences) -> Column:
        return F.sum(F.when(condition, weight).otherwise(0))

    return (
        ticks.groupBy(*TICK.names)
        .agg(F.count("*").alias("copies"))
        .withColumn("is_valid", is_valid_tick())
        .groupBy("product_id", utc_date(F.col("event_ms")).alias("tick_date"))
        .agg(
            F.sum(occurrences).alias("tick_count"),
            count_ticks_if(~is_valid).alias("invalid_count"),
            *[
                count_ticks_if(is_valid & check).alias(name)
                for name, check in anomaly_checks.items()
            ],
            count_ticks_if(is_valid, occurrences - 1).alias("repeat_count"),
        )
    )


def _extract_tickers(message: Column) -> Column:
    """Extract a ticker message's ticker objects as maps, skipping values of unexpected types."""

    def extract_event_tickers(event: Column) -> Column:
        tickers = F.try_variant_get(event, "$.tickers", "array<map<string, variant>>")
        return F.coalesce(F.filter(tickers, F.isnotnull), F.array())

    is_ticker = F.try_variant_get(message, "$.channel", "string") == TICKER_CHANNEL
    events = strict_json.member_elements(message, "events")
    return F.when(is_ticker, F.flatten(F.transform(events, extract_event_tickers)))
