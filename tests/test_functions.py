"""Tests for strict JSON parsing and timestamp expressions. The malformed JSON is synthetic."""

import json
from random import Random

from pyspark.sql import functions as F

from tests.rows import BASE_TIME_MS
from wickline.functions import strict_json, timestamps


def evaluate(spark, values, data_type, expression):
    df = spark.createDataFrame(
        list(enumerate(values)), f"number int, value {data_type}"
    )
    return [result for _, result in sorted(df.select("number", expression).collect())]


def classify_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return (
            "object"
            if isinstance(json.loads(text, parse_constant=reject_constant), dict)
            else "other"
        )
    except ValueError:
        return "invalid"


def test_strict_json_matches_stdlib_on_fuzzed_input(spark):
    rng = Random(1)
    seeds = [
        '{"a": [{"b": "x\\"y"}, {"b": -1.5e3}], "c": null}',
        "[1, true]",
        '"s"',
        "0",
        "{}",
    ]
    tokens = [*"{}[],:\"'\\ \n-+.0e", "NaN", "null", '"a":', "//", '{"seal":"1"}']
    texts = []
    for _ in range(4000):
        text = rng.choice(seeds)
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos] + rng.choice(["", *tokens]) + text[pos + rng.randint(0, 2) :]
            )
        texts.append(text)

    value = F.col("value")
    json_type = (
        F.when(
            strict_json.parse_object(value, "a: array<struct<b: string>>").isNotNull(),
            "object",
        )
        .when(strict_json.parse(value).isNotNull(), "other")
        .otherwise("invalid")
    )
    actual = evaluate(spark, texts, "string", json_type)
    assert [
        (text, result)
        for text, result in zip(texts, actual)
        if result != classify_json(text)
    ] == []


def test_iso_timestamps_are_parsed_strictly(spark):
    cases = {
        "2025-03-10T00:00:00": BASE_TIME_MS,
        "2025-03-10T00:00:00.5Z": BASE_TIME_MS + 500,
        "2025-03-10T00:00:00.0129999999999": BASE_TIME_MS + 12,
        "2025-03-10T05:30:00+05:30": BASE_TIME_MS,
        "2025-03-09T01:00:00.001-23:00": BASE_TIME_MS + 1,
        "2025-03-09T02:00:00": BASE_TIME_MS - 22 * timestamps.HOUR_MS,
        "1969-12-31T23:59:59.9999Z": -1,
        **dict.fromkeys(
            [
                "2025-02-29T00:00:00Z",
                "2025-03-10T24:00:00Z",
                "2025-03-10T00:00:60Z",
                "2025-03-10 00:00:00Z",
                "2025-03-10T00:00:00.Z",
                "2025-03-10T00:00:00+0530",
                "2025-03-10T00:00:00+24:00",
                "2025-03-10T00:00:00Z\n",
                "2025-03-10",
                "",
            ]
        ),
    }
    actual = evaluate(
        spark, cases, "string", timestamps.iso_to_epoch_ms(F.col("value"))
    )
    assert dict(zip(cases, actual)) == cases


def test_timestamp_formatting_uses_utc_before_and_after_epoch(spark):
    value = F.col("value")
    formatted = F.array(
        timestamps.hour_label(value),
        timestamps.format_iso_timestamp(F.timestamp_millis(value)),
    )
    assert evaluate(spark, [BASE_TIME_MS + 3_725_999, -1], "long", formatted) == [
        ["2025-03-10-01", "2025-03-10T01:02:05+00:00"],
        ["1969-12-31-23", "1969-12-31T23:59:59+00:00"],
    ]
