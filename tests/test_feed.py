"""Tests for raw feed message routing. The malformed messages are synthetic."""

import pytest

from tests.rows import (
    ABSENT,
    BASE_TIME_MS,
    make_event,
    make_feed_rows,
    create_df,
    make_message,
    make_ticker,
)
from wickline.operators import feed

VALID_MESSAGE = make_message()
INVALID_NUMBERS = [
    "",
    "1d",
    "NaN",
    "inf",
    "0x1p3",
    "1_000",
    "1,5",
    "1 2",
    "1e999",
    "1\n",
    "٣",
    True,
]

CASES = {
    "plain": (VALID_MESSAGE, "accepted"),
    "white space around": (f"\n {VALID_MESSAGE}\t\r\n", "accepted"),
    "extra keys": (
        make_message(make_ticker(note={"a": [None]}), seal="x", misfit="y"),
        "accepted",
    ),
    "bare numbers": (
        make_message(make_ticker(price=10.5, low_24_h=8, best_bid=1e-9)),
        "accepted",
    ),
    "sign, exponent, spaces": (
        make_message(make_ticker(price=" +1.5E-3 ", best_ask=".5")),
        "accepted",
    ),
    "crossed quote": (make_message(make_ticker(best_bid="99")), "accepted"),
    "empty product id": (make_message(make_ticker(product_id="")), "accepted"),
    "event without tickers": (
        make_message(events=[{}, make_event(make_ticker())]),
        "accepted",
    ),
    "repeated key, last is good": (
        '{"events": [7], "channel": 1, ' + VALID_MESSAGE[1:],
        "accepted",
    ),
    "repeated number": (
        VALID_MESSAGE.replace('"price"', '"price": "0", "price"'),
        "accepted",
    ),
    "other channel": (make_message(channel="heartbeats", events=None), "ignored"),
    "channel in capitals": (make_message(channel="Ticker"), "ignored"),
    "channel in a list": (make_message(channel=["ticker"]), "ignored"),
    "no channel": (make_message(channel=ABSENT), "ignored"),
    "no events": (make_message(events=ABSENT, timestamp="bad"), "ignored"),
    "no tickers": (make_message(events=[make_event(type="bad")]), "ignored"),
    "empty object": ("{}", "ignored"),
    "null": (None, "malformed_json"),
    "empty": ("", "malformed_json"),
    "cut off": (VALID_MESSAGE[:-1], "malformed_json"),
    "single quotes": (VALID_MESSAGE.replace('"', "'"), "malformed_json"),
    "text after": (VALID_MESSAGE + " x", "malformed_json"),
    "bracket after": (VALID_MESSAGE + "]}", "malformed_json"),
    "second value": (f"{VALID_MESSAGE},{VALID_MESSAGE}", "malformed_json"),
    "comment": ("/* a */" + VALID_MESSAGE, "malformed_json"),
    "bare NaN": (make_message(make_ticker(note=float("nan"))), "malformed_json"),
    "raw line break in text": (VALID_MESSAGE.replace("AAA", "A\nA"), "malformed_json"),
    "array": (f"[{VALID_MESSAGE}]", "bad_shape"),
    "JSON null": ("null", "bad_shape"),
    "JSON text": ('""', "bad_shape"),
    "events null": (make_message(events=None), "bad_shape"),
    "events empty text": (make_message(events=""), "bad_shape"),
    "events an object": (make_message(events=make_event(make_ticker())), "bad_shape"),
    "event null": (make_message(events=[make_event(make_ticker()), None]), "bad_shape"),
    "tickers null": (make_message(events=[make_event(tickers=None)]), "bad_shape"),
    "ticker a list": (make_message(make_ticker(price="0"), []), "bad_shape"),
    "repeated key, last is bad": (VALID_MESSAGE[:-1] + ', "events": 5}', "bad_shape"),
    "key absent": (
        make_message(make_ticker(best_bid=ABSENT), timestamp="bad"),
        "missing_field",
    ),
    "key null": (make_message(make_ticker(price=None)), "missing_field"),
    "key in capitals": (VALID_MESSAGE.replace("best_ask", "BEST_ASK"), "missing_field"),
    "product id a number": (make_message(make_ticker(product_id=7)), "missing_field"),
    "timestamp null": (make_message(timestamp=None), "missing_field"),
    "type absent": (
        make_message(events=[make_event(make_ticker(), type=ABSENT)]),
        "missing_field",
    ),
    "year only": (make_message(timestamp="2025"), "bad_timestamp"),
    "timestamp a number": (make_message(timestamp=1741564800), "bad_timestamp"),
    "type before number": (
        make_message(events=[make_event(make_ticker(price=""), type="UPDATE")]),
        "bad_type",
    ),
    **{
        f"price {value!r}": (
            make_message(make_ticker(price=value, best_ask="0")),
            "bad_number",
        )
        for value in INVALID_NUMBERS
    },
    "huge bare number": (VALID_MESSAGE.replace('"100"', "1e999"), "bad_number"),
    "zero": (make_message(make_ticker(volume_24_h="-0.0")), "non_positive"),
    "first ticker first": (
        make_message(make_ticker(), make_ticker(price="0"), make_ticker(price="")),
        "non_positive",
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark):
    messages = create_df(
        spark, "feed_messages", make_feed_rows(payload for payload, _ in CASES.values())
    )
    return dict(
        zip(
            CASES,
            sorted(feed.message_outcomes(feed.classify_messages(messages)).collect()),
        )
    )


@pytest.mark.parametrize("name", CASES)
def test_message_classification(outcomes, name):
    expected, outcome = CASES[name][1], outcomes[name]
    assert (outcome.error_code or outcome.status) == expected
    assert (outcome.status == "rejected") == (expected in feed.ERROR_EXPLANATIONS)
    assert outcome.tick_count == (expected == "accepted")


def test_ticks_preserve_positions_and_inherit_event_type(spark):
    events = [
        make_event(
            make_ticker(price="1", type="ticker"),
            make_ticker(price=0.1 + 0.2),
            type="snapshot",
        ),
        make_event(),
        make_event(make_ticker(price="3")),
    ]
    payloads = [
        make_message(events=events),
        make_message(make_ticker(), make_ticker(price="0")),
    ]
    ticks = feed.accepted_ticks(
        feed.classify_messages(
            create_df(spark, "feed_messages", make_feed_rows(payloads))
        )
    )
    actual = ticks.select(
        "tick_pos", "event_pos", "ticker_pos", "tick_type", "price", "event_ms"
    )
    assert sorted(actual.collect()) == [
        (0, 0, 0, "snapshot", 1.0, BASE_TIME_MS + 1123),
        (1, 0, 1, "snapshot", 0.1 + 0.2, BASE_TIME_MS + 1123),
        (2, 2, 0, "update", 3.0, BASE_TIME_MS + 1123),
    ]


def test_error_text_identifies_invalid_ticker(spark):
    messages = create_df(
        spark,
        "feed_messages",
        make_feed_rows([make_message(make_ticker(), make_ticker(price="0"))]),
    )
    (dead_letter,) = feed.rejected_messages(feed.classify_messages(messages)).collect()
    assert dead_letter.error_text.startswith("non_positive: ")
    assert dead_letter.error_text.endswith("(event 0, ticker 1)")
