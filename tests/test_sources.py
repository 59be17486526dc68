"""Tests for Kafka URIs and record schemas, using synthetic records and no broker."""

import pytest

from tests.rows import BASE_TIME
from wickline.schemas import FEED_MESSAGES, TICK_LOG
from wickline.sources import kafka
from wickline.sources.logs import TickLogSource


def test_parses_and_validates_source_locations():
    assert kafka.KafkaTopic.at("kafka://a:1,b:2/ticks") == kafka.KafkaTopic(
        "a:1,b:2", "ticks"
    )
    assert kafka.KafkaTopic.at("hdfs://cluster/ticks") is None
    with pytest.raises(ValueError):
        kafka.KafkaTopic.at("kafka://a:1")
    with pytest.raises(ValueError):
        TickLogSource("log", start="yesterday")


def test_uri_options_pass_through_and_override_job_options():
    topic = kafka.KafkaTopic.at(
        "kafka://a:1/ticks?kafka.group.id=candles&maxOffsetsPerTrigger=9"
    )
    assert topic.read_options("latest", max_records=5) == {
        "kafka.bootstrap.servers": "a:1",
        "subscribe": "ticks",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "9",
        "kafka.group.id": "candles",
    }
    topic_without_override = kafka.KafkaTopic.at(
        "kafka://a:1/ticks?kafka.request.timeout.ms=5000"
    )
    assert (
        topic_without_override.read_options("earliest", max_records=5)[
            "maxOffsetsPerTrigger"
        ]
        == "5"
    )
    assert topic_without_override.write_options() == {
        "kafka.bootstrap.servers": "a:1",
        "topic": "ticks",
        "kafka.request.timeout.ms": "5000",
    }


def test_converted_records_match_declared_schemas(spark):
    records = spark.createDataFrame(
        [("é".encode(), 1, 2**33, BASE_TIME), (None, 2, 2**33, BASE_TIME)],
        "value binary, partition int, offset long, timestamp timestamp",
    )
    tick_log = kafka.as_tick_log(records)
    messages = kafka.as_feed_messages(records)
    assert (tick_log.schema, messages.schema) == (TICK_LOG, FEED_MESSAGES)
    assert [row.payload for row in tick_log.collect()] == ["é", None]
    assert messages.select("message_id").distinct().count() == 2
