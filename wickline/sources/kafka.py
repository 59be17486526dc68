"""Kafka-backed logs. Requires Spark's `spark-sql-kafka` package on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PARTITION_BITS = 16


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. `options` pass through to Spark's connector and override job defaults."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def at(cls, location: str) -> "KafkaTopic | None":
        """Parse `kafka://host:port[,host:port]/topic[?option=value&...]`.

        Returns None if `location` is not a Kafka URL.
        """
        parts = urlsplit(location)
        if parts.scheme != "kafka":
            return None
        if not parts.netloc or not parts.path.strip("/"):
            raise ValueError("expected kafka://servers/topic")
        options = dict(parse_qsl(parts.query, strict_parsing=True))
        return cls(parts.netloc, parts.path.strip("/"), options)

    def read_options(
        self, start: str, max_records: int | None = None
    ) -> dict[str, str]:
        defaults = {"subscribe": self.name, "startingOffsets": start}
        if max_records:
            defaults["maxOffsetsPerTrigger"] = str(max_records)
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def stream(
        self, spark: SparkSession, start: str, max_records: int | None = None
    ) -> DataFrame:
        return spark.readStream.load(
            format="kafka", **self.read_options(start, max_records)
        )

    def send(self, records: DataFrame) -> None:
        """Send each `payload` as an unkeyed UTF-8 value, with at-least-once delivery."""
        values = records.select(F.col("payload").alias("value"))
        values.write.save(format="kafka", mode="append", **self.write_options())


def as_tick_log(records: DataFrame) -> DataFrame:
    """Map Kafka records to the tick log schema."""
    return records.select(
        F.col("partition").cast("long").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("value").cast("string").alias("payload"),
    )


def as_feed_messages(records: DataFrame) -> DataFrame:
    """Map Kafka records to the feed message schema, treating each partition as a connection."""
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("partition").cast("long").alias("connection_id"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("raw_message"),
    )
