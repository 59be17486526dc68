"""Spark session setup, required Spark configuration, and user-tunable size limits."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # JSON objects may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if the downstream operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Merge session windows locally, so high-volume products shuffle sessions instead of ticks.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Arrow batches are copied several times off-heap, so long strings could exhaust memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs reuse query plans, and the default codegen cache holds only 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


@dataclass(frozen=True)
class SizeLimit:
    """A size limit from the session config. Limits affect the execution strategy, never results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum rows of an ordered series sorted by one task; longer series are split into slices.
SLICE_ROWS = SizeLimit("spark.wickline.sliceRows", 250_000)
# Maximum slices per split; longer series are split in multiple passes.
SLICE_FAN_OUT = SizeLimit("spark.wickline.sliceFanOut", 1024)
# Maximum measured size for broadcasting the lookup side of a join.
BROADCAST_BYTES = SizeLimit("spark.wickline.broadcastBytes", 64 * 1024 * 1024)
# Maximum rows held in memory by one Python task; larger inputs are first reduced in Spark.
TASK_ROWS = SizeLimit("spark.wickline.taskRows", 1_000_000)
# Maximum input per micro-batch for streaming jobs whose results do not depend on batch boundaries.
BATCH_BYTES = SizeLimit("spark.wickline.batchBytes", 64 * 1024**3)
# Number of products per dimension of a dense matrix block.
BLOCK_PRODUCTS = SizeLimit("spark.wickline.blockProducts", 1024)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("wickline")
    if master:
        builder = builder.master(master)
    merged_settings = {**SESSION_DEFAULTS, **REQUIRED_SETTINGS, **(settings or {})}
    return builder.config(map=merged_settings).getOrCreate()


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.conf.get("spark.master").startswith("local")


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
