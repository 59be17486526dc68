"""A sink that writes to an external table through any Spark connector."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Warehouse:
    """A connector's format name and options, as passed to `DataFrame.write`."""

    format: str
    options: Mapping[str, str]

    def append(self, df: DataFrame) -> None:
        """Bulk append `df`. Existing rows are not checked, so retries create duplicates."""
        if not df.isEmpty():
            df.write.format(self.format).options(**self.options).mode("append").save()
