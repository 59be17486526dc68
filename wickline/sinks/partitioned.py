"""Keyed Parquet tables, partitioned by time and sorted by key. Not safe for concurrent writers."""

import secrets
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from wickline.functions.timestamps import date_label, hour_label
from wickline.schemas import HOUR_COLUMN, LONG, STRING, TIMESTAMP, build_schema
from wickline.session import overridden
from wickline.sinks.folders import PARQUET_SETTINGS, create_empty_df, read_folders
from wickline.storage import FILE_PREFIX_OPTIONS, Folder, ScratchFolder, cached

VERSION_FIELDS = {"insert_id": LONG, "inserted_at": TIMESTAMP}

# Partitions with an average file size below this threshold are candidates for compaction.
_SMALL_FILE_BYTES = 16 * 1024**2
_STAGING_DIR = "_staged"
_READY_MARKER = "_READY"


@dataclass(frozen=True)
class Partitioning:
    """Hive-style `column=label` partitioning, with the label derived from the `source` column."""

    column: str
    source: str
    label: Callable[[Column], Column]


def partition_by_hour(
    source_col: str, partition_col: str = HOUR_COLUMN
) -> Partitioning:
    return Partitioning(
        partition_col, source_col, lambda ts: hour_label(F.unix_millis(ts))
    )


def partition_by_day(source_col: str, partition_col: str = "day") -> Partitioning:
    return Partitioning(
        partition_col, source_col, lambda ts: date_label(F.unix_millis(ts))
    )


def partition_by_hash(source_col: str, num_buckets: int) -> Partitioning:
    return Partitioning(
        "bucket",
        source_col,
        lambda col: F.pmod(F.xxhash64(col), F.lit(num_buckets)).cast("string"),
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A table with one row per `key`. A key's partition source value must never change.

    Columns are matched by name. Writes fail on a null in a `required` column and only modify the
    affected partitions. If `is_stamped` is set, files also include the `VERSION_FIELDS`, which
    default to the write time (epoch microseconds for `insert_id`) when missing from the input.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    partitioning: Partitioning
    required: Sequence[str] = ()
    is_stamped: bool = False

    def keyed_also_by(self, **columns: DataType) -> "PartitionedTable":
        """Return this table definition with extra key columns prepended to its schema."""
        schema = build_schema(build_schema(**columns), self.schema)
        return replace(self, schema=schema, key=[*self.key, *columns])

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the table. `predicate` may reference the partition column for partition pruning."""
        df = read_folders(self.spark, self.path, self._stored_schema)
        return (df if predicate is None else df.filter(predicate)).select(
            *self.schema.names
        )

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the stored partitions that the rows of `df` map to."""
        return self._read_partitions(self._labels_of(df))

    def read_span_of(self, df: DataFrame) -> DataFrame:
        """Like `read_partitions_of`, but limited to the source column's min/max range in `df`.

        A micro-batch covers a few minutes, so this skips most files in its hourly partition.
        """
        return self._read_span(df)[1]

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the affected partitions with `df`.

        Data is written once, in its final layout, to a staging directory, so `df` may read from
        the partitions being replaced. Renames then commit it; `recover` finishes after a crash.
        """
        self.recover()
        staging_dir = ScratchFolder(self.spark, f"{self.path}/{_STAGING_DIR}")
        self._write(df, staging_dir.path)
        staging_dir.mark(_READY_MARKER)
        self._publish(staging_dir)
        staging_dir.remove()

    def append_new(self, df: DataFrame) -> list[str]:
        """Append rows whose key is not already in the table. Existing rows are never updated.

        Returns the labels of partitions that may have new files; empty on the first write.
        """
        self.recover()
        if self.is_empty():
            self._write(df, self.path)
            return []
        with cached(df):
            key = F.struct(*self.key)
            labels, stored = self._read_span(df)
            if labels or not df.isEmpty():
                stored_keys = stored.select(key.alias("_key"))
                self._write(
                    df.join(stored_keys, key == F.col("_key"), "left_anti"), self.path
                )
            return labels

    def upsert(self, changes: DataFrame) -> None:
        """Update or insert one row per key in `changes`. An interrupted call is safe to retry."""
        self.recover()
        if self.is_empty():
            self._write(changes, self.path)
            return
        with cached(changes):
            labels = self._labels_of(changes)
            if any(self._folder(label).exists() for label in labels):
                unchanged = self._read_partitions(labels).join(
                    changes, list(self.key), "left_anti"
                )
                self.replace_partitions(
                    unchanged.unionByName(self._stamped(self._conformed(changes)))
                )
            elif labels:
                self._write(changes, self.path)

    def compact(self, labels: Sequence[str], max_extra_files: int = 0) -> None:
        """Compact each given partition that has more than `max_extra_files` excess files."""

        def needs_compaction(label: str) -> bool:
            sizes = self._folder(label).file_sizes()
            return len(sizes) > 1 + sum(sizes) // _SMALL_FILE_BYTES + max_extra_files

        self.recover()
        if labels_to_compact := list(filter(needs_compaction, labels)):
            self.replace_partitions(self._read_partitions(labels_to_compact))

    def labels(self) -> list[str]:
        """Return all partition labels in ascending order."""
        prefix = f"{self.partitioning.column}="
        names = [folder.name for folder in Folder(self.spark, self.path).children()]
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def is_empty(self) -> bool:
        return not Folder(self.spark, self.path).has_child(
            f"{self.partitioning.column}="
        )

    def recover(self) -> None:
        """Complete an interrupted partition overwrite. Call before reading rows to rewrite."""
        for staging_dir in Folder(self.spark, f"{self.path}/{_STAGING_DIR}").children():
            if staging_dir.is_marked(_READY_MARKER):
                self._publish(staging_dir)

    @property
    def _stored_schema(self) -> StructType:
        return build_schema(self.schema, **{self.partitioning.column: STRING})

    @property
    def _file_schema(self) -> StructType:
        fields = {
            name: dtype
            for name, dtype in VERSION_FIELDS.items()
            if name not in self.schema.names
        }
        return build_schema(self.schema, **fields) if self.is_stamped else self.schema

    def _folder(self, label: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{self.partitioning.column}={label}")

    def _label(self) -> Column:
        return self.partitioning.label(F.col(self.partitioning.source))

    def _labels_of(self, df: DataFrame) -> list[str]:
        """Collect distinct partition labels, bounded by the time range or bucket count."""
        return [label for (label,) in df.select(self._label()).distinct().collect()]

    def _read_span(self, df: DataFrame) -> tuple[list[str], DataFrame]:
        """Return the partition labels of `df` and the stored rows in its source column range.

        Timestamps are collected as epoch microseconds because Python has no dates before year 1.
        """
        if self.is_empty():
            return [], self._read_partitions([])
        source = F.col(self.partitioning.source)
        to_literal = F.lit
        value = source
        if self.schema[self.partitioning.source].dataType == TIMESTAMP:
            value = F.unix_micros(source)
            to_literal = lambda micros: F.timestamp_micros(F.lit(micros))
        ranges = (
            df.groupBy(self._label()).agg(F.min(value), F.max(value)).dropna().collect()
        )
        if not ranges:
            return [], self._read_partitions([])
        labels, min_values, max_values = zip(*ranges)
        in_range = source.between(
            to_literal(min(min_values)), to_literal(max(max_values))
        )
        return sorted(labels), self._read_partitions(labels).filter(in_range)

    def _read_partitions(self, labels: Sequence[str]) -> DataFrame:
        """Read partitions by explicit path to avoid listing every directory of a large table."""
        paths = [folder.path for folder in map(self._folder, labels) if folder.exists()]
        if not paths:
            return create_empty_df(self.spark, self._file_schema)
        return self.spark.read.schema(self._file_schema).parquet(*paths)

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Select table columns and any existing version fields, enforcing not-null constraints."""
        null_check = (
            "coalesce(`{0}`, raise_error('null in required column {0}')) AS `{0}`"
        )
        names = [
            n for n in self._file_schema.names if n in self.schema.names + df.columns
        ]
        return df.selectExpr(
            *[
                null_check.format(name) if name in self.required else f"`{name}`"
                for name in names
            ]
        )

    def _stamped(self, df: DataFrame) -> DataFrame:
        if not self.is_stamped:
            return df
        defaults = {"insert_id": F.unix_micros(F.now()), "inserted_at": F.now()}
        return df.withColumns(
            {name: defaults[name] for name in defaults if name not in df.columns}
        )

    def _publish(self, staging_dir: Folder) -> None:
        for child in staging_dir.children():
            if child.name.startswith(f"{self.partitioning.column}="):
                child.supersede(
                    Folder(self.spark, self.path) / child.name,
                    f"{self.path}_superseded",
                )

    def _write(self, df: DataFrame, path: str) -> None:
        """Append `df`, rebalancing so small partitions get one file and large ones span tasks."""
        partition_col = self.partitioning.column
        # With Hadoop's default attempt ID, a commit would include files left by a killed write.
        attempt_id = 1 + secrets.randbelow(2**31 - 1)
        with overridden(df.sparkSession, PARQUET_SETTINGS):
            (
                self._conformed(df)
                .withColumn(partition_col, self._label())
                .hint("rebalance", partition_col)
                .sortWithinPartitions(partition_col, *self.key)
                .transform(self._stamped)
                .write.mode("append")
                .option("mapreduce.job.application.attempt.id", attempt_id)
                .options(**FILE_PREFIX_OPTIONS)
                .partitionBy(partition_col)
                .parquet(path)
            )


@dataclass(frozen=True)
class VersionedTable(PartitionedTable):
    """A merge-on-read table for frequent updates, each appended with a higher `insert_id`.

    Reads return the latest row per key, and compaction removes older versions.
    """

    spare_files: int = 32

    def read(self, predicate: Column | None = None) -> DataFrame:
        return self._newest(super().read(predicate)).select(*self.schema.names)

    def append_versions(self, df: DataFrame) -> None:
        """Append changed rows, compacting their partitions about every `spare_files` appends."""
        with cached(df):
            if labels := self._labels_of(df):
                self._write(df, self.path)
        self.compact(labels, self.spare_files)

    def _read_partitions(self, labels: Sequence[str]) -> DataFrame:
        return self._newest(super()._read_partitions(labels))

    def _newest(self, df: DataFrame) -> DataFrame:
        values = [
            F.max_by(name, "insert_id").alias(name)
            for name in df.drop(*self.key).columns
        ]
        return df.groupBy(*self.key).agg(*values)
