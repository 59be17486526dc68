"""Skew-resistant window functions over ordered series that are too large for one task.

`Window.partitionBy("product_id")` sends a product's entire history to one task, and one product may
account for a third of all rows. A `Series` range-partitions each key's rows into *slices* and
evaluates the window per slice. Cross-slice state, such as boundary rows or a running total, is
derived from a small summary of each slice. The results match those of an unsliced window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickline.functions.logic import with_pushdown_barrier
from wickline.operators.joins import prepare_lookup_side
from wickline.session import SLICE_FAN_OUT, SLICE_ROWS
from wickline.storage import materialize

SLICE = "_slice"
IS_SPLIT = "_is_split"

_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that can be computed from partial results. Nulls are ignored.

    `accumulate` runs over an ordered window, `summarize` reduces a slice's values and sort keys
    in any order, and `combine` merges an earlier partial result with a later one.
    """

    value: Column
    accumulate: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Build a running sum, which is 0 before the first value."""
    return RunningAggregate(
        value,
        F.sum,
        lambda v, _: F.sum(v),
        lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
    )


def greatest(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, lambda v, _: F.max(v), F.greatest)


def least(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, lambda v, _: F.min(v), F.least)


def latest(value: Column) -> RunningAggregate:
    """Build a running aggregate that forward-fills the last non-null value."""
    return RunningAggregate(
        value,
        lambda v: F.last(v, ignorenulls=True),
        lambda v, sort_key: F.max_by(v, F.when(v.isNotNull(), sort_key)),
        lambda earlier, later: F.coalesce(later, earlier),
    )


@dataclass(frozen=True)
class Series:
    """Rows grouped by `keys` and sorted ascending by `order`. These columns must not be null.

    `order` must be unique within each key. Each operation reads the input more than once.
    `sliced` holds the rows with two extra columns: `SLICE`, which is non-decreasing in sort order,
    and `IS_SPLIT`, which is false for keys known to have a single slice.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def by_span(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], span: Column
    ) -> "Series":
        """Slice by `span`, for spans of a known size, such as a day of minute candles."""
        return cls(df.withColumns({SLICE: span, IS_SPLIT: F.lit(True)}), keys, order)

    @classmethod
    def by_size(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        span: Column | None = None,
    ) -> "Series":
        """Slice at sampled boundaries, so that even a burst within one millisecond is distributed.

        Small keys are not split and add no overhead. A change in `span` also starts a new slice.
        """
        sliced = _slice_at_samples(df, keys, order)
        if span is not None:
            return cls.by_span(sliced, keys, order, F.col(SLICE) + span)
        return cls(sliced, keys, order)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE, IS_SPLIT)

    @property
    def slice_keys(self) -> list[str]:
        return [*self.keys, SLICE]

    @property
    def window(self) -> WindowSpec:
        """The window partitioned by key and slice, and sorted by `order`."""
        return Window.partitionBy(*self.slice_keys).orderBy(*self.order)

    def narrowed(self, condition: Column, *columns: Column | str) -> "Series":
        """Filter rows and project to `columns` plus the key, order and slice columns.

        Filtering after slicing avoids reading the filter's columns during sampling.
        """
        projection = [*self.slice_keys, IS_SPLIT, *self.order, *columns]
        return replace(self, sliced=self.sliced.filter(condition).select(*projection))

    def running(
        self, include_own_row: bool = True, **aggregates: RunningAggregate
    ) -> "Series":
        """Add a column per aggregate, computed over all of the key's rows up to the current row."""
        sort_key = F.struct(*self.order)
        preceding_slices = self._slices_in_order().rowsBetween(
            Window.unboundedPreceding, -1
        )
        prefix_aggregates = (
            self.sliced.filter(IS_SPLIT)
            .groupBy(*self.slice_keys)
            .agg(
                *[
                    agg.summarize(agg.value, sort_key).alias(n)
                    for n, agg in aggregates.items()
                ]
            )
            .select(
                *self.slice_keys,
                *[
                    agg.accumulate(F.col(name))
                    .over(preceding_slices)
                    .alias(f"_carried_{name}")
                    for name, agg in aggregates.items()
                ],
            )
        )
        frame = self.window.rowsBetween(
            Window.unboundedPreceding, 0 if include_own_row else -1
        )
        columns = {
            name: agg.combine(
                F.col(f"_carried_{name}"), agg.accumulate(agg.value).over(frame)
            )
            for name, agg in aggregates.items()
        }
        joined = self.sliced.join(
            prefix_aggregates, self.slice_keys, "left"
        ).withColumns(columns)
        return replace(
            self, sliced=joined.drop(*[f"_carried_{name}" for name in aggregates])
        )

    def numbered(self, name: str) -> "Series":
        """Add a 1-based row number within each key."""
        return self.running(**{name: total(F.lit(1))})

    def with_neighbours(
        self,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> "Series":
        """Add window columns that read at most `before` preceding and `after` following rows."""
        return self.padded(
            lambda df, window: df.withColumns(build_columns(window)), before, after
        )

    def padded(
        self,
        transform: Callable[[DataFrame, WindowSpec], DataFrame],
        before: int = 0,
        after: int = 0,
    ) -> "Series":
        """Pad each slice with its adjacent rows, apply `transform`, then drop the padding."""
        df = self.sliced.withColumn("_is_own", F.lit(True))
        for offset in (-before, after):
            if offset:
                padding = self._borrowed_rows(offset).withColumn(
                    "_is_own", F.lit(False)
                )
                df = df.unionByName(padding)
        return replace(
            self, sliced=transform(df, self.window).filter("_is_own").drop("_is_own")
        )

    def _slices_in_order(self) -> WindowSpec:
        """Return a window over each key's slices, in order.

        It is only applied to one summary row per slice, so it fits in one task even without keys.
        """
        return Window.partitionBy(*self.keys).orderBy(SLICE)

    def _borrowed_rows(self, offset: int) -> DataFrame:
        """Return copies of the `offset` rows following each slice, or preceding it if negative.

        Slices can be short, so each of these rows may come from a different slice.
        """
        row_count, is_forward = abs(offset), offset > 0
        other_columns = self.sliced.drop(*self.slice_keys, *self.order).columns
        boundary_window = self.window.orderBy(
            *[F.asc(c) if is_forward else F.desc(c) for c in self.order]
        )
        boundary_rows = (
            self.sliced.filter(IS_SPLIT)
            .withColumn("_depth", F.row_number().over(boundary_window))
            .filter(F.col("_depth") <= row_count)
            .groupBy(*self.slice_keys)
            .agg(F.collect_list(F.struct(*self.order, *other_columns)).alias("_edge"))
        )
        frame = self._slices_in_order().rowsBetween(
            *((1, offset) if is_forward else (offset, -1))
        )
        candidates = F.sort_array(
            F.flatten(F.collect_list("_edge").over(frame)), asc=is_forward
        )
        padding = boundary_rows.withColumn(
            "_nearest", F.slice(candidates, 1, row_count)
        )
        return padding.select(*self.slice_keys, F.inline("_nearest"))


def _slice_at_samples(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Slice from coarse to fine, to bound both the slice sizes and the boundary arrays."""
    spark, row_count = df.sparkSession, df.count()
    slice_sizes = [SLICE_ROWS.of(spark)]
    while slice_sizes[-1] < row_count:
        slice_sizes.append(slice_sizes[-1] * max(SLICE_FAN_OUT.of(spark), 2))
    sliced = df.withColumns({SLICE: F.lit(0), IS_SPLIT: F.lit(False)})
    for slice_size in reversed(slice_sizes[:-1]):
        sliced = _refine_slices(sliced, keys, order, slice_size)
    return sliced


def _refine_slices(
    sliced: DataFrame, keys: Sequence[str], order: Sequence[str], slice_size: int
) -> DataFrame:
    """Split slices at sampled boundaries, assigning each row to a sub-slice by binary search."""
    # Hash collisions are harmless: any boundaries give correct results, so slices can share them.
    join_key = F.xxhash64(SLICE, *keys)
    sort_key = F.struct(*order)
    bucket = F.col("_passed")
    sample = sliced.sample(min(1.0, _SAMPLES_PER_SLICE / slice_size), seed=slice_size)
    split_points = F.filter(
        F.sort_array(F.collect_list(sort_key)),
        lambda _, i: (i + 1) % _SAMPLES_PER_SLICE == 0,
    )
    sampled_boundaries = sample.groupBy(join_key.alias("_key")).agg(
        split_points.alias("_cuts")
    )
    boundaries = materialize(sampled_boundaries.filter(F.size("_cuts") > 0))
    max_boundaries = boundaries.agg(F.max(F.size("_cuts"))).first()[0]
    if not max_boundaries:
        return sliced

    joined = sliced.join(
        prepare_lookup_side(boundaries), join_key == F.col("_key"), "left"
    )
    joined = joined.withColumn("_passed", F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = bucket + 2**bit
        should_advance = F.get("_cuts", candidate - 1) <= sort_key
        joined = joined.withColumn(
            "_passed", F.when(should_advance, candidate).otherwise(bucket)
        )
    slice_columns = {
        SLICE: F.col(SLICE) * (max_boundaries + 1) + bucket,
        IS_SPLIT: F.col(IS_SPLIT) | F.col("_cuts").isNotNull(),
    }
    other_columns = sliced.drop(SLICE).columns
    return joined.withColumns(slice_columns).select(
        *other_columns, with_pushdown_barrier(F.col(SLICE))
    )
