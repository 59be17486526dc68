"""Pairwise statistics over all products' minute series, using blocked matrix multiplication.

Products are hashed into blocks, and each task processes one *tile*, a pair of blocks. It streams
through the tile's days, multiplying dense matrices, and reduces the result locally. Product pairs
are never materialized as rows, and task memory depends only on the block size: a task holds one
copy of the tile's sums and one day of values, and processes one *strip* of matrix rows at a time.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.minutes import candle_day
from wickline.session import BLOCK_PRODUCTS
from wickline.storage import materialize

_MIN_BLOCK_PRODUCTS = 16
_STRIP_ROWS = 96
# A variance this small relative to the mean square is treated as a constant series' rounding error.
_ZERO_VARIANCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Tile:
    """Sums over the overlapping minutes of each `left` (row) and `right` (column) product pair.

    Both axes are sorted by product id.
    """

    left: np.ndarray
    right: np.ndarray
    is_diagonal: bool
    shared: np.ndarray
    cross: np.ndarray
    left_sum: np.ndarray
    right_sum: np.ndarray
    left_squares: np.ndarray
    right_squares: np.ndarray

    def correlations(self, min_overlap: int) -> np.ndarray:
        """Compute the Pearson correlation matrix.

        Entries are NaN for insufficient overlap, constant series, self-pairs and duplicate pairs.
        """
        matrix = np.empty(self.shared.shape)
        for strip in split_into_strips(len(matrix)):
            matrix[strip] = self._strip_correlations(strip, min_overlap)
        return matrix

    def _strip_correlations(self, strip: slice, min_overlap: int) -> np.ndarray:
        overlap = self.shared[strip]
        cross_sum = self.cross[strip]
        left_sum = self.left_sum[strip]
        left_squares = self.left_squares[strip]
        right_sum = self.right_sum[strip]
        right_squares = self.right_squares[strip]
        left_scaled_var = overlap * left_squares - left_sum**2
        right_scaled_var = overlap * right_squares - right_sum**2
        is_defined = (
            (overlap >= min_overlap)
            & (left_scaled_var > _ZERO_VARIANCE_TOLERANCE * overlap * left_squares)
            & (right_scaled_var > _ZERO_VARIANCE_TOLERANCE * overlap * right_squares)
        )
        if self.is_diagonal:
            is_defined = np.triu(is_defined, k=strip.start + 1)
        denominator = np.sqrt(
            np.where(is_defined, left_scaled_var * right_scaled_var, np.nan)
        )
        return np.clip(
            (overlap * cross_sum - left_sum * right_sum) / denominator, -1, 1
        )


def split_into_strips(rows: int) -> list[slice]:
    """Split a matrix's rows into evenly sized strips to keep temporary arrays small."""
    count = math.ceil(rows / _STRIP_ROWS)
    return [slice(rows * i // count, rows * (i + 1) // count) for i in range(count)]


def map_tiles(
    series: DataFrame,
    value_column: str,
    reduce_tile: Callable[[Tile], pd.DataFrame],
    schema: str,
    min_minutes: int = 1,
) -> DataFrame:
    """Apply `reduce_tile` to every tile of `series`, which has one value per product and minute.

    Each unordered pair of products with at least `min_minutes` values belongs to exactly one tile.
    """
    spark = series.sparkSession
    points = F.collect_list(
        F.struct(F.unix_micros("window_start").alias("time"), value_column)
    )
    daily_series = materialize(
        series.groupBy("product_id", candle_day().alias("day")).agg(
            points["time"].alias("times"), points[value_column].alias("numbers")
        )
    )
    minute_counts = daily_series.groupBy("product_id").agg(
        F.sum(F.size("times")).alias("minutes")
    )
    eligible_products = minute_counts.where(F.col("minutes") >= min_minutes)
    product_count = eligible_products.count()
    parallelism = spark.sparkContext.defaultParallelism
    # Use enough blocks to bound their size and to get about one tile per core with few products.
    block_count = max(
        1,
        math.ceil(product_count / BLOCK_PRODUCTS.of(spark)),
        min(math.isqrt(2 * parallelism), product_count // _MIN_BLOCK_PRODUCTS),
    )

    def reduce_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for (first, second), tile_rows in groupby(rows, attrgetter("first", "second")):
            reduced = reduce_tile(_accumulate_tile(tile_rows, first, second))
            if len(reduced):
                yield reduced

    tile_id = (F.col("second") * (F.col("second") + 1) / 2 + F.col("first")).cast("int")
    return (
        daily_series.join(eligible_products, "product_id", "left_semi")
        .withColumn("block", F.pmod(F.xxhash64("product_id"), F.lit(block_count)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1))))
        .withColumns(
            {"first": F.least("block", "other"), "second": F.greatest("block", "other")}
        )
        .repartitionById(math.comb(block_count + 1, 2), tile_id)
        .sortWithinPartitions("first", "second", "day")
        .mapInPandas(reduce_tiles, schema)
    )


def _accumulate_tile(rows: Iterable[tuple], first: int, second: int) -> Tile:
    product_indices: dict[int, dict[str, int]] = {first: {}, second: {}}
    # Use separate arrays so that resizing or reordering copies only one at a time.
    sums = [np.zeros((0, 0)) for _ in range(6)]
    for _, day_rows in groupby(rows, attrgetter("day")):
        _accumulate_day(sums, product_indices, list(day_rows), first, second)

    left, right = (
        np.array(list(product_indices[block]), dtype=object)
        for block in (first, second)
    )
    row_order = np.argsort(left)
    column_order = np.argsort(right)
    for i in range(len(sums)):
        sums[i] = sums[i][np.ix_(row_order, column_order)]
    return Tile(left[row_order], right[column_order], first == second, *sums)


def _accumulate_day(
    sums: list[np.ndarray],
    product_indices: dict[int, dict[str, int]],
    day_rows: list[tuple],
    first: int,
    second: int,
) -> None:
    left, right = (
        _rows_by_slot(day_rows, block, product_indices[block])
        for block in (first, second)
    )
    height, width = sums[0].shape
    if (height, width) != (len(left), len(right)):
        for i in range(len(sums)):
            sums[i] = np.pad(
                sums[i], [(0, len(left) - height), (0, len(right) - width)]
            )

    times = np.empty(0, dtype=np.int64)
    for strip in split_into_strips(len(day_rows)):
        times = np.unique(
            np.concatenate([times, *(row.times for row in day_rows[strip])])
        )
    y, has_y = _to_dense(right, times)
    yy = y * y
    for strip in split_into_strips(len(left)):
        x, has_x = _to_dense(left[strip], times)
        factors = [
            (has_x, has_y),
            (x, y),
            (x, has_y),
            (has_x, y),
            (x * x, has_y),
            (has_x, yy),
        ]
        for total, (a, b) in zip(sums, factors):
            total[strip] += a @ b.T


def _rows_by_slot(
    day_rows: list[tuple], block: int, indices: dict[str, int]
) -> list[tuple | None]:
    """Return a block's rows for one day in product index order, with None for missing products.

    New products are added to `indices` in place.
    """
    rows_by_index = {
        indices.setdefault(r.product_id, len(indices)): r
        for r in day_rows
        if r.block == block
    }
    return [rows_by_index.get(index) for index in range(len(indices))]


def _to_dense(
    rows: list[tuple | None], times: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert one day of product rows to a dense value matrix and a presence mask."""
    values, mask = (np.zeros((len(rows), len(times))) for _ in range(2))
    for index, row in enumerate(rows):
        if row is not None:
            cells = index, np.searchsorted(times, row.times)
            values[cells], mask[cells] = row.numbers, 1.0
    return values, mask
