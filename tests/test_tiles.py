"""Test the correctness and peak memory usage of per-tile computations on synthetic series."""

import tracemalloc
from collections import namedtuple

import numpy as np
import pandas as pd
import pytest

from tests.test_analytics import kruskal
from wickline.analytics.comovement import _top_k_per_row, _tile_spanning_forest
from wickline.operators.tiles import _accumulate_tile
from wickline.session import BLOCK_PRODUCTS

DayRow = namedtuple("DayRow", "product_id block day times numbers")

MATRIX_BYTES = 8 * BLOCK_PRODUCTS.default**2
DAY_MINUTES = 20


def generate_returns(num_products):
    """Generate three short days of returns with missing values.

    Some products start late, some skip a day, and one has zero returns (a pegged price).
    """
    rng = np.random.default_rng(9)
    values = rng.normal(size=(3 * DAY_MINUTES, num_products))
    values[:, 3] = 0.0
    values[rng.random(values.shape) < 0.1] = np.nan
    values[:DAY_MINUTES, ::7] = values[DAY_MINUTES : 2 * DAY_MINUTES, 1::5] = np.nan
    return pd.DataFrame(values, columns=[f"P{n:04}" for n in range(num_products)])


def make_day_rows(returns, blocks):
    rows = []
    for day, values in enumerate(np.split(returns.to_numpy(), 3)):
        for n, product in enumerate(returns.columns):
            valid_indices = np.flatnonzero(~np.isnan(values[:, n]))
            times = day * DAY_MINUTES + valid_indices
            rows.append(
                DayRow(product, n % blocks, day, times, values[valid_indices, n])
            )
    return rows


def measure_peak_bytes(func, *args):
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def full_rows():
    return make_day_rows(generate_returns(2 * BLOCK_PRODUCTS.default), blocks=2)


@pytest.fixture(scope="module")
def full_tile(full_rows):
    return _accumulate_tile(full_rows, 0, 1)


def test_accumulate_tile_does_not_duplicate_sum_matrices(full_rows):
    assert measure_peak_bytes(_accumulate_tile, full_rows, 0, 1) < 8 * MATRIX_BYTES


def test_correlations_peak_memory_is_bounded(full_tile):
    assert measure_peak_bytes(full_tile.correlations, 20) < 2 * MATRIX_BYTES


def test_spanning_forest_peak_memory_is_bounded(full_tile):
    assert (
        measure_peak_bytes(_tile_spanning_forest, full_tile, full_tile.correlations(20))
        < 2 * MATRIX_BYTES
    )


def test_top_k_per_row_peak_memory_is_bounded(full_tile):
    matrix = full_tile.correlations(20)
    for matrix_view in (matrix, matrix.T):
        assert measure_peak_bytes(_top_k_per_row, matrix_view, 5) < MATRIX_BYTES / 2


@pytest.mark.parametrize("shape", [(250, 40), (250, 3), (0, 4), (4, 0)])
def test_top_k_per_row_skips_nans_and_breaks_ties_by_column_index(shape):
    matrix = np.random.default_rng(10).choice([np.nan, -0.5, 0.0, 0.5], shape)
    expected = []
    for row, values in enumerate(matrix):
        ranked = sorted(
            (-value, n) for n, value in enumerate(values) if not np.isnan(value)
        )
        expected += [(row, column) for _, column in ranked[:5]]
    assert list(zip(*_top_k_per_row(matrix, 5))) == expected


@pytest.mark.parametrize("blocks", [1, 2])
def test_correlations_match_pandas_with_missing_values(blocks):
    returns = generate_returns(250 * blocks)
    tile = _accumulate_tile(make_day_rows(returns, blocks), 0, blocks - 1)
    assert list(tile.left) == list(returns.columns[::blocks])
    assert list(tile.right) == list(returns.columns[blocks - 1 :: blocks])
    expected = (
        returns.corr(min_periods=20).loc[tile.left, tile.right].to_numpy(copy=True)
    )
    if tile.is_diagonal:
        expected[np.tril_indices_from(expected)] = np.nan
    np.testing.assert_allclose(tile.correlations(20), expected, rtol=0, atol=1e-12)


@pytest.mark.parametrize("blocks", [1, 2])
def test_spanning_forest_breaks_ties_by_product_id(blocks):
    tile = _accumulate_tile(
        make_day_rows(generate_returns(250 * blocks), blocks), 0, blocks - 1
    )
    matrix = tile.correlations(20).round(1)
    edges = [
        (
            *sorted([tile.left[row], tile.right[column]]),
            correlation,
            tile.shared[row, column],
        )
        for (row, column), correlation in np.ndenumerate(matrix)
        if not np.isnan(correlation)
    ]
    assert (
        list(_tile_spanning_forest(tile, matrix).itertuples(index=False))
        == kruskal(edges)[0]
    )


@pytest.mark.parametrize("block", [0, 1])
def test_spanning_forest_has_no_edges_when_one_block_is_empty(block):
    rows = [
        row._replace(block=block)
        for row in make_day_rows(generate_returns(5), blocks=1)
    ]
    tile = _accumulate_tile(rows, 0, 1)
    assert _tile_spanning_forest(tile, tile.correlations(20)).empty
