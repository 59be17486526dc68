"""Range bars, which close once the price has covered a given range.

Each bar's start depends on all previous bars, but a high-volume product must not be processed by a
single task. A bar that is still open at the start of a slice can only close on a tick that sets a
new high or low for that slice, so each slice has few possible transitions. There are three steps:

1. for each slice of a split product, compute the end state for every candidate closing tick;
2. apply those transitions in slice order to find each slice's actual start state;
3. build partial bars within each slice, then merge the bars that span slices.
"""

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.series import IS_SPLIT, SLICE
from wickline.operators.ticks import TICK_ORDER, tick_series

_KEYS = ("product_id", SLICE)
_KEY_SCHEMA = f"product_id string, {SLICE} int"
_TRANSITIONS_SCHEMA = (
    f"{_KEY_SCHEMA}, lows array<double>, highs array<double>, "
    "bars array<long>, exit_lows array<double>, exit_highs array<double>"
)
_START_STATE_SCHEMA = f"{_KEY_SCHEMA}, bars long, low double, high double"
_PARTIAL_BARS_SCHEMA = (
    f"{_KEY_SCHEMA}, bar_no long, first_ms long, last_ms long, price_open double, "
    "price_close double, price_high double, price_low double, tick_count long"
)


class _BarState(NamedTuple):
    """The completed bar count and the open bar's price range (low > high while it is empty)."""

    bars: int = 0
    low: float = math.inf
    high: float = -math.inf


def build_range_bars(ticks: DataFrame, ratio: float = 1.005) -> DataFrame:
    """Build bars that close on the tick that makes their high at least `ratio` times their low."""
    sliced = tick_series(ticks, "price").sliced
    columns = [*_KEYS, *TICK_ORDER, "price"]
    start_states = (
        sliced.filter(IS_SPLIT)
        .select(*columns)
        .groupBy(*_KEYS)
        .applyInArrow(
            lambda rows: _compute_transitions(rows, ratio), _TRANSITIONS_SCHEMA
        )
        .repartition("product_id")
        .sortWithinPartitions(*_KEYS)
        .mapInArrow(
            lambda batches: _propagate_start_states(batches, ratio), _START_STATE_SCHEMA
        )
    )
    partial_bars = (
        sliced.select(*columns)
        .groupBy(*_KEYS)
        .cogroup(start_states.groupBy(*_KEYS))
        .applyInArrow(
            lambda rows, state: _build_partial_bars(rows, state, ratio),
            _PARTIAL_BARS_SCHEMA,
        )
    )
    return partial_bars.groupBy("product_id", "bar_no").agg(
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.min_by("price_open", SLICE).alias("price_open"),
        F.max_by("price_close", SLICE).alias("price_close"),
        F.max("price_high").alias("price_high"),
        F.min("price_low").alias("price_low"),
        F.sum("tick_count").alias("tick_count"),
        (F.max("price_high") >= ratio * F.min("price_low")).alias("is_complete"),
    )


def _find_bar_end(
    prices: np.ndarray, start: int, state: _BarState, ratio: float
) -> int | None:
    """Return the open bar's exclusive end index, or None if the bar stays open."""
    low, high, chunk_size = state.low, state.high, 64
    while start < len(prices):
        chunk = prices[start : start + chunk_size]
        lows = np.minimum(np.minimum.accumulate(chunk), low)
        highs = np.maximum(np.maximum.accumulate(chunk), high)
        is_complete = highs >= ratio * lows
        if is_complete[-1]:
            return start + int(is_complete.argmax()) + 1
        low = lows[-1]
        high = highs[-1]
        start = start + chunk_size
        chunk_size = 2 * chunk_size
    return None


def _compute_transitions(rows: pa.Table, ratio: float) -> pa.Table:
    """Compute the running range and end state for each tick that could close a carried-over bar."""
    _, prices = _sorted_times_and_prices(rows)
    first_bar_prices = prices[: _find_bar_end(prices, 0, _BarState(), ratio)]
    lows = np.minimum.accumulate(first_bar_prices)
    highs = np.maximum.accumulate(first_bar_prices)
    extrema = np.flatnonzero(np.r_[True, (np.diff(lows) != 0) | (np.diff(highs) != 0)])
    cache: dict[int, _BarState] = {}
    bars, exit_lows, exit_highs = zip(
        *[_scan_to_end(prices, i + 1, ratio, cache) for i in extrema]
    )
    return _with_slice_keys(
        rows,
        lows=[lows[extrema]],
        highs=[highs[extrema]],
        bars=[bars],
        exit_lows=[exit_lows],
        exit_highs=[exit_highs],
    )


def _scan_to_end(
    prices: np.ndarray, start: int, ratio: float, cache: dict[int, _BarState]
) -> _BarState:
    """Return the end state given a new bar at `start`. Memoized, since scans converge quickly."""
    bar_starts = [start]
    while bar_starts[-1] not in cache:
        if end := _find_bar_end(prices, bar_starts[-1], _BarState(), ratio):
            bar_starts.append(end)
        else:
            tail = prices[bar_starts[-1] :]
            cache[bar_starts[-1]] = (
                _BarState(0, tail.min(), tail.max()) if len(tail) else _BarState()
            )
    end_state = cache[bar_starts[-1]]
    for extra_bars, bar_start in enumerate(reversed(bar_starts)):
        cache[bar_start] = end_state._replace(bars=end_state.bars + extra_bars)
    return cache[start]


def _propagate_start_states(
    batches: Iterator[pa.RecordBatch], ratio: float
) -> Iterator[pa.RecordBatch]:
    transition_rows = (row for batch in batches for row in batch.to_pylist())
    for product_id, slices in groupby(transition_rows, itemgetter("product_id")):
        state, start_states = _BarState(), []
        for transitions in slices:
            key = {"product_id": product_id, SLICE: np.int32(transitions[SLICE])}
            start_states.append(key | state._asdict())
            state = _apply_transition(state, transitions, ratio)
        yield pa.RecordBatch.from_pylist(start_states)


def _apply_transition(state: _BarState, transitions: dict, ratio: float) -> _BarState:
    lows = np.minimum(transitions["lows"], state.low)
    highs = np.maximum(transitions["highs"], state.high)
    is_complete = highs >= ratio * lows
    if not is_complete[-1]:
        return _BarState(state.bars, lows[-1], highs[-1])
    close_idx = is_complete.argmax()
    bars = state.bars + 1 + transitions["bars"][close_idx]
    return _BarState(
        bars, transitions["exit_lows"][close_idx], transitions["exit_highs"][close_idx]
    )


def _build_partial_bars(
    rows: pa.Table, state_table: pa.Table, ratio: float
) -> pa.Table:
    times, prices = _sorted_times_and_prices(rows)
    start_state = _BarState(
        *[value.as_py() for name in _BarState._fields for value in state_table[name]]
    )
    bounds, state = [0], start_state
    while bounds[-1] < len(prices):
        bounds.append(_find_bar_end(prices, bounds[-1], state, ratio) or len(prices))
        state = _BarState()
    first_idx = np.array(bounds[:-1])
    last_idx = np.array(bounds[1:]) - 1
    return _with_slice_keys(
        rows,
        bar_no=start_state.bars + 1 + np.arange(len(first_idx)),
        first_ms=times[first_idx],
        last_ms=times[last_idx],
        price_open=prices[first_idx],
        price_close=prices[last_idx],
        price_high=np.maximum.reduceat(prices, first_idx),
        price_low=np.minimum.reduceat(prices, first_idx),
        tick_count=last_idx - first_idx + 1,
    )


def _sorted_times_and_prices(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a slice's event times and prices in tick order."""
    order = np.lexsort([rows[name].to_numpy() for name in reversed(TICK_ORDER)])
    return rows["event_ms"].to_numpy()[order], rows["price"].to_numpy()[order]


def _with_slice_keys(rows: pa.Table, **columns) -> pa.Table:
    """Build a table with the slice keys from `rows`, followed by the given columns."""
    num_rows = len(next(iter(columns.values())))
    return pa.table({key: pa.repeat(rows[key][0], num_rows) for key in _KEYS} | columns)
