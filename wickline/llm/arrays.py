"""Utilities for ragged arrays, stored as a flat values array plus per-sequence offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Half-open [start, end) position ranges within a text.
SPANS_TYPE = "array<struct<start: int, end: int>>"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent sequence index of every element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def parent_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the parent sequence indices of the elements at `positions`."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 if it is empty."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of True values within each sequence."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most `max_size`. Oversized items get their own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(parent_indices_at(offsets, offsets[start] + max_size))
        )
        yield slice(start, stop)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a string array and its offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets. Inverse of `text_bytes`."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, treating nulls as empty."""
    return lists.value_lengths().fill_null(0).to_numpy()


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Build a `SPANS_TYPE` array from span bounds and list offsets."""
    spans = struct_array(start=starts.astype(np.int32), end=ends.astype(np.int32))
    return list_array(spans, offsets)


def mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert runs of True values to `SPANS_TYPE`, relative to the start of each sequence."""
    starts, ends = find_runs(mask, offsets)
    base = offsets[parent_indices_at(offsets, starts)]
    return span_lists(starts - base, ends - base, np.searchsorted(starts, offsets))
