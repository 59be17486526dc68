"""Vectorized 64-bit hashing of byte ranges."""

import numpy as np
import xxhash

# The five primes from the XXH64 specification.
_P1 = np.uint64(0x9E3779B185EBCA87)
_P2 = np.uint64(0xC2B2AE3D27D4EB4F)
_P3 = np.uint64(0x165667B19E3779F9)
_P4 = np.uint64(0x85EBCA77C2B2AE63)
_P5 = np.uint64(0x27D4EB2F165667C5)

# Ranges at least this long are rare, so they are hashed individually with the xxhash library.
_LONG_INPUT_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 avalanche, a uint64 bijection where each input bit affects all output bits."""
    values = values ^ (values >> 33)
    values *= _P2
    values ^= values >> 29
    values *= _P3
    values ^= values >> 32
    return values


def xxh64(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the XXH64 hash of each range of `data`. Matches Spark's `xxhash64` with seed 42."""
    u64_view = _uint64_view(data)
    lengths = ends - starts
    state = lengths.astype(np.uint64) + _P5 + np.uint64(seed)
    for pos in range(0, _LONG_INPUT_BYTES - 8, 8):
        rows = np.flatnonzero(lengths >= pos + 8)
        lane = _rotate_left(u64_view[starts[rows] + pos] * _P2, 31) * _P1
        state[rows] = _rotate_left(state[rows] ^ lane, 27) * _P1 + _P4
    tail = u64_view[starts + (lengths & ~7)]
    rows = np.flatnonzero(lengths & 4 > 0)
    state[rows] = (
        _rotate_left(state[rows] ^ (tail[rows] & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
    )
    tail[rows] >>= 32
    for pos in range(3):
        rows = np.flatnonzero(lengths & 3 > pos)
        state[rows] = (
            _rotate_left(state[rows] ^ (tail[rows] >> 8 * pos & 0xFF) * _P5, 11) * _P1
        )
    return _hash_long_ranges(mix(state), data, starts, ends, seed)


def fast_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a non-standard hash of each range, using one mixing round for words up to 8 bytes."""
    u64_view = _uint64_view(data)
    lengths = ends - starts
    head = u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    state = mix(head + lengths.astype(np.uint64) * _P1)
    for pos in range(8, _LONG_INPUT_BYTES, 8):
        rows = np.flatnonzero(lengths > pos)
        lane = (
            u64_view[starts[rows] + pos]
            & _LOW_BYTE_MASKS[np.minimum(lengths[rows] - pos, 8)]
        )
        state[rows] = mix(state[rows] + lane)
    return _hash_long_ranges(state, data, starts, ends, 0)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes, indexed by the window's start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    state = hashes[:n_windows].copy()
    for offset in range(1, width):
        state *= _P1
        state += hashes[offset : offset + n_windows]
    return mix(state)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)


def _uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def _hash_long_ranges(
    hashes: np.ndarray,
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    seed: int,
) -> np.ndarray:
    rows = np.flatnonzero(ends - starts >= _LONG_INPUT_BYTES)
    view = memoryview(data)
    bounds = zip(starts[rows].tolist(), ends[rows].tolist())
    hashes[rows] = np.fromiter(
        (xxhash.xxh64_intdigest(view[a:b], seed) for a, b in bounds), "u8"
    )
    return hashes
