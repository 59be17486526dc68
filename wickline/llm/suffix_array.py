"""Suffix arrays over integer tokens, for finding long repeated substrings."""

import numpy as np


def suffix_array(tokens: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Return suffix starts in sorted order, using prefix doubling (Manber and Myers, 1993).

    Tokens must be below 2 ** 31. Only tied suffixes are re-sorted in each round. If `depth` is set,
    the order of suffixes that share at least that many leading tokens is unspecified.
    """
    size = len(tokens)
    order, tied = np.arange(size), np.arange(size)
    ranks = np.append(tokens.astype(np.int64) + 1, 0)
    width = 1
    while len(tied) and (width == 1 or width < (depth or size)):
        suffixes = order[tied]
        keys = ranks[suffixes] << 31 | ranks[np.minimum(suffixes + width, size)]
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_boundary = np.diff(keys[key_order], prepend=-1, append=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(np.where(is_boundary[:-1], tied + 1, 0))
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        width = 2 * width
    return order


def common_prefixes(tokens: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return each sorted suffix's common prefix length with its predecessor, capped at `limit`."""
    padded = np.append(tokens, -1)
    lengths = np.zeros(len(order), np.int64)
    active = np.arange(1, len(order))
    for step in range(limit):
        active = active[
            padded[order[active] + step] == padded[order[active - 1] + step]
        ]
        lengths[active] += 1
    return lengths


def prefix_intervals(tokens: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Assign ids to the suffixes at `starts`, equal exactly when their first `length` tokens match.

    All occurrences of a substring are contiguous in the suffix array, forming an interval whose
    longest common prefix (LCP) is at least as long as the substring.
    """
    order = suffix_array(tokens, length)
    order = order[np.bincount(starts, minlength=len(tokens))[order] > 0]
    interval_ids = np.zeros(len(tokens), np.int64)
    interval_ids[order] = np.cumsum(common_prefixes(tokens, order, length) < length)
    return interval_ids[starts]
