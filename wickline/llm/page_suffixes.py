"""Build partial per-host suffix arrays within a single task.

The task concatenates its pages' token streams, including both tags and words, and sorts the
suffixes. Tokens are salted by host, so suffixes from different hosts never share a prefix. The
array is sparse (Grabowski and Raniszewski, "Sampling the Suffix Array with Minimizers", 2015).
Sampling depends only on the page, so the merged array is independent of how pages are partitioned.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from wickline.llm import arrays
from wickline.llm.batches import chunk_rows
from wickline.llm.hashing import window_hashes
from wickline.llm.html_blocks import CHROME, parse_pages
from wickline.llm.site_passages import COUNT_COLUMNS, count_unsorted_heads
from wickline.llm.suffix_array import prefix_intervals
from wickline.llm.words import Words

# Each suffix has a prefix hash ("head") of its first tokens. The hash goes in `shared` if it occurs
# on multiple pages in this partial index, and in `lone` otherwise. A block counts as repeated if at
# least `needed` of its prefix hashes are shared.
BLOCKS_SCHEMA = (
    "site long, page long, block int, slot long, zone int, n_words int, needed int, "
    "shared array<long>, lone array<long>"
)
# The same parsing pass also emits the counts for `site_passages`, as rows with a null `page`.
BLOCKS_AND_COUNTS_SCHEMA = f"{BLOCKS_SCHEMA}, {COUNT_COLUMNS}"

_CHUNK_BYTES = 1024 * 1024
_UINT64_MAX = np.uint64(2**64 - 1)


def index_pages(
    min_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index (site, page, html) rows and yield batches matching `BLOCKS_AND_COUNTS_SCHEMA`."""
    for chunk in (
        b[rows] for b in batches for rows in chunk_rows(b["html"], _CHUNK_BYTES)
    ):
        _, unique_idx = np.unique(chunk["page"].to_numpy(), return_index=True)
        pages = chunk.take(unique_idx)
        blocks, _ = parse_pages(pages["html"].to_pylist())
        results = [
            _index(pages, blocks, min_tokens),
            *count_unsorted_heads(pages, blocks, min_tokens),
        ]
        yield from pa.concat_tables(
            map(pa.table, results), promote_options="default"
        ).to_batches()


def _index(
    pages: pa.RecordBatch, blocks: pd.DataFrame, min_tokens: int
) -> pa.RecordBatch:
    page = blocks["page"].to_numpy()
    site = pages["site"].to_numpy()[page]
    tokens, offsets = _token_stream(blocks, site)
    hashes, n_words = window_hashes(tokens, min_tokens), np.diff(offsets)[1::2]

    block_ids, starts = _indexed_suffixes(hashes, offsets, page, min_tokens)
    intervals = prefix_intervals(pd.factorize(tokens)[0], starts, min_tokens)
    _, unique_idx = np.unique(block_ids << 32 | intervals, return_index=True)
    block_ids, intervals, hashes = (
        block_ids[unique_idx],
        intervals[unique_idx],
        hashes[starts[unique_idx]],
    )
    is_shared = (
        np.bincount(np.unique(intervals << 32 | page[block_ids]) >> 32)[intervals] > 1
    )

    def group_hashes_by_block(mask: np.ndarray) -> pa.ListArray:
        counts = np.bincount(block_ids[mask], minlength=len(page))
        return arrays.list_array(
            hashes[mask].view(np.int64), arrays.lengths_to_offsets(counts)
        )

    min_matches = (np.bincount(block_ids, minlength=len(page)) + 1) // 2
    columns = {
        "site": site,
        "page": pages["page"].take(page),
        "block": arrays.concat_ranges(0, np.bincount(page)).astype(np.int32),
        "slot": blocks["slot"].to_numpy(np.int64),
        "zone": blocks["zone"].to_numpy(np.int32),
        "n_words": n_words.astype(np.int32),
        "needed": np.where(n_words < min_tokens, 1, min_matches).astype(np.int32),
        "shared": group_hashes_by_block(is_shared),
        "lone": group_hashes_by_block(~is_shared),
    }
    return pa.record_batch(columns).filter(n_words > 0)


def _token_stream(
    blocks: pd.DataFrame, site: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes of all pages, with offsets alternating between block tags and words.

    Words in boilerplate zones get a different salt, so a title does not count as repeated just
    because other pages link to it.
    """
    segments = np.column_stack([blocks["tags_before"], blocks["text"]]).ravel()
    words = Words.of(pa.array(segments, pa.string()))
    salts = np.column_stack(
        [site, site ^ (blocks["zone"].to_numpy() == CHROME)]
    ).ravel()
    return words.hashes() + salts.view(np.uint64).repeat(words.counts), words.offsets


def _indexed_suffixes(
    hashes: np.ndarray, offsets: np.ndarray, page: np.ndarray, min_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample suffixes for each block and return their block indices and start positions.

    Short blocks use suffixes whose prefix covers the whole block plus preceding or following
    tokens. Long blocks use their first and last prefixes and every local hash minimum, so a passage
    is sampled at the same positions regardless of its offset within a block.
    """
    tag_starts = offsets[:-1:2]
    first = offsets[1::2]
    end = offsets[2::2]
    last = end - min_tokens
    page_bounds = offsets[2 * arrays.lengths_to_offsets(np.bincount(page))]
    min_start = page_bounds[page]
    max_start = page_bounds[page + 1] - min_tokens
    start_with_tags = np.where(last < first, np.maximum(tag_starts, last), first)
    valid_blocks = np.flatnonzero((first < end) & (min_start <= max_start))
    boundary_starts = np.clip([first, last, start_with_tags], min_start, max_start)[
        :, valid_blocks
    ].ravel()

    inner_counts = np.maximum(last - first + 1, 0)
    radius = min_tokens // 2
    inner_starts = arrays.concat_ranges(first, inner_counts)
    padded_hashes = np.full(len(hashes) + 2 * radius, _UINT64_MAX)
    padded_hashes[inner_starts + radius] = hashes[inner_starts]
    is_local_min = np.ones(len(hashes), bool)
    for shift in range(2 * radius + 1):
        is_local_min &= hashes <= padded_hashes[shift : shift + len(hashes)]
    is_sampled = is_local_min[inner_starts]
    block_ids = np.append(
        np.tile(valid_blocks, 3), arrays.parent_indices(inner_counts)[is_sampled]
    )
    return block_ids, np.append(boundary_starts, inner_starts[is_sampled])
