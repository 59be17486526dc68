"""Detect boilerplate passages repeated verbatim on most pages of a site, anywhere in a block.

The sparse suffix array identifies repeated blocks, but not the boundaries of a repeat. This module
therefore counts the leading n-gram (`head`) of every suffix. A first pass counts map-side, which
resolves sites whose pages are mostly co-located in the input. Pages of the remaining sites are
then sorted by site to limit the number of partial counts.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm import arrays
from wickline.llm.batches import chunk_rows
from wickline.llm.hashing import window_hashes
from wickline.llm.html_blocks import CHROME, parse_pages
from wickline.llm.words import Words

COUNT_COLUMNS = "head long, holders long, terse_parts long"

_COUNTS_SCHEMA = f"site long, {COUNT_COLUMNS}"
_CHUNK_BYTES = 1024 * 1024
# Maximum number of site ids to broadcast for early page pruning. Does not affect the result.
_BROADCAST_SITES = 100_000


def count_unsorted_heads(
    pages: pa.RecordBatch, blocks: pd.DataFrame, min_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Compute partial counts for an unsorted chunk, always pruning single-page n-grams."""
    is_multi_page_site = pd.Index(pages["site"].to_numpy()).duplicated(keep=False)
    return _partial_counts(
        pages, blocks[is_multi_page_site[blocks["page"]]], min_tokens, terse_from=1
    )


def merge_counts(counts: DataFrame, *keep: str) -> DataFrame:
    """Sum the partial counts of all chunks by site, n-gram and any `keep` columns."""
    sums = [F.sum(name).alias(name) for name in ("holders", "terse_parts")]
    return counts.groupBy("site", "head", *keep).agg(*sums)


def find_passage_heads(
    pages: DataFrame,
    reference_pages: DataFrame,
    unsorted_counts: DataFrame,
    min_tokens: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each site's `passages`: the n-grams on at least `quorum` of its `reference_pages`."""
    sites = unsorted_counts.where("head IS NULL")
    sites = sites.selectExpr("site", "holders AS pages", "terse_parts AS all_terse")
    sites = materialize(
        sites.join(reference_pages.drop("page").distinct(), "site", "left")
    )
    resolved = materialize(_resolve_from_unsorted_counts(unsorted_counts, sites))
    unresolved = materialize(reference_pages.join(resolved, "site", "left_anti"))
    recounted = _resolve_by_sorting(pages, unresolved, sites, min_tokens, materialize)
    return materialize(resolved.where("size(passages) > 0").union(recounted))


def _resolve_from_unsorted_counts(counts: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the sites whose `passages` are fully determined by the unsorted counts.

    These counts include duplicates and non-reference pages, so they only bound the number of
    reference pages (`witnesses`) containing an n-gram. The upper bound is its page count
    (`holders`) plus one for each chunk that may have pruned it. The lower bound is the number of
    reference pages minus the site's pages not counted in `holders`.
    """
    counts = counts.join(sites.where("all_terse < quorum"), "site")
    # The summary row (null `head`) always passes this filter, retaining sites with no passages.
    candidates = counts.where("holders + all_terse - terse_parts >= quorum")
    is_confirmed = F.expr("witnesses - (pages - holders) >= quorum")
    site_results = candidates.groupBy("site").agg(
        F.collect_list(F.when(is_confirmed, F.col("head"))).alias("passages"),
        F.bool_and(is_confirmed).alias("is_settled"),
    )
    return site_results.where("is_settled").select("site", "passages")


def _resolve_by_sorting(
    pages: DataFrame,
    reference_pages: DataFrame,
    site_sizes: DataFrame,
    min_tokens: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute `passages` for the sites in `reference_pages`, counting only those pages.

    A chunk with multiple pages of a site prunes n-grams found on only one of them. An n-gram pruned
    from every chunk is therefore on at most half of the pages, below any quorum. Other n-grams are
    recounted without pruning if the omitted pages could bring them up to the quorum.
    """

    def count_ngrams(chosen: DataFrame, may_be_terse: bool) -> DataFrame:
        count_fn = partial(_count_heads, min_tokens, may_be_terse)
        candidate_pages = _prune_unselected_sites(pages, chosen, site_sizes)
        return _sorted_by_site(candidate_pages, chosen).mapInArrow(
            count_fn, _COUNTS_SCHEMA
        )

    counts = materialize(merge_counts(count_ngrams(reference_pages, True)))
    chunk_totals = counts.where("head IS NULL").select(
        "site", F.col("terse_parts").alias("all_terse")
    )
    sites = (
        reference_pages.select("site", "quorum")
        .distinct()
        .join(chunk_totals, "site", "left")
        .fillna(0)
    )
    counts = counts.where("head IS NOT NULL").join(materialize(sites), "site")
    counts = materialize(counts.where("holders + all_terse - terse_parts >= quorum"))
    confirmed = counts.where("holders >= quorum").select("site", "head")
    ambiguous = counts.where("holders < quorum").select("site", "head", "quorum")
    if not ambiguous.isEmpty():
        exact_counts = count_ngrams(
            reference_pages.join(ambiguous, "site", "left_semi"), False
        )
        exact_counts = merge_counts(
            exact_counts.join(materialize(ambiguous), ["site", "head"]), "quorum"
        )
        confirmed = confirmed.union(
            exact_counts.where("holders >= quorum").select("site", "head")
        )
    return confirmed.groupBy("site").agg(F.collect_list("head").alias("passages"))


def remove_passages(
    texts: np.ndarray, page: np.ndarray, passages: pa.Array, min_tokens: int
) -> np.ndarray:
    """Remove from each block's text the words covered by any of its page's `passages`."""
    words, starts, ngram_hashes = _hash_ngrams(texts, min_tokens)
    block_indices = arrays.parent_indices_at(words.offsets, starts)
    passage_keys = passages.flatten().to_numpy() + arrays.parent_indices(
        arrays.list_lengths(passages)
    )
    is_match = pd.Index(ngram_hashes + page[block_indices]).isin(passage_keys)
    is_covered = arrays.coverage_mask(
        len(words), starts[is_match], starts[is_match] + min_tokens
    )
    texts = texts.copy()
    for i in np.unique(block_indices[is_match]):
        block_mask = is_covered[words.offsets[i] : words.offsets[i + 1]].tolist()
        texts[i] = " ".join(
            word for word, drop in zip(texts[i].split(" "), block_mask) if not drop
        )
    return texts


def _prune_unselected_sites(
    pages: DataFrame, chosen: DataFrame, site_sizes: DataFrame
) -> DataFrame:
    """Drop the largest sites not in `chosen` before the shuffle; the rest are filtered after it."""
    unselected = site_sizes.join(chosen.select("site").distinct(), "site", "left_anti")
    largest = unselected.orderBy(F.desc("pages"), "site").limit(_BROADCAST_SITES)
    return pages.join(F.broadcast(largest.select("site")), "site", "left_anti")


def _sorted_by_site(pages: DataFrame, chosen: DataFrame) -> DataFrame:
    """Return one row per page in `chosen`, by selecting the row that follows its marker row.

    Range partitioning on site and page spreads a large site across multiple tasks.
    """
    pages = pages.select("site", "page", "html")
    markers = chosen.select("site", "page", F.lit(True).alias("is_mark"))
    df = pages.mapInArrow(_deduplicate_pages, pages.schema).unionByName(
        markers, allowMissingColumns=True
    )
    page_window = Window.partitionBy("site", "page").orderBy(F.desc("is_mark"))
    df = df.repartitionByRange("site", "page")
    df = df.withColumn("is_chosen", F.lag("is_mark").over(page_window))
    return df.where("is_chosen").select(pages.columns)


def _deduplicate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pages in batches:
        yield pages.take(np.unique(pages["page"].to_numpy(), return_index=True)[1])


def _count_heads(
    min_tokens: int, may_be_terse: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse deduplicated pages and yield partial n-gram counts matching `_COUNTS_SCHEMA`."""
    for pages in (
        b[rows] for b in batches for rows in chunk_rows(b["html"], _CHUNK_BYTES)
    ):
        blocks, _ = parse_pages(pages["html"].to_pylist())
        yield from _partial_counts(
            pages, blocks, min_tokens, 2 if may_be_terse else math.inf
        )


def _partial_counts(
    pages: pa.RecordBatch, blocks: pd.DataFrame, min_tokens: int, terse_from: float
) -> Iterator[pa.RecordBatch]:
    """Yield one chunk's page counts per site and n-gram, matching `_COUNTS_SCHEMA`.

    Single-page n-grams are pruned for sites with at least `terse_from` pages in the chunk. Each
    such site also gets a summary row with a null `head` and its page count in the chunk as
    `holders`.
    """
    blocks = blocks[blocks["zone"] != CHROME]
    words, _, ngram_hashes = _hash_ngrams(blocks["text"].to_numpy(object), min_tokens)
    page = (
        blocks["page"].to_numpy().repeat(np.maximum(words.counts - min_tokens + 1, 0))
    )
    site_codes, sites = pd.factorize(pages["site"].to_numpy())
    site_sizes = np.bincount(site_codes)
    prune_flags = (site_sizes >= terse_from).astype(np.int64)

    codes, unique_keys = pd.factorize(ngram_hashes + site_codes[page])
    page_counts = np.bincount(
        pd.unique(page * len(unique_keys) + codes) % max(len(unique_keys), 1)
    )
    example_indices = np.zeros(len(unique_keys), np.int64)
    example_indices[codes] = np.arange(len(codes))
    key_sites = site_codes[page[example_indices]]
    names = ["site", "head", "holders", "terse_parts"]
    counts = pa.record_batch(
        [
            sites[key_sites],
            ngram_hashes[example_indices],
            page_counts,
            prune_flags[key_sites],
        ],
        names,
    )
    yield counts.filter(page_counts > prune_flags[key_sites])
    null_hashes = pa.nulls(len(sites), pa.int64())
    yield pa.record_batch([sites, null_hashes, site_sizes, prune_flags], names).filter(
        prune_flags > 0
    )


def _hash_ngrams(
    texts: np.ndarray, min_tokens: int
) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the tokenized texts, and the start and hash of each n-gram of `min_tokens` words."""
    words = Words.of(pa.array(texts, pa.string()))
    starts = words.window_starts(min_tokens)
    return (
        words,
        starts,
        window_hashes(words.hashes(), min_tokens)[starts].view(np.int64),
    )
