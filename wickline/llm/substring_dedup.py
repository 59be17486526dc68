"""Seed-and-extend substring deduplication: remove passages that occur in an earlier document.

1. Winnowing (Schleimer et al., 2003) selects an anchor (a short n-gram) from every minimum-length
   window, based only on that window's contents. Identical windows therefore share an anchor.
2. Each occurrence of an anchor (a seed) is joined only to the anchor's first occurrence, so the
   number of matches is linear in the number of occurrences rather than quadratic.
3. Neighbouring seeds with the same alignment between two documents form a chain. Each chain is
   extended word by word in both directions, keeping maximal matches that reach the minimum length.
4. A window that does not match its anchor's first occurrence may still match another window. That
   window is then unmatched too, so comparing unmatched windows to each other makes the result exact.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.logic import let
from wickline.llm import arrays
from wickline.llm.batches import (
    array_function,
    evaluate_once,
    chunk_rows,
    temp_column_name,
    with_struct_fields,
)
from wickline.llm.hashing import mix, window_hashes
from wickline.llm.words import Words, space_terminated, split_words
from wickline.session import configure_session
from wickline.storage import scratch_tables, stored

# Texts are joined in tiles of this many words to avoid shuffling a whole document per match.
_TILE_WORDS = 64
_POSITION_MASK = np.uint64(0xFFFFFFFF)

_SEEDS_SCHEMA = "anchor long, salt int, doc long, at int"
# Each row is a confirmed duplicate span, or an unmatched window with its 128-bit digest.
_MATCHES_SCHEMA = "doc long, start int, end int, high long, low long"


def remove_duplicate_passages(
    docs: DataFrame, min_words: int = 13, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove passages of at least `min_words` words that occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization, always against the
    original input. Whitespace in the remaining text is preserved. Adds `n_words`, `n_removed` and
    `repeats` (the maximal spans of removed words), replacing any columns with those names.

    Ids must be integers that identify the texts; duplicate rows get identical results. Rows with a
    null id are excluded from matching. Null and empty texts are unchanged, and long texts are not
    truncated. Repeats within a single document are kept. Empty input produces no rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    join_key = temp_column_name()
    spans_col = temp_column_name()
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")
    )
    with scratch_tables(configure_session(docs.sparkSession)) as materialize:
        duplicates = _find_duplicate_spans(
            texts.dropna(), min_words, materialize
        ).groupBy(F.col("doc").alias(join_key))
        duplicates = stored(
            duplicates.agg(F.collect_list(F.struct("start", "end")).alias(spans_col))
        )
    result_schema = f"`{text_col}` string, n_words long, n_removed long, repeats {arrays.SPANS_TYPE}"
    remove_spans_udf = array_function(
        partial(_remove_spans, min_words, text_col), result_schema
    )
    joined = docs.join(duplicates, F.col(id_col) == F.col(join_key), "left")
    return with_struct_fields(
        joined, evaluate_once(remove_spans_udf(text_col, spans_col))
    ).drop(join_key, spans_col)


def _anchor_length(min_words: int) -> int:
    """Return the anchor length, balancing spurious matches (short) against seed density (long)."""
    return min_words // 2 + 1


def _find_duplicate_spans(
    texts: DataFrame, min_words: int, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return (doc, start, end) spans covering each duplicate window's first occurrence per text."""
    chains = materialize(
        _build_seed_chains(
            materialize(_find_shared_seeds(texts, min_words)), materialize
        )
    )
    tiles = materialize(_extract_tiles(texts, chains, min_words))
    paired = chains.join(
        tiles.toDF("source", "source_tile", "theirs"), ["source", "source_tile"]
    )
    paired = paired.join(tiles.toDF("doc", "tile", "ours"), ["doc", "tile"])
    extended = materialize(
        paired.mapInArrow(partial(_extend_chain_batches, min_words), _MATCHES_SCHEMA)
    )

    unmatched = extended.where(F.col("high").isNotNull())
    doc_ranges = unmatched.groupBy("high", "low").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last")
    )
    shared_digests = materialize(doc_ranges.where("first < last"))
    duplicates = unmatched.join(shared_digests, ["high", "low"]).where("doc > first")
    confirmed = extended.where(F.col("high").isNull())
    return confirmed.select("doc", "start", "end").union(
        duplicates.select("doc", "start", "end")
    )


def _find_shared_seeds(texts: DataFrame, min_words: int) -> DataFrame:
    """Return seeds whose anchor repeats. Sorting keeps salts deterministic across task retries."""
    seeds = texts.sortWithinPartitions("doc").mapInArrow(
        partial(_generate_salted_seeds, min_words), _SEEDS_SCHEMA
    )
    seed_count = F.count("*").over(Window.partitionBy("anchor", "salt"))
    shared = seeds.withColumn("copies", seed_count).where(
        "at >= 0 AND (salt > 0 OR copies > 1)"
    )
    return shared.select("anchor", "doc", "at")


def _generate_salted_seeds(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield all seeds, salted to avoid skew: each (anchor, salt) has at most one row per batch.

    An anchor that repeats within a batch is already known to be shared, so its seeds can go to any
    partition. An unsalted marker row at position -1 lets singleton seeds in other batches match it.
    """
    for batch in filter(len, batches):
        ids, texts = batch["doc"].to_numpy(), batch["text"]
        chunk_seeds = [
            winnow(ids[rows], Words.of(texts[rows]), min_words)
            for rows in chunk_rows(texts)
        ]
        anchors, docs, positions = map(np.concatenate, zip(*chunk_seeds))
        is_repeated = pd.Index(anchors).duplicated(keep=False)
        salts = np.where(is_repeated, np.arange(1, len(anchors) + 1, dtype=np.int32), 0)
        yield pa.record_batch(
            {"anchor": anchors, "salt": salts, "doc": docs, "at": positions}
        )
        markers = pd.unique(anchors[is_repeated])
        zeros = np.zeros(len(markers), np.int32)
        yield pa.record_batch(
            {"anchor": markers, "salt": zeros, "doc": 0 * markers, "at": zeros - 1}
        )


def winnow(
    ids: np.ndarray, words: Words, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor hash, document id and position of each seed.

    A window's anchor is its n-gram with the smallest hash, with ties going to the leftmost. Windows
    repeated within a text need no extra seed, as they get the same result as the first occurrence.
    """
    hashes = words.hashes()
    width = _anchor_length(min_words)
    window_starts, window_keys = _window_keys_by_text(words, hashes, min_words)
    anchors = window_hashes(hashes, width)
    ranks = anchors & ~_POSITION_MASK | np.arange(len(anchors), dtype=np.uint64)
    n_windows = max(len(words) - min_words + 1, 0)
    min_ranks = reduce(
        np.minimum, (ranks[i : i + n_windows] for i in range(min_words - width + 1))
    )
    seed_starts = (
        min_ranks[window_starts[~pd.Index(window_keys).duplicated()]] & _POSITION_MASK
    ).view(np.int64)
    seed_starts = seed_starts[np.diff(seed_starts, prepend=-1) > 0]
    rows = arrays.parent_indices_at(words.offsets, seed_starts)
    return (
        anchors[seed_starts].view(np.int64),
        ids[rows],
        (seed_starts - words.offsets[rows]).astype("i4"),
    )


def _window_keys_by_text(
    words: Words, hashes: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's start and a key shared only by identical windows in the same text."""
    window_starts = words.window_starts(min_words)
    text_indices = arrays.parent_indices(np.maximum(words.counts - min_words + 1, 0))
    return window_starts, window_hashes(hashes, min_words)[
        window_starts
    ] + text_indices.view(np.uint64)


def _build_seed_chains(
    seeds: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Join each seed to its anchor's first occurrence, then group by tile pair and alignment."""
    first_seeds = seeds.groupBy("anchor").agg(
        F.min(F.struct("doc", "at")).alias("first"), F.max("doc").alias("last")
    )
    first_seeds = first_seeds.where("first.doc < last").select("anchor", "first.*")
    matches = seeds.join(
        materialize(first_seeds.toDF("anchor", "source", "source_at")), "anchor"
    )
    return (
        matches.where("doc != source OR at != source_at")
        .groupBy(
            "doc",
            F.expr(f"int(at div {_TILE_WORDS})").alias("tile"),
            "source",
            F.expr(f"int(source_at div {_TILE_WORDS})").alias("source_tile"),
            (F.col("source_at") - F.col("at")).alias("shift"),
        )
        .agg(F.min("at").alias("first_seed"), F.max("at").alias("last_seed"))
    )


def _extract_tiles(texts: DataFrame, chains: DataFrame, min_words: int) -> DataFrame:
    """Extract each distinct tile referenced by a chain, with `min_words` of overlap per side."""
    required_tiles = chains.select("doc", "tile").union(
        chains.select("source", "source_tile")
    )
    required_tiles = required_tiles.groupBy("doc").agg(
        F.collect_set("tile").alias("tiles")
    )

    def slice_tile(words: Column, tile: Column) -> Column:
        start = F.greatest(tile * _TILE_WORDS - min_words, F.lit(0))
        tile_words = F.slice(
            words, start + 1, (tile + 1) * _TILE_WORDS + min_words - start
        )
        return F.struct(tile.alias("tile"), F.concat_ws(" ", tile_words).alias("words"))

    words = split_words(F.col("text"))
    tiles = let(
        words,
        lambda doc_words: F.transform(
            "tiles", lambda tile: slice_tile(doc_words, tile)
        ),
    )
    return texts.join(required_tiles, "doc").select("doc", F.inline(tiles)).distinct()


def _extend_chain_batches(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunk_rows(batch["ours"]):
            yield from _extend_chains(batch[rows], min_words)


def _extend_chains(chains: pa.RecordBatch, min_words: int) -> Iterator[pa.RecordBatch]:
    """Compare each chain to its source, extending both ways as far as its seeds' windows reach.

    A match that continues past that range contains another seed and is handled by its chain.
    """
    doc_words = Words.of(chains["ours"])
    source_words = Words.of(chains["theirs"])
    names = "doc", "source", "tile", "source_tile", "shift", "first_seed", "last_seed"
    doc, source, tile, source_tile, shift, first, last = (
        chains[n].to_numpy() for n in names
    )
    doc_start = np.maximum(tile * _TILE_WORDS - min_words, 0)
    source_start = np.maximum(source_tile * _TILE_WORDS - min_words, 0)
    left = np.maximum(first + _anchor_length(min_words) - min_words, 0)
    right = np.maximum(np.minimum(last + min_words, doc_start + doc_words.counts), left)

    chain_idx = arrays.parent_indices(right - left)
    positions = arrays.concat_ranges(left, right - left)
    doc_word_idx = positions + (doc_words.offsets[:-1] - doc_start)[chain_idx]
    source_word_idx = (
        positions + (source_words.offsets[:-1] + shift - source_start)[chain_idx]
    )
    is_match = (source_word_idx >= source_words.offsets[chain_idx]) & (
        source_word_idx < source_words.offsets[chain_idx + 1]
    )
    is_match[is_match] = doc_words.equal(
        doc_word_idx[is_match], source_words, source_word_idx[is_match]
    )
    starts, ends = arrays.find_runs(is_match, arrays.lengths_to_offsets(right - left))
    starts, ends = starts[ends - starts >= min_words], ends[ends - starts >= min_words]

    def build_batch(
        indices: np.ndarray, length: np.ndarray | int, high, low
    ) -> pa.RecordBatch:
        start = positions[indices].astype("i4")
        end = (positions[indices] + length).astype("i4")
        return pa.record_batch(
            dict(doc=doc[chain_idx[indices]], start=start, end=end, high=high, low=low)
        )

    is_later_doc = (doc > source)[chain_idx[starts]]
    null_digests = pa.nulls(is_later_doc.sum(), pa.int64())
    yield build_batch(
        starts[is_later_doc], (ends - starts)[is_later_doc], null_digests, null_digests
    )

    is_resolved = arrays.coverage_mask(len(positions), starts, ends - min_words + 1)
    unmatched = np.flatnonzero(
        ~is_resolved & (positions + min_words <= right[chain_idx])
    )
    hashes = doc_words.hashes()[doc_word_idx]
    high, low = (window_hashes(h, min_words).view("i8") for h in (hashes, mix(hashes)))
    yield build_batch(unmatched, min_words, high[unmatched], low[unmatched])


def _remove_spans(
    min_words: int, text_col: str, texts: pa.Array, spans: pa.Array
) -> pa.StructArray:
    words = Words.of(texts)
    is_removed = _removed_words(words, spans, min_words)
    data, byte_offsets = space_terminated(texts)
    run_starts, run_ends = arrays.find_runs(is_removed, words.offsets)
    text_ends = byte_offsets[arrays.parent_indices_at(words.offsets, run_starts) + 1]
    next_word_starts = np.append(words.starts, len(data))[run_ends]
    keep_mask = ~arrays.coverage_mask(
        len(data), words.starts[run_starts], np.minimum(next_word_starts, text_ends)
    )
    keep_mask[byte_offsets[1:] - 1] = False
    cleaned_texts = arrays.text_array(
        data[keep_mask],
        arrays.lengths_to_offsets(arrays.segment_sums(keep_mask, byte_offsets)),
    )
    return arrays.struct_array(
        **{text_col: pc.if_else(texts.is_valid(), cleaned_texts, None)},
        n_words=words.counts,
        n_removed=arrays.segment_sums(is_removed, words.offsets),
        repeats=arrays.mask_to_spans(is_removed, words.offsets),
    )


def _removed_words(words: Words, spans: pa.Array, min_words: int) -> np.ndarray:
    """Return a word mask covering the windows in `spans` and their duplicates in the same text."""
    rows = arrays.parent_indices(arrays.list_lengths(spans))
    start, end = (
        words.offsets[rows] + field.to_numpy() for field in spans.flatten().flatten()
    )
    bounds = np.minimum([start, end - min_words + 1], words.offsets[rows + 1])
    window_starts, window_keys = _window_keys_by_text(words, words.hashes(), min_words)
    matched_keys = window_keys[arrays.coverage_mask(len(words), *bounds)[window_starts]]
    duplicate_starts = window_starts[pd.Index(window_keys).isin(matched_keys)]
    return arrays.coverage_mask(
        len(words), duplicate_starts, duplicate_starts + min_words
    )
