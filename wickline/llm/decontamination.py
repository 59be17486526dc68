"""Benchmark decontamination: find n-gram overlap between benchmark items and a corpus.

Implements Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994), over words instead
of characters. The benchmark is broadcast so documents can be scanned without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm import arrays
from wickline.llm.batches import (
    array_function,
    broadcast_model,
    evaluate_once,
    temp_column_name,
    with_struct_fields,
)
from wickline.llm.hashing import window_hashes
from wickline.llm.words import ALPHANUMERIC, Words
from wickline.session import configure_session
from wickline.storage import stored

_MATCH_SCHEMA = f"n_words long, hit_spans {arrays.SPANS_TYPE}, item_ids array<string>"
# Text is split into lanes of this many words, whose cursors advance in one vectorized step.
_LANE_WORDS = 128
_COMPARISON_BATCH_SIZE = 20_000
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    text_col: str = "text",
    shard_bytes: int = 8 * 1024**2,
) -> DataFrame:
    """Annotate each document with its matches against `benchmark_df` (item_id, text).

    Words are runs of letters and digits, with A-Z lowercased. Each n-gram of `window` words in an
    item is a pattern; a shorter item is a single pattern. Adds `n_words`, `hit_spans` (word ranges
    covered by any match), `n_hit` (their total length), `item_ids` (matched items, as sorted
    strings) and `contaminated`, replacing existing columns with the same names.

    The benchmark is broadcast in shards of at most `shard_bytes` of text, each about eight times
    that size once indexed. Each additional shard requires another scan of the documents.

    Null and empty texts in either input have no words, and long texts are searched in full. Items
    with a null ID still match but are omitted from `item_ids`. Duplicate items count once, and
    duplicate documents get identical results. An empty benchmark flags no documents.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    spark = configure_session(docs_df.sparkSession)
    text = F.col(text_col)
    index, prior_hits_df = None, None
    for items in _iter_shards(benchmark_df, shard_bytes):
        if index is not None:
            hits_df = docs_df.select(
                F.sha2(text, 256).alias("digest"), _search(index, text).alias("hit")
            )
            hits_df = stored(
                hits_df.select("digest", "hit.*").filter(F.size("hit_spans") > 0)
            )
            prior_hits_df = (
                hits_df if prior_hits_df is None else prior_hits_df.union(hits_df)
            )
            index.destroy()
        index = broadcast_model(spark, BenchmarkIndex(items, window))
    if prior_hits_df is None:
        result_df = with_struct_fields(docs_df, _search(index, text))
    else:
        result_df = _search_and_merge_hits(
            docs_df, text, _search(index, text), prior_hits_df
        )
    n_hit = F.aggregate(
        "hit_spans", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return result_df.withColumns(
        {"n_hit": n_hit.cast("long"), "contaminated": n_hit > 0}
    )


@dataclass(frozen=True)
class _PatternSet:
    """Wu-Manber lookup tables for all distinct patterns of one length.

    `shifts` maps the hash of a word block to its minimum distance from the end of any pattern.
    `keys` is sorted: the high 32 bits hash a pattern's last block and select the bucket, and the
    low 32 bits hash its first block and act as a prefix filter. Pattern `p` starts at word
    `firsts[p]` of the benchmark and belongs to the items in `items[p]`.
    """

    length: int
    block: int
    shifts: np.ndarray
    keys: np.ndarray
    firsts: np.ndarray
    items: pa.ListArray

    @classmethod
    def of(cls, hashes: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int):
        """Index the patterns beginning at `starts`, given the benchmark's word hashes."""
        pattern_hashes = window_hashes(hashes, length)[starts]
        order = np.lexsort((items, pattern_hashes))
        _, group_starts = np.unique(pattern_hashes[order], return_index=True)
        item_lists = arrays.list_array(
            items[order].astype(np.int32), np.append(group_starts, len(order))
        )
        starts = starts[order[group_starts]]

        block_size = min(3, (length + 1) // 2)
        block_hashes = window_hashes(hashes, block_size)
        suffix_offset = length - block_size
        shifts = np.full(
            1 << (4 * len(starts)).bit_length() + 2,
            min(suffix_offset + 1, 255),
            np.uint8,
        )
        for distance in reversed(range(shifts[0])):
            shifts[
                block_hashes[starts + suffix_offset - distance] & len(shifts) - 1
            ] = distance
        keys = cls._keys(block_hashes, starts, suffix_offset)
        order = np.argsort(keys)
        return cls(
            length,
            block_size,
            shifts,
            keys[order],
            starts[order],
            item_lists.take(order),
        )

    @staticmethod
    def _keys(
        block_hashes: np.ndarray, starts: np.ndarray, suffix_offset: int
    ) -> np.ndarray:
        return (
            block_hashes[starts + suffix_offset] & ~_LOW_32_BITS_MASK
            | block_hashes[starts] & _LOW_32_BITS_MASK
        )

    def candidates(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate matches to verify, as (text positions, pattern indices)."""
        block_hashes = window_hashes(hashes, self.block)
        suffix_offset = self.length - self.block
        positions = self._unskipped(block_hashes[suffix_offset:])
        keys = self._keys(block_hashes, positions, suffix_offset)
        buckets = np.searchsorted(self.keys, keys)
        sizes = np.searchsorted(self.keys, keys, side="right") - buckets
        for chunk in arrays.chunk_slices(sizes, _COMPARISON_BATCH_SIZE):
            yield np.repeat(positions[chunk], sizes[chunk]), arrays.concat_ranges(
                buckets[chunk], sizes[chunk]
            )

    def _unskipped(self, suffix_hashes: np.ndarray) -> np.ndarray:
        cursors = np.arange(0, len(suffix_hashes), _LANE_WORDS)
        ends = np.minimum(cursors + _LANE_WORDS, len(suffix_hashes))
        positions = [cursors[:0]]
        while len(cursors):
            shift = self.shifts[suffix_hashes[cursors] & len(self.shifts) - 1]
            positions.append(cursors[shift == 0])
            cursors = cursors + np.maximum(shift, 1)
            cursors, ends = cursors[cursors < ends], ends[cursors < ends]
        return np.concatenate(positions)


class BenchmarkIndex:
    """Multi-pattern search index over benchmark items.

    Each pattern length has its own tables, so one short item does not reduce every shift distance.
    """

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        item_ids = sorted({item_id for item_id, _ in items if item_id is not None})
        code_by_id = {item_id: code for code, item_id in enumerate([*item_ids, None])}
        codes = np.array([code_by_id[item_id] for item_id, _ in items], np.int64)
        self.names = pa.array(item_ids, pa.string())
        self.words = Words.of(
            pa.array([text for _, text in items], pa.string()), ALPHANUMERIC
        )

        hashes = self.words.hashes()
        lengths = np.minimum(self.words.counts, window)
        self.pattern_sets = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            counts = np.where(lengths == length, self.words.counts - length + 1, 0)
            starts = arrays.concat_ranges(self.words.offsets[:-1], counts)
            self.pattern_sets.append(
                _PatternSet.of(hashes, starts, codes.repeat(counts), length)
            )

    def search(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts, ALPHANUMERIC)
        hit_mask = np.zeros(len(words), bool)
        stride = len(self.names) + 1
        pairs = np.zeros(0, np.int64)
        for patterns, positions, pattern_ids in self._occurrences(words):
            hit_mask[positions[:, None] + np.arange(patterns.length)] = True
            rows = arrays.parent_indices_at(words.offsets, positions)
            rows, pattern_ids = np.unique(np.stack([rows, pattern_ids]), axis=1)
            items = patterns.items.take(pattern_ids)
            rows = rows.repeat(arrays.list_lengths(items))
            pairs = np.union1d(pairs, rows * stride + items.flatten().to_numpy())
        rows, items = np.divmod(pairs[pairs % stride < len(self.names)], stride)
        item_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return arrays.struct_array(
            n_words=words.counts,
            hit_spans=arrays.mask_to_spans(hit_mask, words.offsets),
            item_ids=arrays.list_array(self.names.take(items), item_offsets),
        )

    def _occurrences(
        self, words: Words
    ) -> Iterator[tuple[_PatternSet, np.ndarray, np.ndarray]]:
        """Yield candidates that match their pattern byte for byte within a single text."""
        hashes = words.hashes()
        for patterns in self.pattern_sets:
            steps = np.arange(patterns.length)
            for positions, pattern_ids in patterns.candidates(hashes):
                doc_idx = positions[:, None] + steps
                benchmark_idx = patterns.firsts[pattern_ids, None] + steps
                is_equal = words.equal(
                    doc_idx.ravel(), self.words, benchmark_idx.ravel()
                ).reshape(doc_idx.shape)
                text_ends = words.offsets[
                    arrays.parent_indices_at(words.offsets, positions) + 1
                ]
                is_match = is_equal.all(axis=1) & (
                    positions + patterns.length <= text_ends
                )
                if is_match.any():
                    yield patterns, positions[is_match], pattern_ids[is_match]


def _iter_shards(
    benchmark_df: DataFrame, shard_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield at least one shard of items, fetching one partition to the driver at a time."""
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), "text", F.octet_length("text")
    )
    shard, size = [], 0
    for item_id, text, text_size in items_df.dropna(subset="text").toLocalIterator():
        if shard and size + text_size > shard_bytes:
            yield shard
            shard, size = [], 0
        shard.append((item_id, text))
        size += text_size + 1
    yield shard


def _search(index: Broadcast, text: Column) -> Column:
    return evaluate_once(
        array_function(lambda texts: index.value.search(texts), _MATCH_SCHEMA)(text)
    )


def _search_and_merge_hits(
    docs_df: DataFrame, text: Column, search_expr: Column, prior_hits_df: DataFrame
) -> DataFrame:
    """Match against the last shard and merge in earlier shards' hits, joining on the text hash."""
    digest_col = temp_column_name()
    spans_col = temp_column_name()
    items_col = temp_column_name()
    prior_hits_df = prior_hits_df.groupBy(F.col("digest").alias(digest_col)).agg(
        F.flatten(F.collect_set("hit_spans")).alias(spans_col),
        F.flatten(F.collect_set("item_ids")).alias(items_col),
    )
    result_df = with_struct_fields(
        docs_df.withColumn(digest_col, F.sha2(text, 256)), search_expr
    )
    merged_cols = {
        "hit_spans": _merge_spans(
            F.concat("hit_spans", F.coalesce(spans_col, F.array()))
        ),
        "item_ids": F.sort_array(
            F.array_union("item_ids", F.coalesce(items_col, F.array()))
        ),
    }
    return (
        result_df.join(prior_hits_df, digest_col, "left")
        .withColumns(merged_cols)
        .drop(digest_col, spans_col, items_col)
    )


def _merge_spans(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended_span = last.withField("end", F.greatest(last.end, span.end))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        return F.when(span.start <= last.end, merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(
        F.sort_array(spans), F.array().cast(arrays.SPANS_TYPE), merge_span
    )
