"""Near-duplicate detection by SimHash, with bit-sliced comparison of the fingerprints.

Fingerprints follow Charikar (2002). Two fingerprints within Hamming distance `d` agree on at least
one of any `d + 1` disjoint bit masks (Manku et al., 2007), so only those that share a bucket are
compared. Texts are never shuffled, fingerprints are deduplicated before comparison, and candidate
pairs are never materialized as rows.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm import arrays
from wickline.llm.batches import array_function, group_starts, rebatch_by_group
from wickline.llm.components import EDGE_SCHEMA, connected_components, union_edges
from wickline.llm.hashing import xxh64
from wickline.llm.words import LOWER_CASE, Words
from wickline.session import configure_session
from wickline.storage import scratch_tables, stored

BITS = 64
SEED = 42

_ALL_LANES = np.uint64(2**BITS - 1)
_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_BLOCKS_PER_BATCH = 16_384
_PLANES_PER_CHECK = 8


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_rows: int = 8192,
) -> DataFrame:
    """Group near-duplicates and return each document's id, `fingerprint` and `component_id`.

    Documents share an edge if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the document's connected component. Buckets with more than
    `bucket_rows` distinct fingerprints are split further without losing any edges.

    Null and empty texts have fingerprint 0 and are matched like any other; long texts are not
    truncated. Duplicate rows are preserved. `component_id` is null only if every id in the
    component is null. Empty input returns no rows, and other columns are ignored.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be between 0 and 15")
    with scratch_tables(configure_session(docs.sparkSession)) as materialize:
        fingerprint_expr = fingerprint(F.col(text_col), shingle_words)
        fingerprints = materialize(
            docs.select(F.col(id_col).alias("id"), fingerprint_expr.alias("node"))
        )
        nodes = materialize(fingerprints.select("node").distinct())
        members = _assign_buckets(nodes, max_distance, bucket_rows, materialize)
        members = members.repartition("bucket").sortWithinPartitions("bucket")
        roots = connected_components(
            members.mapInArrow(partial(_build_edges, max_distance), EDGE_SCHEMA),
            materialize,
        )
        doc_roots = fingerprints.join(roots, "node", "left")
        doc_roots = stored(doc_roots.withColumn("root", F.coalesce("root", "node")))
    component_ids = stored(
        doc_roots.groupBy("root").agg(F.min("id").alias("component_id"))
    )
    return doc_roots.join(component_ids, "root").select(
        F.col("id").alias(id_col), F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", **options
) -> DataFrame:
    """Keep the document with the smallest id in each group from `near_duplicate_groups`.

    Rows are filtered by id only: rows with a null id are kept, as are all rows with a retained id.
    """
    groups = near_duplicate_groups(docs, id_col=id_col, **options)
    duplicate_ids = groups.filter(F.col(id_col) != F.col("component_id")).select(id_col)
    return docs.join(duplicate_ids, docs[id_col] == duplicate_ids[id_col], "left_anti")


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a long.

    Shingles are word n-grams with A-Z lowercased, duplicates included; a text with fewer than
    `shingle_words` words is a single shingle. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return array_function(partial(_compute_fingerprints, shingle_words), "long")(text)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words.of(texts, LOWER_CASE).packed()
    widths = np.clip(words.counts, 1, shingle_words)
    n_shingles = words.counts - widths + 1
    first_words = arrays.concat_ranges(words.offsets[:-1], n_shingles)
    last_words = first_words + widths.repeat(n_shingles) - 1
    bit_counts = _bit_counts(
        xxh64(words.data, words.starts[first_words], words.ends[last_words], SEED),
        n_shingles,
    )
    majority = np.packbits(
        2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority.view("<i8").ravel())


def _bit_counts(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count how often each bit is set in each sequence of hashes.

    Each addition updates eight one-byte counters. Chunks hold at most 255 hashes to avoid overflow.
    """
    offsets = arrays.lengths_to_offsets(lengths)
    boundaries = np.union1d(offsets, np.arange(0, len(hashes), 255))
    counts = np.zeros((len(boundaries), 8, 8), np.int64)
    for bit in range(8):
        totals = np.add.reduceat(
            hashes >> bit & _LOWEST_BIT_OF_EACH_BYTE, boundaries[:-1]
        )
        counts[1:, :, bit] = totals.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.diff(
        counts.reshape(-1, BITS).cumsum(axis=0)[np.searchsorted(boundaries, offsets)],
        axis=0,
    )


def _assign_buckets(
    nodes: DataFrame,
    max_distance: int,
    bucket_rows: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return (node, bucket) rows such that any two close fingerprints share a size-bounded bucket.

    Oversized buckets are split recursively on the bits in which their members differ.
    """

    @F.arrow_udf("array<long>")
    def split_masks_udf(varying_bits: pa.Array) -> pa.Array:
        return _split_masks(varying_bits.to_numpy(), max_distance + 1)

    def split_buckets(members: DataFrame) -> DataFrame:
        exploded = members.select("node", "bucket", F.explode("bit_sets").alias("bits"))
        bucket = F.xxhash64("bucket", "bits", F.col("node").bitwiseAND(F.col("bits")))
        return exploded.select("node", bucket.alias("bucket"))

    def split_oversized(members: DataFrame) -> DataFrame:
        varying_bits = F.bit_or("node").bitwiseXOR(F.bit_and("node"))
        sizes = members.groupBy("bucket").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = materialize(
            sizes.filter(F.col("size") > max(bucket_rows, 2**max_distance))
        )
        if oversized.isEmpty():
            return members
        to_split = members.join(
            oversized.withColumn("bit_sets", split_masks_udf("varying")), "bucket"
        )
        return members.join(oversized, "bucket", "left_anti").unionByName(
            split_oversized(materialize(split_buckets(to_split)))
        )

    initial_masks = _split_masks(np.array([-1]), max_distance + 1)[0].as_py()
    return split_oversized(
        split_buckets(
            nodes.withColumns({"bucket": F.lit(0), "bit_sets": F.lit(initial_masks)})
        )
    )


def _split_masks(masks: np.ndarray, n_splits: int) -> pa.ListArray:
    """Distribute the set bits of each mask round-robin across `n_splits` disjoint masks."""
    bits = _unpack_bits(masks).astype(bool)
    split_bits = bits[:, None] & (
        bits.cumsum(axis=1)[:, None] % n_splits == np.arange(n_splits)[:, None]
    )
    values = np.packbits(split_bits, axis=2, bitorder="little").view("<i8").ravel()
    return arrays.list_array(values, np.arange(len(masks) + 1) * n_splits)


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    as_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(as_bytes, axis=1, bitorder="little")


def _build_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find close pairs within each bucket and reduce them to at most one edge per member."""
    for members in rebatch_by_group(batches, "bucket"):
        nodes = members["node"].to_numpy()
        offsets = np.append(group_starts(members, ["bucket"]), len(nodes))
        roots = np.arange(len(nodes))
        for left, right in find_close_pairs(nodes, offsets, max_distance):
            roots = union_edges(roots, left, right)
        non_root = nodes != nodes[roots]
        yield pa.record_batch({"node": nodes[non_root], "root": nodes[roots[non_root]]})


def find_close_pairs(
    fingerprints: np.ndarray, offsets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of same-bucket index pairs with a Hamming distance of at most `max_distance`.

    Fingerprints are bit-sliced: each machine word of a bit plane holds one bit from a block of 64
    fingerprints, one per lane. Each fingerprint is compared against the blocks that contain the
    later members of its bucket.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % BITS))
    planes = np.packbits(_unpack_bits(padded).T.copy(), axis=1, bitorder="little").view(
        "<u8"
    )
    starts = np.arange(len(fingerprints)) + 1
    ends = offsets[1:].repeat(np.diff(offsets))
    block_counts = np.where(starts < ends, (ends - 1) // BITS - starts // BITS + 1, 0)
    for chunk in arrays.chunk_slices(block_counts, _BLOCKS_PER_BATCH):
        queries = chunk.start + arrays.parent_indices(block_counts[chunk])
        blocks = arrays.concat_ranges(starts[chunk] // BITS, block_counts[chunk])
        lanes = _lane_mask_from(starts[queries] - blocks * BITS)
        lanes &= ~_lane_mask_from(ends[queries] - blocks * BITS)
        matches, lanes = _find_close_lanes(
            planes, fingerprints[queries], blocks, lanes, max_distance
        )
        rows, lane = np.nonzero(_unpack_bits(lanes))
        yield queries[matches[rows]], blocks[matches[rows]] * BITS + lane


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < BITS,
        _ALL_LANES << np.clip(first_lane, 0, BITS - 1).astype(np.uint64),
        0,
    )


def _find_close_lanes(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of query-block comparisons that match in `lanes`, and the matching lanes.

    The 64 distances of a comparison are bit-sliced counters, one word per counter bit, initialized
    to overflow once they exceed `max_distance`. A carry-save adder consumes two planes per step,
    and a comparison exits early once all of its lanes have overflowed.
    """
    width = max(max_distance.bit_length(), 1)
    initial_count = 2**width - 1 - max_distance
    counter_bits = [
        np.full(len(blocks), _ALL_LANES * (initial_count >> bit & 1))
        for bit in range(width)
    ]
    active = np.arange(len(blocks))
    for first_plane in range(0, BITS, _PLANES_PER_CHECK):
        query, block = queries[active], blocks[active]
        for plane in range(first_plane, first_plane + _PLANES_PER_CHECK, 2):
            a, b = (
                planes[p][block] ^ (-(query >> p & 1)).view("u8")
                for p in (plane, plane + 1)
            )
            carry = a & b | (a ^ b) & counter_bits[0]
            counter_bits[0] ^= a ^ b
            for bit in range(1, width):
                counter_bits[bit], carry = (
                    counter_bits[bit] ^ carry,
                    counter_bits[bit] & carry,
                )
            lanes = lanes & ~carry
        remaining = np.flatnonzero(lanes)
        active, lanes, counter_bits = (
            active[remaining],
            lanes[remaining],
            [bits[remaining] for bits in counter_bits],
        )
    return active, lanes
