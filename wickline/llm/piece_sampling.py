"""SentencePiece encoding by Gumbel top-k sampling without replacement, and decoding.

Adding Gumbel noise to the log-probability of every segmentation and taking the top k yields k
distinct samples. A* search finds them without enumerating all segmentations (Maddison et al.,
"A* Sampling", 2014; Kool et al., "Stochastic Beams and Where to Find Them", 2019): a partial path
is scored with the maximum perturbed value of its completions, which can be sampled before them.
"""

from bisect import bisect_right
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm import arrays
from wickline.llm.batches import (
    array_function,
    broadcast_model,
    evaluate_once,
    with_struct_fields,
)
from wickline.llm.hashing import mix
from wickline.llm.piece_lattice import (
    PROBABILITY_SCALE,
    END,
    SHARED_STEPS,
    Lattice,
    PieceModel,
)

_SAMPLES_SCHEMA = (
    "samples array<struct<ids: array<int>, log_prob: double, log_inclusion: double>>, "
    "round_trip boolean"
)
# Larger chunks share more lattice nodes.
_CHUNK_BYTES = 1024 * 1024
# Once a completion's log-probability drops below this, the total mass of its remaining branches,
# relative to the earlier ones, is too small to resolve in double precision.
_NEGLIGIBLE_LOG_PROB = -40.0


def sample_pieces(
    docs: DataFrame,
    model_file: str,
    k: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a `samples` column with `k` distinct segmentations of each text, in sampling order.

    A segmentation's probability is proportional to the product of its piece probabilities raised
    to `alpha`. Each sample has `ids`, `log_prob` and `log_inclusion`, the log-probability of being
    among the k samples, so importance weights of exp(log_prob - log_inclusion) give unbiased
    estimates. The `round_trip` column is true if every sample decodes to the normalized text.

    Sampling depends only on `seed`, the row's key and its text, never on partitioning or retries.
    Duplicate rows get identical samples, and a null key is treated like any other. A text with
    fewer than `k` segmentations gets all of them; null and empty texts get a single empty list.
    Out-of-vocabulary characters are encoded as bytes; a model without byte fallback loses them, and
    the round trip fails. Long texts are not truncated. Empty input returns no rows. Existing
    columns with the same names are overwritten.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    model = broadcast_model(docs.sparkSession, PieceModel(model_file))

    def encode(texts: pa.Array, keys: pa.Array) -> pa.StructArray:
        texts = model.value.normalize(texts)
        samples = draw_samples(
            Lattice.of(model.value, texts, alpha), keys.to_numpy(), k
        )
        originals = texts.take(samples.value_parent_indices())
        mismatches = pc.not_equal(
            model.value.decode(samples.values.field("ids")), originals
        )
        failures = arrays.segment_sums(
            mismatches.to_numpy(zero_copy_only=False), samples.offsets.to_numpy()
        )
        return arrays.struct_array(samples=samples, round_trip=failures == 0)

    key = F.xxhash64(F.lit(seed), key_col)
    return with_struct_fields(
        docs,
        evaluate_once(
            array_function(encode, _SAMPLES_SCHEMA, _CHUNK_BYTES)(text_col, key)
        ),
    )


def decode_pieces(
    df: DataFrame, model_file: str, ids: Column | str = "ids", text_col: str = "text"
) -> DataFrame:
    """Decode each list of piece ids into `text_col`.

    Null and empty lists decode to an empty string, and control ids are skipped. A null or
    out-of-range id decodes to the model's unknown token, and invalid UTF-8 bytes become U+FFFD.
    """
    model = broadcast_model(df.sparkSession, PieceModel(model_file))
    decode_udf = array_function(lambda id_lists: model.value.decode(id_lists), "string")
    return df.withColumn(text_col, decode_udf(ids))


class _Hypotheses(NamedTuple):
    """Partial lattice paths, stored as parallel arrays with one element per path.

    A path consists of `length` pieces at offset `start` in the pool of completed paths, followed by
    `piece` unless that is -1. It currently ends at `node` in `segment`.
    """

    text: np.ndarray
    score: np.ndarray
    log_prob: np.ndarray
    start: np.ndarray
    length: np.ndarray
    piece: np.ndarray
    segment: np.ndarray
    node: np.ndarray

    def take(self, indices: np.ndarray) -> "_Hypotheses":
        return _Hypotheses(*(field[indices] for field in self))

    def best_scores(self, n_texts: int) -> np.ndarray:
        best = np.full(n_texts, -np.inf)
        np.maximum.at(best, self.text, self.score)
        return best

    def pop(self, n_texts: int) -> tuple["_Hypotheses", "_Hypotheses"]:
        """Return the best hypothesis for each text that has one, and the remaining hypotheses."""
        tied = np.flatnonzero(self.score == self.best_scores(n_texts)[self.text])
        best = tied[np.unique(self.text[tied], return_index=True)[1]]
        return self.take(best), self.take(np.delete(np.arange(len(self.text)), best))


def draw_samples(lattice: Lattice, keys: np.ndarray, k: int) -> pa.ListArray:
    """Draw up to `k` segmentations per text with an A* search vectorized across all texts.

    One child of each hypothesis, chosen by edge probability, inherits its score. The search
    therefore follows that child until the path is complete and adds only its siblings to the
    frontier. After `k` paths, the best score in the frontier is the inclusion threshold.
    """
    keys, n_texts = keys.view(np.uint64), len(keys)
    frontier = _initial_hypotheses(lattice, _gumbel_noise(keys))
    pool, results = np.zeros(0, np.int32), []
    for rank in range(k):
        best, frontier = frontier.pop(n_texts)
        edges, segments, offsets = _sample_completions(
            lattice, best, mix(keys + 2 * rank + 1)
        )
        pieces, lengths = _build_piece_sequences(
            best, pool, lattice.pieces[edges], offsets
        )
        starts = len(pool) + arrays.lengths_to_offsets(lengths)[:-1]
        pool = np.concatenate([pool, pieces])

        edge_log_probs = lattice.log_probs[edges]
        results.append(
            (
                best.text,
                starts,
                lengths,
                best.log_prob + arrays.segment_sums(edge_log_probs, offsets),
            )
        )
        prefixes = best._replace(start=starts, length=lengths - np.diff(offsets))
        siblings = _expand_hypotheses(
            lattice, prefixes, edges, segments, offsets, mix(keys + 2 * rank + 2)
        )
        frontier = _Hypotheses(*map(np.concatenate, zip(frontier, siblings)))

    text_indices, starts, lengths, log_probs = map(np.concatenate, zip(*results))
    order = np.argsort(text_indices, kind="stable")
    margins = log_probs - frontier.best_scores(n_texts)[text_indices]
    samples = arrays.struct_array(
        ids=arrays.list_array(pool, np.append(starts, len(pool))),
        log_prob=log_probs,
        log_inclusion=_gumbel_log_survival(margins),
    )
    text_offsets = arrays.lengths_to_offsets(
        np.bincount(text_indices, minlength=n_texts)
    )
    return arrays.list_array(samples.take(order), text_offsets)


def _initial_hypotheses(lattice: Lattice, scores: np.ndarray) -> _Hypotheses:
    first_segments = lattice.segment_offsets[:-1]
    zeros = np.zeros(len(scores), np.int64)
    nodes = np.where(
        np.diff(lattice.segment_offsets),
        np.append(lattice.roots, END)[first_segments],
        END,
    )
    text_indices = np.arange(len(scores))
    return _Hypotheses(
        text_indices,
        scores,
        0.0 * zeros,
        zeros,
        zeros,
        zeros - 1,
        first_segments,
        nodes,
    )


def _sample_completions(
    lattice: Lattice, paths: _Hypotheses, keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sample a completion for each path, vectorized across all remaining segments.

    Returns the sampled edges, the segment of each edge, and each path's offset into the edges.
    """
    remaining = lattice.segment_offsets[paths.text + 1] - paths.segment
    segments = arrays.concat_ranges(paths.segment, remaining)
    path_offsets = arrays.lengths_to_offsets(remaining)
    nodes = lattice.roots[segments]
    nodes[path_offsets[:-1][remaining > 0]] = paths.node[remaining > 0]
    rng_states = arrays.concat_ranges(keys[paths.text].view(np.int64), remaining).view(
        np.uint64
    )

    active, steps, counts = np.arange(len(nodes)), [], np.zeros(len(nodes), np.int64)
    while len(pending := np.flatnonzero(nodes != END)) and len(steps) < SHARED_STEPS:
        active, rng_states, edges = (
            active[pending],
            mix(rng_states[pending]),
            lattice.edge_offsets[nodes[pending]],
        )
        draws = (rng_states & PROBABILITY_SCALE - 1).view(np.int64)
        over_limit = np.flatnonzero(draws >= lattice.limits[edges])
        while len(over_limit):
            edges[over_limit] += 1
            over_limit = over_limit[
                draws[over_limit] >= lattice.limits[edges[over_limit]]
            ]
        steps.append((active, edges))
        counts[active], nodes = len(steps), lattice.targets[edges]
    suffixes = {
        active[i]: _sample_segment_path(lattice, nodes[i], rng_states[i])
        for i in pending
    }
    for segment, suffix in suffixes.items():
        counts[segment] += len(suffix)

    offsets = arrays.lengths_to_offsets(counts)
    ordered_edges = np.empty(offsets[-1], np.int64)
    for step, (active, edges) in enumerate(steps):
        ordered_edges[offsets[active] + step] = edges
    for segment, suffix in suffixes.items():
        ordered_edges[offsets[segment] + len(steps) : offsets[segment + 1]] = suffix
    return ordered_edges, segments.repeat(counts), offsets[path_offsets]


def _sample_segment_path(
    lattice: Lattice, node: int, rng_state: np.uint64
) -> np.ndarray:
    """Sample a path from `node` to the end of its segment and return its edges."""
    offsets = memoryview(lattice.edge_offsets)
    limits = memoryview(lattice.limits)
    targets, edges = memoryview(lattice.targets), []
    while True:
        counters = rng_state + np.arange(
            len(edges), len(edges) + SHARED_STEPS, dtype=np.uint64
        )
        for draw in (mix(counters) & PROBABILITY_SCALE - 1).tolist():
            edges.append(bisect_right(limits, draw, offsets[node], offsets[node + 1]))
            if (node := targets[edges[-1]]) == END:
                return np.array(edges)


def _build_piece_sequences(
    paths: _Hypotheses, pool: np.ndarray, suffixes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append each suffix to its path's prefix and return the pieces and sequence lengths."""
    prefixes = pool[arrays.concat_ranges(paths.start, paths.length)]
    has_piece = paths.piece >= 0
    prefixes = np.insert(
        prefixes, paths.length.cumsum()[has_piece], paths.piece[has_piece]
    )
    prefix_lengths = paths.length + has_piece
    sequences = np.insert(suffixes, offsets[:-1].repeat(prefix_lengths), prefixes)
    return sequences, prefix_lengths + np.diff(offsets)


def _expand_hypotheses(
    lattice: Lattice,
    paths: _Hypotheses,
    edges: np.ndarray,
    segments: np.ndarray,
    offsets: np.ndarray,
    keys: np.ndarray,
) -> _Hypotheses:
    """Build hypotheses for the sampled edges' siblings, with scores truncated at the path's score."""
    cumulative = np.append(0, lattice.log_probs[edges].cumsum())
    relative_log_probs = cumulative[:-1] - cumulative[offsets[:-1]].repeat(
        np.diff(offsets)
    )
    steps = np.flatnonzero(relative_log_probs > _NEGLIGIBLE_LOG_PROB)
    degrees = np.diff(lattice.edge_offsets)
    nodes = arrays.parent_indices(degrees)[edges[steps]]
    siblings = arrays.concat_ranges(lattice.edge_offsets[nodes], degrees[nodes])
    steps = steps.repeat(degrees[nodes])
    unsampled = siblings != edges[steps]
    siblings = siblings[unsampled]
    steps = steps[unsampled]

    counts = np.diff(np.searchsorted(steps, offsets))
    path_indices = arrays.parent_indices(counts)
    log_probs = (
        paths.log_prob[path_indices]
        + relative_log_probs[steps]
        + lattice.log_probs[siblings]
    )
    noise = _gumbel_noise(
        arrays.concat_ranges(keys[paths.text].view(np.int64), counts).view(np.uint64)
    )
    return _Hypotheses(
        text=paths.text[path_indices],
        score=-np.logaddexp(-paths.score[path_indices], -(log_probs + noise)),
        log_prob=log_probs,
        start=paths.start[path_indices],
        length=paths.length[path_indices] + steps - offsets[path_indices],
        piece=lattice.pieces[siblings],
        segment=segments[steps],
        node=lattice.targets[siblings],
    )


def _gumbel_noise(counters: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(((mix(counters) >> 12) + 0.5) / 2**52))


def _gumbel_log_survival(margins: np.ndarray) -> np.ndarray:
    """Compute log P(margin + Gumbel > 0), approximated by the margin when it is far below 0."""
    exact = np.log(-np.expm1(-np.exp(np.clip(margins, _NEGLIGIBLE_LOG_PROB, 40))))
    return np.where(margins < _NEGLIGIBLE_LOG_PROB, margins, exact)
