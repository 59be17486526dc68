"""SentencePiece vocabulary and segmentation lattice."""

from dataclasses import dataclass
from math import exp, log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from wickline.llm import arrays
from wickline.llm.hashing import fast_hashes

SPACE_MARK = "▁"
# Terminal node, reached when a segment is fully tokenized.
END = 0
# Number of steps vectorized across segments. Longer segments (such as a long run of one character)
# are rare, so they are finished one at a time, where a plain loop is faster than array operations.
SHARED_STEPS = 4096
# Probabilities are quantized to multiples of 1 / PROBABILITY_SCALE, and log-probabilities to
# multiples of 1 / _LOG_PROB_SCALE. Sums are then exact, so results are independent of batching.
PROBABILITY_SCALE = 2**36
_LOG_PROB_SCALE = 2**26
# Penalty that SentencePiece subtracts from its lowest piece score for an unknown character.
_UNKNOWN_PENALTY = 10


class PieceModel:
    """The pieces of a SentencePiece model file with their log-probabilities.

    Unigram scores are used unchanged. BPE models only provide a merge order, which follows
    frequency, so their probabilities are derived from Zipf's law. Out-of-vocabulary characters are
    encoded as bytes or, without byte fallback, as a single unknown piece.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.prefix = model.normalize("a").replace(SPACE_MARK, " ").removesuffix("a")
        if self.prefix not in ("", " "):
            raise ValueError(f"{model_file} must put its space mark before words")
        self._normalizer = (
            None if _is_identity_normalizer(model, self.prefix) else model
        )
        self.unknown_id = model.unk_id()
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self.has_bytes = self.unknown_id not in self.byte_ids

        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        id_to_bytes = {
            i: model.id_to_piece(i).replace(SPACE_MARK, " ").encode()
            for i in normal_ids
        }
        self._index(id_to_bytes)
        id_to_bytes |= {
            i: bytes([byte]) for byte, i in enumerate(self.byte_ids.tolist())
        }
        id_to_bytes[self.unknown_id] = model.decode([self.unknown_id]).encode()
        self.spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in ids], pa.large_binary()
        )

        self.scores = np.array([model.get_score(i) for i in ids])
        if np.array_equal(self.scores, self.scores.round()):
            weights = 1 / np.arange(1, len(normal_ids) + 1)
            self.scores[normal_ids] = np.log(weights / weights.sum())
        self.scores[self.byte_ids] = self.scores[normal_ids].min() - _UNKNOWN_PENALTY
        if self.has_bytes:
            self.scores[self.byte_ids[0x80:0xC0]] = 0

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalization rules and strip the leading space they add."""
        texts = texts.fill_null("")
        if self._normalizer is None:
            return texts
        normalized = map(self._normalizer.normalize, texts.to_pylist())
        unescaped = [
            text.replace(SPACE_MARK, " ").removeprefix(self.prefix)
            for text in normalized
        ]
        return pa.array(unescaped, pa.string())

    def _index(self, id_to_bytes: dict[int, bytes]) -> None:
        """Build a byte trie. Each state is 1 + the index of its incoming transition in `steps`."""
        transitions: dict[int, int] = {}
        state_to_piece = {}
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True
        for piece_id, piece_bytes in id_to_bytes.items():
            state = 0
            for byte in piece_bytes:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            state_to_piece[state] = piece_id
            for pair in zip(piece_bytes, piece_bytes[1:]):
                self.joined[pair] = True
        self.steps = pd.Index(list(transitions))
        self.piece_at = np.full(len(transitions) + 1, -1)
        self.piece_at[list(state_to_piece)] = list(state_to_piece.values())

    def decode(self, id_lists: pa.Array) -> pa.StringArray:
        """Decode lists of piece ids to text. See `piece_sampling.decode_pieces` for edge cases."""
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.spellings)), ids, self.unknown_id)
        data, offsets = arrays.text_bytes(self.spellings.take(ids))
        bounds = offsets[
            arrays.lengths_to_offsets(arrays.list_lengths(id_lists))
        ].tolist()
        texts = (
            data[a:b].tobytes().decode(errors="replace")
            for a, b in zip(bounds, bounds[1:])
        )
        return pa.array([text.removeprefix(self.prefix) for text in texts], pa.string())


@dataclass(frozen=True)
class Lattice:
    """All segmentations of a batch of texts, with the conditional probability of each edge.

    Texts are split into segments wherever no piece can span two adjacent bytes. Each segment is
    tokenized independently, from `roots[segment]` to `END`. A node represents the remaining bytes,
    so identical words and suffixes share nodes. A node's edges start at `edge_offsets[node]`,
    longest piece first. Sampling takes the first edge whose `limits[edge]` exceeds the random draw.
    """

    segment_offsets: np.ndarray
    roots: np.ndarray
    edge_offsets: np.ndarray
    pieces: np.ndarray
    targets: np.ndarray
    log_probs: np.ndarray
    limits: np.ndarray

    @classmethod
    def of(cls, model: PieceModel, texts: pa.Array, alpha: float) -> "Lattice":
        """Build a lattice that weights each segmentation by prod(piece probabilities) ** alpha."""
        data, starts, ends, segment_offsets = _split_segments(model, texts)
        codes, unique_hashes = pd.factorize(fast_hashes(data, starts, ends))
        unique_idx = np.zeros(len(unique_hashes), np.int64)
        unique_idx[codes] = np.arange(len(codes))
        roots, first_bytes, next_nodes, levels = _build_suffix_nodes(
            data, starts[unique_idx], ends[unique_idx]
        )
        edge_offsets, pieces, targets = _build_edges(model, first_bytes, next_nodes)

        weights = alpha * model.scores[pieces]
        log_totals = np.zeros(len(next_nodes))
        for low, high in zip(levels[1:], levels[2:]):
            edges = slice(edge_offsets[low], edge_offsets[high])
            weights[edges] += log_totals[targets[edges]]
            local_offsets = edge_offsets[low:high] - edges.start
            log_totals[low:high] = np.logaddexp.reduceat(weights[edges], local_offsets)
        _accumulate_log_totals(
            levels[-1], *map(memoryview, (edge_offsets, targets, weights, log_totals))
        )
        edge_counts = np.diff(edge_offsets)
        log_probs = weights - log_totals.repeat(edge_counts)

        cum_probs = arrays.lengths_to_offsets(
            (np.exp(log_probs) * PROBABILITY_SCALE).astype(np.int64)
        )
        limits = cum_probs[1:] - cum_probs[edge_offsets[:-1]].repeat(edge_counts)
        limits[edge_offsets[2:] - 1] = PROBABILITY_SCALE
        log_probs = np.round(log_probs * _LOG_PROB_SCALE) / _LOG_PROB_SCALE
        return cls(
            segment_offsets,
            roots[codes],
            edge_offsets,
            pieces,
            targets,
            log_probs,
            limits,
        )


def _is_identity_normalizer(model: SentencePieceProcessor, prefix: str) -> bool:
    """Check whether the model preserves repeated spaces and all Basic Multilingual Plane text."""
    characters = map(chr, [*range(1, 0xD800), *range(0xE000, 0xFFFE)])
    probe = "a  " + "".join(characters).replace(SPACE_MARK, "")
    return model.normalize(probe).replace(SPACE_MARK, " ") == prefix + probe


def _split_segments(model: PieceModel, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the text bytes, segment starts and ends, and the index of each text's first segment."""
    texts = texts.cast(pa.string())
    prefixes = pc.if_else(pc.equal(texts, ""), "", model.prefix)
    data, offsets = arrays.text_bytes(pc.binary_join_element_wise(prefixes, texts, ""))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.joined.ravel().take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return data, bounds[:-1], bounds[1:], np.searchsorted(bounds, offsets)


def _build_suffix_nodes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Assign node ids to the distinct segment suffixes, shortest first.

    Returns each segment's root node, each node's first byte, the node for its remaining bytes, and
    the first node id for each suffix length. Suffixes longer than `SHARED_STEPS` bytes are numbered
    after the last level, one segment at a time.
    """
    nodes = np.full(len(starts), END)
    active = np.arange(len(starts))
    positions = ends - 1
    levels, keys = [0, 1], [np.zeros(1, np.int64)]
    while len(active) and len(keys) <= SHARED_STEPS:
        codes, unique_keys = pd.factorize(nodes[active] << 8 | data[positions])
        nodes[active] = levels[-1] + codes
        levels.append(levels[-1] + len(unique_keys))
        keys.append(unique_keys)
        has_more = positions > starts[active]
        active = active[has_more]
        positions = positions[has_more] - 1
    next_id = levels[-1]
    for segment, last_pos in zip(active, positions):
        reversed_prefix = data[starts[segment] : last_pos + 1][::-1]
        chain = np.append(nodes[segment], next_id + np.arange(len(reversed_prefix)))
        keys.append(chain[:-1] << 8 | reversed_prefix)
        nodes[segment], next_id = chain[-1], next_id + len(reversed_prefix)
    keys = np.concatenate(keys)
    return nodes, keys & 0xFF, keys >> 8, np.array(levels)


def _accumulate_log_totals(
    first_node: int,
    offsets: memoryview,
    targets: memoryview,
    weights: memoryview,
    log_totals: memoryview,
) -> None:
    """Update edge log-weights and their per-node log-sum-exp in place, starting at `first_node`."""
    for node in range(first_node, len(log_totals)):
        low, high = offsets[node], offsets[node + 1]
        for edge in range(low, high):
            weights[edge] += log_totals[targets[edge]]
        edge_weights = weights[low:high].tolist()
        max_weight = max(edge_weights)
        log_totals[node] = max_weight + log(
            sum([exp(w - max_weight) for w in edge_weights])
        )


def _build_edges(
    model: PieceModel, first_bytes: np.ndarray, next_nodes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Traverse the trie from all nodes at once, adding fallback edges for unknown characters."""
    # UTF-8 character length (1-4 bytes) by lead byte. Continuation bytes map to 0.
    char_lengths = np.array([1, 0, 2, 3, 4])[
        np.digitize(first_bytes, [0x80, 0xC0, 0xE0, 0xF0])
    ]
    is_covered = np.arange(len(next_nodes)) == END
    origins = cursors = np.arange(1, len(next_nodes))
    states, edge_groups = np.zeros_like(origins), []
    while len(origins):
        states = model.steps.get_indexer(states << 8 | first_bytes[cursors]) + 1
        cursors = next_nodes[cursors]
        pieces = model.piece_at[states]
        matches = np.flatnonzero(pieces >= 0)
        edge_groups.append((origins[matches], pieces[matches], cursors[matches]))
        is_covered[origins[matches]] |= char_lengths[origins[matches]] == len(
            edge_groups
        )
        active = np.flatnonzero((states > 0) & (cursors != END))
        origins = origins[active]
        cursors = cursors[active]
        states = states[active]
    fallback_nodes = np.flatnonzero(~is_covered)
    fallback_targets = next_nodes[fallback_nodes]
    if not model.has_bytes:
        for n_consumed in range(1, 4):
            fallback_targets = np.where(
                char_lengths[fallback_nodes] > n_consumed,
                next_nodes[fallback_targets],
                fallback_targets,
            )
    edge_groups.insert(
        0,
        (fallback_nodes, model.byte_ids[first_bytes[fallback_nodes]], fallback_targets),
    )

    sources = np.concatenate([nodes for nodes, _, _ in edge_groups])
    offsets = arrays.lengths_to_offsets(np.bincount(sources, minlength=len(next_nodes)))
    pieces = np.empty(len(sources), np.int32)
    targets = np.empty(len(sources), np.int64)
    write_offsets = offsets[:-1].copy()
    for nodes, group_pieces, group_targets in reversed(edge_groups):
        edge_idx = write_offsets[nodes]
        pieces[edge_idx], targets[edge_idx], write_offsets[nodes] = (
            group_pieces,
            group_targets,
            edge_idx + 1,
        )
    return offsets, pieces, targets
