"""Heuristic quality labellers and a label model that estimates their accuracy from agreement.

The model is that of Dawid and Skene (1979), as used for weak supervision by Ratner et al., "Data
Programming" (2016): votes are conditionally independent given a text's true class.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from wickline.llm import arrays
from wickline.llm.hashing import window_hashes
from wickline.llm.logistic import sigmoid
from wickline.llm.word_lists import STOP_WORDS, SYMBOLS
from wickline.llm.words import Words

# ABSTAIN counts as evidence in the label model; TOO_SHORT is treated as a missing vote.
BAD, GOOD, ABSTAIN, TOO_SHORT = range(4)
# A text's votes are encoded as one base-4 integer, so there are at most 4 ** 10 patterns.
MAX_LABELLERS = 10

_TOLERANCE = 1e-7
_MAX_ITERATIONS = 20_000


class TextProfile:
    """Word-level features for a batch of texts, shared by the labellers and the scorer."""

    def __init__(self, texts: pa.Array):
        self.words = Words.of(texts)
        self.hashes = self.words.hashes()
        self.n_words = self.words.counts
        self.text_of = arrays.parent_indices(self.n_words)

    def ends_repeat(self, ngram_size: int) -> np.ndarray:
        """Return a mask of words that end an n-gram seen earlier in the same text."""
        starts = self.words.window_starts(ngram_size)
        ngram_keys = window_hashes(self.hashes, ngram_size)[starts] + self.text_of[
            starts
        ].view("u8")
        is_duplicate = np.zeros(len(self.words), bool)
        is_duplicate[starts + ngram_size - 1] = pd.Index(ngram_keys).duplicated()
        return is_duplicate

    def is_echo(self) -> np.ndarray:
        """Return a mask of words that equal the previous word in the same text."""
        indices = self.words.window_starts(2) + 1
        is_duplicate = np.zeros(len(self.words), bool)
        is_duplicate[indices] = self.hashes[indices] == self.hashes[indices - 1]
        return is_duplicate

    def is_among(self, vocabulary: Sequence[str]) -> np.ndarray:
        return pd.Index(self.hashes).isin(
            Words.of(pa.array(vocabulary, pa.string())).hashes()
        )

    def ends_with(self, characters: str) -> np.ndarray:
        return np.isin(self.words.data[self.words.ends - 1], list(characters.encode()))

    def share(self, word_values: np.ndarray) -> np.ndarray:
        """Return the mean of `word_values` per text, or 0 for a text with no words."""
        return arrays.segment_sums(word_values, self.words.offsets) / np.maximum(
            self.n_words, 1
        )

    def per_word(self, characters: str) -> np.ndarray:
        """Return each text's count of the given ASCII characters divided by its word count."""
        table = bytes(chr(code) in characters for code in range(256))
        positions = np.flatnonzero(
            np.frombuffer(self.words.data.tobytes().translate(table), bool)
        )
        text_starts = np.append(self.words.starts, len(self.words.data))[
            self.words.offsets
        ]
        return np.diff(np.searchsorted(positions, text_starts)) / np.maximum(
            self.n_words, 1
        )


class Labeller(NamedTuple):
    """A labelling function that votes BAD or GOOD when `measure` is in that inclusive range.

    It abstains otherwise. Texts with fewer than `from_words` words get TOO_SHORT.
    """

    name: str
    measure: Callable[[TextProfile], np.ndarray]
    bad: tuple[float, float]
    good: tuple[float, float] = (np.inf, np.inf)
    from_words: int = 1

    def votes(self, profile: TextProfile) -> np.ndarray:
        value = self.measure(profile)
        is_short = profile.n_words < self.from_words
        in_range = [
            (low <= value) & (value <= high) for low, high in (self.bad, self.good)
        ]
        return np.select([is_short, *in_range], [TOO_SHORT, BAD, GOOD], ABSTAIN)


_ALL_STOP_WORDS = sorted({word for words in STOP_WORDS.values() for word in words})

LABELLERS = (
    Labeller("symbols", lambda p: p.per_word(SYMBOLS), bad=(0.15, np.inf)),
    Labeller(
        "digits", lambda p: p.per_word(string.digits), bad=(2, np.inf), from_words=20
    ),
    Labeller("capitals", lambda p: p.per_word(string.ascii_uppercase), bad=(2, np.inf)),
    Labeller(
        "exclamations", lambda p: p.per_word("!"), bad=(0.2, np.inf), from_words=3
    ),
    Labeller("echoes", lambda p: p.share(p.is_echo()), bad=(0.3, 1)),
    Labeller("repeated_phrases", lambda p: p.share(p.ends_repeat(3)), bad=(0.35, 1)),
    Labeller(
        "punctuation",
        lambda p: p.per_word(string.punctuation),
        bad=(0.55, np.inf),
        good=(0.05, 0.3),
        from_words=8,
    ),
    Labeller(
        "stop_words",
        lambda p: p.share(p.is_among(_ALL_STOP_WORDS)),
        bad=(0, 0.05),
        good=(0.15, 0.5),
        from_words=12,
    ),
    Labeller(
        "sentences",
        lambda p: p.share(p.ends_with(".?")),
        bad=(0, 0.01),
        good=(0.04, 0.2),
        from_words=40,
    ),
)


def encode_vote_patterns(
    profile: TextProfile, labellers: Sequence[Labeller]
) -> np.ndarray:
    """Encode each text's votes as a base-4 integer with one digit per labeller."""
    return sum(4**i * labeller.votes(profile) for i, labeller in enumerate(labellers))


@dataclass(frozen=True)
class LabelModel:
    """A Dawid-Skene label model.

    `vote_chances[c, j, v]` is the probability that labeller `j` votes `v` given class `c`.
    """

    class_chances: np.ndarray
    vote_chances: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, labellers: int
    ) -> "LabelModel":
        """Fit by expectation-maximisation on pattern counts, initialised from vote proportions.

        Laplace (add-one) smoothing keeps the estimated probabilities away from 0 and 1.
        """
        one_hot_votes = np.eye(4, 3)[_decode_vote_patterns(patterns, labellers)]
        vote_counts = one_hot_votes.sum(axis=1)
        p_good = (vote_counts[:, GOOD] + 0.5) / (
            vote_counts[:, GOOD] + vote_counts[:, BAD] + 1
        )
        for _ in range(_MAX_ITERATIONS):
            weights = np.stack([1 - p_good, p_good]) * counts
            class_totals = weights.sum(axis=1) + 1
            vote_totals = np.tensordot(weights, one_hot_votes, axes=1) + 1
            model = cls(
                class_totals / class_totals.sum(),
                vote_totals / vote_totals.sum(axis=2, keepdims=True),
            )
            p_good, prev_p_good = model.posterior(patterns), p_good
            if np.abs(p_good - prev_p_good) @ counts <= _TOLERANCE * counts.sum():
                return model
        raise ArithmeticError(
            f"the label model did not converge in {_MAX_ITERATIONS} passes"
        )

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the GOOD class for each vote pattern."""
        log_ratios = np.log(self.vote_chances[GOOD] / self.vote_chances[BAD])
        log_ratios = np.insert(log_ratios, TOO_SHORT, 0, axis=1)
        total_log_ratio = log_ratios[
            np.arange(len(log_ratios)), _decode_vote_patterns(patterns, len(log_ratios))
        ].sum(axis=1)
        return sigmoid(
            np.log(self.class_chances[GOOD] / self.class_chances[BAD]) + total_log_ratio
        )

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy over its BAD and GOOD votes."""
        joint = self.class_chances[:, None, None] * self.vote_chances[:, :, :ABSTAIN]
        return (joint[BAD, :, BAD] + joint[GOOD, :, GOOD]) / joint.sum(axis=(0, 2))


def _decode_vote_patterns(patterns: np.ndarray, labellers: int) -> np.ndarray:
    return patterns[:, None] // 4 ** np.arange(labellers) % 4
