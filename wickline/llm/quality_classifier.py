"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labellers vote on every document, expectation-maximisation over the vote pattern counts
estimates their accuracies, and the posterior labels train a linear scorer over hashed features.
The scorer runs without the labellers, so it also scores texts on which all of them abstain.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm import arrays
from wickline.llm.batches import (
    array_function,
    broadcast_model,
    evaluate_once,
    with_struct_fields,
)
from wickline.llm.hashing import mix
from wickline.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from wickline.llm.weak_labels import (
    LABELLERS,
    MAX_LABELLERS,
    Labeller,
    LabelModel,
    TextProfile,
    encode_vote_patterns,
)

# Maps lowercase and non-ASCII bytes to "a", uppercase to "A", digits to "0", others to themselves.
_BYTE_CLASSES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode(),
        b"a" * 26 + b"A" * 26 + b"0" * 10,
    )[:128].ljust(256, b"a"),
    np.uint8,
).astype(np.uint64)
_SAMPLE_STEPS = 2**40
# Feature averages are smoothed with this many padding words, which have their own weight, so that
# a few unusual words cannot dominate the score of a short text.
_PADDING_WORDS = 30


@dataclass(frozen=True)
class QualityModel:
    """Feature bucket weights (with the padding weight last) and estimated labeller accuracies."""

    weights: np.ndarray
    labeller_accuracy: dict[str, float]

    def score(self, texts: pa.Array) -> np.ndarray:
        profile = TextProfile(texts)
        word_scores = sum(
            self.weights[feature]
            for feature in _hash_features(profile, len(self.weights) - 1)
        )
        totals = (
            arrays.segment_sums(word_scores, profile.words.offsets)
            + _PADDING_WORDS * self.weights[-1]
        )
        return np.where(
            profile.n_words, sigmoid(totals / (profile.n_words + _PADDING_WORDS)), 0
        )


def train_quality_model(
    docs: DataFrame,
    text_col: str = "text",
    labellers: Sequence[Labeller] = LABELLERS,
    buckets: int = 2**18,
    max_rows: int = 8000,
    max_words: int = 3_000_000,
    ridge: float = 0.02,
) -> QualityModel:
    """Fit the label model on all texts that contain words, and the scorer on a bounded sample.

    Texts are sampled by hash and deduplicated. The sample has at most `max_rows` texts, and the
    sampling rate limits it to roughly `max_words` words. Without training data, every text that
    contains a word scores 0.5.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"give between 1 and {MAX_LABELLERS} labellers")

    def apply_labellers(texts: pa.Array) -> pa.StructArray:
        profile = TextProfile(texts)
        return arrays.struct_array(
            pattern=encode_vote_patterns(profile, labellers), words=profile.n_words
        )

    def extract_features(texts: pa.Array) -> pa.StructArray:
        profile = TextProfile(texts)
        columns, values = _pooled_features(profile, buckets)
        pattern = encode_vote_patterns(profile, labellers)
        return arrays.struct_array(pattern=pattern, columns=columns, values=values)

    texts = docs.select(F.col(text_col).alias("text"))
    votes = with_struct_fields(
        texts,
        evaluate_once(
            array_function(apply_labellers, "pattern long, words long")("text")
        ),
    )
    pattern_counts = (
        votes.filter("words > 0")
        .groupBy("pattern")
        .agg(F.count("*"), F.sum("words"))
        .collect()
    )
    patterns, n_texts, n_words = (
        np.array(sorted(pattern_counts), np.int64).reshape(-1, 3).T
    )
    label_model = LabelModel.fit(patterns, n_texts, len(labellers))

    sample_rate = min(
        max_rows / max(n_texts.sum(), 1), max_words / max(n_words.sum(), 1)
    )
    sample_key = F.pmod(F.xxhash64("text"), F.lit(_SAMPLE_STEPS))
    features_udf = array_function(
        extract_features, "pattern long, columns array<int>, values array<float>"
    )
    sample = texts.filter(sample_key < float(sample_rate * _SAMPLE_STEPS)).distinct()
    sample = with_struct_fields(
        sample.withColumn("lot", sample_key), evaluate_once(features_udf("text"))
    ).drop("text")
    sample = (
        sample.filter(F.size("columns") > 1).orderBy("lot").limit(max_rows).toArrow()
    )

    targets = label_model.posterior(sample["pattern"].to_numpy())
    accuracy = zip(
        [labeller.name for labeller in labellers], label_model.accuracies().tolist()
    )
    return QualityModel(_fit_scorer(sample, targets, buckets, ridge), dict(accuracy))


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Add `quality_score`, the probability of high quality, and `kept` (score >= `min_score`).

    Null and empty texts score 0. Rows are scored independently and without truncation, so duplicate
    rows get identical results. Empty input returns no rows. Existing columns with the same names
    are overwritten.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> pa.StructArray:
        scores = model_broadcast.value.score(texts)
        return arrays.struct_array(quality_score=scores, kept=scores >= min_score)

    score_udf = array_function(score_batch, "quality_score double, kept boolean")
    return with_struct_fields(docs, evaluate_once(score_udf(text_col)))


def _hash_features(profile: TextProfile, buckets: int) -> list[np.ndarray]:
    """Hash three features of each word into buckets: its identity, shape and repetition flags."""
    data = profile.words.data
    starts = profile.words.starts
    ends = profile.words.ends
    shape = _BYTE_CLASSES[data[starts]] << 8 | _BYTE_CLASSES[data[ends - 1]]
    repetition = (profile.is_echo() + 2 * profile.ends_repeat(3)).view(np.uint64)
    return [
        (hashes % buckets).view("i8")
        for hashes in (profile.hashes, mix(shape), mix(repetition))
    ]


def _pooled_features(
    profile: TextProfile, buckets: int
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return each text's bucket indices (padding last) and their smoothed per-word frequencies."""
    text_indices = np.arange(len(profile.n_words))
    n_features = buckets + 1
    flat_indices = [
        profile.text_of * n_features + feature
        for feature in _hash_features(profile, buckets)
    ]
    flat_indices.append(np.repeat(text_indices * n_features + buckets, _PADDING_WORDS))
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(flat_indices, n_features)
    offsets = arrays.lengths_to_offsets(np.bincount(rows))
    values = (counts / (profile.n_words[rows] + _PADDING_WORDS)).astype(np.float32)
    return arrays.list_array(columns.astype(np.int32), offsets), arrays.list_array(
        values, offsets
    )


def _fit_scorer(
    sample: pa.Table, targets: np.ndarray, buckets: int, ridge: float
) -> np.ndarray:
    columns, values = (sample[name].combine_chunks() for name in ("columns", "values"))
    features = SparseMatrix(
        rows=arrays.parent_indices(arrays.list_lengths(columns)),
        columns=columns.flatten().to_numpy().astype(np.int64),
        values=values.flatten().to_numpy(),
        shape=(len(targets), buckets + 1),
    )
    return fit_logistic(features, targets, np.ones(len(targets)), ridge)
