"""Test sampled segmentations against exhaustive enumeration and against SentencePiece."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_docs_df,
    generate_prose,
    read_table_rows,
)
from wickline.llm.piece_lattice import Lattice, PieceModel
from wickline.llm.piece_sampling import decode_pieces, draw_samples, sample_pieces
from wickline.llm.queries import PIECE_MODEL, sampled_segmentations, tokenizer_path

ALPHA = 0.1


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def all_segmentations(model, tokenizer, text):
    """Map every possible segmentation of `text` to its probability."""

    def enumerate_segmentations(suffix):
        prefixes = [
            (end, tokenizer.piece_to_id(suffix[:end]))
            for end in range(1, len(suffix) + 1)
        ]
        segmentations = [
            (piece, *tail)
            for end, piece in prefixes
            if piece
            for tail in enumerate_segmentations(suffix[end:])
        ]
        return segmentations if suffix else [()]

    weights = {
        ids: np.exp(ALPHA * model.scores[list(ids)].sum())
        for ids in enumerate_segmentations(tokenizer.normalize(text))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def sample_segmentations(model, texts, k, alpha=ALPHA):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, len(texts))
    return draw_samples(
        Lattice.of(model, pa.array(texts, pa.string()), alpha), keys, k
    ).to_pylist()


def test_large_k_returns_each_segmentation_once_with_inclusion_probability_one(
    model, library
):
    expected = all_segmentations(model, library, "to be,")
    (samples,) = sample_segmentations(model, ["to be,"], k=len(expected) + 2)
    assert len(samples) == len(expected)
    assert {tuple(s["ids"]): np.exp(s["log_prob"]) for s in samples} == pytest.approx(
        expected
    )
    assert {s["log_inclusion"] for s in samples} == {0}


def test_samples_very_low_probability_segmentations(model, library):
    expected = all_segmentations(model, library, "the cat")
    (samples,) = sample_segmentations(model, ["the cat"], k=len(expected), alpha=9)
    assert {tuple(sample["ids"]) for sample in samples} == set(expected)
    assert min(sample["log_prob"] for sample in samples) < -200


def test_samples_without_replacement_and_inclusion_weights_correct_bias(model, library):
    probs = all_segmentations(model, library, "the cat")
    n_trials = 30_000
    draws = sample_segmentations(model, ["the cat"] * n_trials, k=3)
    assert all(len({tuple(s["ids"]) for s in samples}) == 3 for samples in draws)

    first_counts, second_counts = (
        Counter(tuple(samples[n]["ids"]) for samples in draws) for n in (0, 1)
    )
    weighted_counts = Counter()
    for sample in (sample for samples in draws for sample in samples):
        weighted_counts[tuple(sample["ids"])] += np.exp(
            sample["log_prob"] - sample["log_inclusion"]
        )
    for ids, prob in probs.items():
        second_draw_prob = sum(
            p * prob / (1 - p) for other_ids, p in probs.items() if other_ids != ids
        )
        for counts, expected in (
            (first_counts, prob),
            (second_counts, second_draw_prob),
            (weighted_counts, prob),
        ):
            assert counts[ids] / n_trials == pytest.approx(
                expected, abs=4.5 * (expected / n_trials) ** 0.5
            )


@pytest.mark.parametrize(
    "text", ["er" * 10_000, "ло" * 6000], ids=["one byte", "two bytes"]
)
def test_long_unbroken_text_is_sampled_from_full_distribution(model, library, text):
    normalized = library.normalize(text)
    forward_scores = [0.0]
    max_piece_len = max(
        len(library.id_to_piece(i)) for i in range(library.get_piece_size())
    )
    for end in range(1, len(normalized) + 1):
        ids = {
            start: library.piece_to_id(normalized[start:end])
            for start in range(max(end - max_piece_len, 0), end)
        }
        path_scores = [
            forward_scores[start] + ALPHA * model.scores[piece]
            for start, piece in ids.items()
            if piece
        ]
        forward_scores.append(np.logaddexp.reduce(path_scores))

    draws = sample_segmentations(model, [text] * 20 + ["th" * 3000], k=3)
    boundary_counts = Counter()
    for sample in (sample for samples in draws[:-1] for sample in samples):
        expected = ALPHA * model.scores[sample["ids"]].sum() - forward_scores[-1]
        assert sample["log_prob"] == pytest.approx(expected, abs=1e-4)
        assert library.decode(sample["ids"]) == text
        boundary_counts.update(
            np.cumsum(list(map(len, library.id_to_piece(sample["ids"][:-1])))).tolist()
        )
    assert max(boundary_counts.values()) < 20 * 3
    assert sample_segmentations(model, [text], k=3) == draws[:1]


def test_edge_case_texts_round_trip_and_sampling_is_deterministic_per_key(
    spark, model_file, library
):
    typical_text = generate_prose(Random(1), 40)
    texts = [
        *EDGE_CASE_TEXTS,
        "a▁b <s> ",
        "ло" * 300_000,
        generate_prose(Random(2), 30_000),
        typical_text,
        typical_text,
    ]
    docs = create_docs_df(
        spark, texts, [None, *range(1, len(texts))], clashing=["samples", "ids"]
    )
    rows_by_id = collect_by_id(sample_pieces(docs, model_file))
    for row in rows_by_id.values():
        is_exhaustive = sum(np.exp(s.log_prob) for s in row.samples) == pytest.approx(1)
        assert row.round_trip and (len(row.samples) == 3 or is_exhaustive)
        assert {library.decode(sample.ids) for sample in row.samples} == {
            row.text or ""
        }
    assert rows_by_id[len(texts) - 1].samples != rows_by_id[len(texts) - 2].samples

    coalesced_rows = sample_pieces(docs.union(docs).coalesce(1), model_file).collect()
    assert len(coalesced_rows) == 2 * len(texts) and all(
        row == rows_by_id[row.doc_id] for row in coalesced_rows
    )
    assert collect_by_id(sample_pieces(docs, model_file, seed=1)) != rows_by_id


def test_decoding_matches_sentencepiece_and_tolerates_invalid_ids(
    spark, model_file, library
):
    id_lists = [
        library.encode(text or "", add_bos=True, add_eos=True)
        for text in EDGE_CASE_TEXTS
    ]
    edge_cases = {
        None: "",
        (): "",
        (-1, None, 10**6): "⁇  ⁇  ⁇ ",
        (3 + 0xFF,): "\ufffd",
    }
    ids_df = spark.createDataFrame(
        enumerate([*id_lists, *edge_cases]), "n int, ids array<int>"
    )
    actual = [
        row.text for row in decode_pieces(ids_df, model_file).orderBy("n").collect()
    ]
    assert actual == [*library.decode(id_lists), *edge_cases.values()]


def test_empty_table_and_batch_without_text(spark, model, model_file):
    assert sample_pieces(create_docs_df(spark, []), model_file).collect() == []
    assert (
        sample_segmentations(model, [None, ""], k=2)
        == [[{"ids": [], "log_prob": 0, "log_inclusion": 0}]] * 2
    )


def test_query_round_trips_every_document(spark, small_data, library):
    rows_by_id = collect_by_id(sampled_segmentations(spark, small_data))
    for row in read_table_rows(small_data, "documents"):
        assert {library.decode(s.ids) for s in rows_by_id[row["doc_id"]].samples} == {
            row["text"]
        }
