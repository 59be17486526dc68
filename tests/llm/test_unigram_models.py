"""Tests for subword sampling with a small, manually serialized synthetic unigram model."""

import struct

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import collect_by_id, create_docs_df
from wickline.llm.piece_sampling import sample_pieces

ALPHA = 0.7
SCORES = {
    "▁": -2.5,
    "a": -2.1,
    "b": -2.7,
    "é": -3.3,
    "▁a": -1.9,
    "ab": -3.1,
    "▁ab": -2.2,
    "bé": -4,
}
# Piece type enum values in the SentencePiece model format.
ORDINARY, UNKNOWN = 1, 2
TEXTS = ["ab abé", "  abab   a ", "a梦b 😀", " ", None]


def encode_piece_proto(piece, score, piece_type):
    """Serialize one piece of a SentencePiece model as a protocol buffer."""
    piece_bytes = piece.encode()
    body = struct.pack(
        f"<BB{len(piece_bytes)}sBfBB",
        10,
        len(piece_bytes),
        piece_bytes,
        21,
        score,
        24,
        piece_type,
    )
    return bytes([10, len(body)]) + body


@pytest.fixture(scope="module")
def model_file(tmp_path_factory):
    pieces = [
        ("<unk>", 0, UNKNOWN),
        *((*scored_piece, ORDINARY) for scored_piece in SCORES.items()),
    ]
    path = tmp_path_factory.mktemp("unigram") / "pieces.model"
    path.write_bytes(b"".join(encode_piece_proto(*piece) for piece in pieces))
    return str(path)


@pytest.fixture(scope="module")
def sampled(spark, model_file):
    return collect_by_id(
        sample_pieces(create_docs_df(spark, TEXTS), model_file, k=40, alpha=ALPHA)
    )


@pytest.mark.parametrize("number", range(3))
def test_segmentations_match_sentencepiece_and_are_weighted_by_score(
    sampled, model_file, number
):
    processor = SentencePieceProcessor(model_file=model_file)
    text = TEXTS[number]
    samples = sorted(sampled[number].samples, key=lambda sample: -sample.log_prob)
    assert sorted(s.ids for s in samples) == sorted(
        processor.nbest_encode(text, nbest_size=100)
    )
    assert samples[0].ids == processor.encode(text)
    scores = [sum(map(processor.get_score, sample.ids)) for sample in samples]
    weights = np.exp(ALPHA * np.array(scores))
    assert np.exp([sample.log_prob for sample in samples]) == pytest.approx(
        weights / weights.sum()
    )


def test_round_trip_fails_only_for_unknown_characters(sampled):
    assert [sampled[doc_id].round_trip for doc_id in range(len(TEXTS))] == [
        True,
        True,
        False,
        True,
        True,
    ]
