"""Test the array helpers against plain Python on generated texts."""

from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import words_of
from wickline.llm import arrays
from wickline.llm.batches import rebatch_by_group
from wickline.llm.hashing import fast_hashes, xxh64
from wickline.llm.words import Words

hypothesis_settings = settings(deadline=None, database=None, max_examples=60)


@hypothesis_settings
@given(st.lists(st.none() | st.text("ab \t\n\x0b\x00é\u00a0😀")))
def test_word_splitting_matches_regex(texts):
    words = Words.of(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [words_of(text) for text in texts]
    assert words.counts.tolist() == [len(text_words) for text_words in expected]
    for layout in (words, words.packed()):
        assert layout.spelled(np.arange(len(words))).to_pylist() == sum(expected, [])


def test_hashes_across_input_lengths():
    data = np.random.default_rng(0).integers(0, 256, 99, np.uint8)
    starts, ends = np.full(80, 3), np.arange(3, 83)
    expected = [xxhash.xxh64_intdigest(data[3:end].tobytes(), 42) for end in ends]
    assert xxh64(data, starts, ends, 42).tolist() == expected
    assert len(set(fast_hashes(np.zeros(99, np.uint8), starts, ends).tolist())) == 80


@hypothesis_settings
@given(st.lists(st.lists(st.booleans(), max_size=6), max_size=6))
def test_spans_do_not_cross_sequence_boundaries(sequences):
    def compute_spans(mask):
        runs = [
            list(run) for is_marked, run in groupby(range(len(mask)), mask.__getitem__)
        ]
        return [{"start": run[0], "end": run[-1] + 1} for run in runs if mask[run[0]]]

    offsets = arrays.lengths_to_offsets(
        np.array([len(mask) for mask in sequences], int)
    )
    actual = arrays.mask_to_spans(np.array(sum(sequences, []), bool), offsets)
    assert actual.to_pylist() == [compute_spans(mask) for mask in sequences]


def test_chunks_exceed_limit_only_for_oversized_items():
    chunks = arrays.chunk_slices(np.array([2, 2, 9, 0, 1, 3, 1]), 4)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_no_group_spans_two_batches():
    batch_keys = [[None], [None, 1], [], [1], [1, 2, 3]]
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in batch_keys
    ]
    actual = [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")]
    assert actual == [[None, None], [1, 1, 1, 2], [3]]
