"""Tests for seed-and-extend substring deduplication against brute-force duplicate window removal."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.brute_force import remove_duplicate_windows, words_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql_columns,
    collect_by_id,
    create_docs_df,
    generate_prose,
)
from wickline.llm.queries import substring_dedup
from wickline.llm.substring_dedup import remove_duplicate_passages, winnow
from wickline.llm.words import Words


def check_against_brute_force(spark, texts, min_words=13):
    doc_ids = Random(0).sample(range(-(2**40), 2**40), len(texts))
    docs_df = create_docs_df(
        spark, texts, doc_ids, clashing=["doc", "repeats", "N_WORDS"]
    )
    rows_by_id = collect_by_id(remove_duplicate_passages(docs_df, min_words))
    expected_words = remove_duplicate_windows(dict(zip(doc_ids, texts)), min_words)
    for doc_id, words in zip(doc_ids, map(words_of, texts)):
        row = rows_by_id[doc_id]
        removed_positions = {
            pos for start, end in row.repeats for pos in range(start, end)
        }
        assert words_of(row.text) == expected_words[doc_id]
        assert [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ] == expected_words[doc_id]
        assert (row.n_words, row.n_removed, row.doc) == (
            len(words),
            len(removed_positions),
            "junk",
        )


def odd_long_and_edited_texts(spark):
    random = Random(6)
    original_words = generate_prose(random, 300).split()
    long_text = generate_prose(random, 20_000)
    edited = [
        " ".join(w if random.random() > 0.04 else "x y" for w in original_words)
        for _ in range(30)
    ]
    quoted = [
        f"{generate_prose(random, 70 - length)} {' '.join(original_words[50 : 50 + length])} {generate_prose(random, 9)}"
        for length in (12, 13, 14, 64, 65)
    ]
    periodic = ["a b c " * 90, "x a b c a b c a b c a b c a y " * 5]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *edited,
        *quoted,
        *periodic,
        long_text,
        long_text[999:],
    ]
    check_against_brute_force(spark, texts)


def two_words_whose_anchors_all_meet_by_chance(spark):
    random = Random(7)
    texts = [" ".join(random.choices("ab", k=random.randrange(150))) for _ in range(40)]
    check_against_brute_force(spark, texts)


def windows_so_short_that_they_are_their_own_anchors(spark):
    random = Random(8)
    texts = [
        " ".join(random.choices("abcdefghij", k=random.randrange(9))) for _ in range(30)
    ]
    check_against_brute_force(spark, texts, min_words=2)


def white_space_repeated_rows_and_null_ids(spark):
    texts = [
        "p q r",
        "a b c a b c",
        "a b c a b c",
        " p\nq r\ta  b c\nz ",
        "a b c",
        "a b c",
        None,
    ]
    docs_df = create_docs_df(spark, texts, [None, 1, 1, 2, 3, 3, 4])
    rows = remove_duplicate_passages(docs_df, min_words=3).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [*texts[:3], " p\nq r\tz ", "", "", None]


def an_empty_table(spark):
    assert remove_duplicate_passages(create_docs_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "case",
    [
        odd_long_and_edited_texts,
        two_words_whose_anchors_all_meet_by_chance,
        windows_so_short_that_they_are_their_own_anchors,
        white_space_repeated_rows_and_null_ids,
        an_empty_table,
    ],
)
def test_removes_duplicate_passages(side_by_side, case):
    side_by_side(lambda spark, scenario: scenario(spark))


def test_winnowing_selects_anchor_in_every_window_at_quarter_density():
    words = Words.of(pa.array([generate_prose(Random(9), 5000)]))
    _, _, positions = winnow(np.array([0]), words, 13)
    assert np.diff(positions).max() <= 7 and 0.22 < len(positions) / len(words) < 0.28


def test_query_matches_sql(spark, small_data):
    assert_matches_sql_columns(
        substring_dedup(spark, small_data), small_data, "substring_dedup"
    )
