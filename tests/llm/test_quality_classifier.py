"""Tests for the label model on simulated votes and the quality scorer on held-out labels."""

from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_docs_df,
    generate_prose,
    read_table_rows,
)
from wickline.llm.quality_classifier import score_quality, train_quality_model
from wickline.llm.queries import quality_scores
from wickline.llm.tables import read_corpus_table
from wickline.llm.weak_labels import ABSTAIN, BAD, GOOD, LabelModel


def test_label_model_recovers_accuracies_and_beats_majority_vote():
    random = np.random.default_rng(0)
    accuracies = [0.95, 0.9, 0.6, 0.6, 0.55]
    y_true = random.random(50_000) < 0.7
    votes = np.where(
        random.random((len(y_true), 5)) < accuracies, y_true[:, None], ~y_true[:, None]
    )
    votes = np.where(random.random(votes.shape) < 0.3, ABSTAIN, votes)
    patterns = votes @ 4 ** np.arange(5)
    model = LabelModel.fit(*np.unique(patterns, return_counts=True), labellers=5)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert (
        np.mean((model.posterior(patterns) > 0.5) == y_true)
        > np.mean(majority_vote == y_true) + 0.03
    )


def test_accuracy_on_held_out_documents(spark, medium_data):
    docs_df, labels_df = (
        read_corpus_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    model = train_quality_model(
        docs_df.join(labels_df, "doc_id", "left_anti"), max_rows=400
    )
    scored_rows = score_quality(docs_df.join(labels_df, "doc_id"), model).collect()
    for quality, min_recall in ((1, 0.97), (0, 0.85)):
        assert (
            np.mean(
                [row.kept == quality for row in scored_rows if row.quality == quality]
            )
            > min_recall
        )


def test_edge_case_and_duplicate_rows_score_consistently_across_partitionings(spark):
    random = Random(1)
    good_texts = [
        generate_prose(random, length) for length in [50_000, *range(60, 120)]
    ]
    # Synthetic all-caps text with exclamation marks provides the low-quality training examples.
    bad_texts = [text.upper().replace(" ", "!! ") for text in good_texts[1:20]]
    docs_df = create_docs_df(
        spark,
        [*EDGE_CASE_TEXTS, *good_texts, *bad_texts],
        clashing=["KEPT", "pattern", "lot"],
    )
    model = train_quality_model(docs_df)
    assert np.array_equal(
        model.weights, train_quality_model(docs_df.coalesce(1)).weights
    )
    scored_rows = score_quality(docs_df.union(docs_df), model).collect()
    assert len(scored_rows) == 2 * len(set(scored_rows)) == 2 * docs_df.count()
    assert all(
        row.quality_score == 0 for row in scored_rows if not (row.text or "").strip()
    )
    assert {row.kept for row in scored_rows if row.text in good_texts} == {True}
    assert {row.kept for row in scored_rows if row.text in bad_texts} == {False}


def test_handles_empty_table(spark):
    model = train_quality_model(create_docs_df(spark, []))
    assert score_quality(create_docs_df(spark, []), model).collect() == []
    assert (
        score_quality(create_docs_df(spark, ["a"], [None]), model).first().quality_score
        == 0.5
    )


def test_query_matches_labels(spark, small_data):
    rows_by_id = collect_by_id(quality_scores(spark, small_data))
    labels = read_table_rows(small_data, "labels")
    assert len(rows_by_id) == len(read_table_rows(small_data, "documents"))
    assert (
        np.mean([rows_by_id[row["doc_id"]].kept == row["quality"] for row in labels])
        > 0.93
    )
