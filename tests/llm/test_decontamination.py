"""Test the benchmark search against a brute-force reference. All benchmark items are synthetic."""

from random import Random

import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql_columns,
    create_docs_df,
    generate_prose,
)
from wickline.llm.decontamination import BenchmarkIndex, find_contamination
from wickline.llm.queries import benchmark_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def as_found(row):
    hit_positions = [
        pos for span in row["hit_spans"] for pos in range(span["start"], span["end"])
    ]
    return row["n_words"], hit_positions, row["item_ids"]


@pytest.mark.parametrize("window", [1, 2, 4, 10])
def test_search_matches_brute_force_on_repetitive_text(window):
    rng = Random(window)

    def generate_text(*lengths):
        return " ".join(rng.choices(["a", "B", "é"], k=rng.choice(lengths)))

    items = [(str(i % 25), generate_text(0, 5, 7, 12, 40)) for i in range(30)]
    texts = [generate_text(0, 3, 9, 700) for _ in range(40)]
    results = BenchmarkIndex(items, window).search(pa.array(texts)).to_pylist()
    expected = [
        brute_force.compute_contamination(text, items, window) for text in texts
    ]
    assert list(map(as_found, results)) == expected


@pytest.mark.parametrize(
    "shard_bytes", [10**6, 3100], ids=["one shard", "several shards"]
)
def test_edge_case_documents_and_items(spark, shard_bytes):
    rng = Random(1)
    question_words = generate_prose(rng, 30).split()
    null_id_text = generate_prose(rng, 12)
    prefix = " ".join(question_words[:20])
    suffix = " ".join(question_words[8:])
    items = [
        (10, prefix),
        (None, null_id_text),
        *enumerate(EDGE_CASE_TEXTS),
        (9, suffix),
        (9, suffix),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_prose(rng, 50_000)} {'--'.join(question_words).upper()}",
        *[null_id_text] * 2,
        " ".join(question_words[:9]),
        " ".join(question_words[9:18]),
    ]
    docs = create_docs_df(
        spark, texts, clashing=["N_HIT", "hit_spans", "digest", "a.b"]
    )
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    results = find_contamination(
        docs.union(docs), benchmark_df, shard_bytes=shard_bytes
    ).collect()
    assert len(results) == 2 * len(texts)
    for row in results:
        expected = brute_force.compute_contamination(texts[row.doc_id], items)
        assert as_found(row) == expected
        assert (row.n_hit, row.contaminated) == (len(expected[1]), bool(expected[1]))
        assert row.digest == row["a.b"] == "junk"


def test_empty_tables(spark):
    empty_benchmark_df = spark.createDataFrame([], BENCHMARK_SCHEMA)
    assert (
        find_contamination(create_docs_df(spark, []), empty_benchmark_df).collect()
        == []
    )
    assert (
        not find_contamination(
            create_docs_df(spark, ["a b"], [None]), empty_benchmark_df
        )
        .first()
        .contaminated
    )


def test_query_matches_sql(spark, small_data):
    result_df = benchmark_contamination(spark, small_data)
    assert_matches_sql_columns(result_df, small_data, "benchmark_contamination")
