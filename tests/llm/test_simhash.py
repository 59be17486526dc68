"""Tests for SimHash fingerprints, bit-sliced comparison and connected components against brute force."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_prose,
    read_table_rows,
)
from wickline.llm.components import EDGE_SCHEMA, connected_components
from wickline.llm.queries import simhash_groups
from wickline.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from wickline.session import TASK_ROWS, overridden
from wickline.storage import stored


def expected_groups(texts_by_id, shingle_words=3, radius=3):
    fingerprints = {
        doc_id: brute_force.simhash(text, shingle_words)
        for doc_id, text in texts_by_id.items()
    }
    groups = brute_force.hamming_groups(fingerprints, radius)
    return sorted(
        (doc_id, fingerprints[doc_id], groups[doc_id]) for doc_id in texts_by_id
    )


def collect_unsigned_groups(groups_df):
    return sorted(
        (doc_id, fingerprint % 2**64, group)
        for doc_id, fingerprint, group in groups_df.collect()
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_comparison_matches_brute_force_per_bucket(radius):
    random = Random(radius)
    centres = [random.getrandbits(64) for _ in range(3)]
    flip_masks = [
        sum(1 << bit for bit in random.sample(range(64), n % 6)) for n in range(330)
    ]
    fingerprints = [random.choice(centres) ^ mask for mask in flip_masks]
    offsets = [0, 1, 3, 64, 128, 330]
    batches = find_close_pairs(
        np.array(fingerprints, np.uint64).view(np.int64), np.array(offsets), radius
    )
    actual = [
        pair for left, right in batches for pair in zip(left.tolist(), right.tolist())
    ]
    pairs = [
        pair
        for start, end in zip(offsets, offsets[1:])
        for pair in combinations(range(start, end), 2)
    ]
    expected = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    assert sorted(actual) == expected


def test_connected_components_of_path_and_star_exceeding_task_row_limit(spark):
    nodes = Random(4).sample(range(-(2**61), 2**61), 90)
    path, star = nodes[:40], nodes[40:]
    edges = [*zip(path, path[1:]), *((star[0], leaf) for leaf in star)]
    with overridden(spark, {TASK_ROWS.key: "25"}):
        actual = dict(
            connected_components(
                spark.createDataFrame(edges, EDGE_SCHEMA), stored
            ).collect()
        )
    assert actual == dict.fromkeys(path, min(path)) | dict.fromkeys(star, min(star))


@pytest.mark.parametrize(
    "bucket_rows", [8192, 12], ids=["roomy buckets", "crowded buckets"]
)
def test_groups_edge_cases_duplicates_and_chained_near_duplicates(spark, bucket_rows):
    random = Random(5)
    words = generate_prose(random, 600).split()
    texts = [*EDGE_CASE_TEXTS, "ONE", generate_prose(random, 20_000)]
    for _ in range(80):
        words[random.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    doc_ids = random.sample(range(-(2**40), 2**40), len(texts))
    docs_df = create_docs_df(
        spark, texts, doc_ids, clashing=["fingerprint", "id", "node", "component_id"]
    )
    groups_df = near_duplicate_groups(docs_df, bucket_rows=bucket_rows)
    assert collect_unsigned_groups(groups_df) == expected_groups(
        dict(zip(doc_ids, texts))
    )


def test_deduplication_keeps_all_rows_with_min_or_null_id(spark):
    texts = ["a b", "A  b", "a b", "a b", "c"]
    docs_df = create_docs_df(spark, texts, [7, 3, 3, None, 9], clashing=["fingerprint"])
    deduped_df = drop_near_duplicates(docs_df, shingle_words=1, max_distance=0)
    assert deduped_df.columns == docs_df.columns
    assert sorted(str(row.doc_id) for row in deduped_df.collect()) == [
        "3",
        "3",
        "9",
        "None",
    ]


def test_handles_empty_table(spark):
    assert near_duplicate_groups(create_docs_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_data):
    texts_by_id = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_data, "documents")
    }
    expected = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in expected_groups(texts_by_id)
    ]
    assert sorted(simhash_groups(spark, small_data).collect()) == expected
