"""Tests that token files, read with Spark or a raw memory map, match the tokenizers library."""

import zlib
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_prose,
    read_table_rows,
)
from wickline.llm.cached_encoder import CachedEncoder
from wickline.llm.queries import BYTE_TOKENIZER, token_file_index, tokenizer_path
from wickline.llm.token_files import Shard, read_token_files, write_token_files
from wickline.session import overridden

FRAGMENTS = [
    *"aZ7.,'! \n\t\r\x1cé\u00a0\u2028\u3000\x85😀",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, "word_bpe_49k.json"])
def encoder(request):
    return CachedEncoder(tokenizer_path(request.param), end_id=2)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def write(docs_df, path, end_id=2):
    write_token_files(docs_df, path, tokenizer_path(BYTE_TOKENIZER), end_id)
    return pq.read_table(f"{path}/manifest").sort_by("position").to_pylist()


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), min_size=1)
)
def test_cached_chunk_encoding_matches_full_text_encoding(encoder, texts):
    token_ids, end_offsets = encoder.encode(pa.array(texts))
    expected = [
        [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, end_offsets[:-1])
    ] == expected


def test_edge_case_rows_round_trip_in_order_and_shards_are_flat_arrays(
    spark, work, plain_ids
):
    texts = [*EDGE_CASE_TEXTS, generate_prose(Random(1), 40_000), "twice", "twice"]
    doc_ids = [None, *range(-2, len(texts) - 5), 2**40, 2**40]
    path = f"{work}/with space"
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        shards = write(
            create_docs_df(spark, texts[::-1], doc_ids[::-1], ["id", "start"]), path
        )
    Path(path, "shards", "0000000-lost.ids").write_text(
        "made-up remains of a failed attempt"
    )

    expected = [[*plain_ids(text), 2] for text in texts]
    start_offsets = np.cumsum([0, *map(len, expected)]).tolist()
    actual = read_token_files(spark, path).orderBy("start").collect()
    assert actual == list(zip(doc_ids, start_offsets, map(len, expected), expected))
    memmaps = [
        np.memmap(f"{path}/shards/{shard['name']}.ids", "<u2", "r") for shard in shards
    ]
    assert len(shards) > 1 and np.concatenate(memmaps).tolist() == sum(expected, [])


def test_supports_large_token_ids_and_rejects_overwrite_and_truncated_shard(
    spark, work, plain_ids
):
    (entry,) = write(create_docs_df(spark, ["a b"]), work, end_id=70_000)
    shard = Shard(work, entry["name"], entry["id_bytes"])
    assert (len(shard), shard.ids(0).tolist()) == (1, [*plain_ids("a b"), 70_000])
    with pytest.raises(FileExistsError):
        write(create_docs_df(spark, ["c"]), work)
    Path(work, "shards", f"{entry['name']}.ids").write_bytes(b"four")
    with pytest.raises(OSError, match="incomplete"):
        Shard(work, entry["name"], entry["id_bytes"])


def test_handles_empty_table(spark, work):
    assert (
        write(create_docs_df(spark, []), work)
        == read_token_files(spark, work).collect()
        == []
    )


def test_query_matches_tokenizers_library(spark, small_data, plain_ids):
    expected, start_offset = [], 0
    for row in sorted(
        read_table_rows(small_data, "documents"), key=lambda row: row["doc_id"]
    ):
        token_ids = np.array([*plain_ids(row["text"]), 2], "<u4")
        expected.append(
            (row["doc_id"], start_offset, len(token_ids), zlib.crc32(token_ids))
        )
        start_offset += len(token_ids)
    assert sorted(token_file_index(spark, small_data).collect()) == expected
