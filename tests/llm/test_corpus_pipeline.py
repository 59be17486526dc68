"""Test the pipeline on a synthetic corpus with one case targeting each stage."""

from random import Random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_docs_df,
    generate_prose,
)
from wickline.llm.queries import PIECE_MODEL, tokenizer_path

CONFLICTING_COLUMNS = [
    "kept",
    "n_words",
    "n_removed",
    "contaminated",
    "component_id",
    "samples",
]


def write_corpus(spark, data_dir, texts, benchmark_items):
    docs = create_docs_df(spark, texts, clashing=CONFLICTING_COLUMNS).withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")}
    )
    docs.withColumn("source", F.lit("web")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(
        list(enumerate(benchmark_items)), "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def each_stage_takes_effect_and_clean_documents_pass_unchanged(spark, work):
    rng = Random(1)
    clean_text, long_text, unique_text, passage, question = (
        generate_prose(rng, n) for n in (200, 20_000, 80, 60, 25)
    )
    retained_texts = [f"{clean_text}\n{passage}", long_text, f"{passage} {unique_text}"]
    dropped_texts = [
        long_text + " edited",
        f"{generate_prose(rng, 70)} {question}",
        clean_text.upper(),
        passage,
    ]
    write_corpus(
        spark, work, [*retained_texts, *dropped_texts, *EDGE_CASE_TEXTS], [question]
    )
    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    rows_by_id = collect_by_id(corpus_pipeline.run(spark, work))
    decoded = {
        doc_id: tokenizer.decode(row.samples[0].ids)
        for doc_id, row in rows_by_id.items()
    }
    assert decoded == {0: retained_texts[0], 1: long_text, 2: unique_text}


def every_stage_takes_odd_rows_and_keeps_its_columns(spark, work):
    passage = generate_prose(Random(2), 60)
    docs = write_corpus(
        spark, work, [passage, f"{passage} é", *EDGE_CASE_TEXTS], [None]
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs.union(docs), work)
        assert result_df.dtypes == docs.dtypes, name
        rows = result_df.collect()
        assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {
            "junk"
        }, name
        assert all(row.n_chars == len(row.text) for row in rows if row.text), name
        assert len(rows) == 2 * len(set(rows)), name


def empty_tables(spark, work):
    write_corpus(spark, work, [], [])
    assert corpus_pipeline.run(spark, work).collect() == []


@pytest.mark.parametrize(
    "case",
    [
        each_stage_takes_effect_and_clean_documents_pass_unchanged,
        every_stage_takes_odd_rows_and_keeps_its_columns,
        empty_tables,
    ],
)
def test_pipeline(side_by_side, work, case):
    side_by_side(lambda spark, scenario: scenario(spark, f"{work}/{scenario.__name__}"))
