"""Builders for small test corpora. All texts are synthetic."""

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from wickline.llm.sql import load_statement

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS\n",
    "Ünïcode İ ß\u00a0glued 梦 😀 nul\x00byte \x1c\x85 back\\slash",
    "x" * 3000,
    "same " * 40,
]
_SYLLABLES = "ba de ki lo mu na pe ri so tu va ze".split()
_FUNCTION_WORDS = "the of and to in is".split()


def generate_prose(rng: Random, n_words: int) -> str:
    """Generate sentences of pseudowords mixed with function words and line breaks."""
    words = []
    for i in range(n_words):
        pseudoword = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if i % 4 == 1 else pseudoword
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [86, 5, 7, 2])[0])
    return "".join(words).strip()


def create_docs_df(spark, texts, ids=None, clashing=()):
    """Create a multi-partition documents DataFrame with a dummy column per `clashing` name."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    dummy_columns = [F.lit("junk").alias(name) for name in clashing]
    return spark.createDataFrame(table).select("*", *dummy_columns).repartition(3)


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def read_table_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def assert_matches_sql_columns(df, data_dir, query_name):
    """Assert that `df` matches the SQL query on the query's columns, which must come first."""
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    expected = connection.sql(load_statement(query_name))
    assert df.columns[: len(expected.columns)] == expected.columns
    assert_same_rows(df.select(expected.columns), expected.fetchall())
