"""Queries that run each corpus operator on a full table in a data directory with standard settings.

Large outputs such as texts and id lists are reported as counts and digests, so that two runs can
be compared row by row.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.decontamination import find_contamination
from wickline.llm.html_extraction import extract_main_text
from wickline.llm.piece_sampling import sample_pieces
from wickline.llm.quality_classifier import score_quality, train_quality_model
from wickline.llm.quality_rules import apply_rules
from wickline.llm.simhash import near_duplicate_groups
from wickline.llm.substring_dedup import remove_duplicate_passages
from wickline.llm.tables import read_corpus_table
from wickline.llm.token_files import read_token_files, write_token_files
from wickline.llm.url_filter import classify_urls
from wickline.llm.urls import UrlRule
from wickline.llm.words import normalize_whitespace
from wickline.storage import new_workspace_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in benchmark 10-grams and summarize the matching items."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics and whether it passes the quality rules.

    `base_failed` flags texts that are too short or too repetitive.
    """
    results = apply_rules(
        read_corpus_table(spark, data_dir, "documents"), lang_col="lang"
    )
    base_failed = F.arrays_overlap(
        "broken_rules", F.lit(["too_short", "repeated_phrases"])
    )
    return results.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        F.concat_ws(",", "broken_rules").alias("broken_rules"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents and return word counts and text digests."""
    deduplicated = remove_duplicate_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    digest = F.sha2(normalize_whitespace(F.col("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files, by default to the shared workspace, and read them back."""
    path = path or new_workspace_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs, path, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), END_ID)
    tokenized = read_token_files(spark, path, packed=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document and check their round trip."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sampled = sample_pieces(docs, tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return sampled.select("doc_id", "samples", "round_trip")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to a model trained on them."""
    classified = classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a weakly supervised classifier trained on the same corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(docs, train_quality_model(docs)).select(
        "doc_id", "quality_score", "kept"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and count the words removed as template or markup."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_template_words", "n_markup_words"
    )
