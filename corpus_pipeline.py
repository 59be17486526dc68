"""Convert raw documents to token sequences: filter, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
preserve their input columns. Extra columns pass through unchanged, regardless of name. The first
stage drops null and empty texts, though the others accept them as zero-word texts. Long texts are
not truncated, duplicate rows are kept or dropped together, a row with a null id is never treated
as a duplicate, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.batches import temp_column_name
from wickline.llm.decontamination import find_contamination
from wickline.llm.piece_sampling import sample_pieces
from wickline.llm.quality_rules import apply_rules
from wickline.llm.queries import PIECE_MODEL, tokenizer_path
from wickline.llm.simhash import drop_near_duplicates
from wickline.llm.substring_dedup import remove_duplicate_passages
from wickline.llm.tables import read_corpus_table
from wickline.storage import scratch_tables, stored

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    renamed_df = _rename_extra_columns(docs)
    return (
        apply_rules(renamed_df, lang_col="lang")
        .filter("kept")
        .select(renamed_df.columns)
        .toDF(*docs.columns)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per SimHash cluster (3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13+ words seen in an earlier document; drop documents this empties."""
    renamed_df = _rename_extra_columns(docs)
    deduped_df = remove_duplicate_passages(renamed_df, min_words=13).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        deduped_df.withColumn("n_chars", n_chars)
        .select(renamed_df.columns)
        .toDF(*docs.columns)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item."""
    renamed_df = _rename_extra_columns(docs)
    flagged_df = find_contamination(
        renamed_df, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )
    return (
        flagged_df.filter("NOT contaminated")
        .select(renamed_df.columns)
        .toDF(*docs.columns)
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample SentencePiece segmentations of each document and check that they round-trip."""
    sampled_df = sample_pieces(docs, tokenizer_path(PIECE_MODEL))
    return sampled_df.select("doc_id", "samples", "round_trip")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing intermediates as Parquet in shared storage."""
    *early_stages, last_filter, encode = (stage for _, stage in STAGES)
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as materialize:
        for stage in early_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        docs = stored(last_filter(spark, docs, sf_dir))
    return encode(spark, docs, sf_dir)


def _rename_extra_columns(docs: DataFrame) -> DataFrame:
    """Give extra columns temporary names so that operator outputs cannot overwrite them."""
    names = [
        name if name in DOCUMENT_COLUMNS else temp_column_name()
        for name in docs.columns
    ]
    return docs.toDF(*names)
