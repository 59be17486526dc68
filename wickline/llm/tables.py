"""Read corpus tables stored as `NAME.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wickline.session import configure_session
from wickline.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following tables, including any extra columns.

    documents      doc_id, text, lang, source, n_chars
    benchmark      item_id, text
    pages          page_id, url, html
    conversations  conv_id, turn, role, text
    """
    return configure_session(spark).read.parquet(table_path(data_dir, name))
