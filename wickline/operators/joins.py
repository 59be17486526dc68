"""Join helpers for skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.session import BROADCAST_BYTES, configure_session
from wickline.storage import materialize


def prepare_lookup_side(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and add a join hint based on its measured size.

    Up to the broadcast threshold, use a broadcast join to avoid shuffling the other side. Above
    it, use a sort-merge join so that adaptive query execution can split skewed partitions.
    """
    spark = configure_session(df.sparkSession)
    df = materialize(df)
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return df.hint("broadcast" if size_bytes <= BROADCAST_BYTES.of(spark) else "merge")
