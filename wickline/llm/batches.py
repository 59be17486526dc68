"""Helpers for running vectorized code over Spark partitions in bounded-size chunks."""

import pickle
import uuid
from collections.abc import Callable, Iterable
from typing import Iterator, Tuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.arrays import list_lengths, chunk_slices
from wickline.session import configure_session

# Vectorized code uses tens of times its input size in memory and is fastest within the CPU cache.
CHUNK_BYTES = 512 * 1024
_ROW_BYTES = 64


def chunk_rows(values: pa.Array, max_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a string or list array into bounded row slices. Oversized rows get their own slice."""
    if isinstance(values, pa.ListArray):
        sizes = list_lengths(values)
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    return chunk_slices(sizes + _ROW_BYTES, max_size)


def array_function(
    func: Callable[..., pa.Array], return_type: str, max_size: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Wrap `func` as an Arrow UDF, splitting batches with `chunk_rows` on the first argument."""

    def apply(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in chunk_rows(columns[0], max_size):
                yield func(*(column[row_slice] for column in columns))

    return F.arrow_udf(apply, return_type)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object along with its class definition, which executors may lack."""

    class PickleByValue:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return configure_session(spark).sparkContext.broadcast(PickleByValue())


def evaluate_once(column: Column) -> Column:
    """Wrap an expensive column in a generator so filter pushdown cannot re-evaluate it."""
    return F.explode(F.array(column))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    df = df.select("*", struct_col.alias(temp_col))
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def group_starts(batch: pa.RecordBatch, keys: Iterable[str]) -> np.ndarray:
    """Return the first row index of each run of equal keys. Null keys compare equal."""
    is_group_start = np.arange(batch.num_rows) == 0
    for key in keys:
        codes = batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
        is_group_start[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(is_group_start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch a sorted stream so no group spans two batches. Each group must fit in memory."""
    pending = None
    for batch in filter(len, batches):
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = group_starts(combined, keys)[-1]
        if last_group_start:
            yield combined[:last_group_start]
        pending = combined[last_group_start:]
    if pending is not None:
        yield pending
