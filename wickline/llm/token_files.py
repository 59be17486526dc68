"""Tokenized corpora as flat binary files that a training job can memory-map.

A corpus is a directory with a Parquet `manifest` and, for each shard it lists, three headerless
little-endian files in `shards`:

    NAME.ids      token ids: uint16 if the vocabulary fits, otherwise uint32
    NAME.offsets  uint64: each document's start offset in NAME.ids, then the total token count
    NAME.docs     int64: document ids

Shards are range-partitioned by document id. The manifest stores each shard's `token_base` and
`doc_base` (prefix sums over preceding shards), so tasks run independently and no file is rewritten.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wickline.llm import arrays
from wickline.llm.batches import broadcast_model, chunk_rows
from wickline.llm.cached_encoder import CachedEncoder
from wickline.storage import Folder, scratch_tables

NULL_ID = -(2**63)

_SHARD_SCHEMA = "name string, position long, n_docs long, n_tokens long, id_bytes long"
_TOKENS_PER_READ = 1024 * 1024


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each text, append `end_id`, and write a new corpus in ascending document id order.

    Writes one shard per shuffle partition; `path` must be accessible to PyArrow on every executor.
    Each task attempt uses a unique file name. The manifest is written last and lists only
    successful attempts, so a lost executor can at worst leave orphaned files.

    Null and empty texts encode to just `end_id`, and long texts are not truncated. Duplicate rows
    are all written; texts with equal ids are ordered deterministically, and null ids sort first.
    Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    target = Folder(spark, path)
    if (target / "manifest").exists():
        raise FileExistsError(f"{path} holds a corpus already")
    encoder = broadcast_model(spark, CachedEncoder(tokenizer_file, end_id))
    sort_keys = "id", F.xxhash64("text")
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    )
    texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    preceding_shards = Window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with scratch_tables(spark) as materialize:
        shards = materialize(
            texts.mapInArrow(
                partial(_write_shard, target.uri(), encoder), _SHARD_SCHEMA
            )
        )
        shards.select(
            "*",
            F.coalesce(F.sum("n_docs").over(preceding_shards), F.lit(0)).alias(
                "doc_base"
            ),
            F.coalesce(F.sum("n_tokens").over(preceding_shards), F.lit(0)).alias(
                "token_base"
            ),
        ).write.parquet(f"{path}/manifest")
    encoder.destroy()


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read a corpus as rows of `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is an array or, if `packed` is set, a binary column of little-endian uint32 values.
    """
    manifest = spark.read.parquet(f"{path}/manifest")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<long>'}"
    read_fn = partial(_read_shards, Folder(spark, path).uri(), packed)
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(read_fn, schema)


class Shard:
    """Random-access shard reader. Local files are memory-mapped; remote files use range reads."""

    def __init__(self, path: str, name: str, id_bytes: int):
        fs, folder = _shard_folder(path)
        open_file = (
            pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
        )
        self.doc_ids = np.frombuffer(
            open_file(f"{folder}/{name}.docs").read_buffer(), "<i8"
        )
        self.offsets = np.frombuffer(
            open_file(f"{folder}/{name}.offsets").read_buffer(), "<u8"
        )
        self._ids = open_file(f"{folder}/{name}.ids")
        self._id_bytes = id_bytes
        if self._ids.size() != int(self.offsets[-1]) * id_bytes:
            raise OSError(f"shard {name} of {path} is incomplete")

    def __len__(self) -> int:
        return len(self.doc_ids)

    def ids(self, first_doc: int, count: int = 1) -> np.ndarray:
        """Return the token ids of `count` consecutive documents, starting at index `first_doc`."""
        start, end = (
            int(self.offsets[doc]) * self._id_bytes
            for doc in (first_doc, first_doc + count)
        )
        self._ids.seek(start)
        return np.frombuffer(self._ids.read_buffer(end - start), f"<u{self._id_bytes}")


def _shard_folder(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{path}/shards".replace("s3a://", "s3://", 1))


def _write_shard(
    path: str, encoder: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[rows] for batch in batches for rows in chunk_rows(batch["text"], 1 << 20)
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    fs, folder = _shard_folder(path)
    fs.create_dir(folder)
    partition_id = TaskContext.get().partitionId()
    n_docs = 0
    n_tokens = 0
    name = f"{partition_id:07d}-{uuid.uuid4().hex}"
    with ExitStack() as stack:
        ids_file, offsets_file, docs_file = (
            stack.enter_context(fs.open_output_stream(f"{folder}/{name}.{extension}"))
            for extension in ("ids", "offsets", "docs")
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for docs in chain([first_chunk], chunks):
            ids, ends = encoder.value.encode(docs["text"])
            ids_file.write(ids)
            offsets_file.write((n_tokens + ends).astype("<u8"))
            docs_file.write(docs["id"].fill_null(NULL_ID).to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(docs), n_tokens + len(ids)
    summary = dict(name=name, position=partition_id, n_docs=n_docs, n_tokens=n_tokens)
    yield pa.RecordBatch.from_pylist([summary | {"id_bytes": ids.itemsize}])


def _read_shards(
    path: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        shard = Shard(path, entry["name"], entry["id_bytes"])
        offsets = shard.offsets.astype(np.int64)
        lengths = np.diff(offsets)
        for chunk in arrays.chunk_slices(lengths, _TOKENS_PER_READ):
            ids = shard.ids(chunk.start, chunk.stop - chunk.start)
            chunk_offsets = arrays.lengths_to_offsets(lengths[chunk])
            if packed:
                ids = arrays.text_array(ids.astype("<u4"), 4 * chunk_offsets).view(
                    pa.binary()
                )
            else:
                ids = arrays.list_array(ids.astype(np.int64), chunk_offsets)
            doc_ids = pa.array(
                shard.doc_ids[chunk], mask=shard.doc_ids[chunk] == NULL_ID
            )
            starts = entry["token_base"] + offsets[chunk]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "n_tokens": lengths[chunk],
                    "ids": ids,
                }
            )
