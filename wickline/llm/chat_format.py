"""Vectorized chat formatting on Arrow byte buffers.

To avoid per-turn string concatenation, output offsets are computed from the segment lengths of a
whole batch. Delimiters and contents are then scattered into one preallocated Arrow buffer.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm import arrays
from wickline.llm.batches import group_starts, chunk_rows, rebatch_by_group
from wickline.llm.chat_template import ChatTemplate
from wickline.operators.joins import prepare_lookup_side
from wickline.storage import stored

RECORD_KEY = ("conv_id", "section", "part")

# Sections with more records than this are split recursively.
_SECTION_RECORDS = 4
_TURN_COLUMNS = ["is_first", "role", "text"]


def format_chats(
    turns_df: DataFrame, template: ChatTemplate | None = None, record_turns: int = 512
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as training records.

    Each record has `conv_id`, `section`, `part`, `is_whole`, the `formatted` text, and `loss_spans`
    (the code point ranges to train on). A conversation with at most `record_turns` turns produces
    one record. Longer conversations are range-partitioned across tasks by turn number, even if the
    numbers are skewed. Their records hold at most `record_turns` turns each, and concatenating them
    in (section, part) order gives the full text.

    Turns are ordered by turn number (nulls last), then role and text. Duplicate rows are kept as
    separate turns. Null roles and texts are treated as empty, and long texts are never split. Rows
    with a null `conv_id` form one conversation. Empty input produces no rows, and extra columns
    are ignored.
    """
    normalized_df = turns_df.select(
        "conv_id",
        F.col("turn").cast("long"),
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")],
    )
    turn_window = Window.partitionBy("conv_id", "section")
    turn_window = turn_window.orderBy(F.asc_nulls_last("turn"), "role", "text")
    part = F.floor((F.row_number().over(turn_window) - 1) / record_turns).alias("part")
    sorted_df = _assign_sections(normalized_df, record_turns).select(
        "conv_id", "section", part, "is_whole", "is_first", "role", "text"
    )
    ddl = ", ".join(
        f"{name} {dtype}" for name, dtype in sorted_df.drop(*_TURN_COLUMNS).dtypes
    )
    schema = f"{ddl}, formatted string, loss_spans {arrays.SPANS_TYPE}"
    return sorted_df.mapInArrow(
        partial(_assemble_batches, template or ChatTemplate()), schema
    )


def audit_chats(
    records_df: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Parse formatted records and compute counts and checksums for each conversation.

    Returns `n_turns`; `turns_sha256`, over each turn's role, newline, text and newline;
    `loss_chars` and `loss_sha256`, over the unescaped text in the loss mask; and `formatted_chars`.
    SHA-256 is sequential, so all records of a long conversation stream through a single task.
    """
    template = template or ChatTemplate()
    formatted = F.col("formatted")
    df = records_df.select(
        *RECORD_KEY,
        "is_whole",
        template.read_turns(formatted).alias("turns"),
        template.read_trained_text(formatted, F.col("loss_spans")).alias("loss"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )

    def hash_if_whole(text: Column) -> Column:
        return F.when(F.col("is_whole"), F.sha2(text, 256)).otherwise(text)

    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    df = df.withColumns(
        {
            "n_turns": F.size("turns").cast("long"),
            "turns_sha256": hash_if_whole(F.array_join(lines, "")),
            "loss_chars": F.length("loss").cast("long"),
            "loss_sha256": hash_if_whole(F.col("loss")),
        }
    )
    df = stored(df.drop("turns", "loss"))
    columns = (
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )
    whole_df = df.filter("is_whole").select(*columns)
    parts_df = (
        df.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions(*RECORD_KEY)
    )
    return whole_df.union(
        parts_df.select(*columns).mapInArrow(_digest_parts, whole_df.schema)
    )


def _assign_sections(turns_df: DataFrame, record_turns: int) -> DataFrame:
    """Add `section` (increasing in turn order), `is_first` (first section flag) and `is_whole`.

    Long conversations are bucketed into equal-width ranges of turn numbers, each identified by its
    lower bound. Buckets left oversized by gaps in the numbering are split recursively.
    """
    turn = F.col("turn").cast("double")
    n = F.col("n")
    first = F.col("first")
    last = F.col("last")
    n_buckets = F.ceil(n / record_turns)
    frac = (
        F.floor(F.zeroifnull(F.try_divide(turn - first, last - first)) * n_buckets)
        / n_buckets
    )
    lower_bound = F.least(first + frac * (last - first), last)
    section = F.when(turn.isNull(), float("inf")).otherwise(lower_bound)
    split_cols = {
        "section": F.when(n.isNull(), F.col("section")).otherwise(section),
        "is_first": F.col("is_first") & (first.isNull() | (section == first)),
        "is_whole": F.col("is_whole") & n.isNull(),
    }
    join_key = F.struct("conv_id", "section")

    def split_oversized(df: DataFrame, is_oversized: Column) -> DataFrame:
        stats_df = df.groupBy("conv_id", "section").agg(
            F.count("*").alias("n"),
            F.min(turn).alias("first"),
            F.max(turn).alias("last"),
        )
        oversized_df = prepare_lookup_side(
            stats_df.filter(is_oversized).select(join_key.alias("key"), n, first, last)
        )
        if oversized_df.isEmpty():
            return df
        split_df = df.join(oversized_df, join_key == F.col("key"), "left").withColumns(
            split_cols
        )
        is_still_oversized = (n > _SECTION_RECORDS * record_turns) & (first < last)
        return split_oversized(split_df.select(df.columns), is_still_oversized)

    initial_cols = {
        "section": F.lit(0.0),
        "is_first": F.lit(True),
        "is_whole": F.lit(True),
    }
    return split_oversized(turns_df.withColumns(initial_cols), n > record_turns)


def _assemble_batches(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice] for batch in batches for row_slice in chunk_rows(batch["text"])
    )
    for turns in rebatch_by_group(chunks, *RECORD_KEY):
        yield _assemble_records(turns, template)


def _assemble_records(turns: pa.RecordBatch, template: ChatTemplate) -> pa.RecordBatch:
    """Concatenate six possibly empty segments per turn: start, header, role, sep, text, footer."""
    first_rows = group_starts(turns, RECORD_KEY)
    records = turns.drop_columns(_TURN_COLUMNS).take(first_rows)
    is_conv_start = np.zeros(len(turns), np.int64)
    is_conv_start[first_rows] = np.asarray(turns["is_first"])[first_rows] & (
        records["part"].to_numpy() == 0
    )

    n_roles = len(template.turns)
    turn_indices = np.arange(len(turns))
    role_ids = pc.index_in(turns["role"], pa.array(list(template.turns), pa.string()))
    custom_roles = template.escape(pc.if_else(role_ids.is_valid(), "", turns["role"]))
    role_ids, (prefix, sep, suffix) = (
        role_ids.fill_null(n_roles).to_numpy(),
        template.other,
    )
    segments = [
        (pa.array(["", template.start]), is_conv_start),
        (
            pa.array([*(header for header, _ in template.turns.values()), prefix]),
            role_ids,
        ),
        (custom_roles, turn_indices),
        (pa.array([*[""] * n_roles, sep]), role_ids),
        (template.escape(turns["text"]), turn_indices),
        (
            pa.array([*(footer for _, footer in template.turns.values()), suffix]),
            role_ids,
        ),
    ]

    def compute_offsets(length_func) -> np.ndarray:
        """Return the start offset of each segment in turn order, followed by the total length."""
        lengths = [
            length_func(values).to_numpy()[indices] for values, indices in segments
        ]
        return arrays.lengths_to_offsets(np.column_stack(lengths).ravel())

    byte_offsets = compute_offsets(pc.binary_length)
    char_offsets = compute_offsets(pc.utf8_length)
    stride = len(segments)
    output = np.frombuffer(pa.allocate_buffer(int(byte_offsets[-1])), np.uint8)
    for segment_idx, (values, indices) in enumerate(segments):
        data, offsets = arrays.text_bytes(values)
        lengths = np.diff(offsets)[indices]
        scatter_indices = arrays.concat_ranges(
            byte_offsets[segment_idx:-1:stride], lengths
        )
        output[scatter_indices] = data[arrays.concat_ranges(offsets[indices], lengths)]

    bounds = np.append(first_rows, len(turns))
    loss_turns = np.flatnonzero(pc.equal(turns["role"], template.trained_role))
    record_starts = char_offsets[
        stride * bounds[arrays.parent_indices_at(bounds, loss_turns)]
    ]
    starts, ends = (
        char_offsets[stride * (loss_turns + 1) - i] - record_starts for i in (2, 1)
    )
    formatted = arrays.text_array(output, byte_offsets[stride * bounds])
    spans = arrays.span_lists(starts, ends, np.searchsorted(loss_turns, bounds))
    return records.append_column("formatted", formatted).append_column(
        "loss_spans", spans
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum counts per conversation and incrementally hash the raw text in its digest columns."""
    schema = None

    def iter_rows() -> Iterator[dict]:
        nonlocal schema
        for batch in batches:
            schema = batch.schema
            for row_slice in chunk_rows(batch["turns_sha256"]):
                yield from batch[row_slice].to_pylist()

    def summarize(conv_id, parts: Iterator[dict]) -> dict:
        counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        digests = {name: hashlib.sha256() for name in ("turns_sha256", "loss_sha256")}
        for part in parts:
            counts = {name: count + part[name] for name, count in counts.items()}
            for name, digest in digests.items():
                digest.update(part[name].encode())
        return {
            "conv_id": conv_id,
            **counts,
            **{n: d.hexdigest() for n, d in digests.items()},
        }

    summaries = (
        summarize(*group) for group in groupby(iter_rows(), itemgetter("conv_id"))
    )
    while chunk := list(islice(summaries, 1000)):
        yield pa.RecordBatch.from_pylist(chunk, schema)
