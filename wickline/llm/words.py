"""Splitting texts into words, as a column expression and for a whole Arrow array at once."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    text_array,
    text_bytes,
)
from wickline.llm.hashing import fast_hashes

SPACE = ord(" ")


def _build_translation_table(separators: str, lower_case: bool) -> bytes:
    """A translation table that turns every separator into a space."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower_case else table


# Words between ASCII white space, unchanged.
EXACT = _build_translation_table(string.whitespace, lower_case=False)
# The same with A-Z in lower case.
LOWER_CASE = _build_translation_table(string.whitespace, lower_case=True)
# Runs of ASCII letters, digits and any characters beyond ASCII, with A-Z in lower case.
ALPHANUMERIC = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum()), True
)


def split_words(text: Column) -> Column:
    """The `EXACT` words of a text. Null has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S+"), 0)


def normalize_whitespace(text: Column) -> Column:
    """The `EXACT` words of a text, joined by one space. Null gives the empty text."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s\s+|[\t-\r]", " "))


def space_terminated(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """`text_bytes` with a space after every text: the layout that `Words` points into."""
    return text_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), " ", "")
    )


@dataclass(frozen=True)
class Words:
    """The words of several texts, numbered through.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` has the words from `offsets[t]` on.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: bytes = EXACT) -> "Words":
        raw, text_offsets = space_terminated(texts)
        data = np.frombuffer(raw.tobytes().translate(alphabet), np.uint8)
        edges = np.flatnonzero(np.diff(data != SPACE, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return fast_hashes(self.data, self.starts, self.ends)

    def window_starts(self, width: int) -> np.ndarray:
        """The first words of all runs of `width` words that lie within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def packed(self) -> "Words":
        """The same words with exactly one space after each, so a phrase is one range of bytes."""
        needed = self.data != SPACE
        needed[self.ends] = True
        bounds = lengths_to_offsets(self.ends - self.starts + 1)
        return Words(self.data[needed], bounds[:-1], bounds[1:] - 1, self.offsets)

    def spelled(self, numbers: np.ndarray) -> pa.StringArray:
        """The words with the given numbers."""
        lengths = self.ends[numbers] - self.starts[numbers]
        return text_array(
            self.data[concat_ranges(self.starts[numbers], lengths)],
            lengths_to_offsets(lengths),
        )

    def equal(
        self, numbers: np.ndarray, other: "Words", other_numbers: np.ndarray
    ) -> np.ndarray:
        """Compare words pair by pair with those of `other`, byte for byte."""
        same = pc.equal(self.spelled(numbers), other.spelled(other_numbers))
        return same.to_numpy(zero_copy_only=False)
