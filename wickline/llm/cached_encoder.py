"""A caching wrapper around the tokenizers library that avoids re-encoding frequent words."""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from wickline.llm import arrays
from wickline.llm.hashing import fast_hashes, xxh64

_CACHE_SLOTS = 2**21
_CACHED_IDS = 8

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


class CachedEncoder:
    """Cached equivalent of `Tokenizer.encode(text, add_special_tokens=False)`, appending `end_id`.

    A plain byte-level tokenizer never merges text with the whitespace after it, or a letter with a
    following period or comma. Texts are split at these boundaries, and each worker stores the
    chunks' token IDs in a fixed-size cache. Other tokenizer types receive unsplit texts.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        max_id = max(end_id, *self.tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self.end_id = self.dtype.type(end_id)
        self.may_cut = _is_plain_byte_level(json.loads(self.tokenizer.to_str()))
        self._keys = self._counts = self._ids = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the end offset of each text's IDs."""
        data, offsets = arrays.text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self.may_cut:
            is_boundary[_find_split_points(data)] = True
        bounds = np.flatnonzero(is_boundary)
        codes, keys = pd.factorize(fast_hashes(data, bounds[:-1], bounds[1:]))
        unique_idx = np.zeros(len(keys), np.int64)
        unique_idx[codes] = np.arange(len(codes))
        pool, starts, counts = self._look_up(
            data, bounds[unique_idx], bounds[unique_idx + 1], keys
        )
        ids = pool[arrays.concat_ranges(starts[codes], counts[codes])]
        ends = arrays.lengths_to_offsets(counts[codes])[
            np.searchsorted(bounds, offsets[1:])
        ]
        return np.insert(ids, ends, self.end_id), ends + np.arange(1, len(ends) + 1)

    def _look_up(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token ID pool and each distinct chunk's start and count, updating the cache."""
        if self._keys is None:
            self._keys = np.zeros(_CACHE_SLOTS, np.uint64)
            self._counts = np.zeros(_CACHE_SLOTS, np.uint8)
            self._ids = np.zeros((_CACHE_SLOTS, _CACHED_IDS), self.dtype)
        slots = (xxh64(data, starts, ends, seed=1) & _CACHE_SLOTS - 1).view(np.int64)
        misses = np.flatnonzero(self._keys[slots] != keys)
        new_ids, new_counts = self._ask(data, starts[misses], ends[misses])

        cached_ids = self._ids.take(slots, axis=0).ravel()
        pool = np.concatenate([cached_ids, new_ids, np.zeros(_CACHED_IDS, self.dtype)])
        id_starts = np.arange(len(keys)) * _CACHED_IDS
        counts = self._counts[slots].astype(np.int64)
        id_starts[misses] = len(cached_ids) + arrays.lengths_to_offsets(new_counts)[:-1]
        counts[misses] = new_counts

        cacheable = misses[new_counts <= _CACHED_IDS]
        targets, idx = np.unique(slots[cacheable], return_index=True)
        self._keys[targets], self._counts[targets] = (
            keys[cacheable[idx]],
            counts[cacheable[idx]],
        )
        self._ids[targets] = pool[
            id_starts[cacheable[idx], None] + np.arange(_CACHED_IDS)
        ]
        return pool, id_starts, counts

    def _ask(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        raw = data.tobytes()
        chunks = [
            raw[start:end].decode()
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        encoded = self.tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(chunks)
        )
        return np.array(encoded.ids, self.dtype), counts


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return byte offsets that are guaranteed token boundaries for a plain byte-level tokenizer."""
    spaces = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) + 1
    suffixes = data[spaces - 2].astype(np.uint16) << 8 | data[spaces - 1]
    spaces = spaces[
        (data[spaces - 1] > ord(" ")) & ~np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)
    ]
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    preceding = data[punctuation - 1] | 0x20
    return np.concatenate(
        [spaces, punctuation[(preceding >= ord("a")) & (preceding <= ord("z"))]]
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}

    def is_split_safe(token: dict) -> bool:
        is_split = (
            len(_find_split_points(np.frombuffer(token["content"].encode(), np.uint8)))
            > 0
        )
        return not (
            is_split or token["lstrip"] or token["rstrip"] or token["single_word"]
        )

    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and all(map(is_split_safe, config["added_tokens"]))
    )
