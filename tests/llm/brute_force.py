"""Brute-force reference implementations used to verify the operators."""

import re
from collections import Counter

import xxhash


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def sliding_windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def compute_contamination(text, items, window=10):
    """Return the word count, the matched word positions, and the sorted ids of matched items."""

    def tokenize(value):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(value))

    words, hit_positions, matched_ids, ngrams_by_width = (
        tokenize(text),
        set(),
        set(),
        {},
    )
    for item_id, item_text in items:
        if item_words := tokenize(item_text):
            width = min(window, len(item_words))
            for ngram in sliding_windows(item_words, width):
                ngrams_by_width.setdefault(width, {}).setdefault(ngram, set()).add(
                    item_id
                )
    for width, ids_by_ngram in ngrams_by_width.items():
        for start, candidate in enumerate(sliding_windows(words, width)):
            if candidate in ids_by_ngram:
                hit_positions.update(range(start, start + width))
                matched_ids |= ids_by_ngram[candidate]
    return (
        len(words),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def compute_base_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    windows = sliding_windows(words, 5)
    counts = Counter(windows)
    repeated_positions = {
        start + i
        for start, window in enumerate(windows)
        if counts[window] > 1
        for i in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def simhash(text, width=3):
    words = words_of(ascii_lower(text))
    shingles = sliding_windows(words, min(width, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_columns = zip(*[f"{value:064b}" for value in hashes])
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def hamming_groups(fingerprints, max_distance):
    """Given fingerprints by id, map each id to the smallest id in its connected component."""
    components = {}
    for root_id in sorted(fingerprints):
        stack = [] if root_id in components else [root_id]
        components.setdefault(root_id, root_id)
        while stack:
            current = fingerprints[stack.pop()]
            for other_id, fingerprint in fingerprints.items():
                if (
                    other_id not in components
                    and (current ^ fingerprint).bit_count() <= max_distance
                ):
                    components[other_id] = root_id
                    stack.append(other_id)
    return components


def remove_duplicate_windows(texts, window=13):
    """Given texts by id, return each text's words not covered by an n-gram of an earlier text."""
    seen, remaining_words = set(), {}
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        ngrams = sliding_windows(words, window)
        duplicate_positions = {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(window)
        }
        remaining_words[doc_id] = [
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        ]
        seen.update(ngrams)
    return remaining_words
