"""Threshold-based quality rules, compiled into a single projection of built-in functions.

The rules need no shuffle and no Python on the executors. Most ratios follow Rae et al., "Scaling
Language Models: Methods, Analysis & Insights from Training Gopher" (2021), appendix A.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.logic import any_of, let
from wickline.llm.batches import with_struct_fields
from wickline.llm.word_lists import INSULTS, STOP_WORDS, SYMBOLS
from wickline.llm.words import split_words

REPEAT_WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """Requires `measure`, divided by `per` if given, to be between `low` and `high` inclusive.

    The rule is skipped if the text has fewer than `from_words` words or the value is null.
    """

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    from_words: int = 0

    def __post_init__(self):
        if self.low is None and self.high is None:
            raise ValueError(f"rule {self.name} needs a lower or an upper bound")

    def is_broken(self, metrics: Column) -> Column:
        value = metrics[self.measure]
        if self.per:
            value = F.try_divide(value, metrics[self.per])
        out_of_bounds = [value < self.low] if self.low is not None else []
        out_of_bounds += [value > self.high] if self.high is not None else []
        return (metrics["n_words"] >= self.from_words) & any_of(out_of_bounds)


RULES = (
    Rule("too_short", "n_words", low=10),
    Rule("word_length", "word_chars", per="n_words", low=2, high=12),
    Rule("symbols", "n_symbols", per="n_words", high=0.1),
    Rule("capitals", "n_capitals", per="word_chars", high=0.5),
    Rule("digits", "n_digits", per="word_chars", high=0.5),
    Rule("stop_words", "n_stop_words", per="n_words", low=0.04, from_words=50),
    Rule("insults", "n_insults", per="n_words", high=0.003),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", high=0.2),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", high=0.3),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", high=0.3, from_words=50),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text_col: str = "text",
    lang_col: str | None = None,
    stop_words: Mapping[str, Collection[str]] = STOP_WORDS,
    insults: Collection[str] = INSULTS,
) -> DataFrame:
    """Add quality metrics, the failed rule names as `broken_rules`, and `kept` (no rule failed).

    Words are split on ASCII whitespace, and blank lines are ignored. The metrics are:

    n_words, word_chars                words, and the code points in them
    n_symbols, n_capitals, n_digits    symbol, uppercase and digit characters
    n_stop_words, n_insults            word list matches, ignoring case and trailing punctuation
    n_repeat_words                     words in five-word windows that occur more than once
    n_lines, n_dup_lines               lines, and duplicates of an earlier line
    n_bullet_lines, n_ellipsis_lines   lines that begin with a bullet or end in an ellipsis

    All metrics are 0 for null and empty texts. If the language in `lang_col` has no stop word list,
    `n_stop_words` is null. Rows are evaluated independently and without truncation, so duplicate
    rows get identical results. Empty input returns no rows. Existing columns with the same names
    are overwritten.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    has_stop_list = F.lit(True)
    if lang_col:
        has_stop_list = F.coalesce(F.col(lang_col).isin(*stop_words), has_stop_list)
    all_stop_words = sorted({word for words in stop_words.values() for word in words})

    def compute_metrics(parsed: Column) -> Column:
        words = parsed["words"]
        lines = parsed["lines"]
        special_chars = parsed["marks"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(special_chars, F.lit(f"[{SYMBOLS}]")),
            "n_capitals": F.regexp_count(special_chars, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(special_chars, F.lit("[0-9]")),
            "n_stop_words": F.when(
                has_stop_list, _count_listed_words(parsed["listed"], all_stop_words)
            ),
            "n_insults": _count_listed_words(parsed["listed"], insults),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines)
            - F.size(F.array_distinct(F.transform(lines, _hash))),
            "n_bullet_lines": F.size(F.filter(lines, _is_bullet)),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    def evaluate_rules(metrics: Column) -> Column:
        names = F.array(*[F.when(rule.is_broken(metrics), rule.name) for rule in rules])
        broken_rules = F.array_compact(names.cast("array<string>"))
        return metrics.withField("broken_rules", broken_rules).withField(
            "kept", F.size(broken_rules) == 0
        )

    parsed = let(
        split_words(text),
        lambda words: _shared_intermediates(text, words, [*all_stop_words, *insults]),
    )
    return with_struct_fields(docs, let(let(parsed, compute_metrics), evaluate_rules))


def _shared_intermediates(
    text: Column, words: Column, word_list: Collection[str]
) -> Column:
    """Build a struct of values reused across metrics. `marks` is the text without a-z or spaces."""
    normalized = F.transform(
        words, lambda word: F.lower(F.rtrim(word, F.lit(".,!?;:")))
    )
    return F.struct(
        words.alias("words"),
        F.filter(normalized, lambda word: word.isin(*word_list)).alias("listed"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        F.regexp_replace(text, "[a-z ]+", "").alias("marks"),
    )


def _count_listed_words(words: Column, word_list: Collection[str]) -> Column:
    return F.size(F.filter(words, lambda word: word.isin(*word_list)))


def _hash(text: Column) -> Column:
    return F.xxhash64(text)


def _is_bullet(line: Column) -> Column:
    return F.substring(F.ltrim(line), 1, 2).isin("- ", "* ", "• ", "· ")


def _ends_with_ellipsis(line: Column) -> Column:
    return F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows, skipping the sort if there are no repeats."""

    def hash_window(start: Column) -> Column:
        return F.xxhash64(*[words[start + offset] for offset in range(REPEAT_WINDOW)])

    def count_from_hashes(hashes: Column) -> Column:
        indexed = F.transform(
            hashes, lambda key, pos: F.struct(key.alias("key"), pos.alias("at"))
        )
        has_repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_repeats,
            let(
                let(F.sort_array(indexed), _repeated_window_starts),
                _count_covered_words,
            ),
        )

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), hash_window
    )
    return F.coalesce(
        F.when(F.size(words) > REPEAT_WINDOW, let(hashes, count_from_hashes)), F.lit(0)
    )


def _repeated_window_starts(windows: Column) -> Column:
    """Return the sorted start positions of repeated windows. `windows` must be sorted by key."""

    def has_duplicate(window: Column, index: Column) -> Column:
        return any_of(
            F.get(windows, index + offset)["key"] == window["key"] for offset in (-1, 1)
        )

    return F.sort_array(F.filter(windows, has_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by windows at the sorted `starts`, counting overlaps only once."""
    gaps = F.transform(starts, lambda start, index: F.get(starts, index + 1) - start)
    return F.aggregate(
        gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(REPEAT_WINDOW))
    )
