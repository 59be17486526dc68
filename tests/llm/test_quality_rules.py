"""Tests for the quality rules. All low-quality and abusive text below is synthetic."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import compute_base_metrics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql_columns,
    collect_by_id,
    create_docs_df,
    generate_prose,
)
from tests.test_query_plans import get_query_plan, get_plan_operators
from wickline.llm.quality_rules import RULES, Rule, apply_rules
from wickline.llm.queries import quality_verdicts

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def test_metrics_for_edge_case_long_and_repetitive_texts(spark):
    random = Random(2)
    repetitive_texts = [
        "".join(random.choices(["a ", "b ", "\n", "# "], k=n)) for n in range(0, 200, 7)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        generate_prose(random, 30_000) * 2,
        *repetitive_texts,
    ]
    docs_df = create_docs_df(spark, texts, clashing=["kept", "N_WORDS", "words"])
    rows = apply_rules(docs_df.union(docs_df)).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert tuple(row[name] for name in BASE_METRIC_COLUMNS) == compute_base_metrics(
            texts[row.doc_id]
        )
        assert (row.kept, row.words) == (False, "junk")


def test_each_rule_flags_only_its_target_text(spark):
    random = Random(3)
    good_text = generate_prose(random, 90)
    lines = [" ".join(generate_prose(random, 4).split()) for _ in range(20)]
    texts_by_rule = {
        "too_short": generate_prose(random, 9),
        "word_length": good_text + " " + "z" * 900,
        "symbols": good_text + " " + "#$|" * 4,
        "capitals": good_text.upper(),
        "digits": good_text + " " + "7" * 520,
        "stop_words": re.sub(r"\b(the|of|and|to|in|is)\b", "xx", good_text),
        "insults": good_text + " Idiot!",
        "repeated_phrases": good_text + " " + good_text[:99],
        "repeated_lines": "\nok\n".join(lines),
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "ellipsis_lines": "...\n".join(lines),
    }
    assert list(texts_by_rule) == [rule.name for rule in RULES]
    rows_by_id = collect_by_id(
        apply_rules(create_docs_df(spark, [good_text, *texts_by_rule.values()]))
    )
    assert [rows_by_id[doc_id].broken_rules for doc_id in sorted(rows_by_id)] == [
        [],
        *([name] for name in texts_by_rule),
    ]
    assert [doc_id for doc_id in rows_by_id if rows_by_id[doc_id].kept] == [0]


def test_bounds_are_inclusive_and_unknown_languages_skip_stop_word_rule(spark):
    rules = [
        Rule("length", "n_words", low=2, high=3),
        Rule("stops", "n_stop_words", low=1),
    ]
    docs_df = create_docs_df(spark, ["a", "a b", "x w z", "a b c d", "x w"])
    docs_df = docs_df.withColumn("lang", F.when(F.col("doc_id") == 2, "fi"))
    rows_by_id = collect_by_id(apply_rules(docs_df, rules, lang_col="lang"))
    assert [rows_by_id[doc_id].kept for doc_id in range(5)] == [
        False,
        True,
        True,
        False,
        False,
    ]
    with pytest.raises(ValueError):
        Rule("boundless", "n_words")


def test_handles_empty_table_and_empty_rule_list(spark):
    assert apply_rules(create_docs_df(spark, [])).collect() == []
    assert (
        apply_rules(create_docs_df(spark, [None], [None]), rules=[], insults=[])
        .first()
        .kept
    )


def test_query_is_projection_only_and_matches_sql(spark, small_data):
    result_df = quality_verdicts(spark, small_data)
    assert_matches_sql_columns(result_df, small_data, "basic_quality")
    assert result_df.filter("kept AND base_failed").isEmpty()
    assert not re.search(
        "Python|Exchange|Generate", " ".join(get_plan_operators(result_df))
    )
    assert get_query_plan(result_df).count(r"\S+") == 1
