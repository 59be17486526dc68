"""Tests for URL rules and for character n-gram models on held-out URLs. All URLs are synthetic."""

from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import assert_matches_sql_columns
from wickline.llm.queries import URL_RULES, url_verdicts
from wickline.llm.url_filter import (
    character_grams,
    classify_urls,
    split_by_share,
    train_url_model,
)
from wickline.llm.urls import UrlRule

TOPICS = {
    False: "news science garden history recipe",
    True: "casino jackpot bonus poker slots",
}
LABELLED_URLS_SCHEMA = "url string, rejected boolean"


def generate_urls(count, seed, domain="example"):
    random = Random(seed)

    def make_url(rejected):
        a, b, c = random.choices(TOPICS[rejected].split(), k=3)
        return f"https://{a}-{b}{random.randrange(99)}.{domain}/{c}/{random.randrange(9999)}"

    return [(make_url(n % 4 == 0), n % 4 == 0) for n in range(count)]


def witten_bell_log_probs(train_urls, urls, order):
    """Return log probabilities of each URL's characters and end marker using the Witten-Bell recursion."""

    def extract_ngrams(text):
        padded = "^" * order + text.lower() + "$"
        return [padded[pos - order : pos + 1] for pos in range(order, len(padded))]

    counts = Counter(
        ngram[start:]
        for url in train_urls
        for ngram in extract_ngrams(url)
        for start in range(order + 1)
    )
    counts_by_context = defaultdict(list)
    for ngram, count in counts.items():
        counts_by_context[ngram[:-1]].append(count)

    def compute_prob(ngram):
        if not ngram:
            return 1 / 256
        next_counts = counts_by_context[ngram[:-1]]
        backoff_prob = compute_prob(ngram[1:])
        return (
            (counts[ngram] + len(next_counts) * backoff_prob)
            / (sum(next_counts) + len(next_counts))
            if next_counts
            else backoff_prob
        )

    return [
        [np.log(0.9 * compute_prob(ngram) + 0.1 / 256) for ngram in extract_ngrams(url)]
        for url in urls
    ]


def test_models_match_witten_bell_sum_to_one_and_bound_broadcast_size(spark):
    def get_log_probs(model, ngrams):
        return model.log_probs(
            spark.createDataFrame([(ngram,) for ngram in ngrams], "gram long")
        )

    rows = generate_urls(40, seed=1)
    url = "HTTP://casino-qq.example/x"
    labelled_df = spark.createDataFrame(
        [*rows, ("unlabelled", None)], LABELLED_URLS_SCHEMA
    )
    ngrams = character_grams(pa.array(["before", url]), 3)[0][-1].tolist()
    model = train_url_model(labelled_df, order=3, min_share=0.02)
    log_prob_by_ngram = {
        row.gram: row.rejected for row in get_log_probs(model, ngrams).collect()
    }
    actual = [log_prob_by_ngram[ngram] for ngram in ngrams[len("before$") :]]
    assert actual == pytest.approx(
        witten_bell_log_probs([u for u, rejected in rows if rejected], [url], 3)[0]
    )

    next_byte_df = get_log_probs(
        model, [(ngrams[12] & ~0xFF) + byte for byte in range(256)]
    )
    assert np.exp(
        [row.accepted for row in next_byte_df.collect()]
    ).sum() == pytest.approx(1)
    observed_df = get_log_probs(
        model, character_grams(pa.array([u for u, _ in rows]), 3)[0][-1].tolist()
    )
    frequent_count, rare_count = (
        split_df.count() for split_df in split_by_share(observed_df, 0.02)
    )
    assert (
        0 < frequent_count <= 1 / 0.02
        and frequent_count + rare_count == observed_df.count()
    )


def test_rare_hosts_are_scored_exactly_under_host_skew(spark):
    random = Random(6)
    names = [
        "".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(3000)
    ]
    allowed_urls, blocked_urls = (
        [
            f"https://{name}.{domain}/page/{n}"
            for n, name in enumerate(subdomains + ["hot"] * 7000)
        ]
        for domain, subdomains in (("good", names[::2]), ("bad", names[1::2]))
    )
    assert min(sum(map(len, urls)) for urls in (allowed_urls, blocked_urls)) > 200_000
    unmatched_urls = [
        f"https://{name}.other/page/1" for name in [*names[:200], "never-seen"]
    ]
    accepted_log_probs, rejected_log_probs = (
        witten_bell_log_probs(urls, unmatched_urls, 5)
        for urls in (allowed_urls, blocked_urls)
    )
    expected = {
        url: np.mean(r) - np.mean(a)
        for url, a, r in zip(unmatched_urls, accepted_log_probs, rejected_log_probs)
    }

    def compute_log_ratios(**train_kwargs):
        pages_df = spark.createDataFrame(
            [(url,) for url in allowed_urls + blocked_urls + unmatched_urls],
            "url string",
        )
        classified_df = classify_urls(
            pages_df,
            [UrlRule("allow", "good"), UrlRule("block", "bad")],
            **train_kwargs,
        )
        return {
            row.url: row.log_ratio
            for row in classified_df.filter("rule IS NULL").collect()
        }

    actual = compute_log_ratios()
    assert actual == pytest.approx(expected, abs=1e-12)
    assert compute_log_ratios(min_share=0.01) == actual


def test_calibration_matches_base_rate_and_lowers_log_loss_on_noisy_held_out_labels(
    spark,
):
    def generate_noisy_rows(count, seed):
        return [
            (url, label != (n % 9 == 0))
            for n, (url, label) in enumerate(generate_urls(count, seed))
        ]

    @cache
    def predict_probs(model):
        scored_df = model.score(
            spark.createDataFrame(enumerate(urls.tolist()), "n int, url string")
        )
        return np.array(
            [row.block_probability for row in scored_df.orderBy("n").collect()]
        )

    def compute_log_loss(model):
        return -np.log(
            np.where(rejected, predict_probs(model), 1 - predict_probs(model))
        ).mean()

    model = train_url_model(
        spark.createDataFrame(generate_noisy_rows(9000, 2), LABELLED_URLS_SCHEMA),
        order=2,
    )
    urls, rejected = map(np.array, zip(*generate_noisy_rows(3600, 3)))
    assert np.mean((predict_probs(model) > 0.5) == rejected) > 0.97 * 8 / 9
    assert predict_probs(model).mean() == pytest.approx(rejected.mean(), abs=0.02)
    assert all(
        compute_log_loss(model)
        < compute_log_loss(replace(model, slope=model.slope * factor))
        for factor in (0.7, 1.4)
    )


def test_model_trained_on_rule_labels_classifies_unmatched_hosts(spark):
    train_rows = [
        (url.replace("example", "bad" if rejected else "good"), rejected)
        for url, rejected in generate_urls(600, 4)
    ]
    pages_df = spark.createDataFrame(
        train_rows + generate_urls(200, 5, "other"), LABELLED_URLS_SCHEMA
    )
    classified_rows = classify_urls(
        pages_df, [UrlRule("allow", "good"), UrlRule("block", "bad")]
    ).collect()
    unmatched_rows = [row for row in classified_rows if row.rule is None]
    assert len(unmatched_rows) == 200
    assert (
        np.mean([(row.verdict == "block") == row.rejected for row in unmatched_rows])
        > 0.95
    )


def test_parses_edge_case_urls_and_matches_rules(spark):
    cases = {
        None: ("", "", None),
        "": ("", "", None),
        "example.org/es/": ("", "", None),
        "http://A.Example.ORG/en/12?x=/es/#y": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/"),
        "http://example.org?next=http://x.org/": ("example.org", "", None),
        "://org/ES/": ("org", "/ES/", "org/"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None),
        "http://x.com/de/"
        + "a\n" * 99_999: ("x.com", "/de/" + "a\n" * 99_999, "com/de/"),
    }
    pages_df = spark.createDataFrame([(url,) for url in [*cases] * 2], "url string")
    pages_df = pages_df.withColumns({"HOST": F.lit(1), "verdict": F.lit(2)})
    classified_rows = classify_urls(pages_df, URL_RULES).collect()
    verdicts_by_rule = {rule.name: [rule.verdict] for rule in URL_RULES} | {
        None: ["allow", "block"]
    }
    assert len(classified_rows) == 2 * len(cases)
    for row in classified_rows:
        assert (row.host, row.path, row.rule) == cases[row.url]
        assert (
            row.verdict in verdicts_by_rule[row.rule] and 0 < row.block_probability < 1
        )


def test_handles_empty_table_and_empty_rule_list(spark):
    assert (
        classify_urls(spark.createDataFrame([], "url string"), URL_RULES).collect()
        == []
    )
    unmatched_df = classify_urls(spark.createDataFrame([("a://b",)], "url string"), [])
    assert unmatched_df.first().verdict == "allow"


def test_query_matches_sql(spark, small_data):
    assert_matches_sql_columns(url_verdicts(spark, small_data), small_data, "url_rules")
