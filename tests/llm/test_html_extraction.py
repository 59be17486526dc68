"""Test the suffix array against a naive sort, and text extraction on synthetic sites."""

import re
from collections import Counter
from html import unescape
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_by_id, generate_prose, read_table_rows
from tests.test_query_plans import get_query_plan
from wickline import storage
from wickline.llm import site_passages
from wickline.llm.html_extraction import extract_main_text
from wickline.llm.queries import page_texts
from wickline.llm.suffix_array import prefix_intervals, suffix_array

PAGES_SCHEMA = "page_id long, url string, html string"
# Boilerplate that cannot be identified by tag or class.
NON_SEMANTIC_LAYOUT = (
    "<div><div>Home World Sport Weather About us</div><div class=x1>{advert}</div>"
    "<div class=y>{article}</div></div><div>All rights reserved by the made-up company</div>"
)
ADVERTS = [
    "Buy the finest invented soap in all the land today",
    "Win an imaginary cruise for two now",
]
SINGLE_PAGE_CASES = [
    (None, ""),
    ("plain 1 < 2 &amp;lt; &#233;&eacute;", "plain 1 < 2 &lt; éé"),
    ("<p>un<b>bro</b>ken \n\t word<br>next<P>last", "unbroken word next last"),
    (
        '<title>t</title><script>x="</p>"</script><!-- <p>c -->a<style>p{}</style>b',
        "ab",
    ),
    ("<p title='a>b'>kept</div></span><p>cut off <a href=", "kept cut off"),
    ("<header>h</header><main>m<aside>s</aside><form>f</form></main><footer>f", "m"),
    (
        "x<article><header><h1>T</h1>by me</header>a<span class=ad>buy</span></article>",
        "T a",
    ),
    ("<article>a</article><div id=comments><article>first!</article></div>", "a"),
    (
        '<div class="has-sidebar"><p>a<p hidden>h<div class="cookie-notice">c</div></div>',
        "a",
    ),
    ('<div id=content><h2 id="related-work">a b</h2></div><div>c</div>', "a b"),
    ("<div class=content>a</div><div>b c</div>", "a b c"),
    ("<form><div>search</div><article>a</article></form>", "a"),
    (
        "<div><a>one</a> <a>two</a></div><section>see <a>it</a> now</section>",
        "see it now",
    ),
    ("<div>" * 5000 + "deep" + "<b>" * 5000, "deep"),
]


def generate_articles(count, seed=0):
    rng = Random(seed)
    return [
        [" ".join(generate_prose(rng, 20).split()) for _ in range(3)]
        for _ in range(count)
    ]


def make_non_semantic_page(page_number, paragraphs):
    article = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return NON_SEMANTIC_LAYOUT.format(advert=ADVERTS[page_number % 2], article=article)


@pytest.mark.parametrize("size", [0, 1, 2, 9, 300])
@pytest.mark.parametrize("alphabet", [1, 2, 1000])
def test_suffixes_are_sorted(size, alphabet):
    tokens = np.random.default_rng(size).integers(0, alphabet, size)
    assert suffix_array(tokens).tolist() == sorted(
        range(size), key=lambda i: tokens[i:].tolist()
    )


def test_suffixes_share_interval_iff_prefixes_match():
    rng = np.random.default_rng(1)
    tokens = rng.integers(0, 3, 400)
    starts = rng.integers(0, 396, 300)
    prefixes = [tuple(tokens[start : start + 5]) for start in starts]
    interval_ids = prefix_intervals(tokens, starts, 5).tolist()
    assert (
        len(set(zip(prefixes, interval_ids)))
        == len(set(prefixes))
        == len(set(interval_ids))
        < len(set(starts))
    )


def make_non_semantic_sites():
    """Map each host to its HTML pages and the paragraphs expected from each page."""
    overlapping_articles = generate_articles(8)
    unique_articles = generate_articles(6)
    notice = "Sign up here for our weekly made-up letter"
    overlapping_articles[1][1], overlapping_articles[3] = (
        overlapping_articles[0][2],
        overlapping_articles[2],
    )
    pages_with_classes = [
        make_non_semantic_page(n, article)
        for n, article in enumerate(overlapping_articles)
    ]
    pages_with_notice = [
        f"<p>{a}<p>{notice}<p>{b}<p>{c}" for a, b, c in unique_articles
    ]
    terms = generate_prose(Random(3), 80)
    pages_with_terms = [
        f"<div class=y><p>{'<p>'.join(article)}</div><div class=z>{f'{n} ' * n}{terms} {n}</div>"
        for n, article in enumerate(unique_articles)
    ]
    return {
        "named": (pages_with_classes, overlapping_articles),
        "unnamed": (
            [re.sub(r" class=\w+", "", html) for html in pages_with_classes],
            overlapping_articles,
        ),
        "notice-in-body": (
            [f"<body>{html}</body>" for html in pages_with_notice],
            unique_articles,
        ),
        "notice-in-article": (
            [f"<article>{html}</article>" for html in pages_with_notice],
            unique_articles,
        ),
        "terms-that-vary-at-both-ends": (pages_with_terms, unique_articles),
    }


SITES = make_non_semantic_sites()
(COPIED,) = generate_articles(1)


@pytest.fixture(scope="module", params=[1, 13], ids=["one task", "many tasks"])
def extracted(spark, request):
    """Return the extracted rows for each host, ordered by page id."""
    pages_by_host = {host: htmls for host, (htmls, _) in SITES.items()}
    pages_by_host |= {
        f"lone-{n}": [html] for n, (html, _) in enumerate(SINGLE_PAGE_CASES)
    }
    pages_by_host["copies"] = [f"<nav>Home</nav><div><p>{'<p>'.join(COPIED)}</div>"] * 9
    pages_by_host["near-copies"] = [
        f"{html}<!-- {n} -->" for n, html in enumerate(pages_by_host["copies"])
    ]
    rows = [
        (n, f"x://{host}", html)
        for host in pages_by_host
        for n, html in enumerate(pages_by_host[host])
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).repartition(request.param)
    results = extract_main_text(pages_df).orderBy("page_id").collect()
    return {
        host: [row for row in results if row.url == f"x://{host}"]
        for host in pages_by_host
    }


@pytest.mark.parametrize("host", SITES)
def test_detects_boilerplate_by_repetition_and_preserves_quotes_and_duplicates(
    extracted, host
):
    assert [row.text for row in extracted[host]] == [
        " ".join(article) for article in SITES[host][1]
    ]
    assert {row.n_markup_words for row in extracted[host]} == {0}


@pytest.mark.parametrize("host", ["copies", "near-copies"])
def test_preserves_article_when_all_pages_are_duplicates(extracted, host):
    assert [row.text for row in extracted[host]] == [" ".join(COPIED)] * 9


@pytest.mark.parametrize("number", range(len(SINGLE_PAGE_CASES)))
def test_single_page_extraction_uses_markup(extracted, number):
    assert [row.text for row in extracted[f"lone-{number}"]] == [
        SINGLE_PAGE_CASES[number][1]
    ]


def test_removes_inline_notice_at_exact_word_boundaries(spark):
    rng, rows, expected = Random(7), [], []
    # Notice word count, content word count, and HTML comment padding (forces two pages per part).
    host_configs = {
        "minor": (20, 80, 0),
        "major": (70, 30, 0),
        "least": (8, 80, 0),
        "big": (20, 80, 4e5),
    }
    for host, (n_notice, n_content, padding) in host_configs.items():
        # The first notice is on all ten pages; four just meet the threshold; the last is below it.
        pages_without_notice = [(), (0, 1), (0, 2), (0, 3), (0, 4), (5, 6, 7)]
        notices = [
            [f"notice{k}-{pos}" for pos in range(n_notice)]
            for k in range(len(pages_without_notice))
        ]
        for n in range(10):
            paragraphs = []
            expected_paragraphs = []
            n_removed = 0
            for k, notice in enumerate([[], *notices]):
                content, pos = [
                    f"own{n}-{k}-{pos}" for pos in range(n_content)
                ], rng.randrange(n_content + 1)
                notice = [] if n in pages_without_notice[k - 1] else notice
                paragraphs.append(" ".join(content[:pos] + notice + content[pos:]))
                expected_paragraphs.append(
                    paragraphs[-1] if k == len(notices) else " ".join(content)
                )
                n_removed += len(notice) * (k < len(notices))
            html = f"<!--{' ' * int(padding)}--><article><p>{'<p>'.join(paragraphs)}</article>"
            rows.append((len(rows), f"x://{host}", html))
            expected.append((" ".join(expected_paragraphs), n_removed, 0))
    results = extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA)).collect()
    assert [row[2:] for row in sorted(results)] == expected


def test_removes_ads_shared_by_two_pages_of_large_host_and_keeps_edge_case_rows(spark):
    articles = generate_articles(1200)
    long_text = " ".join(generate_prose(Random(1), 50_000).split())
    htmls = [
        NON_SEMANTIC_LAYOUT.format(
            advert=generate_prose(Random(10 + n % 600), 12), article="<p>".join(article)
        )
        for n, article in enumerate(articles)
    ]
    rows = [(n, f"http://Big.example/{n}", html) for n, html in enumerate(htmls)]
    edge_case_rows = [
        (None, None, "<p>a"),
        (-1, "nowhere", None),
        (-2, "x://y", ""),
        (-3, "x://z", long_text),
    ]
    pages_df = spark.createDataFrame(
        [*rows, rows[0], *edge_case_rows], PAGES_SCHEMA
    ).repartition(7)
    pages_df = pages_df.withColumns(
        dict.fromkeys(["site", "page", "template", "text"], F.lit("junk"))
    )
    results = extract_main_text(pages_df).collect()
    expected = {n: " ".join(article) for n, article in enumerate(articles)}
    expected |= {None: "a", -1: "", -2: "", -3: long_text}
    assert len(results) == len(rows) + 5
    assert {row.page_id: row.text for row in results} == expected


def test_merges_suffixes_in_one_pass_with_duplicate_and_null_rows(spark, monkeypatch):
    plans, original_stored = [], storage.stored

    def stored_spy(rows, parent):
        plans.append(get_query_plan(rows))
        return original_stored(rows, parent)

    monkeypatch.setattr(storage, "stored", stored_spy)
    articles = generate_articles(6)
    rows = [
        (n % 5, None, make_non_semantic_page(n, article))
        for n, article in enumerate(articles)
    ]
    # One ad appears on two pages in the first partition and on one page in the second.
    rows = [*rows, rows[1], (None, None, None), (6, None, "")]
    pages_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), PAGES_SCHEMA
    )
    expected = [" ".join(article) for article in [*articles, articles[1], [], []]]
    assert sorted(row.text for row in extract_main_text(pages_df).collect()) == sorted(
        expected
    )
    assert "".join(plans).count("explode(lone") == 1


NOTICE = "Sign up here for our weekly made-up letter today"


def make_page_with_notice(host, page_id, has_notice=True):
    words = [f"own{page_id}-{pos}" for pos in range(40)]
    return (
        page_id,
        f"x://{host}",
        " ".join(words[:20] + [NOTICE] * has_notice + words[20:]),
    )


def create_partitioned_pages_df(spark, partitions):
    rdd = spark.sparkContext.parallelize(partitions, len(partitions)).flatMap(list)
    return spark.createDataFrame(rdd, PAGES_SCHEMA)


@pytest.mark.parametrize("broadcast_sites", [1, 2])
def test_skips_sort_for_hosts_with_colocated_pages(spark, monkeypatch, broadcast_sites):
    sorted_page_counts = []
    original_sort = site_passages._sorted_by_site

    def sort_spy(pages_df, selected):
        sorted_page_counts.append(pages_df.count())
        return original_sort(pages_df, selected)

    monkeypatch.setattr(site_passages, "_sorted_by_site", sort_spy)
    monkeypatch.setattr(
        site_passages, "_BROADCAST_SITES", broadcast_sites, raising=False
    )
    rows = [make_page_with_notice("large", n) for n in range(30)]
    rows += [make_page_with_notice("plain", n, has_notice=False) for n in range(9)]
    rows += [make_page_with_notice("scattered", n) for n in range(3)]
    results = extract_main_text(
        create_partitioned_pages_df(spark, [rows[k::3] for k in range(3)])
    ).collect()
    expected = [(n, url, html.replace(f"{NOTICE} ", "")) for n, url, html in rows]
    assert sorted(row[:3] for row in results) == sorted(expected)
    assert sorted_page_counts == [{1: 12, 2: 3}[broadcast_sites]]


def test_notice_threshold_ignores_duplicates_and_pages_without_unique_text(spark):
    def make_host_pages(host, n_with_notice):
        return [make_page_with_notice(host, n, n < n_with_notice) for n in range(10)]

    stub_pages = [(10 + n, "x://stubs", f"{NOTICE}<!-- {n} -->") for n in range(5)]
    blank_pages = [(None, "x://blanks", html) for html in (None, "", "<p>")]
    split_pages = make_host_pages("split", 8)
    # A notice counts as site-wide if it is in eight of a host's ten articles, but not in seven.
    first_partition = [
        *make_host_pages("copied", 7),
        *make_host_pages("stubs", 7),
        *stub_pages,
        *make_host_pages("blanks", 8),
        *blank_pages,
        *split_pages[1:],
    ]
    second_partition = [*make_host_pages("copied", 7)[:4], split_pages[0]]
    results = extract_main_text(
        create_partitioned_pages_df(spark, [first_partition, second_partition])
    ).collect()
    assert len(results) == len(first_partition) + len(second_partition)
    notice_counts = Counter(row.url for row in results if NOTICE in row.text)
    assert notice_counts == {"x://copied": 7 + 4, "x://stubs": 7 + 5}


def test_table_without_text(spark):
    pages_df = spark.createDataFrame([(1, None, None)], PAGES_SCHEMA)
    assert extract_main_text(pages_df).collect() == [(1, None, "", 0, 0)]


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []


def test_query_extracts_article_from_each_page(spark, medium_data):
    rows_by_id = collect_by_id(page_texts(spark, medium_data), "page_id")
    for page in read_table_rows(medium_data, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        assert rows_by_id[page["page_id"]][1:4] == (
            page["url"],
            expected,
            len(expected),
        )
