"""Main-text extraction with a suffix array per host.

A host's suffix array identifies long substrings that repeat across distinct pages. Blocks covered
by these repeats form the site template, and the remaining unique text is article content. Each task
builds a partial suffix array for its pages (`page_suffixes`) and Spark merges the results, so
repeats are found between any two pages of a host without loading the whole host into one task.

Repetition alone produces two kinds of error, each corrected by a separate check. Articles quote and
copy each other, so a repeat only counts as template if it has a consistent layout position or
appears on nearly every page. Reader comments and the menu of a single-page site never repeat, so
anything the markup identifies as outside the article is also removed.

A site-wide passage may share a block with article text. It is removed at word level
(`site_passages`), preserving the rest of the block.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm import arrays
from wickline.llm.batches import array_function, evaluate_once
from wickline.llm.html_blocks import CHROME, NAMED, UNDECLARED, parse_pages
from wickline.llm.page_suffixes import BLOCKS_AND_COUNTS_SCHEMA, index_pages
from wickline.llm.site_passages import find_passage_heads, merge_counts, remove_passages
from wickline.llm.urls import extract_host
from wickline.session import configure_session
from wickline.storage import scratch_tables, stored

_MIN_TEMPLATE_SHARE = 0.8
# Minimum number of pages with unique text required to override main content markup.
_MIN_PAGES_TO_OVERRIDE = 5
_EXTRACTED_SCHEMA = "text string, n_template_words long, n_markup_words long"


def extract_main_text(
    pages: DataFrame,
    min_tokens: int = 8,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return one row per page with its id, URL, `text`, `n_template_words` and `n_markup_words`.

    `text` contains the remaining words in page order, joined by single spaces, with character
    references decoded and whitespace collapsed. `n_template_words` counts words removed by the
    suffix array, and `n_markup_words` counts those removed by markup rules alone. `min_tokens` is
    the minimum repeat length. Each page is compared with all pages of its host, regardless of page
    count or partitioning.

    Null or empty HTML yields empty text, and long or malformed HTML is parsed in full. Pages
    without a host are treated as one site. Duplicate rows and pages are counted once and keep their
    article text. Empty input returns no rows, and other columns are ignored.
    """
    if min_tokens < 1:
        raise ValueError("min_tokens must be at least 1")
    pages_df = pages.select(id_col, url_col, html_col).toDF("id", "url", "html")
    pages_df = pages_df.withColumn("site", F.xxhash64(extract_host(F.col("url"))))
    pages_df = pages_df.withColumn("page", F.xxhash64("site", "html"))
    with scratch_tables(configure_session(pages.sparkSession)) as store_outer:
        with scratch_tables(pages.sparkSession) as store:
            partials_df = pages_df.select("site", "page", "html")
            partials_df = store(
                partials_df.mapInArrow(
                    partial(index_pages, min_tokens), BLOCKS_AND_COUNTS_SCHEMA
                )
            )
            counts_df = store_outer(merge_counts(partials_df.where("page IS NULL")))
            blocks_df = store(
                _merge_part_blocks(
                    partials_df.where("page IS NOT NULL"), min_tokens, store
                )
            )
            template_df = store_outer(_find_template_blocks(blocks_df, store))
        min_support = (_MIN_TEMPLATE_SHARE * F.col("witnesses")).alias("quorum")
        witnesses_df = template_df.where("is_witness AND witnesses > 1")
        witnesses_df = witnesses_df.select("site", "page", "witnesses", min_support)
        passages_df = find_passage_heads(
            pages_df, witnesses_df, counts_df, min_tokens, store_outer
        )
        template_df = template_df.join(passages_df, "site", "left")
        template_df = stored(
            template_df.select("page", "template", "passages", "witnesses")
        )
    extraction = array_function(
        partial(_strip_boilerplate, min_tokens), _EXTRACTED_SCHEMA
    )
    extraction = evaluate_once(extraction("html", "template", "passages", "witnesses"))
    # Avoid a broadcast join: the template table has one row per page and grows with the input.
    joined_df = pages_df.join(template_df.hint("merge"), "page", "left")
    extracted_df = joined_df.select("id", "url", extraction.alias("cut"))
    return extracted_df.select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "cut.*"
    )


def _merge_part_blocks(
    partials_df: DataFrame, min_tokens: int, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge the partial indexes into one row per block of each distinct page.

    `heads` holds the block's prefix hashes that also occur on another page. Near-duplicate pages
    provide no evidence about the template, so `is_witness` flags only pages with unique text.
    """
    unmatched_df = partials_df.select("page", "block", F.explode("lone").alias("head"))
    matched_df = store(_shared_across_parts(partials_df, unmatched_df))
    matched_df = matched_df.select("page", "block", F.array("head").alias("shared"))
    blocks_df = (
        partials_df.drop("lone")
        .unionByName(matched_df, allowMissingColumns=True)
        .repartition("page")
    )
    blocks_df = blocks_df.groupBy("page", "block").agg(
        *[
            F.max(name).alias(name)
            for name in ("site", "slot", "zone", "n_words", "needed")
        ],
        F.array_distinct(F.flatten(F.collect_set("shared"))).alias("heads"),
    )
    is_repeated = F.size("heads") >= F.col("needed")
    n_unique_words = F.when(is_repeated | (F.col("zone") == CHROME), 0).otherwise(
        F.col("n_words")
    )
    is_witness = F.sum(n_unique_words).over(Window.partitionBy("page")) >= min_tokens
    return blocks_df.withColumn("is_short", F.col("n_words") < min_tokens).withColumns(
        {
            "is_repeated": is_repeated,
            "own_words": n_unique_words,
            "is_witness": is_witness,
        }
    )


def _shared_across_parts(partials_df: DataFrame, unmatched_df: DataFrame) -> DataFrame:
    """Return unmatched rows whose prefix is on another page or shared in another partial index.

    A prefix is unmatched on at most one page per partial index, so window partitions stay small
    even for the most frequent prefixes.
    """
    shared_df = partials_df.select(F.explode("shared").alias("head")).distinct()
    occurrences_df = unmatched_df.unionByName(shared_df, allowMissingColumns=True)
    window = Window.partitionBy("head")
    is_already_shared = F.bool_or(F.isnull("page")).over(window)
    is_shared = is_already_shared | (
        F.min("page").over(window) < F.max("page").over(window)
    )
    occurrences_df = occurrences_df.withColumn("is_shared", is_shared)
    return occurrences_df.where("is_shared AND page IS NOT NULL").select(
        unmatched_df.columns
    )


def _find_template_blocks(
    blocks_df: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each page's `template`, the list of blocks to remove entirely.

    These blocks are boilerplate by position or too short to contain a passage. In regions that may
    contain the article, a longer block with a site-wide passage loses only that passage. A site's
    main slot is the one with the most unique text.
    """
    is_repeated = F.col("is_repeated")
    is_witness = F.col("is_witness")
    zone = F.col("zone")
    witness_words = F.when(is_witness, F.col("n_words"))
    slots_df = blocks_df.groupBy("site", "slot").agg(
        F.try_divide(
            F.sum(F.when(is_repeated, witness_words)), F.sum(witness_words)
        ).alias("repeated_share"),
        F.sum("own_words").alias("own_words"),
        F.count_if(is_witness & (F.col("block") == 0)).alias("witnesses"),
    )
    slots_df = store(slots_df)
    sites_df = slots_df.groupBy("site").agg(
        F.sum("witnesses").alias("witnesses"),
        F.max(F.struct("own_words", "slot"))["slot"].alias("main_slot"),
    )
    sites_df = store(
        sites_df.join(_find_common_prefixes(blocks_df, sites_df), "site", "left")
    )
    repeated_slots_df = slots_df.where("repeated_share >= 0.5").select(
        "site", "slot", "repeated_share"
    )

    min_share = F.when(is_repeated & (zone < NAMED), 0.5).otherwise(_MIN_TEMPLATE_SHARE)
    is_outside_main_slot = F.col("slot") != F.col("main_slot")
    is_template_slot = is_outside_main_slot & (F.col("repeated_share") >= min_share)
    is_site_wide = F.size(F.array_intersect("common", "heads")) >= F.col("needed")
    is_removable = (zone < NAMED) | (F.col("witnesses") >= _MIN_PAGES_TO_OVERRIDE)
    can_drop_block = (zone == CHROME) | is_site_wide & F.col("is_short")
    is_in_article = (zone >= NAMED) & is_site_wide.eqNullSafe(True)
    is_template = is_template_slot & ~is_in_article | is_repeated & can_drop_block
    joined_df = blocks_df.join(repeated_slots_df, ["site", "slot"], "left").join(
        sites_df, "site"
    )
    return joined_df.groupBy("page").agg(
        *[F.max(name).alias(name) for name in ("site", "is_witness", "witnesses")],
        F.collect_list(F.when(is_removable & is_template, F.col("block"))).alias(
            "template"
        ),
    )


def _find_common_prefixes(blocks_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Return the prefix hashes found on nearly all of each site's pages with unique text.

    The threshold limits each site's list to roughly the number of prefixes on a single page.
    """
    prefixes_df = blocks_df.where("is_witness").select(
        "site", "page", F.explode("heads").alias("head")
    )
    counts_df = prefixes_df.groupBy("site", "head").agg(
        F.count_distinct("page").alias("holders")
    )
    common_df = counts_df.where("holders > 1").join(sites_df, "site")
    common_df = common_df.where(
        F.col("holders") >= _MIN_TEMPLATE_SHARE * F.col("witnesses")
    )
    return common_df.groupBy("site").agg(F.collect_list("head").alias("common"))


def _strip_boilerplate(
    min_tokens: int,
    htmls: pa.Array,
    template: pa.Array,
    passages: pa.Array,
    witnesses: pa.Array,
) -> pa.StructArray:
    blocks, max_zones = parse_pages(htmls.to_pylist())
    page = blocks["page"].to_numpy()
    offsets = arrays.lengths_to_offsets(np.bincount(page))
    template_keys = (
        arrays.parent_indices(arrays.list_lengths(template)) << 32
        | template.flatten().to_numpy()
    )
    is_template = np.isin(
        page << 32 | arrays.concat_ranges(0, np.diff(offsets)), template_keys
    )
    original = blocks["text"].to_numpy(object)
    remaining = np.where(is_template, "", original)
    can_override_markup = witnesses.fill_null(0).to_numpy() >= _MIN_PAGES_TO_OVERRIDE
    is_removable = (blocks["zone"].to_numpy() < NAMED) | can_override_markup[page]
    if (search_mask := is_removable & (arrays.list_lengths(passages) > 0)[page]).any():
        remaining[search_mask] = remove_passages(
            remaining[search_mask], page[search_mask], passages, min_tokens
        )
    n_words, n_remaining = (
        np.array([t.count(" ") + bool(t) for t in block_texts])
        for block_texts in (original, remaining)
    )
    is_markup_boilerplate = _markup_boilerplate_mask(blocks, n_remaining, max_zones)
    is_content = (n_remaining > 0) & ~is_markup_boilerplate
    texts = remaining[is_content].tolist()
    bounds = arrays.lengths_to_offsets(is_content)[offsets].tolist()
    return arrays.struct_array(
        text=pa.array(
            [" ".join(texts[a:b]) for a, b in zip(bounds, bounds[1:])], pa.string()
        ),
        n_template_words=arrays.segment_sums(n_words - n_remaining, offsets),
        n_markup_words=arrays.segment_sums(
            n_remaining * is_markup_boilerplate, offsets
        ),
    )


def _markup_boilerplate_mask(
    blocks: pd.DataFrame, n_remaining: np.ndarray, max_zones: np.ndarray
) -> np.ndarray:
    """Flag link lists and blocks outside the highest zone declared by their page.

    A name such as "content" is trusted only if it covers most of the page's remaining words.
    """
    page = blocks["page"].to_numpy()
    zone = blocks["zone"].to_numpy()
    slot_ids = blocks.groupby(["page", "slot"], sort=False).ngroup().to_numpy()
    n_link_words = np.minimum(blocks["link_words"].to_numpy(), n_remaining)
    is_link_list = 2 * np.bincount(slot_ids, n_link_words) > np.bincount(
        slot_ids, n_remaining
    )
    is_link = (
        is_link_list[slot_ids] & (zone == UNDECLARED) & (2 * n_link_words > n_remaining)
    )

    n_named, n_undeclared = (
        np.bincount(page, n_remaining * (zone == z)) for z in (NAMED, UNDECLARED)
    )
    content_zones = np.where(
        (max_zones == NAMED) & (n_named < n_undeclared), UNDECLARED, max_zones
    )
    return is_link | (zone < content_zones[page])
