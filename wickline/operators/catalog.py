"""Parse raw product catalog pages and derive the subscription list and product history.

Pages with the same `fetched_at` form a snapshot. A snapshot is complete if every page was fetched
and parsed successfully; only a complete snapshot can show that a product is not listed.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions import strict_json
from wickline.functions.logic import with_pushdown_barrier
from wickline.functions.timestamps import DAY_MS, floor_div, format_iso_timestamp
from wickline.operators.joins import prepare_lookup_side
from wickline.operators.series import Series
from wickline.session import configure_session
from wickline.storage import materialize

logger = logging.getLogger(__name__)

QUOTE_CURRENCY = "USD"

_HTTP_OK = 200
_SNAPSHOTS_PER_BATCH = 4
_TEXT_FIELDS = ("product_id", "quote_currency_id", "status")
_ENTRY_FIELDS = ", ".join(f"{name}: variant" for name in (*_TEXT_FIELDS, "is_disabled"))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's `products`, setting `problem` if the fetch or the parsing failed."""
    configure_session(pages.sparkSession)
    was_fetched = F.col("http_status") == _HTTP_OK
    body = strict_json.parse_object(
        F.col("payload"), f"products: array<struct<{_ENTRY_FIELDS}>>"
    )
    parsed_pages = pages.select(
        "*", with_pushdown_barrier(F.when(was_fetched, body).alias("body"))
    )
    failure_reason = F.when(~was_fetched, "failed").when(
        F.col("body").isNull(), "unreadable"
    )
    return parsed_pages.select(
        "page_id",
        "fetched_at",
        "http_status",
        failure_reason.alias("problem"),
        "body.products",
    )


def unusable_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the failed or unparseable pages; each one makes its snapshot incomplete."""
    return parsed_pages.filter(F.col("problem").isNotNull()).drop("products")


def explode_entries(parsed_pages: DataFrame) -> DataFrame:
    """Explode usable pages into one typed row per product entry."""
    entry = F.col("entry")
    return (
        parsed_pages.select(
            "page_id",
            "fetched_at",
            F.posexplode("products").alias("entry_pos", "entry"),
        )
        .filter(entry.isNotNull())
        .select(
            "page_id",
            "entry_pos",
            "fetched_at",
            *[strict_json.as_text(entry[name]).alias(name) for name in _TEXT_FIELDS],
            strict_json.as_boolean(entry["is_disabled"]).alias("is_disabled"),
        )
    )


def summarize_snapshots(parsed_pages: DataFrame) -> DataFrame:
    """Return the `page_count` and `is_complete` flag for each snapshot."""
    return parsed_pages.groupBy("fetched_at").agg(
        F.count("*").alias("page_count"), (F.count("problem") == 0).alias("is_complete")
    )


def is_active(quote_currency: str = QUOTE_CURRENCY) -> Column:
    """Check that an entry has a product ID and is online, enabled and quoted in `quote_currency`."""
    return (
        F.col("product_id").isNotNull()
        & F.col("quote_currency_id").eqNullSafe(quote_currency)
        & F.col("status").eqNullSafe("online")
        & ~F.col("is_disabled").eqNullSafe(True)
    )


def active_products(
    pages: DataFrame, quote_currency: str = QUOTE_CURRENCY
) -> DataFrame:
    """Return the subscription list: the active products in the latest complete snapshot."""
    entries = explode_entries(latest_complete_snapshot(pages))
    return (
        entries.filter(is_active(quote_currency))
        .select("product_id", "fetched_at")
        .distinct()
    )


def latest_complete_snapshot(pages: DataFrame) -> DataFrame:
    """Return the latest complete snapshot's parsed pages, if any, logging newer incomplete snapshots.

    Snapshots are parsed in small batches, newest first, to avoid parsing the full history.
    """
    fetched_at = F.col("fetched_at")
    micros = F.unix_micros(fetched_at).alias("micros")
    newest_first = F.desc("micros")
    while (
        batch := pages.select(micros)
        .distinct()
        .orderBy(newest_first)
        .take(_SNAPSHOTS_PER_BATCH)
    ):
        batch_start = F.timestamp_micros(F.lit(batch[-1].micros))
        parsed_pages = materialize(parse_pages(pages.filter(fetched_at >= batch_start)))
        summaries = (
            summarize_snapshots(parsed_pages)
            .select(micros, format_iso_timestamp(fetched_at), "is_complete")
            .collect()
        )
        for snapshot_micros, snapshot_iso, is_complete in sorted(
            summaries, reverse=True
        ):
            if is_complete:
                return parsed_pages.filter(micros == snapshot_micros)
            logger.warning(
                "refused catalog snapshot %s: a page failed or is unreadable",
                snapshot_iso,
            )
        pages = pages.filter(fetched_at < batch_start)
    return parse_pages(pages)


def active_counts(
    parsed_pages: DataFrame, quote_currency: str = QUOTE_CURRENCY
) -> DataFrame:
    """Count total and active entries per snapshot. Counts are null for incomplete snapshots."""
    active_id = F.when(is_active(quote_currency), F.col("product_id")).alias(
        "active_id"
    )
    counts = (
        explode_entries(parsed_pages)
        .select("fetched_at", active_id)
        .groupBy("fetched_at")
        .agg(
            F.count("*").alias("entry_count"),
            F.count("active_id").alias("active_count"),
            F.count_distinct("active_id").alias("distinct_active"),
        )
    )
    counts_if_complete = {
        n: F.when(F.col("is_complete"), F.zeroifnull(n)) for n in counts.columns[1:]
    }
    return (
        summarize_snapshots(parsed_pages)
        .join(counts, "fetched_at", "left")
        .withColumns(counts_if_complete)
    )


def history_changes(parsed_pages: DataFrame, open_rows: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history rows that new snapshots open, extend or close.

    Each row is a maximal run of consecutive complete snapshots listing a product in the same state.
    `open_rows` are the stored rows with a null `valid_to`. All were `last_seen` in the snapshot
    preceding the new ones, so they are treated as that snapshot's listings.
    """
    state = F.struct(
        "quote_currency_id",
        "status",
        F.coalesce("is_disabled", F.lit(False)).alias("is_disabled"),
    )
    new_listings = (
        explode_entries(parsed_pages)
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id", "fetched_at")
        .agg(F.min_by(state, F.struct("page_id", "entry_pos")).alias("state"))
        .withColumn("valid_from", F.col("fetched_at"))
    )
    previous_listings = open_rows.select(
        "product_id",
        F.col("last_seen").alias("fetched_at"),
        state.alias("state"),
        "valid_from",
    )

    day = floor_div(F.unix_millis("fetched_at"), DAY_MS)
    snapshot_times = (
        summarize_snapshots(parsed_pages).filter("is_complete").select("fetched_at")
    )
    snapshot_times = snapshot_times.union(
        previous_listings.select("fetched_at")
    ).distinct()
    snapshot_series = Series.by_span(
        materialize(snapshot_times), [], ["fetched_at"], day
    )
    timeline = prepare_lookup_side(snapshot_series.numbered("snapshot_no").rows)
    listings = new_listings.unionByName(previous_listings).join(timeline, "fetched_at")
    # Gaps and islands: `snapshot_no - position` is constant within a run of one product and state.
    runs = (
        Series.by_span(listings, ["product_id", "state"], ["snapshot_no"], day)
        .numbered("position")
        .rows.groupBy("product_id", "state", F.col("snapshot_no") - F.col("position"))
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("fetched_at").alias("last_seen"),
            (F.max("snapshot_no") + 1).alias("snapshot_no"),
        )
    )
    end_times = timeline.withColumnRenamed("fetched_at", "valid_to")
    return runs.join(end_times, "snapshot_no", "left").select(
        "product_id", "valid_from", "valid_to", "state.*", "last_seen"
    )
