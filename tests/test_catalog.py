"""Tests for the product subscription list. The failed and truncated pages are synthetic."""

from tests.compare import assert_same_rows
from tests.rows import create_df, naive_datetime, make_catalog_page, product
from wickline.operators import catalog

LISTED_PRODUCTS = [
    product("AAA-USD", is_disabled=False),
    product("BBB-USD"),
    product("BBB-USD", status="delisted"),
    product("CCC-USD", is_disabled=True),
    product("DDD-USD", status="Online"),
    product("AAA-EUR", quote_currency_id="EUR"),
    product(7),
]


def test_active_products_uses_latest_complete_snapshot_regardless_of_age(spark, caplog):
    pages = [
        make_catalog_page(0, product("OLD-USD")),
        make_catalog_page(1000, *LISTED_PRODUCTS),
        make_catalog_page(1000, payload="{}"),
    ]
    for second in range(2, 8):
        error_fields = (
            {"http_status": 503} if second % 2 else {"payload": '{"products": ['}
        )
        pages += [
            make_catalog_page(1000 * second, product("NEW-USD")),
            make_catalog_page(1000 * second, **error_fields),
        ]
    active_df = catalog.active_products(create_df(spark, "catalog_pages", pages))
    assert_same_rows(
        active_df,
        [("AAA-USD", naive_datetime(1000)), ("BBB-USD", naive_datetime(1000))],
    )
    assert (
        sum("refused catalog snapshot" in message for message in caplog.messages) == 6
    )


def test_active_products_filters_by_quote_currency(spark):
    active_df = catalog.active_products(
        create_df(spark, "catalog_pages", [make_catalog_page(0, *LISTED_PRODUCTS)]),
        "EUR",
    )
    assert_same_rows(active_df, [("AAA-EUR", naive_datetime(0))])


def test_active_products_is_empty_without_complete_snapshot(spark):
    pages = [
        make_catalog_page(0, *LISTED_PRODUCTS),
        make_catalog_page(0, http_status=429),
    ]
    assert catalog.active_products(create_df(spark, "catalog_pages", pages)).isEmpty()
