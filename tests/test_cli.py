"""End-to-end CLI tests, from ingesting a synthetic feed to looking up candles."""

import pytest

from tests import rows
from tests.rows import MINUTE_MS, write_table
from wickline.cli import main
from wickline.plans.index import PLANS


def wickline(command):
    main(command.split())


def test_pipeline_from_ingest_to_lookup(spark, work):
    payloads = [
        rows.make_message(
            rows.make_ticker(price=str(n + 1)),
            timestamp=rows.at(n * MINUTE_MS).isoformat(),
        )
        for n in range(4)
    ]
    write_table(work, "feed_messages", rows.make_feed_rows(payloads))
    write_table(
        work, "catalog_pages", [rows.make_catalog_page(0, rows.product("AAA-USD"))]
    )
    source_args = f"--source {work}/log --checkpoint {work}/progress"

    wickline(
        f"ingest --source {work}/feed_messages.parquet --catalog {work}/catalog_pages.parquet"
        f" --tick-log {work}/log --dead-letters {work}/letters --checkpoint {work}/progress"
        " --seconds 1"
    )
    wickline(
        f"candles {source_args} --table {work}/candles --strict"
        f" --warehouse orc --warehouse-option path {work}/warehouse"
    )
    wickline(f"load-ticks {source_args} --table {work}/ticks")
    wickline(f"live latest_quotes {source_args} --table {work}/quotes")
    wickline(
        f"lookup --table {work}/candles --product AAA-USD --output {work}/found"
        " --start 2025-03-10T01:01+01:00 --end 2025-03-11"
    )

    assert spark.read.parquet(f"{work}/found").select("price_close").collect() == [(2,)]
    assert spark.read.orc(f"{work}/warehouse").count() == 2
    assert spark.read.parquet(f"{work}/ticks").count() == 4
    assert spark.read.parquet(f"{work}/quotes").select(
        "price", "tick_count"
    ).collect() == [(4, 4)]


def test_ingest_fails_fast_without_complete_catalog_snapshot(spark, work):
    write_table(work, "catalog_pages", [rows.make_catalog_page(0, http_status=503)])
    with pytest.raises(SystemExit, match="no complete catalog snapshot"):
        wickline(
            f"ingest --source {work}/feed --catalog {work}/catalog_pages.parquet"
            f" --tick-log {work}/log --dead-letters {work}/letters --checkpoint {work}/progress"
        )


def test_run_parses_typed_plan_parameters(spark, work, capsys):
    write_table(
        work, "candles", [rows.make_candle(0, 111, "B"), rows.make_candle(1, 222, "B")]
    )
    wickline(
        f"run candles_by_product_and_time --data {work}"
        " --set product_id B --set end 2025-03-10T00:01"
    )
    output = capsys.readouterr().out
    assert "111.0" in output and "222.0" not in output
    with pytest.raises(SystemExit, match="no parameter colour"):
        wickline(f"run tail_risk --data {work} --set colour red")


def test_every_plan_is_listed_with_a_summary(capsys):
    wickline("plans")
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(PLANS)
