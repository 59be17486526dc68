"""Run the market data jobs: the streams of a deployment, and any plan over a data folder."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import catalog
from wickline.plans.index import PLANS
from wickline.plans.live import LIVE_TABLES
from wickline.session import build_session
from wickline.sinks.candle_table import candle_table
from wickline.sinks.warehouse import Warehouse
from wickline.sources.logs import START_POSITIONS, FeedSource, TickLogSource
from wickline.sources.tables import (
    read_with_table_schema,
    read_candle_table,
    read_chart,
)
from wickline.streaming.candles import candle_job
from wickline.streaming.ingest import archive_job, ingest_job
from wickline.streaming.job import TRIGGER_SECONDS, StreamJob
from wickline.streaming.tick_table import (
    ConsumerGroup,
    distinct_tick_table,
    distinct_ticks_job,
    tick_table_job,
)

Options = argparse.Namespace

_NAME_VALUE_PAIRS = {
    "nargs": 2,
    "action": "append",
    "default": [],
    "metavar": ("NAME", "VALUE"),
}


def main(arguments: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    options = _build_parser().parse_args(arguments)
    options.command(options)


def ingest(options: Options) -> None:
    """Validate the raw feed; publish subscribed products' ticks and dead-letter the rejects."""
    spark = _get_or_create_session()
    pages = read_with_table_schema(spark, options.catalog, "catalog_pages")
    subscribed = catalog.active_products(pages, options.quote_currency)
    if subscribed.isEmpty():
        raise SystemExit(
            "no complete catalog snapshot lists an active product; nothing was read"
        )
    outputs = options.tick_log, options.dead_letters, options.checkpoint
    _run_job(
        ingest_job(spark, _build_feed_source(options), subscribed, *outputs), options
    )


def archive(options: Options) -> None:
    """Keep every raw message by date; the archive can be the source of a later ingest."""
    _run_job(
        archive_job(
            _get_or_create_session(),
            _build_feed_source(options),
            options.table,
            options.checkpoint,
        ),
        options,
    )


def candles(options: Options) -> None:
    """Append final one-minute candles from the tick log to the candle table."""
    warehouse = options.warehouse and Warehouse(
        options.warehouse, dict(options.warehouse_option)
    )
    job = candle_job(
        _build_log_source(options),
        candle_table(_get_or_create_session(), options.table),
        options.checkpoint,
        _bad_records(options),
        strict=options.strict,
        max_ahead_ms=options.max_ahead_ms,
        warehouse=warehouse,
    )
    _run_job(job, options)


def load_ticks(options: Options) -> None:
    """Append every logged tick, with its indicators, to the tick table."""
    spark, group = _get_or_create_session(), None
    if options.take_over:
        name, commits = options.take_over
        inherited = read_with_table_schema(spark, commits, "offset_commits")
        group = ConsumerGroup(name, inherited, f"{options.table}_commits")
    outputs = options.table, _bad_records(options), options.checkpoint
    _run_job(
        tick_table_job(spark, _build_log_source(options), *outputs, group), options
    )


def dedup_ticks(options: Options) -> None:
    """Append each distinct logged tick once to a table."""
    table = distinct_tick_table(_get_or_create_session(), options.table)
    _run_job(
        distinct_ticks_job(_build_log_source(options), table, options.checkpoint),
        options,
    )


def live(options: Options) -> None:
    """Keep one of the live boards, charts or alert tables up to date from the tick log."""
    kind = LIVE_TABLES[options.name]
    _run_job(
        kind.job(
            _build_log_source(options),
            kind.open(_get_or_create_session(), options.table),
            options.checkpoint,
        ),
        options,
    )


def lookup(options: Options) -> None:
    """Read the current candles of a candle table, for a product and a time range."""
    selection = options.product, options.start, options.end
    _write_or_show(
        read_candle_table(_get_or_create_session(), options.table, *selection), options
    )


def chart(options: Options) -> None:
    """Chart candlesticks and lines from a candle table, for a product and a time range."""
    selection = options.product, options.start, options.end
    _write_or_show(
        read_chart(
            _get_or_create_session(), options.table, options.bucket_minutes, *selection
        ),
        options,
    )


def run(options: Options) -> None:
    """Run a plan over the tables of a data folder."""
    plan = PLANS[options.plan]
    parameters = inspect.signature(plan).parameters
    settings = {}
    for name, text in options.set:
        if name not in list(parameters)[2:]:
            raise SystemExit(f"{options.plan} has no parameter {name}")
        settings[name] = _parse_as_type(parameters[name].annotation, text)
    _write_or_show(plan(_get_or_create_session(), options.data, **settings), options)


def plans(_: Options) -> None:
    """List the plans with their parameters."""
    for name, plan in PLANS.items():
        parameters = ", ".join(list(inspect.signature(plan).parameters)[2:])
        print(f"{name}({parameters})\n    {inspect.getdoc(plan).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wickline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[Options], None], *groups: Callable
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for add_group in groups:
            add_group(subparser)
        return subparser

    command = add(ingest, _stream_options)
    command.add_argument("--catalog", required=True, help="landed catalog pages")
    command.add_argument("--tick-log", required=True, help="folder or kafka:// topic")
    command.add_argument(
        "--dead-letters", required=True, help="folder or kafka:// topic"
    )
    command.add_argument("--quote-currency", default=catalog.QUOTE_CURRENCY)

    add(archive, _stream_options, _table_option)

    log_to_table = (_stream_options, _log_options, _table_option)
    command = add(candles, *log_to_table, _bad_records_option)
    command.add_argument("--strict", action="store_true", help="fail on a bad record")
    command.add_argument(
        "--max-ahead-ms", type=int, help="set aside ticks dated this far ahead"
    )
    command.add_argument(
        "--warehouse", metavar="FORMAT", help="also send candles to a connector"
    )
    command.add_argument("--warehouse-option", **_NAME_VALUE_PAIRS)

    command = add(load_ticks, *log_to_table, _bad_records_option)
    command.add_argument(
        "--take-over",
        nargs=2,
        metavar=("GROUP", "COMMITS"),
        help="start where a consumer group stands; new positions go to TABLE_commits",
    )

    add(dedup_ticks, *log_to_table)
    add(live, *log_to_table).add_argument("name", choices=LIVE_TABLES)

    from_table = (_table_option, _selection_options, _output_option)
    add(lookup, *from_table)
    add(chart, *from_table).add_argument("--bucket-minutes", type=int, default=1)

    command = add(run, _output_option)
    command.add_argument("plan", choices=PLANS, metavar="PLAN")
    command.add_argument("--data", required=True, help="folder of NAME.parquet tables")
    command.add_argument("--set", **_NAME_VALUE_PAIRS, help="a parameter of the plan")

    add(plans)
    return parser


def _stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, help="file, folder or kafka://servers/topic"
    )
    parser.add_argument(
        "--checkpoint", required=True, help="where the job keeps its progress"
    )
    parser.add_argument(
        "--seconds",
        type=float,
        help="follow the source this long, or inf; default: backlog only",
    )
    parser.add_argument("--trigger-seconds", type=float, default=TRIGGER_SECONDS)
    parser.add_argument("--max-files-per-batch", type=int)


def _log_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--start", choices=START_POSITIONS, default="earliest")
    parser.add_argument(
        "--json-lines", action="store_true", help="the source holds JSON lines"
    )


def _table_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--table", required=True, type=lambda path: path.rstrip("/"))


def _selection_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--product", help="default: all")
    parser.add_argument("--start", type=_instant, help="ISO 8601, included")
    parser.add_argument("--end", type=_instant, help="ISO 8601, excluded")


def _bad_records_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--bad-records", help="where they are kept; default: TABLE_bad_records"
    )


def _output_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for the result; default: show some rows"
    )


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_feed_source(options: Options) -> FeedSource:
    return FeedSource(options.source, options.max_files_per_batch)


def _build_log_source(options: Options) -> TickLogSource:
    return TickLogSource(
        options.source, options.start, options.json_lines, options.max_files_per_batch
    )


def _bad_records(options: Options) -> str:
    return options.bad_records or f"{options.table}_bad_records"


def _run_job(job: StreamJob, options: Options) -> None:
    if options.seconds is None:
        job.drain()
    else:
        job.run(options.seconds, options.trigger_seconds)


def _write_or_show(result: DataFrame, options: Options) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _instant(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _parse_as_type(annotation: type, text: str) -> object:
    """Read a parameter's value as its declared type, which may be optional."""
    kind, *_ = get_args(annotation) or [annotation]
    if kind is bool:
        return text.lower() == "true"
    return _instant(text) if kind is datetime else kind(text)
