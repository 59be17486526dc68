"""Generators for a small edge-case dataset. All data, including corrupted text, is synthetic."""

import math
from datetime import timedelta, timezone
from pathlib import Path
from random import Random

from tests import rows
from tests.rows import ABSENT, MINUTE_MS
from wickline.plans import LEADER

PRODUCTS = (
    LEADER,
    "AAA-USD",
    "aaa-usd",
    "AAA-USD ",
    "BBB-USD",
    "Ü'B-EUR",
    "",
    "PEG-USD",
)
NAN, INF = math.nan, math.inf


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    random = Random(seed)
    builders = {
        "tick_archive": _generate_archive,
        "tick_log": _generate_log,
        "offset_commits": _commits,
        "feed_messages": _generate_feed,
        "dead_letters": _generate_dead_letters,
        "catalog_pages": _generate_catalog,
        "candles": _generate_candles,
        "candle_inserts": _generate_insert_requests,
    }
    for table_name, build_rows in builders.items():
        table_rows = build_rows(random)
        random.shuffle(table_rows)
        for part in range(2):
            rows.write_table(data_dir, table_name, table_rows[part::2])


def _maybe_pick_fault(random: Random, probability: float, *faults: dict) -> dict:
    return random.choice(faults) if random.random() < probability else {}


def _generate_ticks(random: Random, count: int) -> list[dict]:
    """Generate ticks across midnight with coarse timestamps, so ties and exact boundaries are common."""
    faults = [
        {"best_bid": NAN},
        {"high_24h": INF},
        {"volume_24h": 0.0},
        {"low_24h": 200.0},
    ]
    ticks, arrival_ms = [], -12 * MINUTE_MS
    for _ in range(count):
        arrival_ms += random.choices([0, 5000, 30_000, 120_000], [50, 45, 4, 1])[0]
        product = random.choices([*PRODUCTS, None], [12, 6, 1, 1, 4, 2, 1, 2, 1])[0]
        price = 100 + random.randint(-6, 6) / 8 + (20 if random.random() < 0.02 else 0)
        overrides = {
            "best_ask": price + random.choice([0, 1, 1, 2, 3, 5, 9, -1]) / 16,
            "best_bid": price,
            "volume_24h": 1000.0 + random.randint(0, 40),
            "low_24h": 99.5,
            "high_24h": 101.0 + random.randint(0, 2),
            "price_per_chg_24h": random.choice([0.0, -0.0, -2.5]),
            "arrived_at": rows.at(arrival_ms),
        }
        if product == "PEG-USD":
            price, overrides["low_24h"], overrides["high_24h"] = 1.0, 1.0, 1.0
        overrides |= _maybe_pick_fault(random, 0.05, *faults)
        delay_ms = random.choices([0, 1, 5000, 65_000, 400_000], [80, 6, 6, 6, 2])[0]
        num_copies = random.choices([1, 2], [9, 1])[0]
        ticks += [
            rows.make_tick(arrival_ms - delay_ms, price, product, **overrides)
        ] * num_copies
    return ticks


def _generate_archive(random: Random) -> list[dict]:
    burst = [
        rows.make_tick(0, 100 + random.randint(0, 8) / 8, LEADER) for _ in range(80)
    ]
    ticks = _generate_ticks(random, 500) + burst
    ticks = [
        tick | _maybe_pick_fault(random, 0.05, {"arrived_at": None}) for tick in ticks
    ]
    return [tick | {"seq": random.randrange(-(2**62), 2**62)} for tick in ticks]


def _generate_log(random: Random) -> list[dict]:
    valid_tick = rows.make_tick(0)
    malformed_payloads = [
        None,
        "",
        "[1]",
        rows.payload(valid_tick)[:40],
        rows.payload(valid_tick, price="1"),
    ]
    items = [
        *_generate_ticks(random, 400),
        *malformed_payloads,
        rows.payload(valid_tick, extra=1),
    ]
    partitions = (0, 1, 2**40)
    return [
        record
        for index, partition in enumerate(partitions)
        for record in rows.make_log_records(
            items[index :: len(partitions)], 2**33, partition
        )
    ]


def _commits(_: Random) -> list[dict]:
    commits = [
        ("tick-loader", 0, 90, 0),
        ("tick-loader", 0, 40, 1000),
        ("tick-loader", 0, 50, 1000),
        ("tick-loader", 0, 50, 1000),
        ("tick-loader", 1, 9999, 0),
        ("tick-loader", 77, 5, 0),
        ("Tick-Loader", 1, -5, 2000),
    ]
    return [
        {
            "log_partition": partition,
            "consumer_group": group,
            "next_offset": 2**33 + offset,
            "committed_at": rows.at(commit_ms),
        }
        for group, partition, offset, commit_ms in commits
    ]


def _generate_message(random: Random, sequence_num: int) -> str | None:
    faults = [
        {"price": "0"},
        {"price": ""},
        {"best_bid": None},
        {"low_24_h": ABSENT},
        {"x": [1]},
    ]
    tickers = [
        rows.make_ticker(
            product_id=random.choice(PRODUCTS),
            best_ask=10 + random.random(),
            **(
                {"price": str(9 + random.random())}
                | _maybe_pick_fault(random, 0.1, *faults)
            ),
        )
        for _ in range(random.randint(1, 3))
    ]
    overrides = {
        "timestamp": rows.at(sequence_num * 4000).isoformat(),
        "sequence_num": sequence_num,
    } | _maybe_pick_fault(
        random,
        0.2,
        {"channel": "heartbeats"},
        {"timestamp": "soon"},
        {"events": None},
        {
            "events": [
                rows.make_event(tickers=ABSENT),
                rows.make_event(*tickers, type="snapshot"),
            ]
        },
        {"events": [rows.make_event(*tickers, 7, {})]},
        {"sequence_num": "3"},
        {"sequence_num": -4},
    )
    raw_message = rows.make_message(*tickers, **overrides)
    return random.choices(
        [raw_message, raw_message[:50], f"[{raw_message}]", None], [90, 4, 3, 3]
    )[0]


def _generate_feed(random: Random) -> list[dict]:
    messages = [
        {
            "connection_id": random.choices([1, 2], [4, 1])[0],
            "received_at": rows.at(random.randint(-MINUTE_MS, MINUTE_MS)),
            "raw_message": _generate_message(random, index % 100),
        }
        for index in range(130)
    ]
    return rows.numbered(messages, "message_id", 2**35)


def _generate_dead_letters(random: Random) -> list[dict]:
    timestamps = [
        "2025-03-09T02:30:00",
        "2025-03-09T23:59:59.999999",
        "2025-02-30T01:00:00",
        "today",
    ]
    dead_letters = [
        {
            "raw_message": _generate_message(random, sequence_num) or "",
            "error_text": random.choice(
                [None, "", ": x", " Bad Type : a: b", "bad type", "late"]
            ),
            "failed_at": random.choice(timestamps),
        }
        for sequence_num in range(50)
    ]
    dead_letters = rows.numbered(dead_letters, "letter_id")
    return dead_letters + dead_letters[:10]


def _generate_catalog(random: Random) -> list[dict]:
    product_overrides = [
        {"status": "Online"},
        {"status": None},
        {"is_disabled": True},
        {"is_disabled": "true"},
        {"is_disabled": False},
        {"quote_currency_id": 7},
    ]
    pages = []
    for snapshot, minute in enumerate([-10, -5, 0, 1, 2, 10, 20, 200, 1500, 1600]):
        for _ in range(2):
            product_ids = random.sample([*PRODUCTS, "MUTE-USD", None, 5], 7)
            entries = [
                rows.product(
                    product_id, **_maybe_pick_fault(random, 0.3, *product_overrides)
                )
                for product_id in product_ids
            ]
            pages.append(rows.make_catalog_page(minute * MINUTE_MS, "junk", *entries))
        faults_by_snapshot = {
            3: {"payload": '{"products":['},
            5: {"payload": "{}"},
            9: {"http_status": 503},
        }
        if snapshot in faults_by_snapshot:
            pages.append(
                rows.make_catalog_page(
                    minute * MINUTE_MS, **faults_by_snapshot[snapshot]
                )
            )
    return rows.numbered(pages, "page_id")


def _generate_candles(random: Random) -> list[dict]:
    minutes = [
        *range(-8644, -8638),
        *range(-30, 25),
        *range(84, 88),
        *range(1405, 1425),
        3000,
    ]
    market_returns = {minute: random.gauss(0, 0.002) for minute in minutes}
    faults = [
        {"avg_volume": NAN},
        {"ind_vlty": INF},
        {"price_low": 0.0},
        {"ind_vlty": None},
    ]
    candles = []
    for index, product in enumerate(PRODUCTS):
        close = 10.0**index / 1000
        range_position = random.random()
        for minute in minutes:
            if product != "PEG-USD":
                close *= math.exp(
                    market_returns[minute] * (index < 4) + random.gauss(0, 0.0015)
                )
            range_position = random.choices(
                [range_position, 0.1, 0.5, 0.9, 1.2, -0.1], [20, 1, 1, 1, 1, 1]
            )[0]
            latency_ms = random.choice([-1, 6, 6, 7, 60]) * 1000
            overrides = {
                "price_high": close * (1 + random.random() / 100),
                "price_low": close * (1 - random.random() / 100),
                "avg_spread": close * random.uniform(-0.001, 0.01),
                "ind_vlty": range_position,
                "inserted_at": rows.at((minute + 1) * MINUTE_MS + latency_ms),
            }
            if range_position not in (0.1, 0.9) or not -30 <= minute < 25:
                overrides["ind_vlty"] += random.random() / 1000
            for _ in range(random.choices([0, 1, 2], [6, 84, 10])[0]):
                fault = _maybe_pick_fault(random, 0.06, *faults)
                candles.append(
                    rows.make_candle(minute, close, product, **(overrides | fault))
                )
    return rows.numbered(candles, "insert_id", 2**34)


def _generate_insert_requests(random: Random) -> list[dict]:
    faults = [
        {"product_id": None},
        {"low_24h": None, "window_end": ""},
        {"window_end": "2025-03-10T00:01:00.5Z"},
        {"window_start": "2025-02-30T00:00:00Z", "price_open": NAN},
        {"ind_vlty": -INF, "high_24h": NAN},
        {"ind_vlty": None},
        {"price_low": -1.0},
    ]
    requests = [
        rows.make_insert_request(3000, -5.0, product) for product in PRODUCTS[:3]
    ]
    for _ in range(60):
        minute = random.choice([0, 1, 2, 30, 600])
        tz = timezone(timedelta(minutes=random.choice([0, 330, -480])))
        overrides = {
            "window_start": rows.at(minute * MINUTE_MS).astimezone(tz).isoformat()
        }
        overrides |= _maybe_pick_fault(random, 0.4, *faults)
        close, product = random.uniform(1, 9), random.choice(PRODUCTS)
        requests.append(rows.make_insert_request(minute, close, product, **overrides))
    requests = rows.numbered(requests, "request_id")
    return requests + requests[:15]
