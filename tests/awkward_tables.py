"""Small input tables with a high proportion of edge cases.

All data is synthetic, including the malformed payloads.
"""

import json
import random
from datetime import date, timedelta
from pathlib import Path

from markbook.schemas import EXCHANGE_FEEDS
from tests.support import BASE_TIMESTAMP, write_table

# IDs that differ only in case, padding or Unicode form, that sort differently as UTF-16, or whose labels collide.
TICKER_IDS = ["A", "a", "A ", "B", "\u00e9", "e\u0301", "\uff21", "\U0001d400"]
INVESTOR_IDS = ["A", "a", "A ", "x", "x_y", "\uff21", "\U0001d400", "solo", "idle"]
PORTFOLIO_IDS = ["z", "y_z", "A", "p/1"]

MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    '{"TICK": "A"',
    "heartbeat",
    '{"tick": "A"} trailing',
]


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    holdings = _generate_holdings(rng)
    portfolio_keys = sorted({row[:2] for row in holdings})
    tables = {
        "ticks": _generate_ticks(rng),
        "tick_messages": _generate_messages(
            rng, [_generate_tick_payload(rng) for _ in range(700)]
        ),
        "valuation_messages": _generate_messages(
            rng,
            [_generate_valuation_payload(rng, portfolio_keys, n) for n in range(500)],
        ),
        "nav_history": [
            row
            for key in [*portfolio_keys[1:], ("ghost", "z")]
            for row in _generate_nav_history(rng, key)
        ],
        "holdings": holdings,
        "portfolio_shares": [
            (*key, rng.choice([0, 1, 2, 8, 40, -4]))
            for key in [*portfolio_keys[2:], ("idle", "z")]
        ],
        "instruments": [
            (ticker, rng.choice(["EXA", "EXB"]), 10)
            for ticker in [*TICKER_IDS[1:], "NEVER"]
        ],
        "investors": [
            (name, "Someone", rng.choice(["Oslo", "OSLO", "Oslo "]))
            for name in INVESTOR_IDS[1:]
        ],
        "portfolios": [
            (name, "Fund", rng.random() < 0.5) for name in PORTFOLIO_IDS[:-1]
        ],
        "investor_portfolios": [
            key
            for key in portfolio_keys
            if key[0] != INVESTOR_IDS[0] and key[1] != PORTFOLIO_IDS[-1]
        ],
        "registry_updates": [
            _generate_registry_update(rng, seq) for seq in range(-50, 250)
        ],
        "report_requests": _generate_report_requests(rng, portfolio_keys),
    }
    for name, size in zip(EXCHANGE_FEEDS, [300, 40, 1, 0]):
        tables[name] = tables["tick_messages"][:size]
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(folder, name, rows)


def _maybe_edge_case(rng: random.Random, default, *edge_cases, share: float = 0.05):
    return rng.choice(edge_cases) if rng.random() < share else default


def _generate_holdings(rng: random.Random) -> list[tuple]:
    portfolio_keys = [("x", "y_z"), ("x_y", "z")]
    portfolio_keys += [
        (investor, portfolio)
        for investor in INVESTOR_IDS[:7]
        for portfolio in rng.sample(PORTFOLIO_IDS, 2)
    ]
    rows = [
        (
            *key,
            ticker,
            _maybe_edge_case(rng, rng.randint(1, 9), 0, -7, 300_000_000, share=0.25),
        )
        for key in dict.fromkeys(portfolio_keys)
        for ticker in rng.sample(TICKER_IDS, rng.randint(1, 4))
    ]
    return [
        *rows,
        ("solo", "z", "A", 3),
        ("stuck", "z", "A", 1),
        ("stuck", "A", "NEVER", 1),
    ]


def _generate_ticks(rng: random.Random) -> list[tuple]:
    quotes = [
        (
            _maybe_edge_case(rng, ticker, None, "UNLISTED"),
            _maybe_edge_case(
                rng,
                8 if ticker == "B" else rng.randint(750, 850) / 100,
                None,
                0,
                -3,
                80,
            ),
            _maybe_edge_case(rng, date(2023, 12, 20) + timedelta(day), None),
            _maybe_edge_case(rng, rng.choice(["EXA", "EXB"]), None),
        )
        for day in range(170)
        for ticker in ["A"] * 4 + TICKER_IDS
        if not (ticker == "a" and 40 <= day < 75)
    ]
    rows = [
        (seq * 2**33, *quote)
        for seq, quote in zip(rng.sample(range(-2000, 2000), len(quotes)), quotes)
    ]
    return rows + rng.sample(rows, 100)


def _generate_tick_payload(rng: random.Random) -> dict:
    day = rng.choice(
        [
            "2024-02-05",
            "2024-2-5",
            "2024-04-30",
            "2024-06-28",
            "2024-07-01",
            "2025-01-02",
        ]
    )
    return {
        "TICK": _maybe_edge_case(rng, rng.choice(["A"] * 4 + TICKER_IDS), "", None, 5),
        "PRICE": _maybe_edge_case(
            rng,
            rng.choice([8, 8.0, "8.00", 8.005, 7.5, 0, -1]),
            "NaN",
            "1,5",
            None,
            1e12,
            True,
        ),
        "DATE": _maybe_edge_case(
            rng, day, "2024-02-30", "2024-07-01 10:00", "", 20240701
        ),
        "EXCHANGE": _maybe_edge_case(
            rng, rng.choice(["EXA", "EXA", "EXB", "exa"]), None, "", 7, share=0.1
        ),
    }


def _generate_valuation_payload(
    rng: random.Random, portfolio_keys: list[tuple], index: int
) -> dict:
    investor, portfolio = _maybe_edge_case(
        rng, rng.choice(portfolio_keys), portfolio_keys[3], share=0.4
    )
    day = date(2024, 1, 25) + timedelta(
        index // 40 - _maybe_edge_case(rng, 0, 3, 400, share=0.2)
    )
    return {
        "investor_id": _maybe_edge_case(rng, investor, "", None, 5, "new"),
        "portfolio_id": portfolio,
        "date": _maybe_edge_case(rng, str(day), "soon", ""),
        "value": _maybe_edge_case(
            rng,
            rng.choice([95, 100, "100", 95.01, 100.005, index]),
            0,
            -5,
            "n/a",
            4e15,
            1e19,
        ),
        "change": _maybe_edge_case(rng, rng.choice([0, 0, None, -0.02]), 1e8, "NaN"),
        "change_pct": rng.choice([0, 0, None]),
    }


def _generate_messages(rng: random.Random, payloads: list[dict]) -> list[tuple]:
    """Generate messages with timestamps at ten-minute intervals, so that many fall exactly on a time boundary."""
    return [
        (
            7 * index - 1000,
            _maybe_edge_case(
                rng,
                json.dumps(payload, ensure_ascii=rng.random() < 0.5),
                *MALFORMED_PAYLOADS,
            ),
            BASE_TIMESTAMP
            + timedelta(
                minutes=10 * rng.randint(0, 400),
                microseconds=_maybe_edge_case(rng, 0, 1, share=0.3),
            ),
        )
        for index, payload in enumerate(payloads)
    ]


def _generate_nav_history(rng: random.Random, portfolio_key: tuple) -> list[tuple]:
    day = rng.choice([date(2019, 11, 20), date(2023, 10, 1)])
    is_flat = rng.random() < 0.15
    rows = []
    for _ in range(rng.choice([1, 2, 20, 150, 150, 300])):
        day += timedelta(_maybe_edge_case(rng, 1, 2, 5, 45, share=0.08))
        nav = (
            10.1
            if is_flat
            else _maybe_edge_case(rng, rng.randint(1590, 1610) / 100, 0, -1)
        )
        change_pct = (
            0
            if is_flat
            else _maybe_edge_case(
                rng, rng.randint(-20, 20) / 100, None, None, None, None, 30
            )
        )
        rows.append(
            (
                *portfolio_key,
                day,
                nav,
                None if is_flat else rng.randint(-5, 5),
                change_pct,
            )
        )
    return rows


def _generate_registry_update(rng: random.Random, seq: int) -> tuple:
    entity = _maybe_edge_case(
        rng,
        rng.choice(["investor", "portfolio", "ownership"]),
        None,
        "Investor",
        share=0.1,
    )
    ids = (
        _maybe_edge_case(
            rng,
            rng.choice(known_ids),
            None,
            "",
            "\U0001d400" * 10,
            "x" * 11,
            f"n{seq}",
            share=0.4,
        )
        for known_ids in (INVESTOR_IDS, PORTFOLIO_IDS)
    )
    texts = (
        _maybe_edge_case(
            rng, rng.choice("NM"), None, "", "é" * 100, " " * 101, share=0.3
        )
        for _ in range(2)
    )
    return seq, entity, *ids, *texts, rng.choice([True, False, None])


def _generate_report_requests(
    rng: random.Random, portfolio_keys: list[tuple]
) -> list[tuple]:
    date_bounds = [
        None,
        date(2019, 12, 31),
        date(2020, 1, 1),
        date(2023, 11, 1),
        date(2024, 2, 29),
    ]
    requested_keys = [
        *portfolio_keys,
        *[portfolio_keys[4]] * 8,
        (None, "z"),
        ("nobody", "z"),
    ]
    rows = [
        (
            index,
            *rng.choice(requested_keys),
            rng.choice(date_bounds),
            rng.choice(date_bounds),
        )
        for index in range(60)
    ]
    return rows + rows[:10]
