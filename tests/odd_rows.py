"""A small market full of awkward rows. Everything is made up for the tests, and the broken JSON is deliberate."""

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from marketloom.operators.mart import METRICS
from marketloom.sources import catalog
from tests.builders import (
    arrow_table,
    timestamp_at,
    company,
    document,
    fact,
    raw_bar,
    response,
)

TICKERS = [
    "ZQVX",
    "NA",
    "BRK-B",
    "AAA",
    "BBB",
    "CCC",
    "DDD",
    "EEE",
    ' odd,"x" ',
    "É",
    "",
    "null",
]


def write_market_tables(folder: Path, tables) -> str:
    for spec, rows in tables:
        pq.write_table(arrow_table(spec, rows), folder / f"{spec.name}.parquet")
    return str(folder)


def build_tables() -> list[tuple]:
    rng = random.Random(7)
    filings = _filings(rng)
    return [
        (catalog.LISTINGS, _listings()),
        (catalog.PRICE_RESPONSES, _price_responses()),
        (catalog.PROFILE_RESPONSES, _profile_responses()),
        (catalog.RAW_BARS, _raw_bars(rng)),
        (catalog.CIK_MAP, _cik_map()),
        (catalog.COMPANY_FACTS, _documents()),
        (catalog.PRICES, _prices(rng)),
        (catalog.ENTITIES, _entities()),
        (catalog.FILINGS, filings),
        (catalog.CONCEPTS, _concepts()),
        (
            catalog.UNITS,
            [
                (1, "USD"),
                (2, "USD"),
                (3, None),
                (-1498349305466487468, "shares", '{"kept":true}'),
            ],
        ),
        (catalog.NUMERIC_FACTS, _facts(rng, filings)),
    ]


def _listings():
    symbols = [
        "brk.b",
        " BRK^B",
        "BRK-B",
        "NA",
        "\u00a0aaa\u2003",
        "\tBBB\n",
        "c c",
        "é",
        "zqvx",
        "spy",
        "",
        " ",
        None,
    ]
    return [
        (filename, symbol, 'A "quoted", name')
        for filename in ("a.csv", "b.txt")
        for symbol in symbols
    ]


def _price_responses():
    def make_bar(date_text="2025-11-17", close=2.5, **overrides):
        return {
            "date": date_text,
            "open": 2,
            "close": close,
            "adjClose": close,
            "volume": 2**33,
            **overrides,
        }

    mistyped_bar = make_bar(
        "2025-11-14",
        "3.5",
        open=True,
        high={"a": 1},
        low=[1],
        volume=7.5,
        divCash="0",
        extra=1,
    )
    bodies = [
        (
            "aaa",
            [
                make_bar(),
                make_bar(),
                make_bar("1999-12-31"),
                make_bar("2000-01-01T00:00:00.000Z", 1e-7),
                mistyped_bar,
            ],
        ),
        ("AAA", [make_bar("1999-12-30")]),
        ("aaa", []),
        (
            "bbb",
            [
                make_bar(close=None),
                make_bar("2025-02-30"),
                make_bar(None),
                make_bar(20251117),
                {},
            ],
        ),
        ("brk-b", [make_bar(), 5]),
        ("brk-b", [make_bar(), None]),
        ("brk-b", [[make_bar()]]),
        ("brk-b", make_bar()),
        ("brk-b", json.dumps([make_bar()]) + " and more"),
        ("brk-b", json.dumps([make_bar()]) + "," + json.dumps([make_bar()])),
        ("brk-b", json.dumps([make_bar(), make_bar()])[:-1]),
        ("brk-b", "[{'date': '2025-11-17'}]"),
        ("brk-b", ""),
        ("brk-b", None),
        ("zqvx", [make_bar(close=99)]),
        ("unlisted", "\n " + json.dumps([make_bar(volume="12")], indent=1) + "\n"),
    ]
    rows = [response(i, ticker, body) for i, (ticker, body) in enumerate(bodies)]
    tied_rows = [
        response(20 + i, "na", [make_bar(close=9 - i)], hours=-30.5) for i in range(2)
    ]
    failed_rows = [
        response(30, "na", [make_bar()], status=503),
        response(31, "na", None, status=None),
    ]
    return rows + rows[:4] + tied_rows + failed_rows


def _profile_responses():
    bodies = [
        ("aaa", {"name": " First ", "marketCapitalization": 12}),
        ("AAA", {"name": "Sécond", "marketCapitalization": "12"}),
        ("aaa", {"name": ""}),
        ("bbb", {"name": 5, "marketCapitalization": 1.5}),
        ("bbb", {"about": {"name": "Nested"}, "Name": "Wrong case"}),
        ("bbb", [{"name": "In a list"}]),
        ("bbb", '{"name": "Trailing"}}'),
        ("bbb", '{"name": "Cut'),
        ("ibit", {"name": " ", "marketCapitalization": 1e3}),
        ("unlisted", {"name": "Elsewhere", "marketCapitalization": None}),
    ]
    rows = [response(i, ticker, body) for i, (ticker, body) in enumerate(bodies)]
    tied_rows = [
        response(20 + i, "na", {"name": name}, hours=0)
        for i, name in enumerate(["Z", "A"])
    ]
    return (
        rows
        + rows[:2]
        + tied_rows
        + [response(30, "zqvx", {"name": "Under an error"}, status=429)]
    )


def _raw_bars(rng):
    rows = []
    for filename in (
        "zqvx.parquet",
        "ZQVX.parquet",
        "aaa.parquet",
        "bbb.parquet",
        "a.b.parquet",
        ".parquet",
    ):
        for hours in (-50, -49.9, -49.8, -20, -0.001):
            for days_ago in rng.choices(range(30), k=25):
                date_text = str(date(2025, 11, 18) - timedelta(days_ago)) + rng.choice(
                    ["", "T00:00:00.000Z"]
                )
                volume = rng.choice(
                    [None, -1, 0, 100, 100, 9000 if days_ago < 2 else 100]
                )
                close = rng.choice([None, 0.0, 1.0, 1.0, 2.0])
                high = rng.choice([None, 0.5, 3.0])
                rows.append(
                    raw_bar(filename, hours, date_text, close, volume, high=high)
                )
    for hours, date_text in enumerate(
        [
            None,
            "",
            "2025-1-5",
            "2025-02-30",
            "0000-01-01",
            " 2025-11-1",
            "\uff12025-11-17",
        ]
    ):
        rows += [
            raw_bar("zqvx.parquet", hours, date_text),
            raw_bar("zqvx.parquet", hours, "2025-11-18", 77.0),
        ]
    invalid_extension_rows = [
        raw_bar(filename, 1, "2025-11-18")
        for filename in ("na.PARQUET", "na.parquet.tmp", "parquet")
    ]
    return (
        rows
        + rows[:30]
        + invalid_extension_rows
        + [raw_bar("spy.parquet", 0, "1999-12-31")]
    )


def _cik_map():
    raw_ciks = [
        "1",
        "0000000001",
        "CIK-2",
        "3,0",
        " 4 ",
        "n/a",
        "",
        None,
        "12345678901",
        "9" * 25,
        "000",
    ]
    chained_mappings = [
        (f"t{i + offset}", str(100 + i)) for i in range(12) for offset in range(2)
    ]
    tickers = [
        "zqvx",
        "Aaa",
        "aaa",
        "brk-b",
        "brk.b",
        "na",
        "bbb",
        "bbb",
        "spy",
        "qqq",
        "xlk",
    ]
    return [
        *zip(tickers, raw_ciks),
        *chained_mappings,
        (None, "5"),
        ("", "6"),
        ("spy", "2000000000"),
        ("voo", "0"),
    ]


def _documents():
    edge_case_facts = [
        fact(val=5),
        fact(val=4),
        fact(val="-1.5e3", start="2025-01-01", filed="2025-08-01"),
        fact(val="1,250", start="unknown"),
        fact("A-2", val="", fy="2025", fp=None, filed="2025-02-30"),
        fact("A-2", val=True, fy=2025.5, end="2025-03-31"),
        fact("A-3", val="12\n", filed="2024-12-31", frame="CY2025Q2"),
        fact("A-3", val={"nested": 1}, end="2024-12-31"),
        fact(None),
        fact(end="2025-06-30T00:00:00"),
        {},
        7,
        None,
    ]
    malformed_body = {
        "cik": "0000000002",
        "facts": {
            "list": [1],
            "dei": {
                "Number": 5,
                "Bare": {},
                "Flat": {"units": [1]},
                "Empty": {"units": {"m²": [], "odd": 3}},
            },
            "ifrs": {
                "Revenues": {
                    "label": None,
                    "description": "Kept",
                    "units": {"shares": [fact("F-1", 8)]},
                }
            },
        },
    }
    bodies = [
        company(1, Revenues=edge_case_facts, NetIncomeLoss=[fact(val=-2, form="10-K")]),
        malformed_body,
        company(50, "New", Revenues=[fact("A-3", 6)], Unseen=[]),
        company(1, None),
        *[
            company(cik, Revenues=[fact("X-1")])
            for cik in (None, "", "12a", -1, 1.5, 12345678901, "1\n", True)
        ],
        json.dumps(company(3)) + "}",
        json.dumps(company(3, Revenues=[fact("X-2")]))[:-3],
        [company(3)],
        None,
    ]
    rows = [document(i, body) for i, body in enumerate(bodies)]
    return (
        rows
        + rows[:2]
        + [
            document(
                99,
                company(50, "Older", Revenues=[fact("A-3", 60)], Unseen=[]),
                hours=-5,
            )
        ]
    )


def _prices(rng):
    weekdays = [
        day
        for days_ago in range(560, -1, -1)
        if (day := date(2025, 11, 17) - timedelta(days_ago)).weekday() < 5
    ]
    rows = []
    for ticker_index, ticker in enumerate(TICKERS):
        price = 20.0
        trading_days = weekdays[-400 if ticker_index == 0 else -110 :]
        for day_index, day in enumerate(trading_days):
            is_recent = day > date(2025, 11, 10)
            price *= (
                rng.uniform(0.97, 1.03)
                * (1.25 if day_index == 30 else 1)
                * (1.03 if is_recent else 1)
            )
            close = round(price * (2 if day_index < 50 else 1), 2)
            values = [
                close,
                close + 1,
                close - 1,
                close,
                round(price, 2),
                rng.randrange(4000 if is_recent else 900),
            ]
            if rng.random() < 0.15:
                values[rng.randrange(6)] = rng.choice([None, 0, -1])
            if rng.random() > 0.05:
                rows.append((ticker, day, *values))
    rows += [("TWIN", *row[1:]) for row in rows if row[0] == "AAA"]
    rows += [("FLAT", day, 0.1, 0.1, 0.1, 0.1, 0.1, 0) for day in weekdays[-80:]]
    return (
        rows
        + [("VOID", day) for day in weekdays[-30:]]
        + [("ONCE", weekdays[-1], 1, 1, 1, 1, 1, 2**40)]
    )


def _entities():
    tickers = [*TICKERS[:8], "TWIN", "FLAT", "ZQVX", None, "NOPRICE"]
    industries = ["Semi"] * 5 + [
        "semi",
        "Banks",
        None,
        "Semi",
        "Semi",
        "Banks",
        "Semi",
        "Semi",
    ]
    return [
        (cik, ticker, None, industry)
        for cik, (ticker, industry) in enumerate(zip(tickers, industries), 1)
    ]


def _concepts():
    qualified_names = [("us-gaap", name) for name in METRICS.values()] + [
        ("ifrs", "Revenues"),
        ("dei", "revenues"),
        (None, None),
    ]
    return [(concept_id, *name) for concept_id, name in enumerate(qualified_names, -2)]


def _filings(rng):
    choice = rng.choice
    filing_dates = [
        None,
        date(2025, 8, 1),
        date(2025, 8, 2),
        date(2025, 10, 6),
        date(2025, 11, 14),
        date(2025, 11, 17),
    ]
    return [
        (
            f"F-{i}",
            choice([None, 77, *range(1, 14)]),
            choice(["10-Q", "10-Q", "10-K", "10-K", "10-K", "10-Q/A", "10-q", None]),
            choice(["Q2", "Q2", "FY", None]),
            choice([2023, 2024, 2025, 2025, None]),
            choice(filing_dates),
            choice([date(2025, 6, 30), date(2024, 12, 31), None]),
        )
        for i in range(200)
    ]


def _facts(rng, filings):
    choice = rng.choice
    return [
        (
            fact_id,
            choice([None, 1, 2]),
            choice([*filings, (None,), ("unknown",), ("A-1",)])[0],
            choice([None, 99, -1, 0, *range(-2, 5)]),
            choice([None, 1, 1, 9]),
            choice([None, date(2024, 1, 1)]),
            choice([None, date(2024, 12, 31), date(2025, 6, 30)]),
            None,
            choice([None, -5.0, 0.0, 2.0, 2.0, 7.5, 1e12]),
            choice([None, -3]),
            timestamp_at(-100),
        )
        for fact_id in range(-600, 900)
    ]
