"""Test the built-in queries on small datasets, with expected results calculated by hand, independently of the SQL."""

from datetime import date

import pytest

from marketloom import plans
from tests import odd_rows
from tests.builders import timestamp_at, day, raw_bar, response, series
from tests.comparison import assert_rows_equal

REVENUE, EPS, SHARES, INCOME = 1, 2, 3, 4
USD, EUR, USD_PER_SHARE = 11, 12, 13
DIMENSIONS = {
    "dim_concept": [
        (REVENUE, "us-gaap", "Revenues"),
        (EPS, "us-gaap", "EarningsPerShareDiluted"),
        (SHARES, "dei", "EntityCommonStockSharesOutstanding"),
        (INCOME, "us-gaap", "NetIncomeLoss"),
    ],
    "dim_unit": [(USD, "USD"), (EUR, "EUR"), (USD_PER_SHARE, "USD / shares")],
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner that takes input rows by table name. Omitted tables use DIMENSIONS or are empty."""

    def run_query(query_name, **table_rows):
        tables = [
            (spec, (DIMENSIONS | table_rows).get(spec.name, []))
            for spec, _ in odd_rows.build_tables()
        ]
        return plans.get_queries()[query_name](
            spark, odd_rows.write_market_tables(tmp_path, tables)
        )

    return run_query


def to_day_numbers(*month_days: str) -> list[int]:
    """Convert MM-DD dates in 2025 to day offsets from day(0)."""
    return [
        (date.fromisoformat(f"2025-{month_day}") - day(0)).days
        for month_day in month_days
    ]


def facts(*rows) -> list[tuple]:
    """Build fact_numeric rows for CIK 7 from (accn, concept, value[, start_day, end_day, unit]) tuples."""

    def build_fact(accn, concept, value, start_day=-90, end_day=0, unit=USD):
        return (
            7,
            accn,
            concept,
            unit,
            None if start_day is None else day(start_day),
            day(end_day),
            None,
            value,
        )

    return [(fact_id, *build_fact(*row)) for fact_id, row in enumerate(rows)]


def test_price_summary(run):
    bars = series(
        "A",
        close=[99, 4, 2, 2, 2, None, 2, 2, 2, 6, 5],
        high=[99, 8, 8, *[3] * 8],
        low=[0, 1, *[2] * 9],
        volume=[999, None, *[10] * 9],
    )
    expected = [
        ("A", day(1), day(10), 10, 3.0, 8.0, day(2), 1.0, day(1), 90, 10.0, 1.0, 25.0),
        ("B", day(0), day(0), 1, 7.0, None, None, None, None, 0, None, None, None),
    ]
    assert_rows_equal(
        run("price_summary", fact_price_daily=bars + series("B", close=[7])), expected
    )


def test_period_volume(run):
    bars = series(
        "A",
        to_day_numbers("10-09", "10-10", "11-03", "11-17", "11-18"),
        volume=[999, 10, None, -4, 999],
    )
    assert_rows_equal(run("period_volume", fact_price_daily=bars), [("A", 3.0, 3)])


def test_monthly_bars(run):
    days = to_day_numbers("01-02", "01-15", "01-31", "02-01")
    bars = series(
        "A",
        days,
        open=[None, 2, 3, 4],
        high=[5, 9, 6, 4],
        close=[1, 7, None, 4],
        volume=[1, 2, None, None],
    )
    january = ("A", date(2025, 1, 1), 2.0, 9.0, 7.0, 3, 3)
    february = ("A", date(2025, 2, 1), 4.0, 4.0, 4.0, None, 1)
    assert_rows_equal(
        run("monthly_bars", fact_price_daily=bars).drop("low", "adj_close"),
        [january, february],
    )


def test_security_master(run):
    actual = run(
        "security_master",
        listings=[("one.csv", " a.b"), ("two.txt", "A^B")],
        cik_map=[("a-b", "CIK 7")],
        dim_entity=[(7, "OTHER", None, "Semi")],
        profile_responses=[
            response(1, "a-b", {"name": "Acme", "marketCapitalization": 5}),
            response(2, "A-B", {}),
        ],
        fact_price_daily=series("GONE", close=[1, 1]),
    )
    expected = [
        ("A-B", True, "0000000007", "Semi", "Acme", 5.0, None, 0),
        ("GONE", False, *[None] * 4, day(1), 2),
    ]
    assert_rows_equal(actual.filter("ticker IN ('A-B', 'GONE', 'OTHER')"), expected)


def test_breakout_screen(run):
    end_bars = {
        "BOTH": (12, 150),
        "QUIET": (12, 149),
        "TOO-FAR": (13, 900),
        "NAMELESS": (10, 200),
    }
    days = to_day_numbers("11-04", "11-17")
    profiles = [response(1, "both", {"name": "B"})]
    bars = [
        series(ticker, days, close=[8, close], volume=[100, vol])
        for ticker, (close, vol) in end_bars.items()
    ]
    actual = run(
        "breakout_screen", fact_price_daily=sum(bars, []), profile_responses=profiles
    )
    assert_rows_equal(
        actual, [("BOTH", 0.5, 1.5, "B", None), ("NAMELESS", 0.25, 2.0, None, None)]
    )


def test_daily_jump_history(run):
    bars = series("A", [0, 3, 4], close=[8, 10, 14]) + series(
        "SKIPS-A-DAY", [0, 4], close=[8, 10]
    )
    assert_rows_equal(
        run("daily_jump_history", fact_price_daily=bars),
        [("A", day(0), 8.0, day(3), 10.0, 0.25)],
    )


def test_market_breadth(run):
    bars = sum(
        (series(f"T{close}", adj_close=[8, close]) for close in (4, 8, 10, 16)), []
    )
    assert_rows_equal(
        run("market_breadth", fact_price_daily=bars),
        [(day(1), 4, 2, 1, 1, 0.1875, 0.125)],
    )


def test_industry_returns(run):
    bars = (
        series("A", adj_close=[4, 8, 4])
        + series("B", adj_close=[4, 4])
        + series("UNLABELLED", adj_close=[1, 9])
    )
    entities = [(1, "A", None, "Semi"), (2, "A", None, "Banks"), (3, "B", None, "Semi")]
    expected = [("Semi", day(1), 2, 0.5, 150.0), ("Semi", day(2), 1, -0.5, 75.0)]
    assert_rows_equal(
        run("industry_returns", fact_price_daily=bars, dim_entity=entities), expected
    )


def test_bar_revisions(run):
    revised = [
        raw_bar("a.parquet", hours, str(day(0)), close)
        for hours, close in enumerate([5.0, 5.0, None, 6.0])
    ]
    unchanged = [raw_bar("a.parquet", hours, str(day(1))) for hours in (0, 1)]
    assert_rows_equal(
        run("bar_revisions", raw_bars=revised + unchanged),
        [("A", day(0), 4, 2, 5.0, 6.0, 100, 100)],
    )


def test_bar_quality_report(run):
    overrides = [
        {},
        {"open": None},
        {"low": 0.0},
        {"high": 0.5, "volume": -1},
        {"volume": None},
    ]
    bars = [
        raw_bar("a.parquet", 0, str(day(i % 2)), **override)
        for i, override in enumerate(overrides)
    ]
    bars += [raw_bar("A.parquet", 1, "2025-02-30"), raw_bar("a.tmp", 0, None)]
    assert_rows_equal(
        run("bar_quality_report", raw_bars=bars), [("A", 6, 2, 1, 1, 1, 1, 2)]
    )


def test_load_change_audit(run):
    existing = [("A", day(offset), 1, 1, 1, 1, 1, 100) for offset in range(7)]
    incoming = [
        raw_bar("a.parquet", 0, str(day(offset))) for offset in (0, 1, 2, 7, 8, 9)
    ]
    incoming[0]["volume"] = None
    assert_rows_equal(
        run("load_change_audit", raw_bars=incoming, fact_price_daily=existing),
        [("A", 3, 1, 2, 4)],
    )


def test_key_violations(run):
    bars = [raw_bar("a.parquet", hours, str(day(0))) for hours in range(3)] + [
        raw_bar("a.parquet", 0, "never")
    ]
    actual = run(
        "key_violations", raw_bars=bars, dim_unit=[(1, "USD"), (2, "USD"), (3, None)]
    )
    expected = [
        ("raw_bars", "ticker,dt", 4, 1, 1, 2),
        ("dim_unit", "unit_key", 3, 1, 1, 1),
    ]
    assert actual.count() == 8
    assert_rows_equal(actual.filter("null_key_rows + repeated_keys > 0"), expected)


def test_orphan_keys(run):
    rows = facts(("known", REVENUE, 1), ("lost", -9, 1), (None, REVENUE, 1, -90, 0, 99))
    expected = [
        ("dim_filing.cik", "known", "7"),
        ("fact_numeric.accn", "1", "lost"),
        ("fact_numeric.concept_id", "1", "-9"),
        ("fact_numeric.unit_id", "2", "99"),
    ]
    assert_rows_equal(
        run(
            "orphan_keys",
            fact_numeric=rows,
            dim_filing=[("known", 7), ("ownerless", None)],
        ),
        expected,
    )


def test_restated_facts(run):
    filings = [
        (accn, 7, "8-K", None, None, filed)
        for accn, filed in zip("cbad", [day(1), day(2), day(3), None])
    ]
    rows = facts(
        *zip("cbad", [REVENUE] * 4, [5, 6, 5, 9]), ("c", EPS, 1), ("b", EPS, 1)
    )
    actual = run("restated_facts", fact_numeric=rows, dim_filing=filings)
    assert_rows_equal(
        actual, [(7, REVENUE, USD, day(-90), day(0), 3, 2, "c", 5.0, "a", 5.0)]
    )


def test_revenue_growth(run):
    revenues = {2019: 0, 2020: 8, 2021: 10, 2023: 20}
    actual = run(
        "revenue_growth",
        fact_numeric=facts(
            *[(str(year), REVENUE, value) for year, value in revenues.items()]
        ),
        dim_filing=[(str(year), 7, "10-K", "FY", year) for year in revenues],
        dim_entity=[(7, "A")],
    )
    expected = [
        (2019, None, None),
        (2020, 0.0, None),
        (2021, 8.0, 0.25),
        (2023, None, None),
    ]
    assert_rows_equal(actual.select("fy", "prior_revenue", "growth"), expected)


def test_peer_revenue_ranks(run):
    companies = [("Semi", 4), ("Semi", 4), ("Semi", 2), ("semi", -1), (None, 9)]
    actual = run(
        "peer_revenue_ranks",
        fact_numeric=facts(
            *[(str(cik), REVENUE, value) for cik, (_, value) in enumerate(companies)]
        ),
        dim_filing=[(str(cik), cik, "10-Q", "Q1", 2025) for cik in range(5)],
        dim_entity=[
            (cik, None, None, industry) for cik, (industry, _) in enumerate(companies)
        ],
    )
    expected = [(0, 3, 1, 0.4), (1, 3, 1, 0.4), (2, 3, 3, 0.2), (3, 1, 1, None)]
    assert_rows_equal(
        actual.select("cik", "num_peers", "revenue_rank", "revenue_share"), expected
    )


def test_peer_valuation(run):
    filings = [(str(cik), cik, "10-K", "FY", 2024, day(0)) for cik in range(3)]
    df = run(
        "peer_valuation",
        fact_numeric=facts(
            ("0", EPS, 2), ("1", EPS, 6), ("2", EPS, -1), ("too new", EPS, 99)
        ),
        dim_filing=[*filings, ("too new", 0, "10-K", "FY", 2025, date(2025, 11, 17))],
        dim_entity=[(cik, "A", None, "Semi") for cik in range(3)],
        fact_price_daily=series("A", to_day_numbers("11-14", "11-17"), close=[1, 60]),
    )
    assert_rows_equal(
        df.drop("ticker", "industry", "close"),
        [(0, 2.0, 30.0, 20.0, 1.5), (1, 6.0, 10.0, 20.0, 0.5)],
    )


def test_failing_tickers(run):
    payload = [{"date": "2025-11-17"}]
    calls = [
        ("a", None, 500),
        ("a", payload, 200),
        ("A", [], 200),
        ("a", None, None),
        ("b", "{", 200),
        ("b", payload, 200),
    ]
    actual = run(
        "failing_tickers",
        price_responses=[response(i, *call) for i, call in enumerate(calls)],
    )
    assert_rows_equal(
        actual, [("A", timestamp_at(1), 2, timestamp_at(3), "timeout", None)]
    )


def test_current_period_figures(run):
    rows = facts(
        ("null now", REVENUE, None),
        ("null now", REVENUE, 9, -455, -365),
        ("null now", SHARES, 8, None, -365),
        ("to date only", REVENUE, 20, -180, 0),
        ("to date only", INCOME, 3),
        ("two currencies", REVENUE, 5),
        ("two currencies", EPS, 0.5, -90, 0, USD_PER_SHARE),
        ("two currencies", REVENUE, 4, -90, 0, EUR),
        ("two currencies", REVENUE, 99, 1, 91),
        ("two currencies", SHARES, 7, None, 20),
        ("two currencies", SHARES, 8, None, 0),
    )
    filings = [
        (accn, 7, "10-Q", "Q2", 2025, day(30))
        for accn in {"bare", *[row[2] for row in rows]}
    ]
    actual = run(
        "current_period_figures",
        fact_numeric=rows,
        dim_filing=filings,
        dim_entity=[(7, "A")],
    )
    expected = [
        ("null now", day(0), "USD", None, None, None, None),
        ("to date only", day(0), "USD", None, None, None, 3.0),
        ("two currencies", day(0), "USD", 7.0, 0.5, 5.0, None),
        ("two currencies", day(0), "EUR", 7.0, None, 4.0, None),
        ("bare", *[None] * 6),
    ]
    assert_rows_equal(actual.drop("cik", "ticker", "form", "fy", "fp"), expected)


def test_trailing_twelve_months(run):
    quarters = [
        ("first", REVENUE, quarter + 1, 91 * quarter, 91 * quarter + 90)
        for quarter in (0, 1, 2, 4, 6)
    ]
    rows = facts(
        *quarters, ("restated", REVENUE, -2, 91, 181), ("first", REVENUE, 10, 0, 363)
    )
    filings = [
        ("first", 7, "10-K", None, None, day(700)),
        ("restated", 7, "10-Q/A", None, None, day(701)),
    ]
    expected = [
        (0, 1, None),
        (91, -2, None),
        (182, 3, None),
        (273, 8, 10.0),
        (364, 5, 14.0),
        (546, 7, None),
    ]
    assert_rows_equal(
        run("trailing_twelve_months", fact_numeric=rows, dim_filing=filings).drop(
            "cik", "concept", "unit_id"
        ),
        [
            (day(start), day(start + 90), float(value), start == 273, total)
            for start, value, total in expected
        ],
    )


def test_screen_forward_returns(run):
    gainer = series("UP", adj_close=[8] * 9 + [10] * 5 + [15], volume=[1] * 15)
    volume_spike = series("BUSY", adj_close=[8] * 14 + [6], volume=[1] * 5 + [3] * 10)
    expected = [
        ("gainers", 5, 2025, 1, 0.5, 1.0, 0.125),
        ("volume", 5, 2025, 1, -0.25, 0.0, 0.125),
    ]
    assert_rows_equal(
        run("screen_forward_returns", fact_price_daily=gainer + volume_spike), expected
    )
