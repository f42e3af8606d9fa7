"""Test the fundamentals mart and its price joins against hand-calculated results."""

import pytest

from marketloom.operators import fundamentals, mart, valuation
from marketloom.sources.catalog import CONCEPTS, ENTITIES, FILINGS, NUMERIC_FACTS, UNITS
from tests.builders import day, frame, prices, series
from tests.comparison import assert_rows_equal

REVENUE, OTHER = 1, 2


@pytest.fixture
def star(spark):
    filings = [
        ("quarterly", 7, "10-Q", "Q2", 2024, day(1)),
        ("amended", 7, "10-Q/A", "Q2", 2024, day(2)),
        ("annual", 7, "10-K", "FY", 2024, day(3)),
        ("bare", 7, "10-Q", "Q1", 2025, day(4)),
    ]
    # (accession number, concept ID, start day offset, end day offset, value)
    reported_facts = [
        ("quarterly", REVENUE, -90, 0, 5),
        ("quarterly", REVENUE, -180, 0, 8),
        ("quarterly", REVENUE, -455, -365, 9),
        ("amended", REVENUE, -90, 0, 99),
        ("annual", REVENUE, -365, 0, 20),
        ("annual", REVENUE, -90, 0, 6),
        ("bare", OTHER, -90, 0, 1),
    ]
    facts = [
        (fact_id, 7, accn, concept_id, None, day(start), day(end), None, value)
        for fact_id, (accn, concept_id, start, end, value) in enumerate(reported_facts)
    ]
    concepts = [(REVENUE, "us-gaap", "Revenues"), (OTHER, "us-gaap", "Assets")]
    tables = [
        (NUMERIC_FACTS, facts),
        (FILINGS, filings),
        (ENTITIES, [(7, "A")]),
        (CONCEPTS, concepts),
    ]
    return mart.StarSchema(*[frame(spark, spec, rows) for spec, rows in tables])


def test_mart_uses_max_value_and_excludes_amendments(star):
    assert_rows_equal(
        mart.mart_quarterly(star).select("fp", "revenue"),
        [("Q2", 9.0), ("FY", 20.0), ("Q1", None)],
    )


def test_mart_lookups_are_ordered_with_nulls_last(spark, star):
    # One (ticker, period end, revenue) tuple per report.
    reports = [
        ("A", None, 5),
        ("A", day(9), None),
        ("A", day(1), 7),
        ("B", day(1), 7),
        (None, day(1), 8),
    ]
    entities = [
        (cik, ticker, None, "Semi") for cik, (ticker, _, _) in enumerate(reports)
    ]
    filings = [
        (str(cik), cik, "10-Q", "Q2", 2025, None, end)
        for cik, (_, end, _) in enumerate(reports)
    ]
    facts = [
        {"accn": str(cik), "concept_id": REVENUE, "value": value}
        for cik, (_, _, value) in enumerate(reports)
    ]
    tables = [(NUMERIC_FACTS, facts), (FILINGS, filings), (ENTITIES, entities)]
    peer_star = mart.StarSchema(
        *[frame(spark, spec, rows) for spec, rows in tables], star.concepts
    )

    assert_rows_equal(
        mart.get_metric_history(peer_star, "A", "revenue"),
        [(day(1), 7.0), (day(9), None), (None, 5.0)],
        ordered=True,
    )
    expected = [(None, 8.0), ("A", 7.0), ("B", 7.0), ("A", 5.0), ("A", None)]
    assert_rows_equal(
        mart.peer_revenue(peer_star, "Semi", 2025, "Q2"), expected, ordered=True
    )


def test_current_period_figures_match_reporting_period(spark, star):
    figures_df = fundamentals.current_period_figures(star, frame(spark, UNITS, []))
    assert_rows_equal(
        figures_df.select("fp", "revenue"), [("Q2", 5.0), ("FY", 20.0), ("Q1", None)]
    )


def test_as_of_join_uses_latest_filing_before_bar_date(spark, star):
    prices_df = prices(spark, series("A", close=[1] * 6), series("B", close=[1]))
    joined_df = (
        valuation.prices_with_fundamentals(prices_df, star)
        .orderBy("ticker", "dt")
        .select("cik", "accn", "revenue")
    )
    expected_a = (
        [(7, None, None)] * 2
        + [(7, "quarterly", 9.0)] * 2
        + [(7, "annual", 20.0), (7, "bare", None)]
    )
    assert_rows_equal(joined_df, [*expected_a, (None, None, None)], ordered=True)


def test_filing_reaction_window_bounds_are_inclusive(spark, star):
    offsets = [-29, -28, -7, 0, 6, 7]
    bars = series(
        "A",
        [1 + offset for offset in offsets],
        adj_close=[1, 1, 4, 9, 0, 5],
        volume=[999, 10, 30, 50, 70, 999],
    )
    result_df = valuation.filing_reaction(prices(spark, bars), star).filter(
        "accn = 'quarterly'"
    )
    assert_rows_equal(
        result_df, [("quarterly", "A", day(1), day(-6), day(8), 0.25, 3.0)]
    )
