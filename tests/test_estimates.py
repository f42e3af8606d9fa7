"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, nullif

from marketloom.functions.measures import approx_distinct
from marketloom.operators.market import RETURN_QUANTILES
from marketloom.plans import audits, fundamentals, research, sql_parts
from tests.comparison import as_tuples, assert_rows_equal, run_duckdb


@pytest.fixture(params=["large_market", "odd_market", "empty_market"])
def market(request):
    return request.getfixturevalue(request.param)


def assert_estimates_within_tolerance(estimates_df, exact_sql, market):
    """Assert that the last two columns are within 5% or 2 of the exact values and that all others match exactly."""
    actual = {row[:-2]: row[-2:] for row in as_tuples(estimates_df)}
    expected = {row[:-2]: row[-2:] for row in as_tuples(run_duckdb(exact_sql, market))}
    assert actual.keys() == expected.keys()
    for key, counts in expected.items():
        assert actual[key] == pytest.approx(counts, rel=0.05, abs=2)


def test_approx_distinct_at_high_cardinality(spark):
    values_df = spark.range(2_000_000).select(
        nullif(col("id") % 500_001, lit(0)).alias("value")
    )
    assert values_df.agg(approx_distinct("value")).first()[0] == pytest.approx(
        500_000, rel=0.03
    )


def test_landing_summary(spark, market):
    assert_estimates_within_tolerance(
        audits.approx_landing_summary(spark, market),
        audits.EXACT_LANDING_SUMMARY_SQL,
        market,
    )


def test_concept_coverage(spark, market):
    estimates_df = fundamentals.approx_concept_coverage(spark, market)
    assert_estimates_within_tolerance(
        estimates_df, fundamentals.EXACT_CONCEPT_COVERAGE_SQL, market
    )


def test_return_quantiles(spark, market):
    returns_by_month = {}
    for _, day, daily_return in as_tuples(
        run_duckdb(f"FROM {sql_parts.DAILY_RETURNS}", market)
    ):
        returns_by_month.setdefault(day.replace(day=1), []).append(daily_return)
    actual = research.approx_return_quantiles(spark, market).collect()
    assert {row.month_start: row.num_returns for row in actual} == {
        month: len(values) for month, values in returns_by_month.items()
    }
    for row in actual:
        returns = np.array(returns_by_month[row.month_start])
        for column, probability in RETURN_QUANTILES.items():
            assert (returns < row[column]).sum() <= (probability + 0.002) * len(
                returns
            ) + 1
            assert (returns <= row[column]).sum() >= (probability - 0.002) * len(
                returns
            ) - 1


def test_liquidity_tiers(spark, market):
    actual = research.approx_liquidity_tiers(spark, market).toArrow()
    assert_rows_equal(
        actual.drop_columns("tier"),
        as_tuples(run_duckdb(research.MONTHLY_DOLLAR_VOLUME_SQL, market)),
    )
    for _, month_pdf in (
        actual.to_pandas().sort_values("dollar_volume").groupby("month_start")
    ):
        volumes = month_pdf["dollar_volume"]
        tiers = month_pdf["tier"]
        assert (
            (volumes.rank(method="min") - 1) / len(month_pdf) <= tiers / 10 + 0.01
        ).all()
        assert (
            volumes.rank(method="max") / len(month_pdf) >= (tiers - 1) / 10 - 0.01
        ).all()
        assert tiers.is_monotonic_increasing and tiers.between(1, 10).all()
        assert (tiers.groupby(volumes).nunique() == 1).all()
