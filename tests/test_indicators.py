"""Test technical indicators against their definitions."""

import random

import pytest
from pyspark.sql.functions import col

from marketloom import Warehouse
from marketloom.operators import indicators, market
from tests.builders import day, prices, series
from tests.comparison import as_tuples, assert_rows_equal


def test_moving_average_uses_row_based_window(spark):
    prices_df = prices(
        spark, series("A", days=[0, 1, 30, 31, 32], close=[1, 2, 6, None, None])
    )
    result_df = indicators.moving_average(prices_df, 2).orderBy("dt").select("ma_2")
    assert_rows_equal(
        result_df, [(1.0,), (1.5,), (4.0,), (6.0,), (None,)], ordered=True
    )


def test_flat_prices_do_not_mask_or_trigger_crossings(spark):
    prices_df = prices(spark, series("A", close=[1, 2, 2, 3, 3, 1]))
    assert_rows_equal(
        indicators.moving_average_crossings(prices_df, 2),
        [("A", day(5), 1.0, 2.0, "below")],
    )


@pytest.mark.parametrize("span", [2, 20])
def test_ema_matches_recurrence_across_blocks(spark, span):
    rng = random.Random(span)
    histories = {
        "MIXED": [None, None]
        + [rng.choice([None, 0, -3, rng.uniform(50, 900)]) for _ in range(7000)],
        "FADING": [1e150] + [0.0] * 2500,
        "VOID": [None] * 3,
    }
    expected = []
    for ticker, closes in histories.items():
        ema = None
        for offset, close in enumerate(closes):
            if close is not None:
                ema = (
                    float(close)
                    if ema is None
                    else ema + 2 / (span + 1) * (close - ema)
                )
            expected.append((ticker, day(offset), ema))
    prices_df = prices(
        spark, *[series(ticker, close=closes) for ticker, closes in histories.items()]
    )
    assert_rows_equal(
        indicators.exponential_moving_average(prices_df, span).drop("close"), expected
    )


@pytest.mark.parametrize(
    "indicator", [indicators.moving_average, indicators.exponential_moving_average]
)
def test_moving_averages_reject_zero_span(spark, indicator):
    with pytest.raises(ValueError):
        indicator(prices(spark), 0)


def test_daily_features_have_no_lookahead_bias(spark, odd_market):
    prices_df = Warehouse(spark, odd_market).prices()
    before_cutoff = col("dt") < "2025-09-01"
    assert_rows_equal(
        indicators.daily_features(prices_df).filter(before_cutoff),
        as_tuples(indicators.daily_features(prices_df.filter(before_cutoff))),
    )


def test_coverage_gaps_count_trading_days(spark):
    prices_df = prices(
        spark,
        series("A", days=[0, 7, 8], close=[1] * 3),
        series("B", days=[0, 2, 4, 7], close=[1] * 4),
    )
    assert_rows_equal(market.find_coverage_gaps(prices_df), [("A", day(2), day(4), 2)])


def test_detects_forward_and_reverse_splits_at_min_ratio(spark):
    prices_df = prices(spark, series("A", close=[5, 4, 5, 4.01], adj_close=[4] * 4))
    assert_rows_equal(
        indicators.split_events(prices_df).select("dt", "split_ratio"),
        [(day(1), 1.25), (day(2), 0.8)],
    )


def test_volume_surges_compare_only_consecutive_weeks(spark):
    prices_df = prices(spark, series("A", days=[6, 7, 21], volume=[1, 3, 900]))
    assert_rows_equal(
        indicators.weekly_volume_surges(prices_df, 3.0),
        [("A", day(7), 3.0, 1.0, 3.0, 1, 1)],
    )


def test_beta_requires_min_returns_and_nonzero_market_variance(spark):
    prices_df = prices(
        spark,
        series("MOVING", adj_close=[1, 2, 2, 6]),
        series("FLAT", adj_close=[1] * 4),
        series("SHORT", days=range(10, 13), adj_close=[1, 2, 2]),
        series("STEADY", days=range(20, 24), adj_close=[1, 2, 4, 8]),
    )
    assert_rows_equal(
        market.market_beta(prices_df, 3),
        [("MOVING", 3, 0.0, 2.0, 1.0), ("FLAT", 3, 0.0, 0.0, None)],
    )
