"""Tests for screens, lookups and summaries against hand-computed results."""

from marketloom import Period
from marketloom.operators import lookups, screens, summaries
from marketloom.operators.screens import PriceMove, VolumeChange
from tests.builders import day, prices, series
from tests.comparison import assert_rows_equal

NEXT_DAY_MOVE = PriceMove(day(0), day(1))


def test_price_screen_includes_both_bounds_and_sorts_by_pct_change(spark):
    closes = {
        "B": [100, 125],
        "A": [4, 5],
        "LOW": [100, 50],
        "OVER": [100, 126],
        "ZERO": [0, 1],
        "NULL": [1, None],
    }
    df = prices(spark, *[series(ticker, close=pair) for ticker, pair in closes.items()])
    result = screens.price_change_screen(df, NEXT_DAY_MOVE, (-0.5, 0.25)).select(
        "ticker", "price_change", "pct_change"
    )
    assert_rows_equal(
        result,
        [("A", 1.0, 0.25), ("B", 25.0, 0.25), ("LOW", -50.0, -0.5)],
        ordered=True,
    )


def test_price_screen_requires_bars_on_both_dates(spark):
    df = prices(spark, series("A", days=[0, 2], close=[1, 1]))
    assert_rows_equal(screens.price_change_screen(df, NEXT_DAY_MOVE, (-1, 1)), [])


def test_price_screen_accepts_dates_in_either_order_and_uses_unadjusted_close(spark):
    df = prices(spark, series("A", close=[100, 50], adj_close=[50, 50]))
    for move, expected in [
        (NEXT_DAY_MOVE, -0.5),
        (PriceMove(day(1), day(0)), 1.0),
        (PriceMove(day(0), day(0)), 0.0),
    ]:
        assert_rows_equal(
            screens.price_change_screen(df, move, (-1, 1)).select("pct_change"),
            [(expected,)],
        )


def test_volume_screen_includes_nulls_in_day_count_but_not_in_mean(spark):
    volumes = {
        "A": [100, 200, None],
        "B": [1, 3, 3],
        "IDLE": [0, 5, 5],
        "MINUS": [-1, -5, -5],
        "GONE": [9],
    }
    df = prices(
        spark, *[series(ticker, volume=values) for ticker, values in volumes.items()]
    )
    result = screens.volume_surge_screen(
        df, VolumeChange(Period(day(1), day(2)), Period.of(day(0))), 2.0
    )
    assert_rows_equal(
        result,
        [("B", 3.0, 1.0, 3.0, 2, 1), ("A", 200.0, 100.0, 2.0, 2, 1)],
        ordered=True,
    )


def test_volume_periods_may_overlap(spark):
    change = VolumeChange(Period(day(1), day(2)), Period(day(0), day(1)))
    result = screens.volume_surge_screen(
        prices(spark, series("A", volume=[1, 3, 9])), change, 1.0
    )
    assert_rows_equal(result, [("A", 6.0, 2.0, 3.0, 2, 2)])


def test_screen_stats_break_ties_by_screen_sort_order(spark):
    df = prices(
        spark,
        *[
            series(ticker, close=[1, end_close])
            for ticker, end_close in zip("ABCD", [2, 2, 1, 1])
        ]
    )
    assert_rows_equal(
        screens.price_screen_stats(df, NEXT_DAY_MOVE, (0, 1)),
        [(4, 0.5, 0.5, "A", 1.0, "D", 0.0)],
    )
    assert_rows_equal(
        screens.price_screen_stats(df, NEXT_DAY_MOVE, (5, 6)), [(0, *[None] * 6)]
    )


def test_volume_stats_and_top_movers_include_ratio_at_threshold(spark):
    df = prices(spark, series("A", volume=[1, 3]), series("B", volume=[100, 299]))
    change = VolumeChange(Period.of(day(1)), Period.of(day(0)))
    assert_rows_equal(
        screens.volume_screen_stats(df, change, 3.0), [(1, 3.0, 3.0, 3.0, "A")]
    )
    assert_rows_equal(
        screens.top_movers(df, NEXT_DAY_MOVE, {"any": (-9, 9)}, change, 3.0),
        [("volume", 1, "A", 3.0)],
    )


def test_lookups_limit_by_row_count_and_ignore_ticker_argument_case(spark):
    df = prices(
        spark, series("A", days=[0, 400, 9], close=[1, 3, 2]), series("B", close=[9])
    )
    assert_rows_equal(
        lookups.recent_prices(df, "a", 2).select("date"),
        [(day(400),), (day(9),)],
        ordered=True,
    )
    assert_rows_equal(
        lookups.get_ticker_history(df, "a").select("close"),
        [(1.0,), (2.0,), (3.0,)],
        ordered=True,
    )
    assert_rows_equal(lookups.recent_prices(df, "A' OR '1'='1"), [])


def test_ticker_statistics(spark):
    df = prices(spark, series("A", high=[15, 17], low=[9, 12], close=[13, 16]))
    assert_rows_equal(
        summaries.ticker_stats(df), [("A", 2, day(0), day(1), 14.5, 17.0, 9.0)]
    )


def test_price_extremes_break_ties_by_latest_date(spark):
    df = prices(
        spark,
        series("A", high=[5, 5, None], low=[1, 1, None]),
        series("B", high=[None], low=[None]),
    )
    assert_rows_equal(
        summaries.price_extremes(df),
        [("A", 5.0, day(1), 1.0, day(1)), ("B", None, None, None, None)],
    )


def test_period_change_compares_earliest_and_latest_bars(spark):
    closes = {"UP": [100, 110], "ONE": [5], "ZERO": [0, 2], "NULL": [None, 1, 2]}
    result = summaries.period_change(
        prices(
            spark, *[series(ticker, close=values) for ticker, values in closes.items()]
        )
    )
    expected = [
        ("UP", 10.0, 10.0),
        ("ONE", None, None),
        ("ZERO", 2.0, None),
        ("NULL", None, None),
    ]
    assert_rows_equal(
        result.select("ticker", "price_change", "change_percent"), expected
    )


def test_freshest_tickers_break_ties_alphabetically(spark):
    df = prices(
        spark,
        *[series(ticker, close=[1]) for ticker in "FEDCBA"],
        series("Z", close=[1, 1])
    )
    assert [row.ticker for row in summaries.freshest_tickers(df).collect()] == list(
        "ZABCD"
    )
