"""Backtest screens by measuring the forward returns of the tickers that passed them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    explode,
    inline,
    lead,
    lit,
    map_from_arrays,
    struct,
    when,
    year,
)

from marketloom.functions.measures import (
    ratio_to_positive,
    relative_change,
    simple_return,
)
from marketloom.operators.indicators import ticker_window, lag_bars, trailing_window
from marketloom.operators.screens import Band


def screen_forward_returns(
    prices: DataFrame,
    bands: Mapping[str, Band],
    min_volume_ratio: float,
    horizons: Sequence[int] = (5, 20, 60),
    bars_per_week: int = 5,
) -> DataFrame:
    """Compute signal count, mean return, win rate and market return per screen, horizon (in bars) and year.

    Only bars with a positive adjusted close are used. Each bar that ends a full two-week window is screened: its
    price change over the window is tested against each of the named ``bands``, and the ``volume`` screen tests the
    ratio of the second week's mean volume to the first's. A signal is a passing bar with enough later bars to cover
    the horizon. ``market_return`` is the mean forward return of all bars on a signal's date, averaged over signals.

    Signal and market statistics share one daily aggregation, which avoids a join back to the bars.
    """
    price = col("adj_close")
    forward_return = col("forward")
    price_change = relative_change(lag_bars(price, 2 * bars_per_week - 1), price)
    first_week_window = ticker_window().rowsBetween(
        1 - 2 * bars_per_week, -bars_per_week
    )
    volume_ratio = ratio_to_positive(
        avg("volume").over(trailing_window(bars_per_week)),
        avg("volume").over(first_week_window),
    )
    returns = array(
        *[
            simple_return(price, lead(price, horizon).over(ticker_window()))
            for horizon in horizons
        ]
    )
    screen_conditions = {
        name: col("change").between(*band) for name, band in bands.items()
    }
    screen_conditions["volume"] = col("change").isNotNull() & (
        col("ratio") >= min_volume_ratio
    )

    def aggregate_signals(screen: str, condition: Column) -> Column:
        return struct(
            lit(screen).alias("screen"),
            count_if(condition).alias("signals"),
            F.sum(when(condition, forward_return)).alias("returned"),
            count_if(condition & (forward_return > 0)).alias("wins"),
        )

    num_signals = F.sum("signals")
    return (
        prices.filter(price > 0)
        .select(
            "dt",
            price_change.alias("change"),
            volume_ratio.alias("ratio"),
            returns.alias("returns"),
        )
        .select(
            "*",
            explode(map_from_arrays(lit(list(horizons)), "returns")).alias(
                "horizon", "forward"
            ),
        )
        .filter(forward_return.isNotNull())
        .groupBy("dt", "horizon")
        .agg(
            avg(forward_return).alias("market"),
            array(
                *[aggregate_signals(*screen) for screen in screen_conditions.items()]
            ).alias("tallies"),
        )
        .select("dt", "horizon", "market", inline("tallies"))
        .filter(col("signals") > 0)
        .groupBy("screen", "horizon", year("dt").alias("year"))
        .agg(
            num_signals.alias("num_signals"),
            (F.sum("returned") / num_signals).alias("avg_return"),
            (F.sum("wins") / num_signals).alias("win_rate"),
            (F.sum(col("market") * col("signals")) / num_signals).alias(
                "market_return"
            ),
        )
    )
