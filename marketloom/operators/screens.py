"""Market-wide screens for price moves and volume surges.

A screen compares two dates or two periods. Each comparison uses conditional aggregates instead of a
self-join, so any number of comparisons share one pruned scan and one shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from marketloom.functions.dates import Day, Period, as_date
from marketloom.functions.measures import ratio_to_positive, relative_change
from marketloom.operators.lookups import within
from marketloom.operators.ranking import exact_median

# Inclusive lower and upper bounds on the return, as fractions.
Band = tuple[float, float]


@dataclass(frozen=True)
class PriceMove:
    """Change in closing price between two exact dates, with no fallback to a nearby trading day.

    Uses the unadjusted close, or the split- and dividend-adjusted close if ``adjusted`` is set.
    """

    start: Day
    end: Day
    adjusted: bool = False

    @property
    def periods(self) -> list[Period]:
        return [Period.of(self.start), Period.of(self.end)]

    @property
    def aggregates(self) -> list[Column]:
        close = col("adj_close" if self.adjusted else "close")
        start_price, end_price = (
            F.max(when(period.covers(col("dt")), close)) for period in self.periods
        )
        return [
            start_price.alias("start_price"),
            end_price.alias("end_price"),
            relative_change(start_price, end_price).alias("pct_change"),
        ]


@dataclass(frozen=True)
class VolumeChange:
    """Ratio of mean volume in the ``recent`` period (xy) to the ``baseline`` (zw). The periods may overlap."""

    recent: Period
    baseline: Period

    @property
    def periods(self) -> list[Period]:
        return [self.recent, self.baseline]

    @property
    def aggregates(self) -> list[Column]:
        is_recent, is_baseline = (period.covers(col("dt")) for period in self.periods)
        recent_avg, baseline_avg = (
            avg(when(in_period, col("volume")))
            for in_period in (is_recent, is_baseline)
        )
        return [
            recent_avg.alias("avg_volume_xy"),
            baseline_avg.alias("avg_volume_zw"),
            ratio_to_positive(recent_avg, baseline_avg).alias("actual_ratio"),
            count_if(is_recent).alias("days_xy"),
            count_if(is_baseline).alias("days_zw"),
        ]


def compute_comparisons(
    prices: DataFrame, *comparisons: PriceMove | VolumeChange
) -> DataFrame:
    """Compute the aggregates of all comparisons for each ticker with a bar in any of their periods."""
    periods = [period for comparison in comparisons for period in comparison.periods]
    aggregates = [
        column for comparison in comparisons for column in comparison.aggregates
    ]
    return within(prices, *periods).groupBy("ticker").agg(*aggregates)


def price_change_screen(
    prices: DataFrame, price_move: PriceMove, band: Band
) -> DataFrame:
    """Select tickers whose return is within ``band``, highest first."""
    return (
        compute_comparisons(prices, price_move)
        .filter(col("pct_change").between(*band))
        .select(
            "ticker",
            lit(as_date(price_move.start)).alias("start_date"),
            "start_price",
            lit(as_date(price_move.end)).alias("end_date"),
            "end_price",
            (col("end_price") - col("start_price")).alias("price_change"),
            "pct_change",
        )
        .orderBy(desc("pct_change"), "ticker")
    )


def volume_surge_screen(
    prices: DataFrame, volume_change: VolumeChange, threshold: float
) -> DataFrame:
    """Select tickers whose recent mean volume is at least ``threshold`` times the baseline, highest ratio first."""
    matches = compute_comparisons(prices, volume_change).filter(
        col("actual_ratio") >= threshold
    )
    return matches.orderBy(desc("actual_ratio"), "ticker")


def _aggregate_screen(screen: DataFrame, metric: str, *aggregates: Column) -> DataFrame:
    """Aggregate screen results after appending their ``median`` as an extra row with all other columns null."""
    matches = screen.select("ticker", metric)
    return matches.unionByName(
        exact_median(matches, [], metric, "median"), allowMissingColumns=True
    ).agg(*aggregates)


def _screen_sort_key(metric: str) -> Column:
    """Build a sort key matching the screen order: metric descending, then ticker."""
    return when(col(metric).isNotNull(), struct(-col(metric), "ticker"))


def price_screen_stats(
    prices: DataFrame, price_move: PriceMove, band: Band
) -> DataFrame:
    """Summarize the price screen in one row: match count, mean and median return, and best and worst performers."""
    return _aggregate_screen(
        compute_comparisons(prices, price_move).filter(
            col("pct_change").between(*band)
        ),
        "pct_change",
        count("pct_change").alias("num_tickers"),
        avg("pct_change").alias("avg_pct_change"),
        F.max("median").alias("median_pct_change"),
        F.min(_screen_sort_key("pct_change"))["ticker"].alias("best_ticker"),
        F.max("pct_change").alias("best_pct_change"),
        F.max(_screen_sort_key("pct_change"))["ticker"].alias("worst_ticker"),
        F.min("pct_change").alias("worst_pct_change"),
    )


def volume_screen_stats(
    prices: DataFrame, volume_change: VolumeChange, threshold: float
) -> DataFrame:
    """Summarize the volume screen in one row: match count, mean, median and maximum ratio, and top ticker."""
    return _aggregate_screen(
        compute_comparisons(prices, volume_change).filter(
            col("actual_ratio") >= threshold
        ),
        "actual_ratio",
        count("actual_ratio").alias("num_tickers"),
        avg("actual_ratio").alias("avg_ratio"),
        F.max("median").alias("median_ratio"),
        F.max("actual_ratio").alias("max_ratio"),
        F.min(_screen_sort_key("actual_ratio"))["ticker"].alias("top_ticker"),
    )


def top_movers(
    prices: DataFrame,
    price_move: PriceMove,
    bands: Mapping[str, Band],
    volume_change: VolumeChange,
    threshold: float,
    limit: int = 10,
) -> DataFrame:
    """Return the top ``limit`` tickers for each named price band and for the ``volume`` screen."""
    pct_change = col("pct_change")
    ratio = col("actual_ratio")
    metrics = {
        name: when(pct_change.between(*band), pct_change)
        for name, band in bands.items()
    }
    metrics["volume"] = when(ratio >= threshold, ratio)
    metric_structs = [
        struct(lit(name).alias("screen"), metric.alias("metric"))
        for name, metric in metrics.items()
    ]
    # Spark pushes the row_number limit down to each task, so only its top rows are shuffled.
    rank = row_number().over(
        Window.partitionBy("screen").orderBy(desc("metric"), "ticker")
    )
    return (
        compute_comparisons(prices, price_move, volume_change)
        .select("ticker", inline(array(*metric_structs)))
        .filter(col("metric").isNotNull())
        .select("screen", rank.alias("rank"), "ticker", "metric")
        .filter(col("rank") <= limit)
    )


def breakout_screen(
    prices: DataFrame,
    profiles: DataFrame,
    price_move: PriceMove,
    band: Band,
    volume_change: VolumeChange,
    threshold: float,
) -> DataFrame:
    """Select tickers that pass both screens, adding name and market cap where a profile exists."""
    return (
        compute_comparisons(prices, price_move, volume_change)
        .filter(col("pct_change").between(*band) & (col("actual_ratio") >= threshold))
        .join(profiles, "ticker", "left")
        .select("ticker", "pct_change", "actual_ratio", "name", "market_cap")
    )
