"""Price bar lookups by ticker and date."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from marketloom.functions.dates import Period
from marketloom.functions.keys import hash_bucket
from marketloom.operators.raw_bars import BAR_KEY_COLUMNS, BAR_VALUE_COLUMNS


def within(prices: DataFrame, *periods: Period) -> DataFrame:
    """Filter to bars in any of the periods, pruning partitions by ``year`` if ``prices`` has that column."""
    has_year = "year" in prices.columns

    def build_period_filter(period: Period) -> Column:
        in_period = period.covers(col("dt"))
        return (
            in_period & col("year").between(period.start.year, period.end.year)
            if has_year
            else in_period
        )

    return prices.filter(reduce(or_, map(build_period_filter, periods)))


def _filter_by_ticker(prices: DataFrame, ticker: str) -> DataFrame:
    """Filter to one ticker's bars, pruning other buckets if ``prices`` is bucketed."""
    # Tickers are stored in upper case. Comparing the untransformed column allows Parquet predicate pushdown.
    target_ticker = lit(ticker.upper())
    if "bucket" in prices.columns and (
        num_buckets := prices.schema["bucket"].metadata.get("buckets")
    ):
        prices = prices.filter(col("bucket") == hash_bucket(target_ticker, num_buckets))
    return prices.filter(col("ticker") == target_ticker).select(
        *BAR_KEY_COLUMNS, *BAR_VALUE_COLUMNS
    )


def get_ticker_history(prices: DataFrame, ticker: str) -> DataFrame:
    """Return all bars for one ticker, oldest first."""
    return _filter_by_ticker(prices, ticker).orderBy("dt")


def get_ticker_tail(prices: DataFrame, ticker: str, days: int = 10) -> DataFrame:
    """Return the latest ``days`` bars for one ticker, newest first."""
    return _filter_by_ticker(prices, ticker).orderBy(desc("dt")).limit(days)


def recent_prices(prices: DataFrame, ticker: str, days: int = 10) -> DataFrame:
    """Return the result of ``get_ticker_tail`` with ``dt`` renamed to ``date`` for reports."""
    return get_ticker_tail(prices, ticker, days).withColumnRenamed("dt", "date")


def get_latest_bars(prices: DataFrame, days: int) -> DataFrame:
    """Return the latest ``days`` bars per ticker, counting back from each ticker's own last bar."""
    rn = row_number().over(Window.partitionBy("ticker").orderBy(desc("dt")))
    return (
        prices.select(*BAR_KEY_COLUMNS, *BAR_VALUE_COLUMNS, rn.alias("age"))
        .filter(col("age") <= days)
        .drop("age")
    )


def recent_prices_by_ticker(prices: DataFrame, days: int = 10) -> DataFrame:
    """Compute ``recent_prices`` for all tickers in one pass."""
    return get_latest_bars(prices, days).withColumnRenamed("dt", "date")
