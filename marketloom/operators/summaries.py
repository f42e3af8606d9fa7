"""Table-level and per-ticker summaries of the price table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
    try_divide,
    when,
)

from marketloom.functions.dates import Period
from marketloom.operators.lookups import get_latest_bars, within


def table_summary(prices: DataFrame) -> DataFrame:
    """Return one row with the exact ticker count, row count and date range."""
    return prices.agg(
        count_distinct("ticker").alias("num_tickers"),
        count("*").alias("total_rows"),
        F.min("dt").alias("earliest_date"),
        F.max("dt").alias("latest_date"),
    )


def ticker_coverage(prices: DataFrame) -> DataFrame:
    """Return the latest date and bar count for each ticker."""
    return prices.groupBy("ticker").agg(
        F.max("dt").alias("latest_date"), count("*").alias("days")
    )


def freshest_tickers(prices: DataFrame, limit: int = 5) -> DataFrame:
    """Return coverage for the ``limit`` tickers with the most recent data."""
    return ticker_coverage(prices).orderBy(desc("latest_date"), "ticker").limit(limit)


def ticker_stats(prices: DataFrame) -> DataFrame:
    """Return the bar count, date range, mean close and price range for each ticker."""
    return prices.groupBy("ticker").agg(
        count("*").alias("num_days"),
        F.min("dt").alias("start_date"),
        F.max("dt").alias("end_date"),
        avg("close").alias("avg_close"),
        F.max("high").alias("max_high"),
        F.min("low").alias("min_low"),
    )


def period_volume(prices: DataFrame, period: Period) -> DataFrame:
    """Return each ticker's mean volume and bar count in the period. Null volumes count as days but not in the mean."""
    return (
        within(prices, period)
        .groupBy("ticker")
        .agg(avg("volume").alias("avg_volume"), count("*").alias("days"))
    )


def _price_extreme_aggregates() -> list[Column]:
    def latest_date_of_max(price: Column) -> Column:
        return F.max(when(price.isNotNull(), struct(price, "dt")))["dt"]

    return [
        F.max("high").alias("max_high"),
        latest_date_of_max(col("high")).alias("max_high_date"),
        F.min("low").alias("min_low"),
        latest_date_of_max(-col("low")).alias("min_low_date"),
    ]


def _price_change_aggregates() -> list[Column]:
    first_close = min_by("close", "dt")
    last_close = max_by("close", "dt")
    change = when(count("*") > 1, last_close - first_close)
    return [
        change.alias("price_change"),
        try_divide(100 * change, first_close).alias("change_percent"),
    ]


def price_extremes(prices: DataFrame) -> DataFrame:
    """Return each ticker's highest high and lowest low, with the latest date on which each occurred."""
    return prices.groupBy("ticker").agg(*_price_extreme_aggregates())


def period_change(prices: DataFrame) -> DataFrame:
    """Return each ticker's change from first to last close, which is null if it has only one bar."""
    return prices.groupBy("ticker").agg(
        min_by("close", "dt").alias("first_close"),
        max_by("close", "dt").alias("last_close"),
        *_price_change_aggregates(),
    )


def price_summary(prices: DataFrame, days: int = 10) -> DataFrame:
    """Summarize each ticker's latest ``days`` bars: date range, mean close, extremes, volume and price change."""
    return (
        get_latest_bars(prices, days)
        .groupBy("ticker")
        .agg(
            F.min("dt").alias("start_date"),
            F.max("dt").alias("end_date"),
            count("*").alias("trading_days"),
            avg("close").alias("avg_close"),
            *_price_extreme_aggregates(),
            coalesce(F.sum("volume"), lit(0)).alias("total_volume"),
            avg("volume").alias("avg_volume"),
            *_price_change_aggregates(),
        )
    )


def monthly_bars(prices: DataFrame) -> DataFrame:
    """Resample to one bar per ticker and calendar month, ignoring null prices."""

    def date_if_not_null(price_col: str) -> Column:
        return when(col(price_col).isNotNull(), col("dt"))

    return prices.groupBy("ticker", trunc("dt", "month").alias("month_start")).agg(
        min_by("open", date_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", date_if_not_null("close")).alias("close"),
        max_by("adj_close", date_if_not_null("adj_close")).alias("adj_close"),
        F.sum("volume").alias("volume"),
        count("*").alias("days"),
    )
