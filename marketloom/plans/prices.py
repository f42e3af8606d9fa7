"""Plans for lookups and summaries on the price table."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.dates import Period
from marketloom.operators import lookups, summaries
from marketloom.plans import sql_parts as sql
from marketloom.plans.standard import RECENT_WEEKS, TICKER, YEAR_TO_JUNE
from marketloom.sources.catalog import PRICES
from marketloom.sources.exports import export_if_requested
from marketloom.sources.views import run_sql
from marketloom.sources.warehouse import Warehouse

# Example ad hoc Spark SQL query: a ticker's latest bars with their 20-bar moving average.
LATEST_AVERAGES_STATEMENT = """
    SELECT ticker, dt, close, avg(close) OVER last_20_bars AS ma_20
    FROM fact_price_daily
    WHERE ticker = :ticker
    WINDOW last_20_bars AS (PARTITION BY ticker ORDER BY dt ROWS 19 PRECEDING)
    ORDER BY dt DESC LIMIT :bars
"""


def ticker_history(spark: SparkSession, folder: str, ticker: str = TICKER) -> DataFrame:
    """Return all bars for a ticker, oldest first."""
    return lookups.get_ticker_history(Warehouse(spark, folder).prices(), ticker)


TICKER_HISTORY_SQL = "SELECT * FROM fact_price_daily WHERE ticker = 'ZQVX' ORDER BY dt"


def ticker_tail(
    spark: SparkSession, folder: str, ticker: str = TICKER, days: int = 10
) -> DataFrame:
    """Return a ticker's latest rows as stored, for spot-checking the table after a load."""
    return lookups.get_ticker_tail(Warehouse(spark, folder).prices(), ticker, days)


TICKER_TAIL_SQL = f"SELECT * FROM ({TICKER_HISTORY_SQL}) ORDER BY dt DESC LIMIT 10"


def recent_prices(
    spark: SparkSession,
    folder: str,
    ticker: str = TICKER,
    days: int = 10,
    export_to: str | None = None,
) -> DataFrame:
    """Return the latest bars for a ticker (case-insensitive), newest first, and optionally export them."""
    return export_if_requested(
        lookups.recent_prices(Warehouse(spark, folder).prices(), ticker, days),
        export_to,
    )


RECENT_PRICES_SQL = (
    f"SELECT * RENAME (dt AS date) FROM ({TICKER_TAIL_SQL}) ORDER BY dt DESC"
)


def recent_prices_by_ticker(
    spark: SparkSession, folder: str, days: int = 10
) -> DataFrame:
    """Return the latest bars for each ticker."""
    return lookups.recent_prices_by_ticker(Warehouse(spark, folder).prices(), days)


_LATEST_BARS = "(FROM fact_price_daily QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY dt DESC) <= 10)"
RECENT_PRICES_BY_TICKER_SQL = f"SELECT * RENAME (dt AS date) FROM {_LATEST_BARS}"


def sql_over_views(
    spark: SparkSession,
    folder: str,
    statement: str = LATEST_AVERAGES_STATEMENT,
    **parameters: Any,
) -> DataFrame:
    """Run SQL with named parameters against the warehouse tables. Defaults to a ticker's latest moving averages."""
    return run_sql(
        Warehouse(spark, folder),
        statement,
        {"ticker": TICKER, "bars": 100} | parameters,
    )


LATEST_AVERAGES_SQL = f"""
    SELECT * FROM ({sql.moving_averages("fact_price_daily")}) WHERE ticker = 'ZQVX' ORDER BY dt DESC LIMIT 100
"""


def partitioned_price_store(
    spark: SparkSession, folder: str, period: Period = YEAR_TO_JUNE
) -> DataFrame:
    """Write the price table partitioned by year and read a period back using partition pruning."""
    warehouse = Warehouse(spark, folder).working_copy()
    warehouse.table(PRICES).create()
    return lookups.within(warehouse.prices(), period).drop("bucket")


PARTITIONED_PRICE_STORE_SQL = """
    SELECT *, year(dt)::INT AS year FROM fact_price_daily WHERE dt BETWEEN '2024-07-01' AND '2025-06-30'
"""


def table_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ticker count, row count and date range of the price table."""
    return summaries.table_summary(Warehouse(spark, folder).prices())


TABLE_SUMMARY_SQL = """
    SELECT count(*) AS num_tickers, coalesce(sum(bars), 0)::BIGINT AS total_rows,
           min(oldest) AS earliest_date, max(newest) AS latest_date
    FROM (SELECT count(*) AS bars, min(dt) AS oldest, max(dt) AS newest FROM fact_price_daily GROUP BY ticker)
"""


def ticker_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest date and bar count for each ticker."""
    return summaries.ticker_coverage(Warehouse(spark, folder).prices())


TICKER_COVERAGE_SQL = "SELECT ticker, max(dt) AS latest_date, count(*) AS days FROM fact_price_daily GROUP BY 1"


def freshest_tickers(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Return the tickers with the most recent data."""
    return summaries.freshest_tickers(Warehouse(spark, folder).prices(), count)


FRESHEST_TICKERS_SQL = (
    f"{TICKER_COVERAGE_SQL} ORDER BY latest_date DESC, ticker LIMIT 5"
)


def ticker_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics over each ticker's full history."""
    return summaries.ticker_stats(Warehouse(spark, folder).prices())


_DATE_RANGE_AGGREGATES = "min(dt) AS start_date, max(dt) AS end_date"
TICKER_STATS_SQL = f"""
    SELECT ticker, count(*) AS num_days, {_DATE_RANGE_AGGREGATES}, avg(close) AS avg_close, max(high) AS max_high, min(low) AS min_low
    FROM fact_price_daily GROUP BY 1
"""


def period_volume(
    spark: SparkSession, folder: str, period: Period = RECENT_WEEKS
) -> DataFrame:
    """Compute each ticker's average volume and number of trading days in the given period."""
    return summaries.period_volume(Warehouse(spark, folder).prices(), period)


PERIOD_VOLUME_SQL = """
    SELECT ticker, avg(volume) AS avg_volume, count(*) AS days
    FROM fact_price_daily WHERE dt BETWEEN '2025-10-10' AND '2025-11-17' GROUP BY 1
"""


def price_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's all-time high and low, with their dates."""
    return summaries.price_extremes(Warehouse(spark, folder).prices())


_PRICE_EXTREME_AGGREGATES = """
    max(high) AS max_high, first(dt ORDER BY high DESC, dt DESC) FILTER (high IS NOT NULL) AS max_high_date,
    min(low) AS min_low, first(dt ORDER BY low, dt DESC) FILTER (low IS NOT NULL) AS min_low_date
"""
PRICE_EXTREMES_SQL = (
    f"SELECT ticker, {_PRICE_EXTREME_AGGREGATES} FROM fact_price_daily GROUP BY 1"
)


def period_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's price change between its first and last stored bars."""
    return summaries.period_change(Warehouse(spark, folder).prices())


_PRICE_CHANGE_AGGREGATES = """
    if(count(*) > 1, last(close ORDER BY dt) - first(close ORDER BY dt), NULL) AS price_change,
    100 * price_change / nullif(first(close ORDER BY dt), 0) AS change_percent
"""
PERIOD_CHANGE_SQL = f"""
    SELECT ticker, first(close ORDER BY dt) AS first_close, last(close ORDER BY dt) AS last_close, {_PRICE_CHANGE_AGGREGATES}
    FROM fact_price_daily GROUP BY 1
"""


def price_summary(spark: SparkSession, folder: str, days: int = 10) -> DataFrame:
    """Summarize price and volume over each ticker's latest bars."""
    return summaries.price_summary(Warehouse(spark, folder).prices(), days)


PRICE_SUMMARY_SQL = f"""
    SELECT ticker, {_DATE_RANGE_AGGREGATES}, count(*) AS trading_days, avg(close) AS avg_close, {_PRICE_EXTREME_AGGREGATES},
           coalesce(sum(volume), 0)::BIGINT AS total_volume, avg(volume) AS avg_volume, {_PRICE_CHANGE_AGGREGATES}
    FROM {_LATEST_BARS} GROUP BY 1
"""


def monthly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily bars by ticker and calendar month."""
    return summaries.monthly_bars(Warehouse(spark, folder).prices())


MONTHLY_BARS_SQL = """
    SELECT ticker, date_trunc('month', dt)::DATE AS month_start,
           first(open ORDER BY dt) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
           last(close ORDER BY dt) FILTER (close IS NOT NULL) AS close,
           last(adj_close ORDER BY dt) FILTER (adj_close IS NOT NULL) AS adj_close,
           sum(volume)::BIGINT AS volume, count(*) AS days
    FROM fact_price_daily GROUP BY 1, 2
"""
