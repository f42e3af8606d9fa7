"""Queries for the ticker universe and the daily fetch worklists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.dates import Day
from marketloom.operators import universe
from marketloom.operators.profiles import decode_profile_payloads
from marketloom.operators.universe import PRICE_FUNDS, PROFILE_FUNDS
from marketloom.plans import sql_parts as sql
from marketloom.plans.standard import RUN_DAY
from marketloom.sources.catalog import LISTINGS, PROFILE_RESPONSES, RAW_BARS
from marketloom.sources.warehouse import Warehouse


def ticker_universe(
    spark: SparkSession, folder: str, funds: Sequence[str] = PRICE_FUNDS
) -> DataFrame:
    """Combine all symbol lists and ``funds`` into a normalized, deduplicated set of tickers."""
    return universe.build_ticker_universe(
        Warehouse(spark, folder).read(LISTINGS), funds
    )


TICKER_UNIVERSE_SQL = f"SELECT ticker FROM {sql.universe(PRICE_FUNDS)}"


def file_freshness(
    spark: SparkSession, folder: str, run_day: Day = RUN_DAY
) -> DataFrame:
    """For each ticker with landed files, flag whether the latest one landed on or after ``run_day``."""
    return universe.file_freshness(Warehouse(spark, folder).read(RAW_BARS), run_day)


FILE_FRESHNESS_SQL = f"""
    SELECT ticker, max(landed_at) AS last_landed_at, max(landed_at) >= TIMESTAMPTZ '2025-11-18 00:00:00+00' AS fresh
    FROM {sql.FILE_BARS} GROUP BY ticker
"""


def price_worklist(
    spark: SparkSession, folder: str, run_day: Day = RUN_DAY
) -> DataFrame:
    """Return the tickers that need a price fetch on ``run_day``, with the reason (new or stale)."""
    return universe.build_price_worklist(
        ticker_universe(spark, folder), file_freshness(spark, folder, run_day)
    )


PRICE_WORKLIST_SQL = f"""
    SELECT ticker, if(fresh IS NULL, 'new', 'stale') AS reason
    FROM ({TICKER_UNIVERSE_SQL}) LEFT JOIN ({FILE_FRESHNESS_SQL}) USING (ticker)
    WHERE fresh IS NOT TRUE
"""


def worklist_counts(
    spark: SparkSession, folder: str, run_day: Day = RUN_DAY
) -> DataFrame:
    """Count the tickers that are listed, fresh, stale and due for a fetch."""
    return universe.worklist_counts(
        ticker_universe(spark, folder), file_freshness(spark, folder, run_day)
    )


WORKLIST_COUNTS_SQL = f"""
    SELECT (SELECT count(*) FROM ({TICKER_UNIVERSE_SQL})) AS universe_count,
           (SELECT count(*) FROM ({FILE_FRESHNESS_SQL}) WHERE fresh) AS fresh_count,
           (SELECT count(*) FROM ({FILE_FRESHNESS_SQL}) WHERE NOT fresh) AS stale_count,
           (SELECT count(*) FROM ({PRICE_WORKLIST_SQL})) AS fetch_count
"""


def profile_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tickers that have never had a valid profile response."""
    profiles = decode_profile_payloads(Warehouse(spark, folder).read(PROFILE_RESPONSES))
    return universe.build_profile_worklist(
        ticker_universe(spark, folder, PROFILE_FUNDS), profiles
    )


PROFILE_WORKLIST_SQL = f"""
    SELECT ticker FROM {sql.universe(PROFILE_FUNDS)} EXCEPT SELECT ticker FROM {sql.VALID_PROFILES}
"""
