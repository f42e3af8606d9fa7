"""Streaming jobs that process all available input, then return their output table.

Three of them produce the same final state as a batch query and share its SQL statement.
"""

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators.screens import VolumeChange
from marketloom.plans import sql_parts as sql
from marketloom.plans.loading import RESPONSE_BARS_SQL, RESPONSE_OUTCOMES_SQL
from marketloom.plans.standard import WEEK_TO_DATE
from marketloom.sources.catalog import (
    CIK_MAP,
    COMPANY_FACTS,
    MART,
    PRICE_RESPONSES,
    PRICES,
    PROFILE_RESPONSES,
    PROFILES,
    RAW_BARS,
)
from marketloom.sources.warehouse import Warehouse
from marketloom.streaming import companies, monitors, prices


def incremental_price_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landed files into the price table and return it. The result matches ``load_price_table``."""
    source = Warehouse(spark, folder)
    target = source.working_copy()
    prices.incremental_price_load(source.stream(RAW_BARS), target).awaitTermination()
    return target.table(PRICES).read()


def stream_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Stream responses into the profile table and return it. The result matches ``write_profiles``."""
    source = Warehouse(spark, folder)
    target = source.working_copy()
    companies.stream_profiles(
        source.stream(PROFILE_RESPONSES), target
    ).awaitTermination()
    return target.table(PROFILES).read()


def stream_company_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream documents into the star schema and return the mart. The result matches ``refresh_fundamentals``."""
    source = Warehouse(spark, folder)
    target = source.working_copy()
    companies.stream_company_facts(
        source.stream(COMPANY_FACTS), source.read(CIK_MAP), target
    ).awaitTermination()
    return target.table(MART).read()


def stream_price_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Stream vendor responses directly into the price table and return it."""
    source = Warehouse(spark, folder)
    target = source.working_copy()
    prices.stream_price_responses(
        source.stream(PRICE_RESPONSES), target
    ).awaitTermination()
    return target.table(PRICES).read()


_ACCEPTED_RESPONSE_BARS = f"""(
    FROM ({RESPONSE_BARS_SQL})
    QUALIFY bool_and(dt IS NOT NULL) OVER (PARTITION BY response_id) AND dt >= '2000-01-01'
)"""
PRICES_AFTER_RESPONSES_SQL = sql.upsert(
    sql.deduplicate_bars(_ACCEPTED_RESPONSE_BARS), "fact_price_daily", "ticker, dt"
)


def stream_fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count completed and failed price requests per hour."""
    source = Warehouse(spark, folder)
    target = source.working_copy()
    monitors.stream_fetch_outcomes(
        source.stream(PRICE_RESPONSES), target
    ).awaitTermination()
    return target.table(monitors.FETCH_OUTCOMES).read()


FETCH_OUTCOMES_SQL = f"""
    SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, outcome, count(*) AS responses,
           sum(if(outcome = 'ok', len(bars), 0))::BIGINT AS bars
    FROM ({RESPONSE_OUTCOMES_SQL}) GROUP BY 1, 2
"""


def stream_latest_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landed bars and return the latest bar for each ticker."""
    source = Warehouse(spark, folder)
    target = source.working_copy()
    monitors.stream_latest_bars(source.stream(RAW_BARS), target).awaitTermination()
    return target.table(monitors.LATEST_BARS).read()


LATEST_BARS_SQL = f"SELECT * FROM {sql.DEDUPLICATED_BARS} QUALIFY dt = max(dt) OVER (PARTITION BY ticker)"


def stream_volume_surges(
    spark: SparkSession,
    folder: str,
    change: VolumeChange = WEEK_TO_DATE,
    threshold: float = 2.0,
) -> DataFrame:
    """Stream landed bars and return the tickers that pass the volume screen after all corrections are applied."""
    source = Warehouse(spark, folder)
    target = source.working_copy()
    monitors.stream_volume_ratios(
        source.stream(RAW_BARS), target, change
    ).awaitTermination()
    return monitors.current_volume_surges(target, change, threshold)


LANDED_VOLUME_SURGES_SQL = f"""
    WITH bars AS {sql.DEDUPLICATED_BARS}
    SELECT * EXCLUDE (days_xy, days_zw)
    FROM {sql.volume_ratios("bars", ("2025-11-17", "2025-11-18"), ("2025-11-10", "2025-11-14"))}
    WHERE actual_ratio >= 2
"""


def stream_moving_average(
    spark: SparkSession, folder: str, span: int = 20
) -> DataFrame:
    """Stream landed bars and return their moving averages after all corrections are applied."""
    source = Warehouse(spark, folder)
    target = source.working_copy()
    monitors.stream_moving_average(
        source.stream(RAW_BARS), target, span=span
    ).awaitTermination()
    return target.table(monitors.moving_average_table(span)).read()


LANDED_MOVING_AVERAGE_SQL = sql.moving_averages(sql.DEDUPLICATED_BARS)
