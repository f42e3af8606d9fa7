"""Plans for CIK resolution, company profiles and ticker-to-company mappings."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.jobs import profiles as jobs
from marketloom.operators import companies, profiles
from marketloom.operators.universe import PROFILE_FUNDS
from marketloom.plans import sql_parts as sql
from marketloom.plans.universe import TICKER_UNIVERSE_SQL, ticker_universe
from marketloom.sources.catalog import (
    CIK_MAP,
    ENTITIES,
    LISTINGS,
    PROFILE_RESPONSES,
    PROFILES,
)
from marketloom.sources.warehouse import Warehouse


def resolve_cik(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker in the universe with its ten-digit CIK, or null if unmatched."""
    return companies.resolve_cik(
        ticker_universe(spark, folder), Warehouse(spark, folder).read(CIK_MAP)
    )


_PADDED_CIKS = """(
    SELECT upper(ticker) AS ticker, min(repeat('0', greatest(10 - length(digits), 0)) || digits) AS cik
    FROM (SELECT ticker, regexp_replace(cik, '[^0-9]', '', 'g') AS digits FROM cik_map)
    WHERE digits <> '' GROUP BY 1
)"""
RESOLVE_CIK_SQL = f"SELECT ticker, cik FROM ({TICKER_UNIVERSE_SQL}) LEFT JOIN {_PADDED_CIKS} USING (ticker)"


def decode_profile_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and parse valid profile responses into a history of company names and market caps."""
    responses = Warehouse(spark, folder).read(PROFILE_RESPONSES)
    return profiles.decode_profile_payloads(responses.dropDuplicates(["response_id"]))


DECODE_PROFILE_PAYLOADS_SQL = f"SELECT * FROM {sql.VALID_PROFILES}"


def write_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Write each ticker's latest valid profile and return the profile table."""
    source = Warehouse(spark, folder)
    warehouse = source.working_copy()
    jobs.write_profiles(source.read(PROFILE_RESPONSES), warehouse)
    return warehouse.read(PROFILES)


WRITE_PROFILES_SQL = f"""
    SELECT * EXCLUDE (response_id) FROM {sql.VALID_PROFILES}
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, response_id DESC) = 1
"""


def refresh_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the earliest valid profile for each listed ticker without one and return the profile table."""
    source = Warehouse(spark, folder)
    warehouse = source.working_copy()
    jobs.refresh_profiles(
        source.read(LISTINGS), source.read(PROFILE_RESPONSES), warehouse
    )
    return warehouse.read(PROFILES)


REFRESH_PROFILES_SQL = f"""
    SELECT * EXCLUDE (response_id) FROM {sql.VALID_PROFILES} JOIN {sql.universe(PROFILE_FUNDS)} USING (ticker)
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at, response_id) = 1
"""


def security_master(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ticker with its listing status, CIK, industry, profile and price coverage."""
    source = Warehouse(spark, folder)
    latest_profiles = profiles.get_latest_names_and_market_caps(
        source.read(PROFILE_RESPONSES)
    )
    universe = ticker_universe(spark, folder)
    return companies.security_master(
        universe,
        source.prices(),
        source.read(CIK_MAP),
        source.read(ENTITIES),
        latest_profiles,
    )


SECURITY_MASTER_SQL = f"""
    WITH universe AS ({TICKER_UNIVERSE_SQL}),
    coverage AS (SELECT ticker, max(dt) AS latest_date, count(*) AS bars FROM fact_price_daily GROUP BY 1)
    SELECT ticker, ticker IN (FROM universe) AS listed, cik, industry, name, market_cap, latest_date,
           coalesce(bars, 0) AS days
    FROM (FROM universe UNION SELECT ticker FROM coverage)
    LEFT JOIN coverage USING (ticker)
    LEFT JOIN {_PADDED_CIKS} USING (ticker)
    LEFT JOIN ({WRITE_PROFILES_SQL}) USING (ticker)
    LEFT JOIN (SELECT cik AS number, industry FROM dim_entity) ON number = TRY_CAST(cik AS BIGINT)
"""


def company_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group tickers into connected components linked by share classes, renames and ticker reuse."""
    source = Warehouse(spark, folder)
    return companies.company_identity_groups(
        source.read(CIK_MAP), source.read(ENTITIES)
    )


COMPANY_IDENTITY_GROUPS_SQL = """
    WITH RECURSIVE links AS (
        SELECT DISTINCT upper(ticker) AS ticker, ltrim(digits, '0') AS number
        FROM (SELECT ticker, regexp_replace(cik, '[^0-9]', '', 'g') AS digits FROM cik_map
              UNION ALL SELECT ticker, cik::VARCHAR FROM dim_entity)
        WHERE ticker <> '' AND digits <> ''
    ),
    reached(ticker, other) AS (
        SELECT ticker, ticker FROM links
        UNION
        SELECT reached.ticker, far.ticker
        FROM reached JOIN links near ON near.ticker = reached.other JOIN links far ON far.number = near.number
    )
    SELECT reached.ticker, min(other) AS group_ticker, count(DISTINCT other) AS num_tickers,
           count(DISTINCT number) AS num_companies
    FROM reached JOIN links ON links.ticker = other GROUP BY 1
"""
