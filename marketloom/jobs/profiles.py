"""Jobs that maintain one company profile per ticker."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from marketloom.operators.profiles import (
    RESPONSE_ORDER,
    get_earliest_profiles,
    get_latest_profiles,
)
from marketloom.operators.universe import (
    PROFILE_FUNDS,
    build_profile_worklist,
    filter_responses_by_ticker,
    build_ticker_universe,
)
from marketloom.sources import storage
from marketloom.sources.catalog import PROFILES
from marketloom.sources.warehouse import Report, Warehouse


def write_profiles(responses: DataFrame, warehouse: Warehouse) -> None:
    """Upsert profiles. Only a newer, valid response overwrites an existing profile."""
    warehouse.table(PROFILES).upsert(
        get_latest_profiles(responses), newest_by=RESPONSE_ORDER
    )


def find_missing_profiles(listings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the listed tickers that have no stored profile."""
    return build_profile_worklist(
        build_ticker_universe(listings, PROFILE_FUNDS),
        warehouse.read(PROFILES, missing_ok=True),
    )


def refresh_profiles(
    listings: DataFrame, responses: DataFrame, warehouse: Warehouse
) -> Report:
    """Insert missing profiles for listed tickers and report each attempt as ``stored`` or ``failed``."""
    missing_tickers = find_missing_profiles(listings, warehouse)
    new_profiles = get_earliest_profiles(
        filter_responses_by_ticker(responses, missing_tickers)
    )
    has_profile = col("name").isNotNull()
    with storage.scratch_folder(warehouse.spark) as scratch_dir:
        fetch_results = storage.materialize(
            missing_tickers.join(new_profiles, "ticker", "left"), scratch_dir
        )
        warehouse.table(PROFILES).insert_if_absent(fetch_results.filter(has_profile))
        status = when(has_profile, "stored").otherwise("failed")
        return warehouse.write_report(
            "profile_fetch", fetch_results.select("ticker", status.alias("status"))
        )
