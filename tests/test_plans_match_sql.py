"""Check that each predefined query with a SQL equivalent returns the same rows and types as that SQL."""

import pytest

from marketloom.plans import (
    audits,
    companies,
    filings,
    fundamentals,
    loading,
    prices,
    research,
    screens,
    streams,
    universe,
)
from tests.comparison import assert_matches_sql

SQL_BY_TRANSFORM = {
    universe.ticker_universe: universe.TICKER_UNIVERSE_SQL,
    universe.file_freshness: universe.FILE_FRESHNESS_SQL,
    universe.price_worklist: universe.PRICE_WORKLIST_SQL,
    universe.worklist_counts: universe.WORKLIST_COUNTS_SQL,
    universe.profile_worklist: universe.PROFILE_WORKLIST_SQL,
    companies.resolve_cik: companies.RESOLVE_CIK_SQL,
    companies.decode_profile_payloads: companies.DECODE_PROFILE_PAYLOADS_SQL,
    companies.write_profiles: companies.WRITE_PROFILES_SQL,
    companies.refresh_profiles: companies.REFRESH_PROFILES_SQL,
    companies.security_master: companies.SECURITY_MASTER_SQL,
    companies.company_identity_groups: companies.COMPANY_IDENTITY_GROUPS_SQL,
    loading.decode_price_payloads: loading.DECODE_PRICE_PAYLOADS_SQL,
    loading.failing_tickers: loading.FAILING_TICKERS_SQL,
    loading.land_price_history: loading.LAND_PRICE_HISTORY_SQL,
    loading.load_report: loading.LOAD_REPORT_SQL,
    loading.conform_bars: loading.CONFORM_BARS_SQL,
    loading.load_price_table: loading.LOAD_PRICE_TABLE_SQL,
    loading.refresh_prices: loading.REFRESH_PRICES_SQL,
    audits.bar_quality_report: audits.BAR_QUALITY_REPORT_SQL,
    audits.load_change_audit: audits.LOAD_CHANGE_AUDIT_SQL,
    audits.bar_revisions: audits.BAR_REVISIONS_SQL,
    audits.key_violations: audits.KEY_VIOLATIONS_SQL,
    audits.offending_keys: audits.OFFENDING_KEYS_SQL,
    audits.orphan_keys: audits.ORPHAN_KEYS_SQL,
    prices.ticker_history: prices.TICKER_HISTORY_SQL,
    prices.ticker_tail: prices.TICKER_TAIL_SQL,
    prices.recent_prices: prices.RECENT_PRICES_SQL,
    prices.recent_prices_by_ticker: prices.RECENT_PRICES_BY_TICKER_SQL,
    prices.sql_over_views: prices.LATEST_AVERAGES_SQL,
    prices.partitioned_price_store: prices.PARTITIONED_PRICE_STORE_SQL,
    prices.table_summary: prices.TABLE_SUMMARY_SQL,
    prices.ticker_coverage: prices.TICKER_COVERAGE_SQL,
    prices.freshest_tickers: prices.FRESHEST_TICKERS_SQL,
    prices.ticker_stats: prices.TICKER_STATS_SQL,
    prices.period_volume: prices.PERIOD_VOLUME_SQL,
    prices.price_extremes: prices.PRICE_EXTREMES_SQL,
    prices.period_change: prices.PERIOD_CHANGE_SQL,
    prices.price_summary: prices.PRICE_SUMMARY_SQL,
    prices.monthly_bars: prices.MONTHLY_BARS_SQL,
    screens.price_change_screen: screens.PRICE_CHANGE_SCREEN_SQL,
    screens.adjusted_price_screen: screens.ADJUSTED_PRICE_SCREEN_SQL,
    screens.volume_surge_screen: screens.VOLUME_SURGE_SCREEN_SQL,
    screens.read_result_csv: screens.STRONG_GAINS_SQL,
    screens.price_screen_stats: screens.PRICE_SCREEN_STATS_SQL,
    screens.volume_screen_stats: screens.VOLUME_SCREEN_STATS_SQL,
    screens.top_movers: screens.TOP_MOVERS_SQL,
    screens.breakout_screen: screens.BREAKOUT_SCREEN_SQL,
    screens.daily_jump_history: screens.DAILY_JUMP_HISTORY_SQL,
    screens.weekly_volume_surges: screens.WEEKLY_VOLUME_SURGES_SQL,
    screens.screen_forward_returns: screens.SCREEN_FORWARD_RETURNS_SQL,
    research.moving_average: research.MOVING_AVERAGE_SQL,
    research.moving_average_crossings: research.MOVING_AVERAGE_CROSSINGS_SQL,
    research.exponential_moving_average: research.EXPONENTIAL_MOVING_AVERAGE_SQL,
    research.daily_features: research.DAILY_FEATURES_SQL,
    research.split_events: research.SPLIT_EVENTS_SQL,
    research.coverage_gaps: research.COVERAGE_GAPS_SQL,
    research.market_breadth: research.MARKET_BREADTH_SQL,
    research.market_beta: research.MARKET_BETA_SQL,
    research.industry_returns: research.INDUSTRY_RETURNS_SQL,
    research.peer_correlations: research.PEER_CORRELATIONS_SQL,
    filings.flatten_company_facts: filings.FLATTEN_COMPANY_FACTS_SQL,
    filings.skipped_company_facts: filings.SKIPPED_COMPANY_FACTS_SQL,
    filings.upsert_entities: filings.UPSERT_ENTITIES_SQL,
    filings.upsert_filings: filings.UPSERT_FILINGS_SQL,
    filings.insert_new_concepts: filings.INSERT_NEW_CONCEPTS_SQL,
    filings.insert_new_units: filings.INSERT_NEW_UNITS_SQL,
    filings.build_text_facts: filings.BUILD_TEXT_FACTS_SQL,
    filings.load_company_facts: filings.LOAD_COMPANY_FACTS_SQL,
    filings.refresh_fundamentals: filings.REFRESH_FUNDAMENTALS_SQL,
    fundamentals.quarterly_facts: fundamentals.QUARTERLY_FACTS_SQL,
    fundamentals.mart_quarterly: fundamentals.MART_QUARTERLY_SQL,
    fundamentals.metric_history: fundamentals.METRIC_HISTORY_SQL,
    fundamentals.peer_revenue: fundamentals.PEER_REVENUE_SQL,
    fundamentals.partitioned_fact_store: fundamentals.PARTITIONED_FACT_STORE_SQL,
    fundamentals.current_period_figures: fundamentals.CURRENT_PERIOD_FIGURES_SQL,
    fundamentals.trailing_twelve_months: fundamentals.TRAILING_TWELVE_MONTHS_SQL,
    fundamentals.revenue_growth: fundamentals.REVENUE_GROWTH_SQL,
    fundamentals.peer_revenue_ranks: fundamentals.PEER_REVENUE_RANKS_SQL,
    fundamentals.restated_facts: fundamentals.RESTATED_FACTS_SQL,
    fundamentals.prices_with_fundamentals: fundamentals.PRICES_WITH_FUNDAMENTALS_SQL,
    fundamentals.peer_valuation: fundamentals.PEER_VALUATION_SQL,
    fundamentals.filing_reaction: fundamentals.FILING_REACTION_SQL,
    streams.incremental_price_load: loading.LOAD_PRICE_TABLE_SQL,
    streams.stream_profiles: companies.WRITE_PROFILES_SQL,
    streams.stream_company_facts: filings.REFRESH_FUNDAMENTALS_SQL,
    streams.stream_price_responses: streams.PRICES_AFTER_RESPONSES_SQL,
    streams.stream_fetch_outcomes: streams.FETCH_OUTCOMES_SQL,
    streams.stream_latest_bars: streams.LATEST_BARS_SQL,
    streams.stream_volume_surges: streams.LANDED_VOLUME_SURGES_SQL,
    streams.stream_moving_average: streams.LANDED_MOVING_AVERAGE_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_TRANSFORM, ids=lambda query: query.__name__)
def test_matches_sql_on_sample_data(spark, sample_market, query):
    assert_matches_sql(
        query(spark, sample_market), SQL_BY_TRANSFORM[query], sample_market
    )


@pytest.mark.parametrize("query", SQL_BY_TRANSFORM, ids=lambda query: query.__name__)
def test_matches_sql_on_edge_cases(spark, odd_market, query):
    assert_matches_sql(query(spark, odd_market), SQL_BY_TRANSFORM[query], odd_market)


@pytest.mark.parametrize("query", SQL_BY_TRANSFORM, ids=lambda query: query.__name__)
def test_matches_sql_on_empty_tables(spark, empty_market, query):
    assert_matches_sql(
        query(spark, empty_market), SQL_BY_TRANSFORM[query], empty_market
    )
