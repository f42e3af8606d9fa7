"""Test batch jobs across multiple runs against the same warehouse."""

import json
from pathlib import Path

import pytest
from pyspark import TaskContext

from marketloom import Warehouse
from marketloom.jobs import fundamentals, prices, profiles
from marketloom.operators.documents import flatten_documents
from marketloom.plans import filings, loading
from marketloom.sources import catalog
from marketloom.sources.catalog import (
    CIK_MAP,
    COMPANY_FACTS,
    LISTINGS,
    PRICE_RESPONSES,
    PRICES,
    RAW_BARS,
)
from tests.builders import (
    timestamp_at,
    company,
    document,
    fact,
    frame,
    raw_bar,
    response,
)
from tests.comparison import assert_matches_sql, assert_rows_equal


def list_table_files(warehouse, specs):
    return {
        path
        for spec in specs
        for path in Path(warehouse.path(spec)).rglob("part-*.parquet")
    }


def vendor_bar(close, date="2025-11-17", **extra_fields):
    return {"date": date, "close": close, **extra_fields}


def test_price_refresh_runs_in_stages_and_is_idempotent(spark, odd_market):
    source = Warehouse(spark, odd_market, buckets=3)
    warehouse = source.working_copy()
    warehouse.create_tables([PRICES])
    args = [
        *map(source.read, (LISTINGS, PRICE_RESPONSES, RAW_BARS)),
        warehouse,
        "2025-11-18",
    ]

    fetch_result = prices.refresh_prices(*args, load=False)
    assert fetch_result.fetched.totals == {"landed": 3, "no_data": 9}
    assert_matches_sql(warehouse.read(PRICES), "FROM fact_price_daily", odd_market)

    load_result = prices.refresh_prices(*args, fetch=False)
    assert load_result.loaded.totals["rejected"] == 8
    assert load_result.status.summary.total_rows == warehouse.read(PRICES).count()
    assert len(load_result.status.freshest) == 5
    assert_matches_sql(warehouse.read(PRICES), loading.REFRESH_PRICES_SQL, odd_market)

    files_before = list_table_files(warehouse, [PRICES, catalog.PRICE_HISTORIES])
    assert prices.refresh_prices(*args).fetched.totals == {"no_data": 9}
    assert (
        list_table_files(warehouse, [PRICES, catalog.PRICE_HISTORIES]) == files_before
    )


def test_task_retries_do_not_drop_or_duplicate_rows(spark, odd_market):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made up for the test")

    source = Warehouse(spark, odd_market, buckets=3)
    warehouse = source.working_copy()
    warehouse.create_tables([PRICES])
    report = prices.load_price_table(
        source.read(RAW_BARS).mapInArrow(fail_first_attempt, RAW_BARS.schema), warehouse
    )
    assert_matches_sql(report.rows, loading.LOAD_REPORT_SQL, odd_market)
    assert_matches_sql(warehouse.read(PRICES), loading.LOAD_PRICE_TABLE_SQL, odd_market)


def test_price_refresh_loads_file_landed_after_fetched_history(spark, warehouse):
    listings_df = frame(spark, LISTINGS, [("list.txt", "a")])
    responses_df = frame(
        spark,
        PRICE_RESPONSES,
        [response(1, "a", [vendor_bar(2), vendor_bar(2, "2025-11-14")], hours=-9)],
    )
    raw_bars = [
        raw_bar("a.parquet", -5, "2025-11-13"),
        raw_bar("a.parquet", 30, "2025-11-17", 3.0),
    ]
    prices.refresh_prices(
        listings_df,
        responses_df,
        frame(spark, RAW_BARS, raw_bars[:1]),
        warehouse,
        "2025-11-18",
    )
    prices.refresh_prices(
        listings_df,
        responses_df,
        frame(spark, RAW_BARS, raw_bars),
        warehouse,
        "2025-11-19",
    )
    assert_rows_equal(
        warehouse.read(PRICES).orderBy("dt").select("close"),
        [(2.0,), (3.0,)],
        ordered=True,
    )


def test_fetch_failure_aborts_price_refresh(spark, warehouse):
    Path(warehouse.path(catalog.PRICE_HISTORIES), "unrelated").mkdir(parents=True)
    inputs = [frame(spark, LISTINGS, []), frame(spark, PRICE_RESPONSES, [])]
    with pytest.raises(ValueError):
        prices.refresh_prices(
            *inputs, frame(spark, RAW_BARS, []), warehouse, "2025-11-18"
        )
    assert not warehouse.has(PRICES)


def test_landing_overwrites_ticker_history_and_preserves_unknown_fields(
    spark, warehouse
):
    first_batch = [
        response(1, "a", [vendor_bar(1), vendor_bar(2)]),
        response(2, "b", [vendor_bar(3, split={"to": 2})]),
    ]
    second_batch = [
        response(3, "A", [vendor_bar(4), vendor_bar(5, "2019-12-31")]),
        response(4, "b", []),
    ]
    second_batch.append(response(5, "a", [vendor_bar(6)], hours=2))
    prices.land_price_history(frame(spark, PRICE_RESPONSES, first_batch), warehouse)
    report = prices.land_price_history(
        frame(spark, PRICE_RESPONSES, second_batch), warehouse, start="2020-01-01"
    )
    assert_rows_equal(
        report.rows, [("A", 1, timestamp_at(3), "landed"), ("B", 0, None, "no_data")]
    )
    stored_df = warehouse.read(catalog.PRICE_HISTORIES).select(
        "ticker", "close", "other_fields"
    )
    assert_rows_equal(stored_df, [("A", 4.0, None), ("B", 3.0, '{"split":{"to":2}}')])


def test_profile_refresh_processes_only_missing_tickers(spark, warehouse):
    listings_df = frame(spark, LISTINGS, [("list.txt", "a"), ("list.txt", "b")])
    first_batch = [response(5, "a", {"name": "Kept"}), response(6, "b", {})]
    second_batch = [
        response(1, "a", {"name": "Ignored"}),
        response(7, "b", {"name": "Found"}),
    ]
    run_totals = [
        profiles.refresh_profiles(
            listings_df, frame(spark, catalog.PROFILE_RESPONSES, batch), warehouse
        ).totals
        for batch in (first_batch, second_batch, second_batch)
    ]
    assert run_totals == [
        {"stored": 1, "failed": 9},
        {"stored": 1, "failed": 8},
        {"failed": 8},
    ]
    assert_rows_equal(
        warehouse.read(catalog.PROFILES).select("ticker", "name"),
        [("A", "Kept"), ("B", "Found")],
    )


def test_fundamentals_refresh_reports_quality_issues_and_is_idempotent(
    spark, odd_market
):
    source = Warehouse(spark, odd_market, buckets=3)
    warehouse = source.working_copy()
    warehouse.create_tables(catalog.STAR_SCHEMA)
    args = source.read(COMPANY_FACTS), source.read(CIK_MAP), warehouse

    result = fundamentals.refresh_fundamentals(*args)
    assert result.skipped.totals == {
        "malformed_document": 4,
        "document_without_cik": 8,
        "fact_without_accn": 4,
        "fact_without_end": 1,
        "fact_without_value": 2,
    }
    assert result.breaches.totals.keys() == {"null_key", "repeated_key", "orphan"}
    assert_matches_sql(
        spark.table("mart_quarterly"), filings.REFRESH_FUNDAMENTALS_SQL, odd_market
    )

    output_specs = [*catalog.STAR_SCHEMA, catalog.FILING_ARCHIVE, catalog.MART]
    files_before = list_table_files(warehouse, output_specs)
    fundamentals.refresh_fundamentals(*args)
    assert list_table_files(warehouse, output_specs) == files_before
    assert_matches_sql(
        spark.table("mart_quarterly"), filings.REFRESH_FUNDAMENTALS_SQL, odd_market
    )


def test_facts_with_different_start_or_unit_are_not_deduplicated(spark, warehouse):
    body = company(
        1, Revenues=[fact(), fact(start="2025-01-01"), fact(start="2025-04-01")]
    )
    body["facts"]["us-gaap"]["Revenues"]["units"]["EUR"] = [fact()]
    fundamentals.upsert_numeric_facts(
        flatten_documents(frame(spark, COMPANY_FACTS, [document(1, body)])), warehouse
    )
    assert (
        warehouse.read(catalog.NUMERIC_FACTS).dropna(subset=["created_at"]).count() == 4
    )


def test_filing_upsert_uses_first_fact_of_latest_document(spark, warehouse):
    periods_by_document = {(1, 5): ["Q1"], (2, 5): ["Q3", "Q2"], (3, 0): ["FY"]}
    documents = [
        document(doc_id, company(1, Revenues=[fact(fp=fp) for fp in periods]), hours)
        for (doc_id, hours), periods in periods_by_document.items()
    ]
    fundamentals.upsert_filings(
        flatten_documents(frame(spark, COMPANY_FACTS, documents)), warehouse
    )
    assert_rows_equal(warehouse.read(catalog.FILINGS).select("fp"), [("Q3",)])


def test_archive_round_trips_all_raw_facts(spark, warehouse):
    entries = [
        fact(filed="2025-08-01", note={"é": [1, None]}),
        fact(filed="2024-02-01"),
        fact(filed="2023-02-30"),
    ]
    entries += [
        fact("B-2", 'See "Note 1"\n'),
        fact("B-2", 'See "Note 1"\n'),
        fact(None, 1.25),
        7,
        None,
    ]
    documents_df = frame(
        spark, COMPANY_FACTS, [document(1, company(9, Revenues=entries))] * 2
    )
    fundamentals.archive_raw_filings(flatten_documents(documents_df), warehouse)

    archive_df = warehouse.read(catalog.FILING_ARCHIVE)
    assert_rows_equal(
        archive_df.drop("facts_json"),
        [(1, 9, 2024, "A-1", 3), (1, 9, None, "B-2", 2), (1, 9, None, None, 3)],
    )
    archived_entries = [
        entry for row in archive_df.collect() for entry in json.loads(row.facts_json)
    ]
    location = {"ns": "us-gaap", "concept": "Revenues", "unit_key": "USD"}
    expected = [
        {"place": location | {"position": position}, "fact": entry}
        for position, entry in enumerate(entries)
    ]
    assert (
        sorted(archived_entries, key=lambda entry: entry["place"]["position"])
        == expected
    )
    assert any(Path(warehouse.path(catalog.FILING_ARCHIVE)).glob("*/year=2024"))


def test_sample_market_archive_is_complete(spark, sample_market):
    expected_sql = f"""
        SELECT doc_id, cik, year(min(filed_date))::INT AS year, accn, count(*) AS fact_count, count(*)::INT AS entries
        FROM ({filings.FLATTEN_COMPANY_FACTS_SQL}) GROUP BY ALL
    """
    archive_df = filings.archive_raw_filings(spark, sample_market)
    result_df = archive_df.selectExpr(
        "* EXCEPT (facts_json)", "json_array_length(facts_json) AS entries"
    )
    assert_matches_sql(result_df, expected_sql, sample_market)


def test_stale_response_is_reported_with_original_fetch_time(spark, warehouse):
    responses_df = frame(
        spark,
        PRICE_RESPONSES,
        [response(1, "spy", [{"date": "2025-11-14"}], hours=-30)],
    )
    listings_df = frame(spark, LISTINGS, [])
    raw_bars_df = frame(spark, RAW_BARS, [])
    result = prices.refresh_prices(
        listings_df, responses_df, raw_bars_df, warehouse, "2025-11-20", load=False
    )
    assert_rows_equal(
        result.fetched.rows.filter("status = 'landed'").select("ticker", "fetched_at"),
        [("SPY", timestamp_at(-30))],
    )
