"""Check that each stream's final state matches its SQL regardless of input order, batching and replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc, lit

from marketloom import Period, Warehouse
from marketloom.functions.keys import concept_id
from marketloom.operators.documents import can_parse_in_place
from marketloom.operators.screens import VolumeChange
from marketloom.plans import companies as company_plans
from marketloom.plans import filings, loading, streams
from marketloom.plans.standard import WEEK_TO_DATE
from marketloom.sources import catalog, storage
from marketloom.sources.catalog import (
    COMPANY_FACTS,
    PRICE_RESPONSES,
    PRICES,
    PROFILE_RESPONSES,
    RAW_BARS,
)
from marketloom.sources.tables import ParquetTable
from marketloom.streaming import companies, monitors, prices, runner
from tests import odd_rows
from tests.builders import (
    arrow_table,
    company,
    document,
    fact,
    frame,
    raw_bar,
    response,
)
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.test_physical_plans import get_physical_plan


class LandingDirectory:
    """A streaming source directory that receives one Parquet file per input batch."""

    def __init__(self, spark, root, feed):
        self.source = Warehouse(spark, str(root / "inbox"))
        self.feed = feed
        self.folder = Path(self.source.path(feed))
        self.folder.mkdir(parents=True)

    def deliver(self, rows):
        temp_file = self.folder / ".unfinished"
        pq.write_table(arrow_table(self.feed, rows), temp_file)
        temp_file.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")
        return self.source.stream(self.feed, files_per_batch=1)


def make_shuffled_batches(feed, num_batches=2):
    """Randomly split a feed's edge-case rows into batches, keeping raw bars from the same file together."""
    batches = [[] for _ in range(num_batches)]
    rng = random.Random(3)
    batch_by_key = {}
    (rows,) = [rows for spec, rows in odd_rows.build_tables() if spec is feed]
    for i, row in enumerate(rows):
        group_key = (row["file_name"], row["landed_at"]) if feed is RAW_BARS else i
        batch_by_key.setdefault(group_key, rng.choice(batches)).append(row)
    return batches


def delete_last_checkpoint_commit(warehouse):
    """Simulate a crash after a batch is merged but before it is committed to the checkpoint."""
    (commits_dir,) = Path(warehouse.root).glob("checkpoints/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def volume_ratios(stream, warehouse):
    return monitors.stream_volume_ratios(stream, warehouse, WEEK_TO_DATE)


CASES = [
    (prices.incremental_price_load, RAW_BARS, PRICES, loading.LOAD_PRICE_TABLE_SQL),
    (
        prices.stream_price_responses,
        PRICE_RESPONSES,
        PRICES,
        streams.PRICES_AFTER_RESPONSES_SQL,
    ),
    (
        companies.stream_profiles,
        PROFILE_RESPONSES,
        catalog.PROFILES,
        company_plans.WRITE_PROFILES_SQL,
    ),
    (
        companies.stream_company_facts,
        COMPANY_FACTS,
        catalog.MART,
        filings.REFRESH_FUNDAMENTALS_SQL,
    ),
    (
        monitors.stream_fetch_outcomes,
        PRICE_RESPONSES,
        monitors.FETCH_OUTCOMES,
        streams.FETCH_OUTCOMES_SQL,
    ),
    (
        monitors.stream_latest_bars,
        RAW_BARS,
        monitors.LATEST_BARS,
        streams.LATEST_BARS_SQL,
    ),
    (
        monitors.stream_moving_average,
        RAW_BARS,
        monitors.moving_average_table(),
        streams.LANDED_MOVING_AVERAGE_SQL,
    ),
    (volume_ratios, RAW_BARS, None, streams.LANDED_VOLUME_SURGES_SQL),
]


@pytest.mark.parametrize(
    ("job", "feed", "table", "statement"),
    CASES,
    ids=[case[0].__name__ for case in CASES],
)
def test_matches_sql_after_reordering_restarts_and_replays(
    spark, tmp_path, odd_market, job, feed, table, statement
):
    source = Warehouse(spark, odd_market)
    landing = LandingDirectory(spark, tmp_path, feed)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), seed=source, buckets=3)
    static_dfs = [source.read(catalog.CIK_MAP)] if feed is COMPANY_FACTS else []
    first_batch, second_batch = make_shuffled_batches(feed)

    job(landing.deliver(first_batch), *static_dfs, warehouse).awaitTermination()
    job(landing.deliver(second_batch), *static_dfs, warehouse).awaitTermination()
    delete_last_checkpoint_commit(warehouse)
    job(landing.deliver(first_batch), *static_dfs, warehouse).awaitTermination()

    result = (
        warehouse.read(table)
        if table
        else monitors.current_volume_surges(warehouse, WEEK_TO_DATE, 2.0)
    )
    assert_matches_sql(result, statement, odd_market)


def test_each_run_processes_and_reports_only_new_files(spark, tmp_path, warehouse):
    landing = LandingDirectory(spark, tmp_path, RAW_BARS)
    batches = [
        [raw_bar("a.parquet", 5, "2001-03-01", 2.0)],
        [raw_bar("a.parquet", 1, "2001-03-01", 1.0), raw_bar("b.parquet", 1, "never")],
    ]
    for rows in batches:
        prices.incremental_price_load(
            landing.deliver(rows), warehouse
        ).awaitTermination()
    delete_last_checkpoint_commit(warehouse)
    prices.incremental_price_load(landing.deliver([]), warehouse).awaitTermination()

    assert_rows_equal(warehouse.read(PRICES).select("ticker", "close"), [("A", 2.0)])
    expected = [
        ("price_files-0", "A", "loaded"),
        ("price_files-1", "A", "loaded"),
        ("price_files-1", "B", "rejected"),
    ]
    assert_rows_equal(
        warehouse.read_report("price_files").select("run", "ticker", "status"), expected
    )


def test_late_file_does_not_overwrite_newer_unchanged_value(spark, tmp_path, warehouse):
    landing = LandingDirectory(spark, tmp_path, RAW_BARS)
    for hours, close in [(1, 5.0), (3, 5.0), (2, 9.0)]:
        stream = landing.deliver([raw_bar("a.parquet", hours, "2025-11-17", close)])
        prices.incremental_price_load(stream, warehouse).awaitTermination()
    assert_rows_equal(warehouse.read(PRICES).select("close"), [(5.0,)])


def test_correction_retracts_volume_surge_in_running_stream(spark, tmp_path, warehouse):
    landing = LandingDirectory(spark, tmp_path, RAW_BARS)
    change = VolumeChange(Period.of("2025-11-17"), Period.of("2025-11-14"))
    surge_bars = [
        raw_bar("a.parquet", 1, "2025-11-14"),
        raw_bar("a.parquet", 1, "2025-11-17", volume=300),
    ]
    query = monitors.stream_volume_ratios(
        landing.deliver(surge_bars), warehouse, change, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert_rows_equal(
            monitors.current_volume_surges(warehouse, change, 2.0),
            [("A", 300.0, 100.0, 3.0)],
        )
        landing.deliver([raw_bar("a.parquet", 2, "2025-11-17", volume=None)])
        query.processAllAvailable()
        assert_rows_equal(monitors.current_volume_surges(warehouse, change, 2.0), [])
    finally:
        query.stop()


def test_updating_filing_moves_its_facts_to_new_mart_row(spark, tmp_path, warehouse):
    landing = LandingDirectory(spark, tmp_path, COMPANY_FACTS)
    cik_map = frame(spark, catalog.CIK_MAP, [("b", "2")])
    bodies = [
        company(1, Revenues=[fact(val=9)], NetIncomeLoss=[fact(val=2)]),
        company(2, Revenues=[fact(val=5, fp="FY")]),
    ]
    for doc_id, body in enumerate(bodies):
        companies.stream_company_facts(
            landing.deliver([document(doc_id, body)]), cik_map, warehouse
        ).awaitTermination()
    mart = warehouse.read(catalog.MART).select(
        "cik", "ticker", "fp", "revenue", "net_income"
    )
    assert_rows_equal(mart, [(2, "B", "FY", 5.0, 2.0)])


def test_documents_are_parsed_without_shuffle_and_deduplicated(
    spark, tmp_path, warehouse, monkeypatch
):
    plans = []
    original_materialize = storage.materialize

    def materialize_spy(df, folder=None):
        plans.append(get_physical_plan(df))
        return original_materialize(df, folder)

    monkeypatch.setattr(storage, "materialize", materialize_spy)
    # With one core, a single input file provides enough parallelism.
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    landing = LandingDirectory(spark, tmp_path, COMPANY_FACTS)
    cik_map = frame(spark, catalog.CIK_MAP, [])
    for offset in (0, 100):
        bodies = [
            company(cik, Revenues=[fact(f"A-{cik}", offset + cik), fact(None)])
            for cik in range(1, 21)
        ]
        rows = [
            document(offset + i, body) for i, body in enumerate([None, "", *bodies])
        ]
        companies.stream_company_facts(
            landing.deliver([*rows, *rows[:3]]), cik_map, warehouse
        ).awaitTermination()

    assert ["Exchange" in plan for plan in plans if "from_json" in plan] == [
        False,
        False,
    ]
    assert_rows_equal(
        warehouse.read(catalog.MART).select("cik", "revenue"),
        [(cik, 100.0 + cik) for cik in range(1, 21)],
    )
    assert [warehouse.read(spec).count() for spec in catalog.STAR_SCHEMA] == [
        20,
        20,
        1,
        1,
        20,
        0,
    ]
    skipped_counts = warehouse.read_report("skipped_facts").groupBy("status").count()
    assert_rows_equal(
        skipped_counts, [("fact_without_accn", 40), ("malformed_document", 4)]
    )


@pytest.mark.parametrize(
    "more, in_place",
    [
        ([document(0, company(10)), document(50, None), document(50, None)], True),
        ([document(0, company(10))] * 20, False),
        ([document(0, company(11))], False),
        ([document(0, None)], False),
        ([document(0, company(10), hours=1)], False),
        ([document(None, company(cik), hours=0) for cik in (1, 2)], False),
    ],
    ids=[
        "few_copies",
        "many_copies",
        "other_body",
        "null_body",
        "other_time",
        "null_ids",
    ],
)
def test_documents_are_shuffled_unless_duplicates_are_few_and_exact(
    spark, monkeypatch, more, in_place
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    rows = [document(doc_id, company(doc_id + 10)) for doc_id in range(40)]
    assert can_parse_in_place(frame(spark, COMPANY_FACTS, [*rows, *more])) == in_place


def test_parsing_in_place_requires_enough_input_partitions(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    df = frame(
        spark,
        COMPANY_FACTS,
        [document(doc_id, company(doc_id)) for doc_id in range(40)],
    )
    assert can_parse_in_place(df.repartition(8))
    assert not can_parse_in_place(df.coalesce(1)) and not can_parse_in_place(
        df.limit(0)
    )


def test_stream_parses_duplicate_json_keys_like_batch(
    spark, setting, tmp_path, warehouse
):
    setting("spark.sql.variant.allowDuplicateKeys", "false")
    stream = LandingDirectory(spark, tmp_path, PROFILE_RESPONSES).deliver(
        [response(1, "a", '{"name": "Old", "name": "New"}')]
    )
    companies.stream_profiles(stream, warehouse).awaitTermination()
    assert_rows_equal(warehouse.read(catalog.PROFILES).select("name"), [("New",)])


def test_late_or_invalid_profile_does_not_overwrite_existing_row(
    spark, tmp_path, warehouse
):
    landing = LandingDirectory(spark, tmp_path, PROFILE_RESPONSES)
    late_rows = [
        response(1, "A", {"name": "Same time"}, hours=5),
        response(3, "a", {"name": "Older"}),
        response(9, "a", {}),
    ]
    for rows in ([response(2, "a", {"name": "Kept"}, hours=5)], late_rows):
        companies.stream_profiles(landing.deliver(rows), warehouse).awaitTermination()
    assert_rows_equal(
        warehouse.read(catalog.PROFILES).select("ticker", "name"), [("A", "Kept")]
    )


def test_late_document_inserts_missing_rows_without_overwriting(
    spark, tmp_path, warehouse
):
    landing = LandingDirectory(spark, tmp_path, COMPANY_FACTS)
    cik_map = frame(spark, catalog.CIK_MAP, [])
    newer_body = company(1, "New", Note=[fact(val="new")])
    older_body = company(1, "Old", Note=[fact(val="old"), fact("A-2", "only here")])
    for rows in ([document(2, newer_body)], [document(1, older_body)]):
        companies.stream_company_facts(
            landing.deliver(rows), cik_map, warehouse
        ).awaitTermination()
    assert_rows_equal(
        warehouse.read(catalog.ENTITIES).select("entity_name"), [("New",)]
    )
    assert_rows_equal(
        warehouse.read(catalog.TEXT_FACTS).select("value_text"),
        [("new",), ("only here",)],
    )


def test_batch_recomputes_only_affected_companies_after_failure(
    spark, tmp_path, warehouse, monkeypatch
):
    landing = LandingDirectory(spark, tmp_path, COMPANY_FACTS)
    cik_map = frame(spark, catalog.CIK_MAP, [])
    first_batch = [
        document(cik, company(cik, Revenues=[fact(f"A-{cik}", cik)]))
        for cik in (1, 2, 3)
    ]
    companies.stream_company_facts(
        landing.deliver(first_batch), cik_map, warehouse
    ).awaitTermination()
    stream = landing.deliver(
        [document(4, company(2, Revenues=[fact("A-1", 9, fp="FY")]))]
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="replace_groups"
    ):
        patch.delattr(ParquetTable, "replace_groups")
        companies.stream_company_facts(stream, cik_map, warehouse).awaitTermination()
    companies.stream_company_facts(stream, cik_map, warehouse).awaitTermination()

    mart = warehouse.read(catalog.MART).select("cik", "fp", "revenue")
    assert_rows_equal(mart, [(2, "Q2", 2.0), (2, "FY", 9.0), (3, "Q2", 3.0)])
    assert_rows_equal(
        warehouse.read_attempts("mart_companies", "company_facts-1")
        .select("cik")
        .distinct(),
        [(1,), (2,)],
    )


def test_new_concept_backfills_mart_with_other_companies_orphan_facts(
    spark, tmp_path, warehouse
):
    landing = LandingDirectory(spark, tmp_path, COMPANY_FACTS)
    cik_map = frame(spark, catalog.CIK_MAP, [])
    orphan_facts = frame(
        spark, catalog.NUMERIC_FACTS, [{"fact_id": 0, "accn": "A-1", "value": 7}]
    )
    revenue_concept_id = concept_id(lit("us-gaap"), lit("Revenues"))
    warehouse.table(catalog.NUMERIC_FACTS).upsert(
        orphan_facts.withColumn("concept_id", revenue_concept_id)
    )
    for doc_id, body in enumerate(
        [company(1, Assets=[fact("A-1")]), company(2, Revenues=[fact("A-2", 5)])]
    ):
        companies.stream_company_facts(
            landing.deliver([document(doc_id, body)]), cik_map, warehouse
        ).awaitTermination()
    assert_rows_equal(
        warehouse.read(catalog.MART).select("cik", "revenue"), [(1, 7.0), (2, 5.0)]
    )


def test_moving_average_reads_old_partitions_only_when_needed(
    spark, tmp_path, warehouse
):
    landing = LandingDirectory(spark, tmp_path, RAW_BARS)
    averages_spec = monitors.moving_average_table(2)

    def load_and_get_latest_average(*bars):
        rows = [
            raw_bar(f"{ticker}.parquet", 0, date_text, close)
            for ticker, date_text, close in bars
        ]
        monitors.stream_moving_average(
            landing.deliver(rows), warehouse, span=2
        ).awaitTermination()
        return (
            warehouse.table(averages_spec)
            .scan()
            .filter("year = 2025")
            .orderBy(desc("dt"))
            .first()
            .ma_2
        )

    load_and_get_latest_average(
        ("active", "2020-01-02", 1.0),
        ("active", "2025-11-14", 2.0),
        ("halted", "2020-01-02", 10.0),
    )
    assert load_and_get_latest_average(("halted", "2025-11-17", 20.0)) == 15.0
    for file in Path(warehouse.root).glob("*/*/year=2020/*/*.parquet"):
        file.write_bytes(b"made unreadable for the test")
    assert (
        load_and_get_latest_average(
            ("active", "2025-11-18", 4.0), ("newly listed", "2025-11-17", 9.0)
        )
        == 3.0
    )


def test_response_id_deduplication_uses_rocksdb_state_store(spark, tmp_path, warehouse):
    stream = LandingDirectory(spark, tmp_path, PRICE_RESPONSES).deliver(
        [response(1, "a", [])]
    )
    query = monitors.stream_fetch_outcomes(stream, warehouse)
    query.awaitTermination()
    assert all(
        "rocksdbSstFileSize" in state["customMetrics"]
        for state in query.lastProgress["stateOperators"]
    )
    assert "RocksDB" not in spark.conf.get(runner.STATE_STORE_PROVIDER_KEY)
