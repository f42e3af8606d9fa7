"""Tests for table merges: which rows and files change, and the table state after an interrupted write."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, year

from marketloom import Warehouse
from marketloom.operators.lookups import get_ticker_history
from marketloom.sources import storage, tables
from marketloom.sources.catalog import MART, NUMERIC_FACTS, PRICES, UNITS
from marketloom.sources.tables import ParquetTable
from marketloom.sources.versions import Snapshot
from tests.builders import timestamp_at, frame
from tests.comparison import assert_rows_equal

OLD = date(2020, 1, 2)
NEW = date(2025, 1, 2)
NEWER = date(2025, 1, 3)
EXISTING_ROWS = [("A", OLD, 1.0), ("A", NEW, 2.0), ("B", NEW, 3.0)]
INCOMING_ROWS = [("A", NEW, None), ("A", NEWER, 4.0)]
MERGED_ROWS = [("A", OLD, 1.0), ("B", NEW, 3.0), *INCOMING_ROWS]


@pytest.fixture
def table(spark, warehouse):
    prices = warehouse.table(PRICES)
    prices.upsert(frame(spark, PRICES, EXISTING_ROWS))
    return prices


def read_open_prices(table):
    return table.read().select("ticker", "dt", "open")


def files(table, pattern="*"):
    return set(Path(table.path).glob(f"version=*/{pattern}/**/*.parquet"))


def stop(*_):
    raise InterruptedError


def test_upsert_rewrites_only_changed_year_partitions(spark, table):
    old_year_files = files(table, "year=2020")
    pre_upsert_df = read_open_prices(table)
    table.upsert(frame(spark, PRICES, [EXISTING_ROWS[0], *INCOMING_ROWS]))
    assert_rows_equal(read_open_prices(table), MERGED_ROWS)
    assert files(table, "year=2020") == old_year_files
    assert_rows_equal(pre_upsert_df, EXISTING_ROWS)


def test_table_is_readable_after_deleting_superseded_files(spark, warehouse, table):
    files_before = files(table, "year=2025")
    table.upsert(frame(spark, PRICES, INCOMING_ROWS))
    (superseded_folder,) = warehouse.superseded_folders()
    (superseded_file,) = [
        file for file in files_before if file.parent == Path(superseded_folder)
    ]
    superseded_file.unlink()
    assert_rows_equal(read_open_prices(table), MERGED_ROWS)


def test_upsert_appends_new_keys_and_rewrites_only_updated_folder(
    spark, warehouse, table
):
    files_before = files(table)
    table.upsert(frame(spark, PRICES, [("A", NEWER, 4.0)]))
    (appended_file,) = files(table) - files_before
    assert warehouse.superseded_folders() == []
    table.upsert(frame(spark, PRICES, [("A", NEWER, 5.0)]))
    assert warehouse.superseded_folders() == [str(appended_file.parent)]
    assert_rows_equal(read_open_prices(table), [*EXISTING_ROWS, ("A", NEWER, 5.0)])


def test_repeated_appends_keep_folder_count_bounded(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "CROWDED_PARTITION", 3)
    initial_folders = Snapshot.latest(spark, table.path).folders
    new_rows = [("A", date(2025, 2, day), 1.0) for day in range(1, 6)]
    for row in new_rows:
        table.upsert(frame(spark, PRICES, [row]))
        current_folders = Snapshot.latest(spark, table.path).folders
        assert (
            set(initial_folders) < set(current_folders)
            and len(current_folders) <= len(initial_folders) + 2
        )
    assert_rows_equal(read_open_prices(table), EXISTING_ROWS + new_rows)


def test_new_table_derives_bucket_count_from_input_size(
    spark, sample_market, monkeypatch
):
    source = Warehouse(spark, sample_market)
    monkeypatch.setattr(
        tables, "BYTES_PER_BUCKET", Path(source.path(PRICES)).stat().st_size // 2
    )
    table = source.working_copy().table(PRICES)
    table.create()
    assert Snapshot.latest(spark, table.path).buckets == 3


def test_latest_snapshot_is_found_for_any_number_of_commits(spark, tmp_path):
    for version in range(1, 20):
        Snapshot.latest(spark, str(tmp_path)).commit([str(version)])
        assert Snapshot.latest(spark, str(tmp_path)).folders == [str(version)]


def test_small_upsert_rewrites_one_bucket_using_original_bucket_count(spark, tmp_path):
    existing_rows = [(f"T{i}", NEW, 1.0) for i in range(200)]
    ParquetTable(spark, PRICES, str(tmp_path), buckets=16).upsert(
        frame(spark, PRICES, existing_rows)
    )
    table = ParquetTable(spark, PRICES, str(tmp_path), buckets=5)
    table.upsert(frame(spark, PRICES, [("T0", NEW, 2.0)]))
    assert len(files(table)) == 16 + 1
    assert_rows_equal(read_open_prices(table), [("T0", NEW, 2.0), *existing_rows[1:]])


@pytest.mark.parametrize("written", [True, False])
def test_lookups_work_on_copy_with_different_bucket_count(
    spark, tmp_path, warehouse, table, written
):
    warehouse_copy = Warehouse(spark, str(tmp_path / "copy"), seed=warehouse, buckets=7)
    if written:
        warehouse_copy.create_tables([PRICES])
    assert [
        get_ticker_history(warehouse_copy.prices(), ticker).count() for ticker in "abc"
    ] == [2, 1, 0]


def test_repeated_upsert_writes_no_files(spark, table):
    files_before = files(table)
    table.upsert(frame(spark, PRICES, EXISTING_ROWS))
    assert files(table) == files_before


@pytest.mark.parametrize("written", [True, False])
def test_interrupted_upsert_is_atomic_and_can_be_retried(
    spark, tmp_path, monkeypatch, written
):
    table = ParquetTable(
        spark,
        PRICES,
        str(tmp_path / "prices"),
        seed=frame(spark, PRICES, EXISTING_ROWS),
    )
    if written:
        table.create()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Snapshot, "commit", stop)
        table.upsert(frame(spark, PRICES, INCOMING_ROWS))
    assert_rows_equal(read_open_prices(table), EXISTING_ROWS)
    table.upsert(frame(spark, PRICES, INCOMING_ROWS))
    assert_rows_equal(read_open_prices(table), MERGED_ROWS)


def test_commit_from_stale_snapshot_fails(spark, table):
    stale_snapshot = Snapshot.latest(spark, table.path)
    table.upsert(frame(spark, PRICES, INCOMING_ROWS))
    with pytest.raises(FileExistsError):
        stale_snapshot.commit([])
    assert_rows_equal(read_open_prices(table), MERGED_ROWS)


def test_upsert_preserves_newer_seed_rows(spark, warehouse):
    def make_batch(rows, hours):
        return frame(spark, PRICES, rows).withColumn(
            "landed_at", lit(timestamp_at(hours))
        )

    warehouse.table(PRICES).upsert(make_batch(EXISTING_ROWS, 2))
    table_copy = warehouse.working_copy().table(PRICES)
    table_copy.upsert(make_batch(INCOMING_ROWS, 1), newest_by=["landed_at"])
    assert_rows_equal(read_open_prices(table_copy), [*EXISTING_ROWS, INCOMING_ROWS[1]])


def test_upsert_removes_updated_row_from_old_partition(spark, warehouse):
    facts = warehouse.table(NUMERIC_FACTS)
    existing_rows = [
        {"fact_id": 1},
        {"fact_id": 2, "period_end": OLD},
        {"fact_id": 3, "period_end": OLD},
    ]
    facts.upsert(frame(spark, NUMERIC_FACTS, existing_rows))
    facts.upsert(
        frame(
            spark,
            NUMERIC_FACTS,
            [{"fact_id": key, "cik": key, "period_end": NEW} for key in (1, 2)],
        )
    )
    assert_rows_equal(
        facts.read().select("fact_id", "period_end"), [(1, NEW), (2, NEW), (3, OLD)]
    )


def test_insert_if_absent_preserves_existing_rows(spark, warehouse):
    units = warehouse.table(UNITS)
    units.insert_if_absent(frame(spark, UNITS, [(1, "USD")]))
    files_before = files(units)
    units.insert_if_absent(frame(spark, UNITS, [(1, "other"), (2, "EUR")]))
    assert_rows_equal(units.read(), [(1, "USD", None), (2, "EUR", None)])
    assert files_before < files(units)


def test_compaction_preserves_rows_and_reduces_file_count(spark, warehouse):
    units = warehouse.table(UNITS)
    for unit_id in range(3):
        units.insert_if_absent(frame(spark, UNITS, [(unit_id,)]))
    units.compact()
    assert_rows_equal(units.read().select("unit_id"), [(0,), (1,), (2,)])
    assert len(units.read().inputFiles()) == 1


def test_replace_all_removes_stale_rows(spark, warehouse):
    mart = warehouse.table(MART)
    for ciks in (range(20), [3], []):
        mart.replace_all(frame(spark, MART, [(cik,) for cik in ciks]))
        assert_rows_equal(mart.read().select("cik"), [(cik,) for cik in ciks])


def test_create_tables_preserves_existing_tables(warehouse, table):
    schemas = warehouse.create_tables([PRICES, UNITS])
    assert schemas[UNITS.name] == [
        ("unit_id", "bigint"),
        ("unit_key", "string"),
        ("detail", "string"),
    ]
    assert_rows_equal(read_open_prices(table), EXISTING_ROWS)
    assert_rows_equal(warehouse.read(UNITS), [])


@pytest.mark.parametrize(
    "layout", [[], ["year"], ["ticker", "year"], ["year", "ticker"]]
)
def test_externally_written_table_is_read_only(spark, warehouse, layout):
    df = frame(spark, PRICES, EXISTING_ROWS).withColumn("year", year("dt"))
    df.write.partitionBy(layout).parquet(warehouse.path(PRICES))
    with pytest.raises(ValueError, match="seed"):
        warehouse.table(PRICES).upsert(frame(spark, PRICES, INCOMING_ROWS))
    table_copy = warehouse.working_copy().table(PRICES)
    table_copy.upsert(frame(spark, PRICES, INCOMING_ROWS))
    assert_rows_equal(read_open_prices(table_copy), MERGED_ROWS)
    assert_rows_equal(read_open_prices(warehouse.table(PRICES)), EXISTING_ROWS)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path)).prices()


def test_working_folders_use_configured_checkpoint_dir():
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs://cluster/shared/"}, sparkContext=None
    )
    assert storage.new_folder_path(session).startswith(
        "hdfs://cluster/shared/marketloom-"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(session)
