"""Keeping a folder of per-ticker files current. The damaged files and the read errors are made up for the tests."""

import io
import os
from contextlib import nullcontext
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyarrow import fs

from marketloom import cli
from marketloom.jobs.price_folder import refresh_price_folder
from marketloom.sources import price_files
from marketloom.sources.catalog import LISTINGS, PRICE_RESPONSES, RAW_BARS
from tests.builders import timestamp_at, frame, raw_bar, response, write_price_file
from tests.comparison import assert_rows_equal

RUN_DAY = date(2025, 11, 18)
LAST_DAY = date(2025, 11, 17)


@pytest.fixture
def folder(tmp_path):
    """Create a folder with one stale price file and several fresh files that are empty or invalid."""
    price_dir = tmp_path / "files"
    price_dir.mkdir()
    write_price_file(price_dir / "stale.parquet")
    os.utime(price_dir / "stale.parquet", (0, timestamp_at(-1).timestamp()))
    write_price_file(price_dir / "none.parquet", rows=0)
    write_price_file(price_dir / "narrow.parquet", adjClose=...)
    write_price_file(price_dir / "undated.parquet", rows=2, date="soon")
    (price_dir / "garbage.parquet").write_bytes(b"not Parquet")
    return price_dir


def test_refresh_writes_due_tickers_and_validates_every_file(spark, folder, warehouse):
    tickers = ["stale", "new", "none", "silent", "a/b"]
    bars = [
        {"date": "2025-11-14", "adjClose": 2, "splitFactor": 1},
        {"date": "2025-11-17"},
    ]
    listings = frame(spark, LISTINGS, [("list.txt", ticker) for ticker in tickers])
    responses = frame(
        spark,
        PRICE_RESPONSES,
        [response(-9, ticker, bars) for ticker in tickers if ticker != "silent"],
    )

    def refresh():
        report = refresh_price_folder(
            listings, responses, str(folder), warehouse, RUN_DAY
        ).rows
        return report.filter("file_name IS NOT NULL OR ticker IN ('SILENT', 'A/B')")

    expected = [
        ("STALE", "stale", timestamp_at(-9), None, 2, 2, LAST_DAY),
        ("NEW", "new", timestamp_at(-9), None, 2, 2, LAST_DAY),
        ("NONE", None, None, None, 0, 0, None),
        ("SILENT", "new", None, None, 0, 0, None),
        ("A/B", "new", None, "bad_name", 0, 0, None),
        ("NARROW", None, None, "missing_column", 0, 0, None),
        ("UNDATED", None, None, "bad_date", 0, 0, None),
        ("GARBAGE", None, None, "unreadable", 0, 0, None),
    ]
    report = refresh()
    assert_rows_equal(report.drop("file_name", "status", "cause"), expected)
    assert (
        report.filter("ticker = 'NARROW'").first().cause == "Missing columns: adjclose"
    )
    written_row = pq.read_table(folder / "stale.parquet").to_pylist()[0]
    assert (written_row["adjClose"], written_row["other_fields"]) == (
        2.0,
        '{"splitFactor":1}',
    )
    assert [
        pq.read_table(file).num_rows
        for file in folder.glob(f"{price_files.REPLACED_DIR}/*/*")
    ] == [1]
    assert_rows_equal(
        refresh().filter("due IS NOT NULL").select("ticker"), [("SILENT",), ("A/B",)]
    )


def test_load_report_includes_rejection_reasons_and_empty_files(
    spark, folder, warehouse
):
    cli.main(
        ["load-prices", "--price-files", str(folder), "--warehouse", warehouse.root]
    )
    expected = [
        ("STALE", 1, 0, "loaded", None),
        ("NONE", 0, 0, "loaded", None),
        ("NARROW", 0, 0, "rejected", "missing_column"),
        ("UNDATED", 2, 2, "rejected", "bad_date"),
        ("GARBAGE", 0, 0, "rejected", "unreadable"),
    ]
    report = warehouse.read_report("price_files")
    assert_rows_equal(
        report.select("ticker", "row_count", "bad_rows", "status", "fault"), expected
    )


def test_worklist_does_not_open_price_files(
    spark, folder, warehouse, tmp_path, monkeypatch, capsys
):
    (tmp_path / "list.txt").write_text("stale\nnone\ngarbage\n")
    monkeypatch.delattr(cli, "scan_raw_prices")
    monkeypatch.setattr(price_files, "NAMES_PER_BATCH", 2)
    source_args = [
        "--input",
        str(tmp_path),
        "--lists",
        str(tmp_path / "list.txt"),
        "--price-files",
        str(folder),
    ]
    cli.main(
        [
            "worklist",
            "prices",
            *source_args,
            "--warehouse",
            warehouse.root,
            "--run-day",
            str(RUN_DAY),
        ]
    )
    stdout = capsys.readouterr().out
    assert "STALE" in stdout and "NONE" not in stdout and "GARBAGE" not in stdout


@pytest.mark.parametrize("bytes_per_task", [1000, 10**9], ids=["in pieces", "whole"])
@pytest.mark.parametrize("sound_reads", [0, 1], ids=["footer", "rows"])
def test_io_error_fails_run_instead_of_rejecting_file(
    spark, tmp_path, monkeypatch, bytes_per_task, sound_reads
):
    def open_flaky(path):
        file, read_sizes = io.FileIO(path), []

        def read(size):
            read_sizes.append(size)
            if len(read_sizes) > sound_reads:
                raise ConnectionResetError("connection reset")
            return file.read(size)

        return nullcontext(SimpleNamespace(read=read, seek=file.seek, tell=file.tell))

    write_price_file(tmp_path / "sound.parquet", rows=10, row_group_size=5)
    flaky_fs = SimpleNamespace(
        open_input_file=open_flaky, get_file_info=fs.LocalFileSystem().get_file_info
    )
    monkeypatch.setattr(price_files, "arrow_location", lambda _, path: (flaky_fs, path))
    with pytest.raises(Exception, match="connection reset"):
        price_files.scan_raw_prices(spark, str(tmp_path), bytes_per_task=bytes_per_task)


def test_write_rejects_path_traversal_in_file_name(spark, folder):
    with pytest.raises(Exception, match="can't be the name of a file"):
        price_files.write_price_files(
            frame(spark, RAW_BARS, [raw_bar("../a.parquet", 0, None)]), str(folder)
        )
