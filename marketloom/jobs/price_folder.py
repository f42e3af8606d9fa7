"""Daily refresh job for raw prices stored as a folder of per-ticker files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, lower, when

from marketloom.functions.dates import Day
from marketloom.functions.symbols import PRICE_FILE_SUFFIX
from marketloom.jobs.prices import write_load_report, upsert_prices
from marketloom.operators.price_responses import HISTORY_START, get_latest_histories
from marketloom.operators.raw_bars import get_bars_excluding_files, get_excluded_files
from marketloom.operators.summaries import ticker_coverage
from marketloom.operators.universe import (
    file_freshness,
    build_price_worklist,
    filter_responses_by_ticker,
    build_ticker_universe,
)
from marketloom.sources import storage
from marketloom.sources.price_files import (
    list_price_files,
    scan_raw_prices,
    write_price_files,
)
from marketloom.sources.warehouse import Report, Warehouse

VENDOR_COLUMN_NAMES = {"adjclose": "adjClose", "divcash": "divCash"}


def refresh_price_folder(
    listings: DataFrame,
    responses: DataFrame,
    folder: str,
    warehouse: Warehouse,
    run_date: Day,
    start_date: Day = HISTORY_START,
) -> Report:
    """Write a file for each due ticker with a valid response, then load all valid files in the folder.

    Freshness is based only on file modification times. The report has one row per file and per listed ticker with
    no file. It includes the refresh reason (``due``), ``fetched_at``, error details (``fault`` and ``cause``),
    ``loaded_rows``, and the ticker's coverage in the price table (``days`` and ``latest_date``). Tickers containing
    a slash can't be used as file names and are reported with the fault ``bad_name``.
    """
    spark = warehouse.spark
    with storage.scratch_folder(spark) as scratch_dir:
        universe = build_ticker_universe(listings)
        freshness = file_freshness(
            list_price_files(spark, folder, scratch_dir), run_date
        )
        due_tickers = storage.materialize(
            build_price_worklist(universe, freshness), scratch_dir
        )

        file_name = when(
            ~col("ticker").contains("/"),
            concat(lower("ticker"), lit(PRICE_FILE_SUFFIX)),
        )
        histories = get_latest_histories(
            filter_responses_by_ticker(responses, due_tickers), start_date
        ).withColumn("file_name", file_name)
        histories = storage.materialize(histories, scratch_dir)
        valid_histories = histories.filter(col("file_name").isNotNull())
        write_price_files(
            valid_histories.drop("ticker", "landed_at").withColumnsRenamed(
                VENDOR_COLUMN_NAMES
            ),
            folder,
        )

        scan = scan_raw_prices(spark, folder, scratch_dir)
        file_report = write_load_report(scan.load_report(), warehouse).rows
        upsert_prices(
            get_bars_excluding_files(scan.raw_bars, get_excluded_files(file_report)),
            warehouse,
        )

        fetch_times = valid_histories.select(
            "file_name", col("landed_at").alias("fetched_at")
        ).distinct()
        rejected_tickers = histories.filter(col("file_name").isNull()).select(
            "ticker", lit("bad_name").alias("refusal")
        )
        report_df = (
            file_report.join(fetch_times, "file_name", "left")
            .join(universe, "ticker", "full")
            .join(due_tickers, "ticker", "left")
            .join(rejected_tickers.distinct(), "ticker", "left")
            .join(ticker_coverage(warehouse.prices()), "ticker", "left")
            .select(
                "ticker",
                "file_name",
                col("reason").alias("due"),
                "fetched_at",
                coalesce("fault", "refusal").alias("fault"),
                when(col("status") == "loaded", col("row_count"))
                .otherwise(0)
                .alias("loaded_rows"),
                coalesce("days", lit(0)).alias("days"),
                "latest_date",
                coalesce("status", lit("no_file")).alias("status"),
                "cause",
            )
        )
        return warehouse.write_report("price_folder", report_df)
