"""Daily price refresh: select stale tickers, land their histories, load all files and summarise the table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lit, upper

from marketloom.functions.dates import Day, day_start
from marketloom.operators.price_responses import HISTORY_START, get_latest_histories
from marketloom.operators.raw_bars import (
    BAR_PRECEDENCE,
    histories_to_raw_bars,
    get_bars_excluding_files,
    load_report,
    merge_load_reports,
    get_excluded_files,
    deduplicate_bars,
)
from marketloom.operators.summaries import freshest_tickers, table_summary
from marketloom.operators.universe import (
    file_freshness,
    build_price_worklist,
    filter_responses_by_ticker,
    build_ticker_universe,
)
from marketloom.session import run_concurrently
from marketloom.sources import storage
from marketloom.sources.catalog import PRICE_HISTORIES, PRICES
from marketloom.sources.warehouse import Report, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PriceTableStatus:
    """The size and date range of the price table, and its most up-to-date tickers."""

    summary: Row
    freshest: list[Row]


@dataclass(frozen=True)
class PriceRefreshResult:
    """The result of a price refresh. Fields for skipped stages are None."""

    fetched: Report | None
    loaded: Report | None
    status: PriceTableStatus | None


def write_raw_prices(
    histories: DataFrame,
    requested_tickers: DataFrame,
    warehouse: Warehouse,
    run_day: Day | None = None,
) -> Report:
    """Overwrite the full raw history of each ticker in ``histories``, leaving other tickers unchanged.

    The report marks each requested ticker as ``landed`` or ``no_data``. The stored ``landed_at`` is clamped to
    no earlier than ``run_day``, so use the report's ``fetched_at`` to detect stale responses.
    """
    with storage.scratch_folder(warehouse.spark) as scratch_dir:
        histories = storage.materialize(histories, scratch_dir)
        ticker_stats = histories.groupBy("ticker").agg(
            count("*").alias("bars"),
            F.max("landed_at").alias("fetched_at"),
            lit("landed").alias("status"),
        )
        if run_day is not None:
            histories = histories.withColumn(
                "landed_at", greatest("landed_at", day_start(run_day))
            )
        fetch_results = requested_tickers.join(ticker_stats, "ticker", "left").fillna(
            {"bars": 0, "status": "no_data"}
        )
        report, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.write_report("price_fetch", fetch_results),
            lambda: warehouse.table(PRICE_HISTORIES).replace_groups(histories),
        )
    return report


def land_price_history(
    responses: DataFrame,
    warehouse: Warehouse,
    start: Day = HISTORY_START,
    end: Day | None = None,
) -> Report:
    """Save each ticker's latest valid response as its raw history."""
    requested_tickers = responses.select(upper("ticker").alias("ticker")).distinct()
    return write_raw_prices(
        get_latest_histories(responses, start, end), requested_tickers, warehouse
    )


def find_due_tickers(
    listings: DataFrame, files: DataFrame, warehouse: Warehouse, run_day: Day
) -> DataFrame:
    """Return listed tickers with no file or landed history from ``run_day``, and the reason each is due."""
    fetched_bars = histories_to_raw_bars(
        warehouse.read(PRICE_HISTORIES, missing_ok=True)
    )
    freshness = file_freshness(
        files.unionByName(fetched_bars, allowMissingColumns=True), run_day
    )
    return build_price_worklist(build_ticker_universe(listings), freshness)


def land_due_prices(
    listings: DataFrame,
    responses: DataFrame,
    files: DataFrame,
    warehouse: Warehouse,
    run_day: Day,
    start: Day,
) -> Report:
    """Land the histories of tickers due for a refresh. Once landed, a ticker is not due again on ``run_day``."""
    with storage.scratch_folder(warehouse.spark) as scratch_dir:
        due_tickers = storage.materialize(
            find_due_tickers(listings, files, warehouse, run_day), scratch_dir
        )
        return write_raw_prices(
            get_latest_histories(
                filter_responses_by_ticker(responses, due_tickers), start
            ),
            due_tickers,
            warehouse,
            run_day,
        )


def upsert_prices(
    bars: DataFrame, warehouse: Warehouse, keep_newer: bool = False
) -> None:
    """Deduplicate and upsert bars. With ``keep_newer``, an older version never overwrites a stored bar."""
    warehouse.table(PRICES).upsert(
        deduplicate_bars(bars), newest_by=BAR_PRECEDENCE if keep_newer else ()
    )


def write_load_report(
    files: DataFrame, warehouse: Warehouse, run_id: str | None = None
) -> Report:
    """Write a ``load_report`` to the warehouse and log its totals."""
    return warehouse.write_report("price_files", files, run_id)


def load_price_table(
    raw_bars: DataFrame, warehouse: Warehouse, files: DataFrame | None = None
) -> Report:
    """Upsert valid files and the warehouse's raw histories into the price table, creating it if needed.

    ``files`` is an optional precomputed ``load_report`` of ``raw_bars``.
    """
    files = load_report(raw_bars) if files is None else files
    if warehouse.has(PRICE_HISTORIES):
        fetched_bars = histories_to_raw_bars(warehouse.read(PRICE_HISTORIES))
        files = merge_load_reports(files, load_report(fetched_bars))
        raw_bars = raw_bars.unionByName(fetched_bars, allowMissingColumns=True)
    report = write_load_report(files, warehouse)
    upsert_prices(
        get_bars_excluding_files(raw_bars, get_excluded_files(report.rows)), warehouse
    )
    log.info("%s has the columns %s", PRICES.name, PRICES.schema.simpleString())
    return report


def get_price_table_status(warehouse: Warehouse) -> PriceTableStatus:
    """Log and return the current status of the price table."""
    prices = warehouse.prices()
    summary, freshest = run_concurrently(
        warehouse.spark, table_summary(prices).first, freshest_tickers(prices).collect
    )
    log.info("%s tickers, %s rows, from %s to %s", *summary)
    for coverage in freshest:
        log.info("%s runs to %s with %s bars", *coverage)
    return PriceTableStatus(summary, freshest)


def refresh_prices(
    listings: DataFrame,
    responses: DataFrame,
    raw_bars: DataFrame,
    warehouse: Warehouse,
    run_day: Day,
    start: Day = HISTORY_START,
    fetch: bool = True,
    load: bool = True,
    files: DataFrame | None = None,
) -> PriceRefreshResult:
    """Run the fetch and load stages, either of which can be skipped. A failure raises and aborts later stages.

    ``files`` is an optional precomputed ``load_report`` of ``raw_bars``.
    """
    with storage.scratch_folder(warehouse.spark) as scratch_dir:
        # Both stages use the file report. Materialize it so the bars are scanned only once more, for the load.
        files = storage.materialize(
            load_report(raw_bars) if files is None else files, scratch_dir
        )
        fetch_result = (
            land_due_prices(listings, responses, files, warehouse, run_day, start)
            if fetch
            else None
        )
        load_result = load_price_table(raw_bars, warehouse, files) if load else None
    return PriceRefreshResult(
        fetch_result, load_result, get_price_table_status(warehouse) if load else None
    )
