"""Streaming ingestion into the price table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketloom.functions.dates import Day
from marketloom.jobs.prices import write_load_report, upsert_prices
from marketloom.operators.price_responses import (
    HISTORY_START,
    extract_accepted_bars,
    validate_responses,
)
from marketloom.operators.raw_bars import (
    get_bars_excluding_files,
    load_report,
    get_excluded_files,
)
from marketloom.sources import storage
from marketloom.sources.warehouse import Warehouse
from marketloom.streaming.runner import start_stream


def incremental_price_load(
    raw_bars: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Load price files as they land. Validation is per file, so all rows of a file must arrive in one micro-batch."""

    def upsert_batch(batch_df: DataFrame, run_id: str) -> None:
        report = write_load_report(load_report(batch_df), warehouse, run_id)
        upsert_prices(
            get_bars_excluding_files(batch_df, get_excluded_files(report.rows)),
            warehouse,
            keep_newer=True,
        )

    return start_stream(raw_bars, warehouse, "price_files", upsert_batch, every)


def stream_price_responses(
    responses: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    start: Day = HISTORY_START,
) -> StreamingQuery:
    """Load vendor responses without landing them as files first, and report each response's validation outcome."""

    def upsert_batch(batch_df: DataFrame, run_id: str) -> None:
        with storage.scratch_folder(warehouse.spark) as scratch_dir:
            validated_df = storage.materialize(
                validate_responses(batch_df), scratch_dir
            )
            warehouse.write_report("price_responses", validated_df.drop("bars"), run_id)
            upsert_prices(
                extract_accepted_bars(validated_df, start), warehouse, keep_newer=True
            )

    return start_stream(responses, warehouse, "price_responses", upsert_batch, every)
