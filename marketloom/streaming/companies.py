"""Streaming ingestion of company profiles and fundamentals."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketloom.jobs.fundamentals import update_fundamentals
from marketloom.jobs.profiles import write_profiles
from marketloom.sources.warehouse import Warehouse
from marketloom.streaming.runner import start_stream


def stream_profiles(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the latest valid profile for each ticker."""
    return start_stream(
        responses,
        warehouse,
        "profiles",
        lambda batch_df, _: write_profiles(batch_df, warehouse),
        every,
    )


def stream_company_facts(
    documents: DataFrame,
    cik_map: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates the star schema and mart. A micro-batch commits only after the mart is updated."""

    def merge_batch(batch_df: DataFrame, run_id: str) -> None:
        update_fundamentals(batch_df, cik_map, warehouse, run_id)

    return start_stream(documents, warehouse, "company_facts", merge_batch, every)
