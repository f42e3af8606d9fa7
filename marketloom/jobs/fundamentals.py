"""Fundamentals ETL from raw to core to mart: archive documents, merge them into the star schema and pivot.

Each step takes the flattened documents as ``outline``. A row is only overwritten by one from a later
document, so the steps are idempotent and documents can be loaded in any order.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.jobs.integrity import check_star_schema
from marketloom.operators import star
from marketloom.operators.documents import (
    DOCUMENT_ORDER,
    can_parse_in_place,
    flatten_documents,
    extract_raw_filings,
    find_skipped_input,
)
from marketloom.operators.mart import build_mart_for_reports, mart_quarterly
from marketloom.session import run_concurrently
from marketloom.sources import catalog, storage
from marketloom.sources.views import register_views
from marketloom.sources.warehouse import Report, Warehouse


@dataclass(frozen=True)
class FundamentalsRefreshResult:
    """Reports of the input skipped during a refresh and the key violations found after it."""

    skipped: Report
    breaches: Report


def archive_raw_filings(outline: DataFrame, warehouse: Warehouse) -> None:
    """Append as-reported facts from new documents to the archive."""
    warehouse.table(catalog.FILING_ARCHIVE).insert_if_absent(
        extract_raw_filings(outline)
    )


def upsert_entities(
    outline: DataFrame, warehouse: Warehouse, cik_map: DataFrame
) -> None:
    """Upsert companies, preserving existing user-supplied industry labels."""
    table = warehouse.table(catalog.ENTITIES)
    industries = table.read().select("cik", "industry")
    table.upsert(
        star.build_entities(outline, cik_map).join(industries, "cik", "left"),
        newest_by=DOCUMENT_ORDER,
    )


def label_industries(labels: DataFrame, warehouse: Warehouse) -> None:
    """Update ``industry`` for existing companies by ``cik``, using the minimum label if there are several."""
    table = warehouse.table(catalog.ENTITIES)
    industries = labels.groupBy("cik").agg(F.min("industry").alias("industry"))
    table.upsert(table.scan().drop("industry").join(industries, "cik"))


def upsert_filings(outline: DataFrame, warehouse: Warehouse) -> None:
    """Upsert filings."""
    warehouse.table(catalog.FILINGS).upsert(
        star.build_filings(outline), newest_by=DOCUMENT_ORDER
    )


def insert_new_concepts(outline: DataFrame, warehouse: Warehouse) -> None:
    """Insert new concepts, leaving existing rows unchanged."""
    warehouse.table(catalog.CONCEPTS).insert_if_absent(star.build_concepts(outline))


def insert_new_units(outline: DataFrame, warehouse: Warehouse) -> None:
    """Insert new units, leaving existing rows unchanged."""
    warehouse.table(catalog.UNITS).insert_if_absent(star.build_units(outline))


def upsert_numeric_facts(outline: DataFrame, warehouse: Warehouse) -> None:
    """Upsert numeric facts. Reloading a document preserves their ``created_at``."""
    table = warehouse.table(catalog.NUMERIC_FACTS)
    table.upsert(
        star.build_numeric_facts(outline),
        newest_by=DOCUMENT_ORDER,
        ignore=["created_at"],
    )


def upsert_text_facts(outline: DataFrame, warehouse: Warehouse) -> None:
    """Upsert text facts."""
    warehouse.table(catalog.TEXT_FACTS).upsert(
        star.build_text_facts(outline), newest_by=DOCUMENT_ORDER
    )


def load_company_facts(
    documents: DataFrame,
    cik_map: DataFrame,
    warehouse: Warehouse,
    archive: bool = False,
    run: str | None = None,
) -> Report:
    """Merge documents into all six star-schema tables, creating any that are missing, and report skipped input.

    The documents are parsed once, and the tables are written concurrently from the materialized result.
    """
    outline = flatten_documents(documents) if archive else _flatten_for_merge(documents)
    with storage.scratch_folder(warehouse.spark) as scratch_dir:
        return _load_flattened(
            storage.materialize(outline, scratch_dir), cik_map, warehouse, archive, run
        )


def _flatten_for_merge(documents: DataFrame) -> DataFrame:
    """Flatten documents, allowing duplicates. Unlike the archive, the star-schema load deduplicates by key."""
    return flatten_documents(documents, in_place=can_parse_in_place(documents)).drop(
        "fact_json"
    )


def _load_flattened(
    outline: DataFrame,
    cik_map: DataFrame,
    warehouse: Warehouse,
    archive: bool,
    run: str | None,
) -> Report:
    steps = [
        partial(upsert_entities, cik_map=cik_map),
        upsert_filings,
        insert_new_concepts,
        insert_new_units,
        upsert_numeric_facts,
        upsert_text_facts,
    ]
    if archive:
        steps.append(archive_raw_filings)
    report_skipped = partial(
        warehouse.write_report,
        "skipped_facts",
        find_skipped_input(outline).distinct(),
        run,
    )
    return run_concurrently(
        warehouse.spark,
        report_skipped,
        *[partial(step, outline, warehouse) for step in steps]
    )[0]


def publish_mart(warehouse: Warehouse) -> None:
    """Fully rebuild the quarterly wide table and register it as a SQL view."""
    warehouse.table(catalog.MART).replace_all(mart_quarterly(warehouse.star()))
    register_views(warehouse, [catalog.MART])


def update_fundamentals(
    documents: DataFrame, cik_map: DataFrame, warehouse: Warehouse, run: str
) -> None:
    """Incrementally load a small batch of documents and recompute mart rows for the affected companies only.

    The affected companies are persisted under ``run`` before the merge so that a retry can recover them.
    After a partial failure, the tables no longer show which company a reassigned filing used to belong to.
    """
    mart = warehouse.table(catalog.MART)
    if not mart.is_written():
        load_company_facts(documents, cik_map, warehouse, run=run)
        publish_mart(warehouse)
        return
    with storage.scratch_folder(warehouse.spark) as scratch_dir:
        outline = storage.materialize(_flatten_for_merge(documents), scratch_dir)
        star_before = warehouse.star()
        warehouse.write_report(
            "mart_companies", star.find_affected_companies(outline, star_before), run
        )
        affected_companies = warehouse.read_attempts("mart_companies", run)
        _load_flattened(outline, cik_map, warehouse, False, run)
        star_after = warehouse.star()
        reports = star_after.reports.join(affected_companies, "cik", "left_semi")
        mart.replace_groups(
            build_mart_for_reports(star_after, reports, scratch_dir), affected_companies
        )
    register_views(warehouse, [catalog.MART])


def refresh_fundamentals(
    documents: DataFrame, cik_map: DataFrame, warehouse: Warehouse
) -> FundamentalsRefreshResult:
    """Archive and load the documents, then validate key constraints and publish the mart."""
    skipped = load_company_facts(documents, cik_map, warehouse, archive=True)
    violations, _ = run_concurrently(
        warehouse.spark,
        partial(check_star_schema, warehouse),
        partial(publish_mart, warehouse),
    )
    return FundamentalsRefreshResult(skipped, violations)
