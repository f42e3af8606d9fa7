"""Build star schema dimension and fact rows from flattened company-facts documents.

Rows keep their document's ``fetched_at`` and ``doc_id``, which merges use to identify the latest version.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    current_timestamp,
    lit,
    struct,
    unix_micros,
)

from marketloom.functions.keys import concept_id, fact_id, hash_id
from marketloom.operators.companies import company_tickers
from marketloom.operators.documents import DOCUMENT_ORDER, FACT_POSITION_KEY
from marketloom.operators.mart import StarSchema
from marketloom.operators.merge import dedupe_by_key


def _select_branch_rows(flattened_docs: DataFrame) -> DataFrame:
    """Select one row per fact array and one per document branch that has no facts."""
    return flattened_docs.filter(col("position").isNull() | (col("position") == 0))


def _filter_valid_facts(flattened_docs: DataFrame) -> DataFrame:
    return flattened_docs.filter(
        col("accn").isNotNull() & col("period_end").isNotNull()
    )


def build_entities(flattened_docs: DataFrame, cik_map: DataFrame) -> DataFrame:
    """Build one row per ``cik``, with the name from its latest document and the ticker from ``cik_map``."""
    entities = (
        _select_branch_rows(flattened_docs)
        .filter(col("cik").isNotNull())
        .select("cik", "entity_name", *DOCUMENT_ORDER)
    )
    latest = dedupe_by_key(entities, ["cik"], DOCUMENT_ORDER)
    return latest.join(company_tickers(cik_map), "cik", "left").select(
        "cik", "ticker", "entity_name", *DOCUMENT_ORDER
    )


def build_filings(flattened_docs: DataFrame) -> DataFrame:
    """Build one row per accession number from the filing's first fact in the latest document."""
    columns = [
        "accn",
        "cik",
        "form",
        "fp",
        "fy",
        "filed_date",
        "period_end",
        "frame",
        *DOCUMENT_ORDER,
    ]
    # Invert the document order so that a single minimum selects the latest document and its first fact.
    reverse_doc_order = struct(
        bitwise_not(unix_micros("fetched_at")), bitwise_not("doc_id")
    )
    facts = _filter_valid_facts(flattened_docs).select(
        *columns, reverse_doc_order.alias("age"), *FACT_POSITION_KEY
    )
    return dedupe_by_key(
        facts, ["accn"], ["age", *FACT_POSITION_KEY], keep="first"
    ).select(*columns)


def build_concepts(flattened_docs: DataFrame) -> DataFrame:
    """Build one row per namespace and name from the earliest document, including concepts with no facts."""
    concept_rows = _select_branch_rows(flattened_docs).filter(
        col("concept").isNotNull()
    )
    concepts = concept_rows.select(
        "ns", col("concept").alias("name"), "label", "description", *DOCUMENT_ORDER
    )
    earliest = dedupe_by_key(
        concepts, ["ns", "name"], DOCUMENT_ORDER, keep="first"
    ).drop(*DOCUMENT_ORDER)
    return earliest.select(concept_id(col("ns"), col("name")).alias("concept_id"), "*")


def build_units(flattened_docs: DataFrame) -> DataFrame:
    """Build one row per distinct ``unit_key``, including units with no facts."""
    units = (
        flattened_docs.select("unit_key")
        .dropna()
        .distinct()
        .withColumn("detail", lit(None).cast("string"))
    )
    return units.select(hash_id(col("unit_key")).alias("unit_id"), "*")


def find_affected_companies(flattened_docs: DataFrame, star: StarSchema) -> DataFrame:
    """Find companies whose mart rows may change when the documents merge into ``star``; ``status`` is the reason."""
    existing_filings = star.filings.join(
        _filter_valid_facts(flattened_docs).select("accn").distinct(),
        "accn",
        "left_semi",
    )
    rows_by_reason = {"has_document": flattened_docs, "held_filing": existing_filings}
    new_concepts = build_concepts(flattened_docs).join(
        star.concepts, "concept_id", "left_anti"
    )
    if not new_concepts.isEmpty():
        orphan_fact_accns = (
            star.facts.join(new_concepts, "concept_id", "left_semi")
            .select("accn")
            .distinct()
        )
        rows_by_reason["concept_arrived"] = star.filings.join(
            orphan_fact_accns, "accn", "left_semi"
        )
    company_dfs = [
        df.select("cik", lit(reason).alias("status"))
        for reason, df in rows_by_reason.items()
    ]
    return reduce(DataFrame.union, company_dfs).dropna().distinct()


def _deduplicate_facts(facts: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``fact_id``, keeping the last entry in the latest document."""
    fact_key = fact_id(
        *map(col, ("accn", "concept_id", "period_end", "period_start", "unit_key"))
    )
    keyed_facts = facts.withColumn(
        "concept_id", concept_id(col("ns"), col("concept"))
    ).select(
        fact_key.alias("fact_id"),
        "cik",
        "accn",
        "concept_id",
        *columns,
        *DOCUMENT_ORDER,
        "position"
    )
    return dedupe_by_key(keyed_facts, ["fact_id"], [*DOCUMENT_ORDER, "position"]).drop(
        "position"
    )


def build_numeric_facts(flattened_docs: DataFrame) -> DataFrame:
    """Build deduplicated numeric facts, with the load time as ``created_at``."""
    numeric_facts = (
        _filter_valid_facts(flattened_docs)
        .filter(col("value").isNotNull())
        .withColumn("unit_id", hash_id(col("unit_key")))
    )
    latest = _deduplicate_facts(
        numeric_facts, "unit_id", "period_start", "period_end", "frame", "value"
    )
    return latest.withColumns(
        {"decimals": lit(None).cast("int"), "created_at": current_timestamp()}
    )


def build_text_facts(flattened_docs: DataFrame) -> DataFrame:
    """Build deduplicated text facts."""
    return _deduplicate_facts(
        _filter_valid_facts(flattened_docs).filter(col("value_text").isNotNull()),
        "value_text",
    )
