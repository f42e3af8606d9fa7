"""Plans for loading company-facts documents into the star schema."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketloom.jobs import fundamentals as jobs
from marketloom.operators import documents
from marketloom.plans import sql_parts as sql
from marketloom.plans.fundamentals import mart_sql
from marketloom.sources import catalog
from marketloom.sources.catalog import CIK_MAP, COMPANY_FACTS, TableSpec
from marketloom.sources.company_facts import read_company_facts
from marketloom.sources.warehouse import Warehouse


def _explode_json_object_sql(json_expr: str) -> str:
    """Build SQL that explodes a JSON object into key-value rows. Non-object values produce no rows."""
    return f"unnest(map_entries(({sql.json_of_type(json_expr, 'OBJECT')})::JSON::MAP(VARCHAR, JSON)))"


_LATEST_FIRST = "fetched_at DESC, doc_id DESC"
_ALL_DOCUMENTS = rf"""(
    SELECT doc_id, fetched_at, document, document ->> '$.entityName' AS entity_name,
           if(regexp_full_match(document ->> '$.cik', '\d{{1,10}}'), (document ->> '$.cik')::BIGINT, NULL) AS cik
    FROM (SELECT DISTINCT doc_id, fetched_at, {sql.json_of_type("body", "OBJECT")} AS document FROM company_facts)
)"""
_DOCUMENTS = f"(FROM {_ALL_DOCUMENTS} WHERE cik IS NOT NULL)"
_CONCEPTS = f"""(
    SELECT doc_id, fetched_at, cik, ns, member.key AS concept, member.value AS about,
           {sql.hash_id("ns || ':' || concept")} AS concept_id
    FROM (
        SELECT doc_id, fetched_at, cik, space.key AS ns, {_explode_json_object_sql("space.value")} AS member
        FROM (SELECT doc_id, fetched_at, cik, {_explode_json_object_sql("(document -> '$.facts')")} AS space FROM {_DOCUMENTS})
    )
)"""
_UNITS = f"""(
    SELECT * EXCLUDE (member), member.key AS unit_key, json_extract(member.value, '$[*]') AS entries
    FROM (SELECT * EXCLUDE (about), {_explode_json_object_sql("(about -> '$.units')")} AS member FROM {_CONCEPTS})
)"""
_FACTS = rf"""(
    SELECT * EXCLUDE (fact), fact ->> '$.accn' AS accn, fact ->> '$.form' AS form, fact ->> '$.fp' AS fp,
           TRY_CAST({sql.json_integer("fact", "fy")} AS INT) AS fy, fact ->> '$.frame' AS frame,
           {sql.parse_iso_date("fact ->> '$.start'")} AS period_start, {sql.parse_iso_date("fact ->> '$.end'")} AS period_end,
           {sql.parse_iso_date("fact ->> '$.filed'")} AS filed_date,
           regexp_full_match(fact ->> '$.val', '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') AS is_number,
           if(is_number, (fact ->> '$.val')::DOUBLE, NULL) AS value,
           if(json_type(fact, '$.val') = 'VARCHAR' AND NOT is_number, fact ->> '$.val', NULL) AS value_text,
           {sql.hash_id("concat(accn, ':', concept_id, ':', period_end, ':', period_start, ':', unit_key)")} AS fact_id
    FROM (
        SELECT * EXCLUDE (entries), unnest(entries) AS fact, (generate_subscripts(entries, 1) - 1)::INT AS position
        FROM {_UNITS}
    )
)"""
_FILED_FACTS = f"(FROM {_FACTS} WHERE accn IS NOT NULL AND period_end IS NOT NULL)"
_DEDUPLICATE_FACTS = f"QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY {_LATEST_FIRST}, position DESC) = 1"


def _run_load_step(
    source: Warehouse, step: Callable[[DataFrame, Warehouse], None], table: TableSpec
) -> DataFrame:
    """Run a load step against a working copy of the warehouse and return its target table."""
    warehouse = source.working_copy()
    step(documents.flatten_documents(source.read(COMPANY_FACTS)), warehouse)
    return warehouse.read(table)


def flatten_company_facts(
    spark: SparkSession, folder: str, json_files: bool = False
) -> DataFrame:
    """Flatten documents to one typed row per fact. With ``json_files``, ``folder`` holds one JSON file per company."""
    raw_docs = (
        read_company_facts(spark, folder)
        if json_files
        else Warehouse(spark, folder).read(COMPANY_FACTS)
    )
    return documents.flatten_company_facts(raw_docs)


FLATTEN_COMPANY_FACTS_SQL = f"""
    SELECT doc_id, cik, ns, concept, unit_key, position, accn, form, fp, fy, period_start, period_end, filed_date,
           frame, value, value_text
    FROM {_FACTS}
"""


def skipped_company_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents and facts that a load would skip, with the reason for each."""
    return documents.find_skipped_input(
        documents.flatten_documents(Warehouse(spark, folder).read(COMPANY_FACTS))
    )


SKIPPED_COMPANY_FACTS_SQL = f"""
    SELECT doc_id, cik, ns, concept, unit_key, position,
           CASE WHEN accn IS NULL THEN 'fact_without_accn' WHEN period_end IS NULL THEN 'fact_without_end'
                WHEN value IS NULL AND value_text IS NULL THEN 'fact_without_value' END AS status
    FROM {_FACTS} WHERE status IS NOT NULL
    UNION ALL BY NAME
    SELECT doc_id, if(document IS NULL, 'malformed_document', 'document_without_cik') AS status
    FROM {_ALL_DOCUMENTS} WHERE cik IS NULL
"""


def archive_raw_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the as-reported facts by year, company and accession number, and return the archive."""
    return _run_load_step(
        Warehouse(spark, folder), jobs.archive_raw_filings, catalog.FILING_ARCHIVE
    )


def upsert_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert companies from the documents and return the entity dimension."""
    source = Warehouse(spark, folder)
    return _run_load_step(
        source,
        partial(jobs.upsert_entities, cik_map=source.read(CIK_MAP)),
        catalog.ENTITIES,
    )


_NEW_ENTITIES = f"""(
    SELECT cik, ticker, entity_name, industry
    FROM (FROM {_DOCUMENTS} QUALIFY row_number() OVER (PARTITION BY cik ORDER BY {_LATEST_FIRST}) = 1)
    LEFT JOIN (SELECT cik, industry FROM dim_entity) USING (cik)
    LEFT JOIN (
        SELECT TRY_CAST(regexp_replace(cik, '[^0-9]', '', 'g') AS BIGINT) AS cik, min(upper(ticker)) AS ticker
        FROM cik_map GROUP BY 1
    ) USING (cik)
)"""
UPSERT_ENTITIES_SQL = sql.upsert(_NEW_ENTITIES, "dim_entity", "cik")


def upsert_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert filings from the documents and return the filing dimension."""
    return _run_load_step(
        Warehouse(spark, folder), jobs.upsert_filings, catalog.FILINGS
    )


_NEW_FILINGS = f"""(
    SELECT accn, cik, form, fp, fy, filed_date, period_end, frame FROM {_FILED_FACTS}
    QUALIFY row_number() OVER (PARTITION BY accn ORDER BY {_LATEST_FIRST}, ns, concept, unit_key, position) = 1
)"""
UPSERT_FILINGS_SQL = sql.upsert(_NEW_FILINGS, "dim_filing", "accn")


def insert_new_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new concepts from the documents and return the concept dimension."""
    return _run_load_step(
        Warehouse(spark, folder), jobs.insert_new_concepts, catalog.CONCEPTS
    )


_NEW_CONCEPTS = f"""(
    SELECT concept_id, ns, concept, about ->> '$.label', about ->> '$.description' FROM {_CONCEPTS}
    QUALIFY row_number() OVER (PARTITION BY concept_id ORDER BY fetched_at, doc_id, ns) = 1
)"""
INSERT_NEW_CONCEPTS_SQL = sql.upsert("dim_concept", _NEW_CONCEPTS, "concept_id")


def insert_new_units(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new units from the documents and return the unit dimension."""
    return _run_load_step(
        Warehouse(spark, folder), jobs.insert_new_units, catalog.UNITS
    )


_NEW_UNITS = (
    f"(SELECT DISTINCT {sql.hash_id('unit_key')}, unit_key, NULL FROM {_UNITS})"
)
INSERT_NEW_UNITS_SQL = sql.upsert("dim_unit", _NEW_UNITS, "unit_id")


def build_text_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert text-valued facts from the documents and return the text fact table."""
    return _run_load_step(
        Warehouse(spark, folder), jobs.upsert_text_facts, catalog.TEXT_FACTS
    )


BUILD_TEXT_FACTS_SQL = f"""
    SELECT fact_id, cik, accn, concept_id, value_text
    FROM {_FILED_FACTS} WHERE value_text IS NOT NULL {_DEDUPLICATE_FACTS}
"""


def load_company_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the documents into all star schema tables and return the numeric facts without ``created_at``."""
    source = Warehouse(spark, folder)
    warehouse = source.working_copy()
    jobs.load_company_facts(source.read(COMPANY_FACTS), source.read(CIK_MAP), warehouse)
    return warehouse.read(catalog.NUMERIC_FACTS).drop("created_at")


_NEW_NUMERIC_FACTS = f"""(
    SELECT fact_id, cik, accn, concept_id, {sql.hash_id("unit_key")} AS unit_id, period_start, period_end, frame,
           value, NULL::INT AS decimals
    FROM {_FILED_FACTS} WHERE value IS NOT NULL {_DEDUPLICATE_FACTS}
)"""
LOAD_COMPANY_FACTS_SQL = sql.upsert(
    _NEW_NUMERIC_FACTS, "(SELECT * EXCLUDE (created_at) FROM fact_numeric)", "fact_id"
)


def refresh_fundamentals(spark: SparkSession, folder: str) -> DataFrame:
    """Archive and load the documents, validate the keys, and return the rebuilt mart."""
    source = Warehouse(spark, folder)
    warehouse = source.working_copy()
    jobs.refresh_fundamentals(
        source.read(COMPANY_FACTS), source.read(CIK_MAP), warehouse
    )
    return warehouse.read(catalog.MART)


REFRESH_FUNDAMENTALS_SQL = mart_sql(
    f"({LOAD_COMPANY_FACTS_SQL})",
    f"({UPSERT_FILINGS_SQL})",
    f"({UPSERT_ENTITIES_SQL})",
    f"({INSERT_NEW_CONCEPTS_SQL})",
)
