"""Flatten company-facts documents, which nest lists of facts by namespace, concept and unit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    lit,
    octet_length,
    posexplode_outer,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    try_variant_get,
    when,
    xxhash64,
    year,
)

from marketloom.functions.dates import parse_iso_date
from marketloom.functions.json_values import (
    json_integer,
    json_number,
    json_string,
    is_json_number,
    with_parsed_json,
)

DOCUMENT_SCHEMA = """struct<
    cik: variant,
    entityName: string,
    facts: map<string, map<string, struct<label: string, description: string, units: map<string, array<variant>>>>>
>"""
FACT_SCHEMA = """struct<
    accn: string, start: string, `end`: string, val: variant,
    fy: variant, fp: string, form: string, filed: string, frame: string
>"""

# Documents fetched later supersede earlier ones, regardless of arrival time.
DOCUMENT_ORDER = ("fetched_at", "doc_id")
FACT_POSITION_KEY = ("ns", "concept", "unit_key", "position")
FACT_FIELDS = (
    "accn",
    "form",
    "fp",
    "fy",
    "period_start",
    "period_end",
    "filed_date",
    "frame",
    "value",
    "value_text",
)
# Shuffling the bodies is worthwhile above this duplicate ratio or this skew (largest task / mean bytes per core).
MAX_DUPLICATE_RATIO = 0.1
MAX_TASK_SKEW = 4


def can_parse_in_place(documents: DataFrame) -> bool:
    """Return whether duplicate ``doc_id`` rows are rare and identical, and the scan partitions are balanced."""
    row_stats = documents.select(
        "doc_id",
        spark_partition_id().alias("task"),
        octet_length("body").alias("size"),
        xxhash64("fetched_at", "body").alias("content"),
    )
    doc_stats = row_stats.groupBy("doc_id").agg(
        F.min("task").alias("task"),
        F.sum("size").alias("size"),
        (F.sum("size") - F.max("size")).alias("copied"),
        (F.min("content") != F.max("content")).alias("differs"),
    )
    agg_exprs = (
        F.sum("size").alias("size"),
        F.sum("copied").alias("copied"),
        F.max("differs").alias("differs"),
    )
    total_bytes, duplicate_bytes, has_conflicts, max_task_bytes = (
        doc_stats.groupBy("task").agg(*agg_exprs).agg(*agg_exprs, F.max("size")).first()
    )
    if has_conflicts or not total_bytes:
        return False
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    return (
        duplicate_bytes <= MAX_DUPLICATE_RATIO * total_bytes
        and max_task_bytes <= MAX_TASK_SKEW * total_bytes / num_cores
    )


def flatten_documents(documents: DataFrame, in_place: bool = False) -> DataFrame:
    """Flatten documents to one row per leaf. All star-schema tables are derived from the result.

    Fact rows have a ``position`` in their list. An incomplete branch, such as a concept without units, yields a
    row with nulls for the deeper levels. An unusable document yields a single row with a null ``cik``.

    Documents are deduplicated by ``doc_id``, which shuffles all bodies. With ``in_place`` they are parsed without
    that shuffle, so duplicate documents produce duplicate rows.
    """
    if not in_place:
        documents = documents.dropDuplicates(["doc_id"])
    document = col("document")
    fact = col("fact")
    text = col("text")
    cik_text = coalesce(
        json_string(document["cik"]), json_integer(document["cik"]).cast("string")
    )
    doc_columns = [*DOCUMENT_ORDER, "well_formed", "cik", "entity_name"]
    is_first_entry = coalesce(col("position"), lit(0)) == 0
    return (
        with_parsed_json(documents, "document", col("body"), DOCUMENT_SCHEMA, "doc_id")
        .withColumns(
            {
                "well_formed": document.isNotNull(),
                "cik": when(
                    cik_text.rlike(r"^\d{1,10}\z"), cik_text.try_cast("bigint")
                ),
                "entity_name": document["entityName"],
            }
        )
        .select(
            *doc_columns,
            explode_outer(when(col("cik").isNotNull(), document["facts"])).alias(
                "ns", "concepts"
            ),
        )
        .select(*doc_columns, "ns", explode_outer("concepts").alias("concept", "about"))
        .select(
            *doc_columns,
            "ns",
            "concept",
            "about.label",
            "about.description",
            "about.units",
        )
        .select("*", explode_outer("units").alias("unit_key", "entries"))
        .select("*", posexplode_outer("entries").alias("position", "entry"))
        .withColumn("fact", explode(array(try_variant_get("entry", "$", FACT_SCHEMA))))
        .withColumn("text", json_string(fact["val"]))
        .select(
            *doc_columns,
            *FACT_POSITION_KEY,
            # Labels and descriptions are long, so keep them once per list rather than on every fact.
            when(is_first_entry, col("label")).alias("label"),
            when(is_first_entry, col("description")).alias("description"),
            "fact.accn",
            "fact.form",
            "fact.fp",
            json_integer(fact["fy"]).try_cast("int").alias("fy"),
            parse_iso_date(fact["start"]).alias("period_start"),
            parse_iso_date(fact["end"]).alias("period_end"),
            parse_iso_date(fact["filed"]).alias("filed_date"),
            "fact.frame",
            when(is_json_number(text), text.try_cast("double"))
            .otherwise(json_number(fact["val"]))
            .alias("value"),
            when(~is_json_number(text), text).alias("value_text"),
            to_json("entry").alias("fact_json"),
        )
    )


def filter_fact_rows(flattened_docs: DataFrame) -> DataFrame:
    """Filter flattened documents to their fact rows, including invalid facts."""
    return flattened_docs.filter(col("position").isNotNull())


def flatten_company_facts(documents: DataFrame) -> DataFrame:
    """Return one typed row per fact across all namespaces, concepts and units. Missing or invalid fields are null."""
    return filter_fact_rows(flatten_documents(documents)).select(
        "doc_id", "cik", *FACT_POSITION_KEY, *FACT_FIELDS
    )


def find_skipped_input(flattened_docs: DataFrame) -> DataFrame:
    """Return the documents and facts excluded from all fact tables, with the reason in ``status``."""
    reason = (
        when(~col("well_formed"), "malformed_document")
        .when(col("cik").isNull(), "document_without_cik")
        .when(col("position").isNull(), None)
        .when(col("accn").isNull(), "fact_without_accn")
        .when(col("period_end").isNull(), "fact_without_end")
        .when(col("value").isNull() & col("value_text").isNull(), "fact_without_value")
    )
    return flattened_docs.select(
        "doc_id", "cik", *FACT_POSITION_KEY, reason.alias("status")
    ).filter(col("status").isNotNull())


def extract_raw_filings(flattened_docs: DataFrame) -> DataFrame:
    """Collect the as-reported facts into one JSON array per document and accession number.

    Each array comes from a single input row, so its size is bounded by data a task has already held in memory.
    """
    position_json = to_json(struct(*FACT_POSITION_KEY))
    entry = concat(
        lit('{"place":'),
        position_json,
        lit(',"fact":'),
        coalesce("fact_json", lit("null")),
        lit("}"),
    )
    entries = array_join(sort_array(collect_list(entry)), ",")
    return (
        filter_fact_rows(flattened_docs)
        .groupBy("doc_id", "cik", "accn")
        .agg(
            year(F.min("filed_date")).alias("year"),
            count("*").alias("fact_count"),
            concat(lit("["), entries, lit("]")).alias("facts_json"),
        )
    )
