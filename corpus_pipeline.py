"""Pipeline that turns raw documents into packed training sequences using ``marketloom.llm``.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns. Documents are keyed by ``doc_id``:
the second stage drops rows with a null ID and deduplicates on it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from marketloom.llm import (
    decontamination,
    packing,
    quality,
    queries,
    secret_scan,
    simhash,
)
from marketloom.sources import storage


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return quality.score_quality(docs, with_rows=True).filter("kept").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each connected component of SimHash near-duplicates."""
    components = simhash.find_near_duplicates(docs, shingle_words=3, max_distance=2)
    canonical_ids = components.filter(col("doc_id") == col("component_id")).select(
        col("doc_id").alias("first_id")
    )
    return docs.join(
        canonical_ids, docs["doc_id"] == canonical_ids["first_id"], "left_semi"
    ).dropDuplicates(["doc_id"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    matches = decontamination.find_contamination(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )
    # Materializing gives Spark size statistics, so it broadcasts a small ID list instead of shuffling the documents.
    contaminated_ids = storage.materialize(matches.select("doc_id").distinct())
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` without dropping any documents."""
    masked = secret_scan.redact_secrets(
        docs, secret_scan.scan_secrets(docs, storage.new_folder_path(spark))
    )
    return masked.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its 16-bit token IDs and its position in a training sequence."""
    return packing.pack_pieces(queries.standard_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    with storage.scratch_folder(spark) as scratch_dir:
        for _, stage in STAGES[:-1]:
            docs = storage.materialize(stage(spark, docs, sf_dir), scratch_dir)
        _, last_stage = STAGES[-1]
        return storage.materialize(last_stage(spark, docs, sf_dir))
