"""Reader for company-facts documents stored as one JSON file per company."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from marketloom.sources import storage
from marketloom.sources.catalog import COMPANY_FACTS


def read_company_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Read each top-level ``*.json`` file in ``folder`` as a raw document. Return no rows if the folder is missing.

    ``fetched_at`` is the file's modification time. ``doc_id`` hashes the path and modification time, so a
    rewritten file is treated as a new document.
    """
    if not storage.has_glob_match(spark, folder, "*.json"):
        return storage.empty_dataframe(spark, COMPANY_FACTS.schema)
    return spark.read.text(f"{folder}/*.json", wholetext=True).select(
        xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias(
            "doc_id"
        ),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("body"),
    )
