"""CSV export and import of query results, preserving rows and types on a round trip."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketloom.sources import storage
from marketloom.sources.catalog import BIGINT, DATE, DOUBLE, PRICES, columns
from marketloom.sources.versions import VERSION, Snapshot, new_version_name

log = logging.getLogger(__name__)

# Spreadsheet-compatible CSV: a header row, quotes escaped by doubling, multiline quoted fields, and no trimming.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Column types for lookup and screen results.
RESULT_COLUMN_TYPES = {
    **{field.name: field.dataType for field in PRICES.schema},
    **dict.fromkeys(["date", "start_date", "end_date"], DATE),
    **dict.fromkeys(["start_price", "end_price", "price_change", "pct_change"], DOUBLE),
    **dict.fromkeys(["avg_volume_xy", "avg_volume_zw", "actual_ratio"], DOUBLE),
    **dict.fromkeys(["days_xy", "days_zw"], BIGINT),
}


def export_csv(df: DataFrame, path: str) -> str | None:
    """Write ``df`` as CSV part files, preserving row order, and return the output directory.

    Each export is written to a new version directory under ``path`` and replaces the previous export on commit.
    If ``df`` is empty, write no CSV, invalidate any previous export and return None.
    """
    snapshot = Snapshot.latest(df.sparkSession, path)
    version = new_version_name()
    if df.isEmpty():
        if snapshot.folders:
            snapshot.commit([])
        log.info("Nothing to export")
        return None
    output_dir = f"{path.rstrip('/')}/{version}"
    df.write.options(**CSV_OPTIONS).csv(output_dir)
    snapshot.commit([version])
    log.info("Exported to %s", output_dir)
    return output_dir


def export_if_requested(df: DataFrame, path: str | None) -> DataFrame:
    """Export ``df`` to CSV if a path is given, and return it unchanged."""
    if path is not None:
        export_csv(df, path)
    return df


def read_result_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the current export at ``path``, falling back to an unversioned CSV file or directory.

    With a ``schema``, a missing result returns no rows and mismatched columns raise an error. Without one, column
    names come from the header and types from ``RESULT_COLUMN_TYPES``; Spark infers the types of unknown columns.
    """
    snapshot = Snapshot.latest(spark, path)
    names = storage.list_names(spark, path)
    is_plain_csv = not snapshot.number and any(
        not name.startswith(("_", ".", f"{VERSION}=")) for name in names
    )
    paths = [path] if is_plain_csv else snapshot.paths
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"There is no result at {path}.")
        return storage.empty_dataframe(spark, schema)
    # Use a null sentinel absent from the data so unquoted empty fields read as null and quoted ones as empty strings.
    reader = spark.read.options(
        **CSV_OPTIONS, nullValue="\0null\0", enforceSchema=False, mode="FAILFAST"
    )
    if schema is None:
        has_unknown_columns = not set(reader.csv(paths).columns) <= set(
            RESULT_COLUMN_TYPES
        )
        csv_schema = reader.csv(paths, inferSchema=has_unknown_columns).schema
        schema = columns(
            **{
                field.name: RESULT_COLUMN_TYPES.get(field.name, field.dataType)
                for field in csv_schema
            }
        )
    return reader.schema(schema).csv(paths)
