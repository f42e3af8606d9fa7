"""Readers for exchange symbol lists. A missing file is read as an empty DataFrame."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketloom.functions.symbols import strip_whitespace
from marketloom.sources import storage
from marketloom.sources.catalog import STRING, columns
from marketloom.sources.exports import CSV_OPTIONS

SYMBOL_COLUMN = "Symbol"


def read_listing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct raw values of the ``Symbol`` column. ``NA`` is treated as a symbol, not as null."""
    if (
        storage.exists(spark, path)
        and (df := spark.read.options(**CSV_OPTIONS).csv(path)).columns
    ):
        return _select_distinct_symbols(df, col(SYMBOL_COLUMN))
    return storage.empty_dataframe(spark, columns(symbol=STRING))


def read_listing_text(spark: SparkSession, path: str) -> DataFrame:
    """Read distinct symbols from a text file with one per line, stripping surrounding whitespace."""
    if storage.exists(spark, path):
        return _select_distinct_symbols(
            spark.read.text(path), strip_whitespace(col("value"))
        )
    return storage.empty_dataframe(spark, columns(symbol=STRING))


def read_listings(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read and union symbol lists into a DataFrame with ``list_file`` and ``symbol`` columns.

    ``paths`` maps list names to paths. Names ending in ``.csv`` are read as CSV, and the rest as text.
    Each list is read separately because their headers differ.
    """
    listing_dfs = [
        storage.empty_dataframe(spark, columns(list_file=STRING, symbol=STRING))
    ]
    for name, path in paths.items():
        read_listing = read_listing_csv if name.endswith(".csv") else read_listing_text
        listing_dfs.append(read_listing(spark, path).withColumn("list_file", lit(name)))
    return reduce(DataFrame.unionByName, listing_dfs)


def _select_distinct_symbols(df: DataFrame, symbol_col: Column) -> DataFrame:
    return df.select(symbol_col.alias("symbol")).filter(col("symbol") != "").distinct()
