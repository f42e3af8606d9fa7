"""Helpers for deriving tickers from listing symbols and file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    nullif,
    regexp_replace,
    translate,
    upper,
    when,
)

PRICE_FILE_SUFFIX = ".parquet"


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. ``trim`` would leave tabs and non-breaking spaces."""
    space = r"\p{IsWhite_Space}"
    # The lookbehind avoids quadratic rescanning of interior whitespace runs.
    return regexp_replace(text, rf"^{space}++|(?<!{space}){space}++\z", "")


def clean_symbol(symbol: Column) -> Column:
    """Normalize a symbol to vendor format: uppercase, with ``-`` before the share class. Return null if blank."""
    return nullif(translate(upper(strip_whitespace(symbol)), "^.", "--"), lit(""))


def is_price_file(file_name: Column) -> Column:
    """Check for the price file suffix, which excludes incomplete files such as ``abc.parquet.tmp``."""
    return file_name.endswith(PRICE_FILE_SUFFIX)


def file_ticker(file_name: Column) -> Column:
    """Extract the ticker from a price file name. Return null for other files."""
    stem = left(file_name, length(file_name) - len(PRICE_FILE_SUFFIX))
    return when(is_price_file(file_name), upper(stem))
