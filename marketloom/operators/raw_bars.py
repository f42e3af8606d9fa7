"""Transform landed per-ticker files into price table rows.

A file is the set of raw bars that share ``file_name`` and ``landed_at``. Loading is all-or-nothing per file.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, count_if, lit, when

from marketloom.functions.dates import leading_day
from marketloom.functions.symbols import PRICE_FILE_SUFFIX, file_ticker, is_price_file
from marketloom.operators.merge import dedupe_by_key
from marketloom.sources import storage

FILE_KEY_COLUMNS = ("file_name", "landed_at")
BAR_KEY_COLUMNS = ("ticker", "dt")
BAR_VALUE_COLUMNS = ("open", "high", "low", "close", "adj_close", "volume")
# The latest delivery of a bar takes precedence. The value columns are only a deterministic tiebreaker.
BAR_PRECEDENCE = ("landed_at", *BAR_VALUE_COLUMNS)


def conform_bars(raw_bars: DataFrame) -> DataFrame:
    """Conform rows from price files to the price table schema. ``dt`` is null where the date is invalid."""
    file_name = col("file_name")
    return raw_bars.filter(is_price_file(file_name)).select(
        *FILE_KEY_COLUMNS,
        file_ticker(file_name).alias("ticker"),
        leading_day(col("date")).alias("dt"),
        "open",
        "high",
        "low",
        "close",
        col("adjclose").alias("adj_close"),
        "volume",
    )


def load_report(raw_bars: DataFrame) -> DataFrame:
    """Return each file's load status: ``rejected`` if it has any invalid date, otherwise ``loaded``."""
    counts = (
        conform_bars(raw_bars)
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            count_if(col("dt").isNull()).alias("bad_rows"),
        )
    )
    status = when(col("bad_rows") > 0, "rejected").otherwise("loaded")
    ticker = file_ticker(col("file_name"))
    return counts.select(
        *FILE_KEY_COLUMNS,
        ticker.alias("ticker"),
        "row_count",
        "bad_rows",
        status.alias("status"),
    )


def get_excluded_files(report: DataFrame) -> DataFrame:
    """Return the files in a ``load_report`` whose status is not ``loaded``."""
    return report.filter(col("status") != "loaded").select(*FILE_KEY_COLUMNS)


def get_bars_excluding_files(
    raw_bars: DataFrame, excluded_files: DataFrame
) -> DataFrame:
    """Return conformed bars from all price files except ``excluded_files``."""
    return (
        conform_bars(raw_bars)
        .join(excluded_files, list(FILE_KEY_COLUMNS), "left_anti")
        .drop("file_name")
    )


def get_accepted_bars(raw_bars: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Return all bars from files that pass validation.

    The list of rejected files is eagerly materialized to shared storage so that Spark knows its size. Spark
    can then broadcast a small list, and shuffles the bars by file only when the list is large.
    """
    return get_bars_excluding_files(
        raw_bars,
        storage.materialize(get_excluded_files(load_report(raw_bars)), scratch_dir),
    )


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Keep the most recently delivered bar for each ticker and date."""
    return dedupe_by_key(bars, BAR_KEY_COLUMNS, BAR_PRECEDENCE)


def histories_to_raw_bars(histories: DataFrame) -> DataFrame:
    """Convert fetched price histories to raw bars, treating each ticker as one file."""
    return histories.withColumn(
        "file_name", concat("ticker", lit(PRICE_FILE_SUFFIX))
    ).drop("ticker")


def merge_load_reports(report: DataFrame, history_report: DataFrame) -> DataFrame:
    """Union both reports, marking files that landed before their ticker's full history as ``superseded``."""
    fetch_times = history_report.select("ticker", col("landed_at").alias("fetched_at"))
    status = when(col("landed_at") < col("fetched_at"), "superseded").otherwise(
        col("status")
    )
    updated_report = report.join(fetch_times, "ticker", "left").withColumn(
        "status", status
    )
    return history_report.unionByName(
        updated_report.drop("fetched_at"), allowMissingColumns=True
    )
