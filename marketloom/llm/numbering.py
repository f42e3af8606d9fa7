"""Assign consecutive row numbers without shuffling a whole table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    monotonically_increasing_id,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from marketloom.sources import storage

RANGES_PER_PARTITION = 16


def add_row_numbers(
    df: DataFrame, key_cols: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row ``number`` per group of the ``within`` columns, which must be non-null.

    Rows are ordered by the hash of ``key_cols``. Rows that share a hash are rehashed on their content and duplicate
    index to avoid skew: even if a third of the table has a null id or duplicates one row, it is spread across all
    tasks. Numbering depends only on the data, so it is deterministic across task retries.
    """
    hashed = df.withColumn("hash", xxhash64(*key_cols))
    order_cols = ["hash"]
    duplicate_hashes = storage.materialize(
        hashed.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    if not duplicate_hashes.isEmpty():
        duplicates = _number_duplicates(
            hashed.join(duplicate_hashes, "hash", "left_semi").drop("hash")
        )
        duplicates = duplicates.withColumn("hash", xxhash64("content", "copy"))
        order_cols = ["hash", "content", "copy"]
        hashed = hashed.join(duplicate_hashes, "hash", "left_anti").unionByName(
            duplicates, allowMissingColumns=True
        )
    return _number_in_ranges(hashed, order_cols, within).select(*df.columns, "number")


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Add a row hash (``content``) and each row's index among its exact duplicates (``copy``).

    Duplicates differ only in arrival order, which is materialized to keep it stable across task retries.
    Since duplicates are interchangeable, that order does not affect the result.
    """
    hash_cols = {
        "content": xxhash64(to_json(struct("*"))),
        "arrival": xxhash64(monotonically_increasing_id()),
    }
    numbered = _number_in_ranges(
        storage.materialize(df.withColumns(hash_cols)), ["arrival"], ["content"]
    )
    return numbered.drop("arrival").withColumnRenamed("number", "copy")


def _number_in_ranges(
    df: DataFrame, order_cols: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Add a row ``number`` ordered by ``order_cols``, which must start with a hash column and have no ties.

    The hash space is split into equal ranges that are numbered independently. Range offsets come from a two-level
    prefix sum, so each task handles only about the square root of the number of ranges.
    """
    bits = (
        RANGES_PER_PARTITION
        * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    bucketed = df.withColumn("range", shiftright(order_cols[0], 64 - bits))
    range_keys = [*within, "range"]
    size = col("count")

    def sum_preceding(order_col: str, *partition_cols: str) -> Column:
        return (
            F.sum(size).over(
                Window.partitionBy(*within, *partition_cols).orderBy(order_col)
            )
            - size
        )

    range_offsets = (
        bucketed.groupBy(*range_keys)
        .count()
        .withColumn("section", shiftright("range", bits // 2))
        .withColumn("in_section", sum_preceding("range", "section"))
        .groupBy(*within, "section")
        .agg(
            F.sum(size).alias("count"),
            collect_list(struct("range", "in_section")).alias("ranges"),
        )
        .withColumn("before_section", sum_preceding("section"))
        .select(*within, "before_section", inline("ranges"))
    )
    index_in_range = (
        F.row_number().over(Window.partitionBy(*range_keys).orderBy(*order_cols)) - 1
    )
    row_number = col("before_section") + col("in_section") + index_in_range
    return bucketed.join(range_offsets.hint("shuffle_hash"), range_keys).select(
        *df.columns, row_number.alias("number")
    )
