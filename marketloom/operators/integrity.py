"""Checks for primary and foreign key constraints, which Parquet tables don't enforce."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    spark_partition_id,
    struct,
    to_json,
    when,
    year,
    zeroifnull,
)

from marketloom.operators.skew import crowded_rows

ROWS_PER_TASK = 500_000
# Above this multiple of the target rows per task, a counting task would need about as much memory as the scan saves.
MAX_TASK_LOAD_FACTOR = 4


@dataclass(frozen=True)
class UniqueKey:
    """Constraint that the key ``columns`` of ``rows`` are non-null and unique."""

    table_name: str
    rows: DataFrame
    columns: tuple[str, ...]


@dataclass(frozen=True)
class ForeignKey:
    """Constraint that non-null ``column`` values in ``rows`` (keyed by ``row_key``) exist in ``parents``."""

    table_name: str
    rows: DataFrame
    row_key: str
    column: str
    parents: DataFrame


def _with_key_labels(key: UniqueKey, df: DataFrame) -> DataFrame:
    return df.select(
        lit(key.table_name).alias("table_name"),
        lit(",".join(key.columns)).alias("key_name"),
        "*",
    )


def _has_null(key: UniqueKey) -> Column:
    return reduce(or_, map(isnull, key.columns))


def _task_counts(spark: SparkSession, num_tasks: int) -> tuple[int, int]:
    """Return the number of tasks for the partial count stage and the final sum stage.

    A scan task streams its shuffle output only up to the bypass merge threshold; with more partitions, it buffers
    its whole input split in memory. The count stage is therefore capped at that threshold while its tasks stay small.
    """
    parallelism = spark.sparkContext.defaultParallelism
    threshold = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    count_tasks = (
        min(num_tasks, threshold)
        if num_tasks <= threshold * MAX_TASK_LOAD_FACTOR
        else num_tasks
    )
    return max(parallelism, count_tasks), max(parallelism, num_tasks)


def _value_counts(key: UniqueKey, rows_per_task: int) -> DataFrame:
    """Return the ``count`` of each key value that may be duplicated or contains a null.

    Keys are nearly unique and compress well, so Spark's size-based partitioning would put millions in one task.
    This limits each task to roughly ``MAX_TASK_LOAD_FACTOR`` times ``rows_per_task``. Null and hot keys are
    pre-aggregated per input partition to avoid skew. All other keys are fully counted after the first shuffle,
    and enter the second only if duplicated.
    """
    num_tasks = math.ceil(key.rows.count() / rows_per_task)
    count_tasks, sum_tasks = _task_counts(key.rows.sparkSession, num_tasks)
    # Partition dates by month so that adjacent rows stay together and compress well in the shuffle.
    date_column = next(
        (
            name
            for name, dtype in key.rows.dtypes
            if name in key.columns and dtype == "date"
        ),
        None,
    )
    other_columns = [name for name in key.columns if name != date_column]
    month = year(date_column) * 12 + F.month(date_column) if date_column else lit(0)
    needs_salt = _has_null(key)
    if (
        num_tasks > 1
        and (is_skewed := crowded_rows(key.rows, [*other_columns, month], count_tasks))
        is not None
    ):
        needs_salt |= is_skewed
    # One column holds the month or the partition ID (encoded as a negative); two would enlarge the tasks' hash tables.
    salt = "month_or_input_partition"
    return (
        key.rows.select(
            *key.columns,
            when(needs_salt, -1 - spark_partition_id()).otherwise(month).alias(salt),
        )
        .repartition(count_tasks, *other_columns, salt)
        .groupBy(*key.columns, salt)
        .count()
        .filter((col("count") > 1) | (col(salt) < 0))
        .drop(salt)
        .repartition(sum_tasks, *key.columns)
        .groupBy(*key.columns)
        .agg(zeroifnull(F.sum("count")).alias("count"))
    )


def offending_keys(
    keys: Iterable[UniqueKey], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return each null or duplicate key as JSON, with its row count and ``status`` (``null_key`` or ``repeated_key``).

    Each table is counted eagerly to allocate one task per ``rows_per_task`` rows.
    """

    def find_violations(key: UniqueKey) -> DataFrame:
        key_json = to_json(struct(*key.columns), {"ignoreNullFields": "false"})
        status = when(_has_null(key), "null_key").when(col("count") > 1, "repeated_key")
        counts = _value_counts(key, rows_per_task).filter(status.isNotNull())
        return counts.select(
            key_json.alias("key_value"),
            col("count").alias("occurrences"),
            status.alias("status"),
        )

    return reduce(
        DataFrame.unionByName,
        [_with_key_labels(key, find_violations(key)) for key in keys],
    )


def key_violations(keys: Iterable[UniqueKey], violations: DataFrame) -> DataFrame:
    """Summarize ``offending_keys`` per constraint: total rows, null-key rows, duplicate keys and surplus rows."""
    row_counts = [
        _with_key_labels(key, key.rows.agg(count("*").alias("row_count")))
        for key in keys
    ]
    occurrences = col("occurrences")
    is_duplicate = col("status") == "repeated_key"
    return (
        violations.unionByName(
            reduce(DataFrame.unionByName, row_counts), allowMissingColumns=True
        )
        .groupBy("table_name", "key_name")
        .agg(
            F.max("row_count").alias("row_count"),
            zeroifnull(F.sum(when(~is_duplicate, occurrences))).alias("null_key_rows"),
            count_if(is_duplicate).alias("repeated_keys"),
            zeroifnull(F.sum(when(is_duplicate, occurrences - 1))).alias(
                "surplus_rows"
            ),
        )
    )


def orphan_keys(foreign_keys: Iterable[ForeignKey]) -> DataFrame:
    """Return rows whose foreign key has no match in the parent table. Null keys are ignored."""

    def find_orphans(key: ForeignKey) -> DataFrame:
        non_null_df = key.rows.filter(col(key.column).isNotNull())
        return non_null_df.join(key.parents, key.column, "left_anti").select(
            lit(f"{key.table_name}.{key.column}").alias("relation"),
            col(key.row_key).cast("string").alias("child_key"),
            col(key.column).cast("string").alias("missing_key"),
        )

    return reduce(DataFrame.unionByName, map(find_orphans, foreign_keys))
