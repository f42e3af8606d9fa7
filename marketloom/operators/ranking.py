"""Exact ranks and medians for large or skewed groups.

``rank()`` and ``median()`` send a whole group to one task, and a single day or industry can hold a large
share of all rows. This module range-partitions the rows (or their distinct values, for a median) evenly,
as a sort does. A large group then spans many partitions, and only per-partition totals are combined.

Range boundaries are sampled, so the partitioned data is eagerly materialized to shared storage to keep it
consistent across tasks. Rows with a null group key or value are excluded from the calculation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    desc_nulls_last,
    inline,
    lit,
    rank,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from marketloom.sources import storage


class Distribution:
    """Range-partitioned frequency distribution of a column within each group.

    ``values`` holds each distinct value with its row ``count`` and its partition ID in ``range``.
    """

    def __init__(self, rows: DataFrame, group_cols: Sequence[str], value: str):
        self._group, self._value = list(group_cols), value
        value_counts = (
            rows.dropna(subset=[*group_cols, value]).groupBy(*group_cols, value).count()
        )
        partitioned = value_counts.repartitionByRange(*group_cols, value).withColumn(
            "range", spark_partition_id()
        )
        self.values = storage.materialize(partitioned)

    def median(self, output_col: str) -> DataFrame:
        """Return each group's median as ``output_col``, averaging the two middle values for an even count."""
        midpoint = col("total") / 2
        cumulative_count = col("reached")
        value = col(self._value)
        median_ranges = self._ranges().filter(
            midpoint.between(col("before"), col("before") + col("size"))
        )
        lower = F.min(when(cumulative_count >= midpoint, value))
        upper = F.min(when(cumulative_count > midpoint, value))
        return (
            self._accumulate(median_ranges)
            .groupBy(*self._group)
            .agg(((lower + upper) / 2).alias(output_col))
        )

    def _ranges(self) -> DataFrame:
        """Return the row count (``size``), row offset (``before``) and group ``total`` per group and partition."""
        row_count = F.sum("count")
        group_window = Window.partitionBy(*self._group)
        return self.values.groupBy(*self._group, "range").agg(
            row_count.alias("size"),
            (F.sum(row_count).over(group_window.orderBy("range")) - row_count).alias(
                "before"
            ),
            F.sum(row_count).over(group_window).alias("total"),
        )

    def _accumulate(self, ranges: DataFrame) -> DataFrame:
        """Return the values in ``ranges`` with their inclusive cumulative row count in the group as ``reached``."""
        partition_cols = [*self._group, "range"]
        cumulative_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(self._value)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return self.values.join(ranges, partition_cols).withColumn(
            "reached", col("before") + F.sum("count").over(cumulative_window)
        )


def with_rank(
    rows: DataFrame, group_cols: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Add each row's rank within its group, ordered by ``value`` descending.

    Rows are range-partitioned, materialized once and ranked within each partition. Ties may span partitions,
    so the global rank uses both the partition's row offset and the number of rows greater than its maximum.
    """
    partition_cols = [*group_cols, "range"]
    sort_order = desc_nulls_last(value)
    partitioned = rows.repartitionByRange(
        *group_cols, sort_order, xxhash64(*rows.columns)
    )
    materialized = storage.materialize(
        partitioned.withColumn("range", spark_partition_id())
    )

    row_count = F.sum("count")
    row_offset = (
        F.sum(row_count).over(Window.partitionBy(*group_cols).orderBy("range"))
        - row_count
    )
    min_entry = F.min(struct(value, "count"))
    value_counts = (
        materialized.dropna(subset=[*group_cols, value])
        .groupBy(*partition_cols, value)
        .count()
    )
    partition_stats = value_counts.groupBy(*partition_cols).agg(
        row_offset.alias("before"),
        array(F.max(value), min_entry[value]).alias("edge"),
        array(lit(0), row_count - min_entry["count"]).alias("above"),
    )
    boundaries = partition_stats.select(
        *partition_cols, "before", inline(arrays_zip("edge", "above"))
    )
    greater_count = F.min(col("before") + col("above")).over(
        Window.partitionBy(*group_cols, "edge")
    )
    rank_offsets = (
        boundaries.withColumn("greater", greater_count)
        .groupBy(*partition_cols, "before")
        .agg(F.min("greater").alias("greater"))
    )

    local_rank = rank().over(Window.partitionBy(*partition_cols).orderBy(sort_order))
    global_rank = (
        when(col(value).isNull(), None)
        .when(local_rank == 1, col("greater") + 1)
        .otherwise(col("before") + local_rank)
    )
    return materialized.join(rank_offsets, partition_cols, "left").select(
        *rows.columns, global_rank.alias(output_col)
    )


def exact_median(
    rows: DataFrame, group_cols: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Return the exact median of ``value`` for each group."""
    return Distribution(rows, group_cols, value).median(output_col)
