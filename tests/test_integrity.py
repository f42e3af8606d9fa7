"""Test that unique key checks give exact counts with a bounded number of key values per task."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, least, lit, nullif

from marketloom.jobs.integrity import check_unique_keys
from marketloom.operators.integrity import UniqueKey, key_violations, offending_keys
from tests.comparison import assert_rows_equal
from tests.test_physical_plans import get_physical_plan


def test_unique_key_check_bounds_task_size_on_large_table(spark, setting, warehouse):
    setting("spark.sql.shuffle.partitions", "1")
    duplicates_df = spark.range(1_200_000, numPartitions=1).select(
        (col("id") % 600_000).alias("id")
    )
    totals = check_unique_keys([UniqueKey("facts", duplicates_df, ("id",))], warehouse)
    assert_rows_equal(totals, [("facts", "id", 1_200_000, 0, 600_000, 600_000)])
    # Each aggregation task writes its own file, so rows per file equals key values per task.
    task_counts_df = (
        spark.read.parquet(f"{warehouse.root}/reports/offending_keys")
        .groupBy("_metadata.file_path")
        .count()
    )
    assert task_counts_df.agg(F.max("count")).first()[0] <= 500_000


@pytest.mark.parametrize("rows_per_task", [20, 10_000])
def test_keys_are_counted_across_input_partitions(spark, rows_per_task):
    values = (
        [("A", 1)] * 300
        + [(None, 1)] * 200
        + [("B", day) for day in range(100)]
        + [("A", None), (None, None)]
    )
    values = [("FAR", 1), *values, ("FAR", 1)]
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(values, 5), "ticker string, day int"
    )
    keys = [UniqueKey("bars", df, ("ticker", "day"))]
    invalid_keys_df = offending_keys(keys, rows_per_task)
    expected = [
        (*value, count, "null_key" if None in value else "repeated_key")
        for value, count in Counter(values).items()
        if None in value or count > 1
    ]
    parsed_df = invalid_keys_df.withColumn("value", from_json("key_value", df.schema))
    assert_rows_equal(parsed_df.select("value.*", "occurrences", "status"), expected)
    assert_rows_equal(
        key_violations(keys, invalid_keys_df),
        [("bars", "ticker,day", 604, 202, 2, 300)],
    )


@pytest.mark.parametrize(
    "size, spread, gathered",
    [(2_000, 200, 200), (2_010, 200, 201), (8_000, 200, 800), (8_010, 801, 801)],
)
def test_first_shuffle_caps_partition_count_while_tasks_stay_small(
    spark, size, spread, gathered
):
    invalid_keys_df = offending_keys(
        [UniqueKey("facts", spark.range(size), ("id",))], rows_per_task=10
    )
    assert re.findall(
        r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(invalid_keys_df)
    ) == [str(gathered), str(spread)]


def test_counts_are_exact_with_fewer_partial_than_final_aggregation_tasks(spark):
    df = spark.range(2_100, numPartitions=3).select(
        nullif(col("id") % 2_000, lit(0)).alias("id")
    )
    invalid_keys_df = offending_keys(
        [UniqueKey("facts", df, ("id",))], rows_per_task=10
    )
    expected = [
        ('{"id":null}', 2, "null_key"),
        *[(f'{{"id":{value}}}', 2, "repeated_key") for value in range(1, 100)],
    ]
    assert_rows_equal(
        invalid_keys_df.select("key_value", "occurrences", "status"), expected
    )


def get_shuffle_row_counts(df) -> list[int]:
    """Execute the query and return the row count of each shuffle, last shuffle first."""

    def iter_shuffle_counts(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_counts(node.plan())
        for index in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(index))

    df.collect()
    return list(
        iter_shuffle_counts(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def test_only_duplicate_keys_reach_second_shuffle(spark):
    df = spark.range(20_010, numPartitions=3).select((col("id") % 20_000).alias("id"))
    assert get_shuffle_row_counts(
        offending_keys([UniqueKey("facts", df, ("id",))], rows_per_task=5_000)
    ) == [10, 20_010]


def test_skewed_key_is_preaggregated_per_input_partition(spark):
    df = spark.range(20_000, numPartitions=5).select(least("id", lit(0)).alias("id"))
    invalid_keys_df = offending_keys(
        [UniqueKey("facts", df, ("id",))], rows_per_task=5_000
    )
    assert get_shuffle_row_counts(invalid_keys_df) == [5, 20_000]
    assert_rows_equal(
        invalid_keys_df.select("key_value", "occurrences"), [('{"id":0}', 20_000)]
    )


@pytest.mark.parametrize("rows_per_task", [2, 10_000])
def test_date_keys_are_partitioned_by_month_and_counted_by_day(spark, rows_per_task):
    days = [date(2025, 1, 30), date(2025, 1, 31), date(2025, 2, 1), None]
    values = [(ticker, day) for ticker in ("A", "", None) for day in days]
    values += [("A", days[1]), ("", days[2]), ("A", None)]
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(values, 4), "ticker string, dt date"
    )
    keys = [
        UniqueKey("bars", df, ("ticker", "dt")),
        UniqueKey("empty", df.limit(0), ("ticker", "dt")),
    ]
    invalid_keys_df = offending_keys(keys, rows_per_task)
    assert re.search(
        r"Exchange hashpartitioning\(ticker#\d+, month",
        get_physical_plan(invalid_keys_df),
    )
    expected = [("bars", "ticker,dt", 15, 7, 2, 2), ("empty", "ticker,dt", 0, 0, 0, 0)]
    assert_rows_equal(key_violations(keys, invalid_keys_df), expected)
