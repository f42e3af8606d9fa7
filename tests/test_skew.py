"""Tests for detecting skewed keys without computing per-key counts."""

import pytest
from pyspark.sql.functions import col, when

from marketloom.operators.skew import crowded_rows


@pytest.mark.parametrize("size", [0, 20_000])
def test_detects_no_skew_for_uniform_keys(spark, size):
    assert crowded_rows(spark.range(size), ["id"], tasks=10) is None


@pytest.mark.parametrize("frequent", [-1, None])
def test_flags_all_hot_key_rows_with_few_false_positives(spark, frequent):
    df = spark.range(20_000).select(
        when(col("id") % 5 > 0, col("id")).otherwise(frequent).alias("id")
    )
    is_skewed = crowded_rows(df, ["id"], tasks=10)
    assert df.filter(is_skewed & col("id").eqNullSafe(frequent)).count() == 4_000
    assert 15_000 < df.filter(~is_skewed).count() <= 16_000
