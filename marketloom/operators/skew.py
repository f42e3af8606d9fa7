"""Detect skewed keys that may have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

SLOTS_PER_TASK = 4


def crowded_rows(
    df: DataFrame, key_columns: Sequence[Column | str], tasks: int
) -> Column | None:
    """Build a filter condition matching every key with more than half the average row count per task.

    Rows are counted by hash bucket rather than by key, so only a few counts per task are shuffled. The condition
    also matches all rows of any other keys in a skewed bucket. Returns None if no bucket is skewed.
    """
    bucket = pmod(xxhash64(*key_columns), lit(SLOTS_PER_TASK * tasks))
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    skew_threshold = sum(bucket_counts.values()) / tasks / 2
    skewed_buckets = [
        bucket_id
        for bucket_id, row_count in bucket_counts.items()
        if row_count > skew_threshold
    ]
    return bucket.isin(skewed_buckets) if skewed_buckets else None
