"""Spark session setup for the CLI, and a helper for running independent writes concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON compresses so well that the 1 MB default would coalesce a small batch into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # One merge generates more classes than the default codegen cache holds, and streams need them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression takes longer than running a short query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's config. If ``master`` is omitted, use the spark-submit value."""
    builder = SparkSession.builder.appName("marketloom").config(
        map={**SPARK_CONFIG, **(config_overrides or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so small jobs don't leave the cluster idle.

    Wait for all actions to finish, then raise the first failure, if any, in submission order.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
