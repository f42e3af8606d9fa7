"""Start streaming queries that merge micro-batches into a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketloom.session import setting
from marketloom.sources.warehouse import Warehouse

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch of new or updated rows and a run id.

    A replayed batch gets the same run id. No stream has a watermark, so state grows without bound and is
    stored on disk in RocksDB rather than on the heap.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"{name}-{batch_id}")
        )
        .option("checkpointLocation", warehouse.checkpoint(name))
        .trigger(**trigger)
    )
    # A query captures the session config at startup, so a temporary override is enough.
    with setting(stream_df.sparkSession, STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER):
        return writer.start()
