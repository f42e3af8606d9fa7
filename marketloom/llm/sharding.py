"""Deterministic global shuffle and sharding (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).

Each row gets a global row number, which a keyed Feistel network maps to its shuffled position. Shard and slot
are computed from that position, and the mapping is invertible, so the order needs no lookup table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, lit, pandas_udf, struct

from marketloom.llm.batches import splitmix64
from marketloom.llm.numbering import add_row_numbers

FEISTEL_STEPS = 8
_SHARD_COLUMNS = ("row_number", "shard", "slot")


@dataclass(frozen=True)
class Permutation:
    """A pseudorandom permutation of ``0 .. size - 1``, determined by ``seed``."""

    size: int
    seed: int = 0

    def position_of(self, row_numbers: np.ndarray) -> np.ndarray:
        return self._walk(row_numbers, self._keys())

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Invert ``position_of``, so that a data loader can resume at ``slot * num_shards + shard``."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        return splitmix64(
            splitmix64(np.array([self.seed]))
            + np.arange(FEISTEL_STEPS, dtype=np.uint64)
        )

    def _walk(self, numbers: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Apply the Feistel network over the next power of four, cycle-walking until all values are below ``size``."""
        values = np.asarray(numbers).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Numbers must lie between 0 and {self.size - 1}.")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        shift = np.uint64(half_bits)
        mask = np.uint64((1 << half_bits) - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> shift
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (splitmix64(right ^ key) & mask)
            values[pending] = (right << shift) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, key_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add a global ``row_number``, ``shard`` and ``slot`` to ``df``, replacing any existing columns of those names.

    Shard sizes differ by at most one row, and slots are contiguous from 0. The result depends only on the data and
    ``seed``, not on files, partitioning or the cluster. Duplicate texts are shuffled like any other rows.
    Rows with null or duplicate ``key_cols`` each get their own slot and are also distributed across all tasks.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    permutation = Permutation(df.count(), seed)

    @pandas_udf("long")
    def permute(row_numbers: pd.Series) -> pd.Series:
        return pd.Series(permutation.position_of(row_numbers.to_numpy()))

    packed = df.select(
        struct(*[f"`{name}`" for name in df.drop(*_SHARD_COLUMNS).columns]),
        struct(*key_cols),
    )
    permuted = add_row_numbers(packed.toDF("row", "key"), ["key"]).withColumn(
        "position", permute("number")
    )
    return permuted.select(
        "row.*",
        col("number").alias("row_number"),
        (col("position") % num_shards).cast("int").alias("shard"),
        call_function("div", col("position"), lit(num_shards)).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by ``shard``.

    Each file holds a sorted, contiguous range of slots, so multiple tasks can write one shard.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
