"""Tests for sharding: bijective permutations, balanced shards, and independence from input order and partitioning."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, strategies
from pyspark.sql.functions import create_map, desc, lit, spark_partition_id

from marketloom.llm import queries
from marketloom.llm.sharding import Permutation, assign_shards, write_shards
from tests.comparison import as_tuples, assert_matches_sql, assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read


@given(strategies.integers(0, 5000), strategies.integers(-(2**63), 2**63 - 1))
def test_permutation_is_invertible_for_any_size(size, seed):
    permutation = Permutation(size, seed)
    row_indices = np.arange(size)
    positions = permutation.position_of(row_indices)
    assert (np.sort(positions) == row_indices).all() and (
        permutation.row_at(positions) == row_indices
    ).all()


def test_trillion_row_permutation_needs_no_lookup_table():
    permutation = Permutation(10**12 + 7)
    assert permutation.row_at(permutation.position_of([0, 10**12 + 6])).tolist() == [
        0,
        10**12 + 6,
    ]
    with pytest.raises(ValueError):
        permutation.position_of([10**12 + 7])


def test_positions_are_uncorrelated_across_adjacent_rows_and_seeds():
    first, second = (
        Permutation(20_000, seed).position_of(np.arange(20_000)) for seed in (0, 1)
    )
    for x, y in [(first, np.arange(20_000)), (first[1:], first[:-1]), (first, second)]:
        assert abs(np.corrcoef(x, y)[0, 1]) < 0.03


def test_edge_case_rows_keep_columns_and_get_unique_slots(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS, clashing=True)
    sharded_df = assign_shards(
        docs_df.withColumns({"shard": lit("old"), "tags": create_map(lit(1), lit(2))}),
        3,
    )
    assert_rows_equal(sharded_df.select(docs_df.columns), as_tuples(docs_df))
    assert_rows_equal(
        sharded_df.select("slot", "shard"),
        [divmod(position, 3) for position in range(len(EDGE_CASE_ROWS))],
    )


def test_empty_input(spark):
    assert_rows_equal(assign_shards(documents(spark, []), 4), [])


def test_sharding_is_independent_of_input_order_and_partitioning(spark, setting):
    docs_df = documents(spark, [(i % 150, f"text {i}") for i in range(400)])
    expected = as_tuples(assign_shards(docs_df, 7))
    setting("spark.sql.shuffle.partitions", "13")
    assert_rows_equal(
        assign_shards(docs_df.orderBy(desc("text")).repartition(5), 7), expected
    )
    assert set(as_tuples(assign_shards(docs_df, 7, seed=1))) != set(expected)
    assert all(
        Permutation(400).row_at([slot * 7 + shard]) == row_index
        for *_, row_index, shard, slot in expected
    )


def test_null_ids_and_duplicate_rows_do_not_skew_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        *[(None, f"text {i}") for i in range(900)],
        *[(7, "copy")] * 900,
        *enumerate("abc" * 300, 10),
    ]
    sharded_rows = (
        assign_shards(documents(spark, rows), 5)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.slot * 5 + row.shard for row in sharded_rows) == list(range(2700))
    for doc_id in (None, 7):
        assert (
            max(
                Counter(
                    row.task for row in sharded_rows if row.doc_id == doc_id
                ).values()
            )
            < 450
        )
    assert_rows_equal(
        assign_shards(documents(spark, rows[::-1]).repartition(3), 5),
        [row[:-1] for row in sharded_rows],
    )


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, map(str, range(90))), 3),
        str(tmp_path / "shards"),
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(30))


def test_sample_corpus_has_correct_manifest_and_balanced_shards(spark, sample_market):
    manifest_df = queries.shuffled_shards(spark, sample_market)
    assert_matches_sql(
        manifest_df.select("doc_id", "size"), queries.TEXT_SIZES_SQL, sample_market
    )
    joined_pdf = manifest_df.toPandas().merge(read(sample_market, "documents"))
    assert joined_pdf["text_crc32"].tolist() == [
        zlib.crc32(text.encode()) for text in joined_pdf["text"]
    ]
    shard_sizes = Counter(joined_pdf["shard"])
    assert (
        sorted(shard_sizes) == list(range(16))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
