"""The pipeline, stage by stage. The junk and the password are made up for the tests."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from marketloom.llm import queries
from marketloom.sources import storage
from tests.comparison import as_tuples, assert_rows_equal
from tests.llm.corpus import documents, prose, words

BENCHMARK_ITEM = prose(99, 30)
ROWS = [
    *enumerate(map(prose, range(10))),
    (10, None),
    (11, " ".join(f"{word.upper()}!!$$" for word in words(11, 60))),
    (None, prose(12)),
    (9, prose(9)),
    (20, prose(0).replace(" ", "  ").capitalize()),
    (30, f"{prose(30)} {BENCHMARK_ITEM}"),
    (40, f"{prose(40)} password=made-up-value {prose(41)}"),
    (50, prose(50, 5000)),
]


def write_tables(spark, folder, rows):
    docs_df = documents(spark, rows, clashing=True).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(str(folder / "documents.parquet"))
    documents(spark, [BENCHMARK_ITEM]).toDF("item_id", "text").write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_each_stage_applies_only_its_expected_changes(spark, tmp_path):
    folder = write_tables(spark, tmp_path, ROWS)
    docs_df = original_df = queries.read_table(spark, folder, "documents")
    for (_, stage), extra_ids in zip(
        corpus_pipeline.STAGES, [[None, 9, 20, 30], [30], [], []]
    ):
        docs_df = storage.materialize(stage(spark, docs_df, folder))
        assert docs_df.schema == original_df.schema
        assert_rows_equal(
            docs_df.select("doc_id"), zip([*range(10), *extra_ids, 40, 50])
        )
    (redacted_row,) = docs_df.subtract(original_df).collect()
    assert (
        redacted_row.text == f"{prose(40)} password=[REDACTED] {prose(41)}"
        and redacted_row.n_chars == len(redacted_row.text)
    )
    assert_rows_equal(
        corpus_pipeline.run(spark, folder),
        as_tuples(corpus_pipeline.pack_sequences(spark, docs_df, folder)),
    )


@pytest.mark.parametrize("rows", [[], [None, ""]], ids=["empty", "all rejected"])
def test_returns_no_rows_without_valid_documents(spark, tmp_path, rows):
    assert_rows_equal(
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows)), []
    )
