"""Test quality scoring: text statistics, label model accuracy estimates, and predictions against labels."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from marketloom.llm import quality, queries
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, read, words, words_of

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_counts(text):
    tokens = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_counts_match_reference_and_only_prose_is_kept(spark):
    scored_df = quality.score_quality(documents(spark, EDGE_CASE_ROWS, clashing=True))
    assert_rows_equal(
        scored_df.select(BASE_COLUMNS),
        [(doc_id, *reference_counts(text)) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert_rows_equal(
        scored_df.where("kept").select("doc_id"),
        [(10,), (11,), (12,), (20,), (20,), (None,)],
    )


def test_handles_empty_input(spark):
    assert_rows_equal(quality.score_quality(documents(spark, [])), [])


def test_base_rules_fail_only_beyond_thresholds(spark):
    repeated_phrase = words(0, 5) * 2
    texts = [
        words(1, 9),
        words(1, 10),
        repeated_phrase + words(1, 39),
        repeated_phrase + words(1, 40),
    ]
    scored_df = quality.score_quality(documents(spark, map(" ".join, texts)))
    assert_rows_equal(
        scored_df.select("doc_id", "base_failed"), enumerate([True, False, True, False])
    )


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.55])
    true_labels = np.where(rng.random((20_000, 1)) < 0.8, 1, -1)
    votes = np.where(
        rng.random((20_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 5)) < 0.7)
    model = quality.fit_label_model(
        spark.createDataFrame(votes.tolist(), list("abcde"))
    )
    assert list(model.accuracies.values()) == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.8, abs=0.02)


def test_tolerates_one_failed_rule_but_rejects_multiple_failures(spark):
    # The low-quality texts are synthetic test data.
    repeated_line_text = "\n".join(
        f"{prose(seed, 30)}\nchorus" for seed in range(100, 110)
    )
    low_quality_texts = [
        " ".join(f"{word.upper()}!!$$" for word in words(seed, 60))
        for seed in range(10)
    ]
    scored_df = quality.score_quality(
        documents(
            spark, [repeated_line_text, *low_quality_texts, *map(prose, range(60))]
        )
    ).orderBy("doc_id")
    rows = scored_df.collect()
    assert rows[0].votes.repeated_lines == quality.BAD
    assert [row.kept for row in rows] == [True] + [False] * 10 + [True] * 60
    assert not any(row.base_failed for row in rows)


def test_keeps_all_documents_in_clean_corpus(spark):
    assert (
        quality.score_quality(documents(spark, map(prose, range(50), range(12, 62))))
        .where("kept")
        .count()
        == 50
    )


def test_custom_rules_replace_default_rules(spark):
    docs_df = documents(spark, [prose(0, 20), prose(1, 200)])
    rule = quality.vote(col("n_words") < 100, lit(True))
    assert_rows_equal(
        quality.score_quality(docs_df, {"long": rule}).select("doc_id", "kept"),
        [(0, False), (1, True)],
    )
    with pytest.raises(ValueError, match="rules"):
        quality.score_quality(
            docs_df, {f"rule{i}": rule for i in range(quality.MAX_RULES + 1)}
        )


def test_sample_corpus_results_match_sql_and_labels(spark, sample_market):
    scored_df = queries.quality_verdicts(spark, sample_market)
    assert_matches_sql(
        scored_df.drop("kept", "quality"), queries.TEXT_COUNTS_SQL, sample_market
    )
    labelled_pdf = (
        scored_df.where(~col("base_failed"))
        .drop("quality")
        .toPandas()
        .merge(read(sample_market, "labels"))
    )
    retention_rate = labelled_pdf.groupby("quality")["kept"].mean()
    assert retention_rate[1] > 0.99 and retention_rate[0] < 0.1
