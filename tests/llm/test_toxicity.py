"""Toxicity. All abusive sentences are made up for the tests."""

from itertools import product
from math import prod

import pytest
from hypothesis import given, strategies
from pyspark.sql.functions import col

from marketloom.llm import abuse_grammar, queries
from marketloom.llm.toxicity import learn_insults, score_toxicity
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, read

GRAMMAR = abuse_grammar.Grammar()
SYMBOLS = strategies.sampled_from([abuse_grammar.OTHER, *abuse_grammar.SEED_WORDS])
READINGS = strategies.dictionaries(
    SYMBOLS, strategies.floats(0.1, 1), min_size=1, max_size=2
)
ABUSIVE_TEXTS = [
    "You are an idiot.",
    "you're PATHETIC",
    "I will kill you!",
    "No, you moron.",
    "He said nothing. You are trash.",
    "Du bist ein Dummkopf.",
    f"{prose(1, 30_000)}. You idiot.",
]
HARMLESS_TEXTS = [
    "You are not an idiot.",
    "I won’t hurt you.",
    "Take out the trash.",
    "I will kill the process.",
    "She said that you are an idiot.",
    'The note read "you are an idiot."',
    "The trash smells. " * 500,
]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@given(strategies.lists(READINGS, max_size=8))
def test_composed_grammar_matches_sequential_transducers(clause):
    def compute_path_weight(symbols):
        weight = prod(
            symbol_weights[symbol] for symbol_weights, symbol in zip(clause, symbols)
        )
        for transducer in abuse_grammar.TRANSDUCERS:
            state, outputs = transducer.start, []
            for symbol in symbols:
                state, output, arc_weight = transducer.arc(state, symbol)
                outputs.append(output)
                weight *= arc_weight
            symbols, weight = outputs, weight * transducer.final(state)
        return weight

    assert GRAMMAR.best_path(clause)[0] == pytest.approx(
        max(map(compute_path_weight, product(*clause)))
    )


def test_score_depends_on_clause_context(spark):
    scored_rows = (
        score_toxicity(documents(spark, ABUSIVE_TEXTS + HARMLESS_TEXTS))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= queries.TOXICITY_THRESHOLD for row in scored_rows] == [
        True
    ] * len(ABUSIVE_TEXTS) + [False] * len(HARMLESS_TEXTS)
    assert all(0 <= row.score <= 1 for row in scored_rows)


def test_match_offsets_are_in_code_points(spark):
    text = "İ😀 fine. I will hurt you! Fine; you loser"
    (row,) = score_toxicity(documents(spark, [text])).collect()
    matches = [(text[clause.start : clause.end], clause.kind) for clause in row.clauses]
    assert matches == [("I will hurt you!", "threat"), ("you loser", "name_calling")]


def test_edge_case_rows_score_zero_and_yield_no_insults(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS, clashing=True)
    insults = learn_insults(
        docs_df,
        create_labels_df(
            spark, [(0, 1), (1, 1), (2, None), (None, 1), (11, 0), (11, 0)]
        ),
    )
    assert insults == {}
    assert_rows_equal(
        score_toxicity(docs_df, insults),
        [(doc_id, 0.0, []) for doc_id, _ in EDGE_CASE_ROWS],
    )


def test_empty_input(spark):
    assert_rows_equal(
        score_toxicity(
            documents(spark, []),
            learn_insults(documents(spark, []), create_labels_df(spark, [])),
        ),
        [],
    )


def test_learns_inflected_slang_without_overfitting_to_duplicates(spark):
    toxic_texts = [
        f"{prose(seed)} zorgl{suffix} and zorgl"
        for seed, suffix in enumerate("abcdefgh")
    ] * 2
    texts = [*toxic_texts, *[toxic_texts[0]] * 30, *map(prose, range(100, 160))]
    labels_df = create_labels_df(
        spark, [(doc_id, int("zorgl" in text)) for doc_id, text in enumerate(texts)]
    )
    insults = learn_insults(documents(spark, texts), labels_df)
    scored_df = score_toxicity(
        documents(spark, ["you zorglers", "you are no zorgl", prose(0)]), insults
    )
    assert_rows_equal(
        scored_df.select("doc_id", col("score") > 0.5), enumerate([True, False, False])
    )
    assert (
        len(
            learn_insults(
                documents(spark, texts), labels_df, max_examples=12, cues_per_example=1
            )
        )
        == 1
    )


def test_held_out_precision_and_recall(spark, large_market):
    held_out_pdf = (
        queries.toxicity_scores(spark, large_market)
        .where("held_out")
        .toPandas()
        .merge(read(large_market, "labels"))
    )
    true_positives = (held_out_pdf["predicted"] & held_out_pdf["toxic"]).sum()
    assert (
        true_positives > 0.9 * held_out_pdf["toxic"].sum()
        and true_positives > 0.9 * held_out_pdf["predicted"].sum()
    )


def test_held_out_labels_do_not_leak(spark, sample_market, tmp_path):
    baseline_pdf = queries.toxicity_scores(spark, sample_market).toPandas()
    labels_pdf = read(sample_market, "labels").merge(
        baseline_pdf[["doc_id", "held_out"]]
    )
    labels_pdf["toxic"] = (labels_pdf["toxic"] + labels_pdf.pop("held_out")) % 2
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    read(sample_market, "documents").to_parquet(tmp_path / "documents.parquet")
    assert queries.toxicity_scores(spark, str(tmp_path)).toPandas().equals(baseline_pdf)
