"""Test language identification against an unhashed naive Bayes reference and on held-out documents."""

import math
import re
from collections import Counter

import pytest

from marketloom.llm import language, queries
from marketloom.llm.language import (
    NgramFeatures,
    identify_language,
    train_language_model,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read

TRAINING_ROWS = [
    ("en", "The other thing, then."),
    ("en", "With weather"),
    ("de", "Schöne Grüße 2 euch"),
    ("ru", "Привет"),
]


def train_model(spark, rows, **options):
    return train_language_model(
        spark.createDataFrame(rows, "lang string, text string"), **options
    )


def count_ngrams(text):
    padded = " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return Counter(
        padded[start : start + size]
        for size in (1, 2, 3)
        for start in range(len(padded) - size + 1)
    )


def test_posteriors_match_reference_naive_bayes(spark):
    def expected_prediction(text):
        joint = {}
        for lang, doc_count in Counter(lang for lang, _ in TRAINING_ROWS).items():
            ngram_counts = sum(
                (
                    count_ngrams(train_text)
                    for label, train_text in TRAINING_ROWS
                    if label == lang
                ),
                Counter(),
            )
            likelihoods = [
                ((ngram_counts[ngram] + 1) / (ngram_counts.total() + 2**20)) ** count
                for ngram, count in count_ngrams(text).items()
            ]
            joint[lang] = doc_count * math.prod(likelihoods)
        return max(joint, key=joint.get), pytest.approx(
            max(joint.values()) / sum(joint.values()), abs=1e-4
        )

    texts = ["the", "GRÜN!", "e", "-- вет 7 q", "zzz"]
    model = train_model(
        spark,
        TRAINING_ROWS,
        features=NgramFeatures(max_order=3, bits=20),
        smoothing=1.0,
    )
    predictions = (
        identify_language(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert [(row.lang_pred, row.score) for row in predictions] == [
        expected_prediction(text) for text in texts
    ]


def test_handles_edge_case_rows(spark):
    model = train_model(
        spark, [*TRAINING_ROWS, (None, "unlabelled"), ("fr", None), ("es", "123")]
    )
    assert model.languages == ["de", "en", "ru"]
    predictions_df = identify_language(
        documents(spark, EDGE_CASE_ROWS, clashing=True), model
    )
    assert predictions_df.where("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_ROWS)
    assert_rows_equal(
        predictions_df.where("lang_pred = 'und'"),
        [(doc_id, "und", 0.0) for doc_id in (0, 1, 2, 6)],
    )


def test_breaks_ties_alphabetically(spark):
    model = train_model(spark, [("b", "same"), ("a", "same")])
    assert_rows_equal(
        identify_language(documents(spark, ["same"]), model), [(0, "a", 0.5)]
    )


def test_handles_empty_inputs(spark):
    assert_rows_equal(
        identify_language(documents(spark, ["text"]), train_model(spark, [])),
        [(0, "und", 0.0)],
    )
    assert_rows_equal(
        identify_language(documents(spark, []), train_model(spark, TRAINING_ROWS)), []
    )


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_CELLS", 2 << NgramFeatures().bits)
    with pytest.raises(ValueError, match="More than 2 languages"):
        train_model(spark, TRAINING_ROWS)


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_market, tmp_path
):
    predictions_pdf = queries.language_predictions(spark, sample_market).toPandas()
    docs_pdf = read(sample_market, "documents").merge(predictions_pdf)
    assert (docs_pdf["lang"] == docs_pdf["lang_pred"])[
        docs_pdf["held_out"]
    ].mean() > 0.98
    docs_pdf.loc[docs_pdf["held_out"], "lang"] = "xx"
    docs_pdf[["doc_id", "text", "lang"]].to_parquet(tmp_path / "documents.parquet")
    assert (
        queries.language_predictions(spark, str(tmp_path))
        .toPandas()
        .equals(predictions_pdf)
    )
