"""Tests for exact and single-edit matching of token windows against an all-pairs reference."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from marketloom.llm.compact_windows import MAX_DRIFT, SimilarityConfig
from marketloom.llm.single_edits import find_earlier_sources
from marketloom.sources import storage
from tests.test_physical_plans import get_physical_plan

SPANS_SCHEMA = (
    "doc_id long, first int, last int, origin int, seeks boolean, words binary"
)


def generate_variants(count):
    """Yield lightly edited copies of one synthetic token ID sequence, so that many distinct windows share a cell."""
    rng = random.Random(5)
    for _ in range(count):
        text = list(range(10, 40))
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text))
            text[position : position + rng.randint(0, 2)] = rng.choices(
                [1, 2], k=rng.randint(0, 2)
            )
        yield text


def within_one_edit(window, text, config):
    size = len(window)
    max_edit_size = config.edit_words
    min_affix_size = config.shingle_words
    for candidate_size in range(size - max_edit_size, size + max_edit_size + 1):
        match_size = size - max_edit_size + max(candidate_size - size, 0)
        for candidate in (
            text[start : start + candidate_size]
            for start in range(len(text) - candidate_size + 1)
        ):
            prefix_sizes = range(min_affix_size, match_size - min_affix_size + 1)
            if any(
                window[:n] == candidate[:n]
                and window[n - match_size :] == candidate[n - match_size :]
                for n in prefix_sizes
            ):
                return True
    return False


def test_edit_size_is_derived_from_similarity_config():
    assert [
        SimilarityConfig(min_words=size).edit_words for size in (9, 40, 50, 60, 1000)
    ] == [0, 0, 1, 2, MAX_DRIFT]


@pytest.mark.parametrize("similarity, edit_words", [(0.8, 1), (0.7, 2)])
def test_earlier_source_search_matches_brute_force(spark, similarity, edit_words):
    config = SimilarityConfig(20, 2, similarity)
    texts = [*generate_variants(60), *generate_variants(9)]
    assert config.edit_words == edit_words
    rows = [
        (
            doc_id,
            0,
            len(text) - 20,
            -MAX_DRIFT,
            doc_id % 4 > 0,
            np.pad(text, MAX_DRIFT).astype("<u4").tobytes(),
        )
        for doc_id, text in enumerate(texts)
    ]
    exact_matches, edit_matches = (
        [
            (row, start)
            for row in matches_df.collect()
            for start in range(row.first, row.last + 1)
        ]
        for matches_df in find_earlier_sources(
            spark.createDataFrame(rows, SPANS_SCHEMA), config, storage.materialize
        )[:2]
    )
    for row, start in exact_matches:
        assert (
            texts[row.doc_id][start:][:20]
            == texts[row.source_doc_id][start + row.shift :][:20]
        )
    for row, start in edit_matches:
        assert within_one_edit(
            texts[row.doc_id][start:][:20], texts[row.source_doc_id], config
        )
    assert (
        exact_matches
        and edit_matches
        and all(
            row.source_doc_id < row.doc_id for row, _ in exact_matches + edit_matches
        )
    )
    assert {(row.doc_id, start) for row, start in exact_matches + edit_matches} == {
        (doc_id, start)
        for doc_id, _, last, _, needs_source, _ in rows
        for start in range(last + 1)
        if needs_source
        and any(
            within_one_edit(texts[doc_id][start:][:20], text, config)
            for text in texts[:doc_id]
        )
    }


def create_spans_df(spark, texts):
    rows = [
        (
            doc_id,
            0,
            len(text) - 20,
            -MAX_DRIFT,
            doc_id % 4 > 0,
            np.pad(text, MAX_DRIFT).astype("<u4").tobytes(),
        )
        for doc_id, text in texts
    ]
    return spark.createDataFrame(rows, SPANS_SCHEMA)


def test_unskewed_spans_shuffle_once_per_matching_pass_and_join_words_three_times(
    spark, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.shuffle.partitions", "2")
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return storage.materialize(df)

    # Each vocabulary is shared by only two texts, so no cell is skewed.
    texts = [
        (doc_id, [word + doc_id // 2 * 100 for word in text])
        for doc_id, text in enumerate(generate_variants(600))
    ]
    find_earlier_sources(
        create_spans_df(spark, texts),
        SimilarityConfig(20, 2),
        capture_plan_and_materialize,
    )
    assert (
        len(re.findall(r"Exchange hashpartitioning\((cell|lot)#", "".join(plans))) == 5
    )
    assert len(re.findall(r"Join \[[^]]*stretch#", "".join(plans))) == 3


def test_skew_handling_does_not_change_sources(spark, monkeypatch):
    # Some document IDs are duplicated, with either the same or different text.
    spans_df = create_spans_df(
        spark,
        [
            *enumerate(generate_variants(40)),
            *enumerate(generate_variants(5)),
            *enumerate(generate_variants(9), 20),
        ],
    )

    def collect_sources(skew_condition):
        monkeypatch.setattr(
            "marketloom.llm.single_edits.crowded_rows", lambda *_: skew_condition
        )
        return [
            sorted(result_df.collect())
            for result_df in find_earlier_sources(
                spans_df, SimilarityConfig(20, 2), storage.materialize
            )
        ]

    expected = collect_sources(None)
    assert all(expected) and collect_sources(col("lot") % 2 == 0) == expected
