"""Test compact window invariants and check duplicate passage detection against brute-force references."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, strategies

from marketloom.llm import queries
from marketloom.llm.compact_windows import SimilarityConfig, find_compact_windows
from marketloom.llm.passages import (
    _with_excerpts,
    remove_passages,
    find_duplicate_passages,
)
from marketloom.sources import storage
from tests.comparison import as_tuples, assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, read, words, words_of
from tests.test_physical_plans import get_physical_plan


def find_passages(spark, texts, **options):
    return find_duplicate_passages(
        documents(spark, map(" ".join, texts)), SimilarityConfig(**options)
    )


def assert_exact_repeats_covered(passages, rows, min_words=50):
    covered = defaultdict(set)
    first_doc_by_span = {}
    duplicate_count = 0
    for row in passages:
        covered[row.doc_id].update(range(row.start_word, row.end_word))
    for doc_id, text in sorted(rows):
        for start in range(len(text) - min_words + 1):
            if (
                first_doc_by_span.setdefault(
                    " ".join(text[start : start + min_words]), doc_id
                )
                != doc_id
            ):
                duplicate_count += 1
                assert covered[doc_id].issuperset(range(start, start + min_words)), (
                    doc_id,
                    start,
                )
    assert duplicate_count


@given(
    strategies.lists(strategies.integers(0, 9), max_size=40),
    strategies.integers(1, 6),
    strategies.integers(0, 40),
)
def test_each_long_subsequence_has_one_window_centred_on_its_min_hash(
    values, min_width, boundary
):
    hashes = np.array(values, np.uint64)
    boundary = min(boundary, len(values))
    windows = find_compact_windows(
        hashes, np.array([0, boundary]), np.array([boundary, len(values)]), min_width
    ).T.tolist()
    for segment_start, segment_end in [(0, boundary), (boundary, len(values))]:
        for start in range(segment_start, segment_end):
            for end in range(start + min_width, segment_end + 1):
                centres = [
                    centre
                    for left, centre, right in windows
                    if left <= start <= centre < end <= right
                ]
                assert centres == [start + hashes[start:end].argmin()]
    assert all(right - left >= min_width for left, _, right in windows)


def test_detects_passages_of_at_least_fifty_words_with_exact_boundaries(spark):
    shared = words(0, 50)
    texts = [
        words(1, 30) + shared + words(2, 9),
        words(3, 7) + shared + words(4, 80),
        shared,
        words(5, 9) + shared[1:],
    ]
    assert_rows_equal(
        find_passages(spark, texts), [(1, 7, 57, 0, 30, 1.0), (2, 0, 50, 0, 30, 1.0)]
    )


def test_tolerates_sparse_edits_but_not_dense_edits(spark):
    source = words(0, 300)
    sparsely_edited = [
        "edited" if pos % 58 == 29 else word for pos, word in enumerate(source)
    ]
    densely_edited = [
        "altered" if pos % 12 == 6 else word for pos, word in enumerate(source)
    ]
    with_insertion = source[:40] + ["more"] + source[40:80]
    passages_df = find_passages(
        spark, [source, sparsely_edited, densely_edited, with_insertion]
    )
    assert_rows_equal(
        passages_df, [(1, 0, 300, 0, 0, 41 / 51), (3, 0, 81, 0, 0, 41 / 51)]
    )


def test_long_passage_matches_when_edited_windows_fall_below_threshold(spark):
    texts, expected = [], []
    edits = [
        (90, 2, 2, 80 / 92),
        (90, 3, 0, 82 / 93),
        (90, 0, 8, 74 / 90),
        (58, 2, 2, 48 / 60),
        (57, 2, 2, None),
    ]
    for seed, (n_words, n_inserted, n_deleted, similarity) in enumerate(
        [*edits, (3000, 300, 0, 2992 / 3300)]
    ):
        source = words(seed, n_words)
        edit_pos = (n_words - n_deleted) // 2
        edited = (
            source[:edit_pos]
            + words(100 + seed, n_inserted)
            + source[edit_pos + n_deleted :]
        )
        texts += [
            words(200 + seed, 170) + source,
            words(300 + seed, 7) + edited + words(400 + seed, 20),
        ]
        if similarity:
            expected.append(
                (2 * seed + 1, 7, 7 + len(edited), 2 * seed, 170, similarity)
            )
    assert_rows_equal(find_passages(spark, texts), expected)


def test_earlier_partial_matches_do_not_mask_longer_passage(spark):
    source = words(0, 90)
    partial_matches = [
        words(100 + start, 50) + source[start : start + 49] + words(200 + start, 50)
        for start in range(42)
    ]
    edited = source[:44] + ["two", "edits"] + source[46:]
    assert_rows_equal(
        find_passages(spark, [*partial_matches, source, edited]),
        [(43, 0, 90, 42, 0, 80 / 92)],
    )


def test_earlier_partial_match_does_not_mask_exact_duplicate(spark):
    passages = [words(seed, 50) for seed in range(20)]
    partial_matches = [
        passage[:48] + words(100 + seed, 60) for seed, passage in enumerate(passages)
    ]
    passages_df = find_passages(spark, [*partial_matches, *passages, *passages])
    assert_rows_equal(passages_df, [(40 + i, 0, 50, 20 + i, 0, 1.0) for i in range(20)])


def test_earlier_partial_matches_do_not_mask_near_duplicate(spark):
    texts, expected = [], []
    for seed, (inserted_words, n_deleted) in enumerate(
        [(["edited"], 1), (["edited"], 0), ([], 1)] * 4
    ):
        passage = words(seed, 50 + n_deleted - len(inserted_words))
        edit_pos = 7 + 3 * seed
        partial_matches = [
            passage[:-2] + words(100 + seed, 30),
            words(200 + seed, 30) + passage[2:],
        ]
        texts += [
            *partial_matches,
            passage + words(300 + seed, 9),
            passage[:edit_pos] + inserted_words + passage[edit_pos + n_deleted :],
        ]
        expected.append((len(texts) - 1, 0, 50, len(texts) - 2, 0, 41 / 51))
    assert_rows_equal(find_passages(spark, texts, signatures=12), expected)


def test_passages_in_repetitive_texts_match_brute_force(spark):
    rng = random.Random(2)
    blocks = [rng.choices("abc", k=rng.randint(2, 14)) for _ in range(12)]
    texts = [
        [word for block in rng.choices(blocks, k=8) for word in block]
        for _ in range(25)
    ]
    passages = find_passages(spark, texts, min_words=16, shingle_words=3).collect()
    assert_exact_repeats_covered(passages, enumerate(texts), 16)

    def get_window_shingles(text):
        return [
            set(zip(text[start : start + 14], text[start + 1 :], text[start + 2 :]))
            for start in range(len(text) - 15)
        ]

    for row in passages:
        passage = texts[row.doc_id][row.start_word : row.end_word]
        source = texts[row.source_doc_id]
        windows, source_windows = get_window_shingles(passage), get_window_shingles(
            source
        )
        match_starts = [
            start
            for start, window in enumerate(windows)
            if any(
                len(window & other) / len(window | other) >= 0.8
                for other in source_windows
            )
        ]
        assert row.source_doc_id < row.doc_id and row.similarity >= 0.8
        span_positions = words_in_similar_spans(passage, source, 16, 3)
        assert (
            len(
                {start + offset for start in match_starts for offset in range(16)}
                | span_positions
            )
            == row.end_word - row.start_word
        )


def test_frequent_passage_yields_one_row_per_duplicate(spark):
    texts = [
        [*words(seed, 19), f"in{seed}", *words(0, 70), f"out{seed}"]
        for seed in range(1, 400)
    ]
    assert_rows_equal(
        find_passages(spark, texts),
        [(doc_id, 20, 90, 0, 20, 1.0) for doc_id in range(1, 399)],
    )


def test_detects_long_duplicate_and_reordered_excerpts(spark):
    source = [f"word{pos}" for pos in range(20_000)]
    reordered_excerpts = [
        word
        for start in range(19_000, -1, -1000)
        for word in source[start : start + 60]
    ]
    expected_excerpts = [
        (2, 60 * i, 60 * i + 60, 0, 19_000 - 1000 * i, 1.0) for i in range(20)
    ]
    assert_rows_equal(
        find_passages(spark, [source, source[7:], reordered_excerpts]),
        [(1, 0, 19_993, 0, 7, 1.0), *expected_excerpts],
    )


def test_removes_only_later_duplicates_from_edge_case_rows(spark):
    suffix = " ".join(words_of(prose(1, 40_000))[-60:])
    docs_df = documents(
        spark,
        [*EDGE_CASE_ROWS, (30, f" Before\n{suffix}\n\nafter "), (31, "again " * 70)],
        clashing=True,
    )
    passages_df = find_duplicate_passages(docs_df)
    assert_rows_equal(
        passages_df,
        [
            (12, 0, 120, 11, 0, 1.0),
            (30, 1, 61, 10, 39_940, 1.0),
            (31, 0, 70, 7, 0, 1.0),
        ],
    )
    deduplicated_rows = [
        *[(doc_id, "" if doc_id == 12 else text) for doc_id, text in EDGE_CASE_ROWS],
        (30, " Before\n\nafter "),
    ]
    assert_rows_equal(
        remove_passages(docs_df, passages_df),
        as_tuples(documents(spark, [*deduplicated_rows, (31, " ")], clashing=True)),
    )


def test_deduplicates_ids_and_ignores_null_ids(spark):
    rows = [
        (None, prose(1)),
        (0, None),
        (1, prose(1)),
        (1, prose(1)),
        (2, prose(1)),
        (2, prose(1)),
        (2, None),
        (2, ""),
    ]
    assert_rows_equal(
        find_duplicate_passages(documents(spark, rows)), [(2, 0, 120, 1, 0, 1.0)]
    )


@pytest.mark.parametrize("copies", [1, 3])
def test_excerpt_deduplication_shuffles_only_with_duplicate_ids(
    spark, tmp_path, monkeypatch, copies
):
    plans = []
    original_materialize = storage.materialize

    def materialize_spy(rows, folder):
        plans.append(get_physical_plan(rows))
        return original_materialize(rows, folder)

    monkeypatch.setattr(storage, "materialize", materialize_spy)
    excerpt_type = "struct<doc_id: long, begin: long, end: long>"
    pairs = [((1, 0, 32), (0, 0, 32)), ((2, 0, 32), (1, 0, 32))]
    candidates_df = spark.createDataFrame(
        pairs, f"own_excerpt {excerpt_type}, other_excerpt {excerpt_type}"
    )
    docs_df = documents(spark, [*enumerate([prose(1), prose(1), prose(2)])] * copies)
    excerpts_df = _with_excerpts(candidates_df, docs_df, str(tmp_path))
    assert_rows_equal(
        excerpts_df.selectExpr("own_excerpt.doc_id", "own = other"),
        [(1, True), (2, False)],
    )
    assert ("hashpartitioning(excerpt#" in "".join(plans)) == (copies > 1)


def test_handles_empty_input(spark):
    assert_rows_equal(
        remove_passages(documents(spark, []), find_passages(spark, [])), []
    )


def near_duplicate_words(rows):
    """Return ``(doc_id, position)`` for each word in a 50-word window that matches one in an earlier document.

    Windows match if they share their first and last shingles and have a Jaccard similarity of at least 0.8.
    """
    windows_by_endpoints = defaultdict(set)
    covered = set()
    for doc_id, text in sorted(rows):
        shingles = [
            hash(shingle) for shingle in zip(*[text[offset:] for offset in range(5)])
        ]
        windows = [
            tuple(shingles[start : start + 46]) for start in range(len(text) - 49)
        ]
        for start, window in enumerate(windows):
            if any(
                len({*window} & {*other}) >= 0.8 * len({*window, *other})
                for other in windows_by_endpoints.get((window[0], window[-1]), ())
            ):
                covered.update((doc_id, pos) for pos in range(start, start + 50))
        for window in windows:
            windows_by_endpoints[window[0], window[-1]].add(window)
    return covered


def test_sample_corpus_recall_against_brute_force(spark, sample_market):
    docs_pdf = read(sample_market, "documents")
    rows = list(zip(docs_pdf["doc_id"], map(words_of, docs_pdf["text"])))
    passages = queries.duplicate_passages(spark, sample_market).collect()
    assert_exact_repeats_covered(passages, rows)
    covered = {
        (row.doc_id, pos)
        for row in passages
        for pos in range(row.start_word, row.end_word)
    }
    expected = near_duplicate_words(rows)
    assert len(covered & expected) > 0.995 * len(expected)


def words_in_similar_spans(text, source, min_words=50, shingle_words=5):
    """Return the word positions in all spans of at least ``min_words`` words that match a span in ``source``.

    Spans match if they share their first and last shingles and have a Jaccard similarity of at least 0.8.
    """
    shingles, source_shingles = (
        list(zip(*[tokens[offset:] for offset in range(shingle_words)]))
        for tokens in (text, source)
    )
    matches = [
        (pos, source_pos)
        for pos, shingle in enumerate(shingles)
        for source_pos, other in enumerate(source_shingles)
        if shingle == other
    ]
    covered = set()
    for start, source_start in matches:
        for end, source_end in reversed(matches):
            if end + shingle_words - start < min_words or covered.issuperset(
                range(start, end + shingle_words)
            ):
                break
            span = set(shingles[start : end + 1])
            source_span = set(source_shingles[source_start : source_end + 1])
            if len(span & source_span) / len(span | source_span) >= 0.8:
                covered.update(range(start, end + shingle_words))
    return covered


def test_near_duplicates_match_brute_force_over_all_span_lengths(spark):
    rng, texts, expected = random.Random(5), [], set()
    for seed in range(40):
        source = words(seed, rng.randint(70, 200))
        edited = source.copy()
        for edit_index in range(rng.randint(1, 5)):
            edit_pos = rng.randrange(len(edited))
            edited[edit_pos : edit_pos + rng.randint(0, 4)] = words(
                1000 + 10 * seed + edit_index, rng.randint(2, 4)
            )
        texts += [source, edited]
        expected |= {
            (2 * seed + 1, pos) for pos in words_in_similar_spans(edited, source)
        }
    passages = find_passages(spark, texts).collect()
    assert {
        (row.doc_id, pos)
        for row in passages
        for pos in range(row.start_word, row.end_word)
    } == expected
