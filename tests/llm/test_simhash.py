"""Tests for SimHash fingerprints and connected components against a brute-force reference."""

import random

import numpy as np
import pytest
import xxhash

from marketloom.llm import queries, simhash
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read, words, words_of


def reference_fingerprint(text):
    tokens = words_of((text or "").encode().lower().decode())
    shingles = [tokens[start : start + 3] for start in range(len(tokens) - 2)] or [
        tokens
    ] * bool(tokens)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency, labels, len(fingerprints)).min(axis=1),
            labels,
        )
    return labels.tolist()


def test_edge_case_rows(spark):
    actual = simhash.find_near_duplicates(
        documents(spark, EDGE_CASE_ROWS, clashing=True)
    ).collect()
    components = {1: 0, 2: 0, 12: 11}
    expected = [
        (doc_id, reference_fingerprint(text), components.get(doc_id, doc_id))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted(
        (
            (doc_id, fingerprint % 2**64, component_id)
            for doc_id, fingerprint, component_id in actual
        ),
        key=repr,
    ) == sorted(expected, key=repr)


def test_empty_input(spark):
    assert_rows_equal(simhash.find_near_duplicates(documents(spark, [])), [])


@pytest.mark.parametrize(
    ("max_distance", "cell_size"), [(2, 512), (2, 8), (3, 40), (0, 512)]
)
def test_dense_near_duplicate_clusters_match_reference(spark, max_distance, cell_size):
    rng, texts = random.Random(1), []
    for doc_id in range(300):
        tokens = words(doc_id % 2, 250)
        tokens[rng.randrange(250)] = f"edit{doc_id}"
        texts.append(" ".join(tokens))
    expected = reference_components(
        [reference_fingerprint(text) for text in texts], max_distance
    )
    components_df = simhash.find_near_duplicates(
        documents(spark, texts), max_distance=max_distance, cell_size=cell_size
    )
    assert 2 < len(set(expected)) < 300
    assert_rows_equal(
        components_df.select("doc_id", "component_id"), enumerate(expected)
    )


def test_walsh_pivot_distances_uniquely_identify_bit_patterns():
    bits = [0, 3, 4, 9, 17, 40, 62]
    values = [
        sum(1 << bit for i, bit in enumerate(bits) if mask >> i & 1)
        for mask in range(2**7)
    ]
    pivots = simhash.walsh_pivots(bits)
    assert (
        len(
            {
                tuple(
                    (value ^ pivot).bit_count() - value.bit_count() for pivot in pivots
                )
                for value in values
            }
        )
        == 2**7
    )


def test_sample_corpus_matches_reference(spark, sample_market):
    docs_pdf = read(sample_market, "documents").sort_values("doc_id")
    fingerprints = [reference_fingerprint(text) for text in docs_pdf["text"]]
    doc_ids = docs_pdf["doc_id"].tolist()
    expected = zip(
        doc_ids,
        [f"{value:016x}" for value in fingerprints],
        [doc_ids[label] for label in reference_components(fingerprints, 2)],
    )
    assert_rows_equal(queries.simhash_components(spark, sample_market), expected)
