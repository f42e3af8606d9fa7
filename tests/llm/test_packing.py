"""Test tokenization and sequence packing using reference token ids, round trips and brute-force optima."""

import os
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from marketloom.llm import queries, tokenization
from marketloom.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
    reduce_instance,
)
from marketloom.llm.tokenization import tokenize_into_pieces
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, read

PIECES_SCHEMA = "doc_id long, piece int, length long"


def vocabulary(file_name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def reference_pieces(rows, tokenizer_path, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), max_length)):
            piece = token_ids[start : start + max_length]
            yield doc_id, piece_index, start, len(piece), piece.tobytes(), zlib.crc32(
                piece.tobytes()
            )


@cache
def fewest_sequences(lengths, capacity, rooms=()):
    if not lengths:
        return len(rooms)
    first, rest = lengths[0], lengths[1:]
    placements = [
        (*rooms[:i], free_space - first, *rooms[i + 1 :])
        for i, free_space in enumerate((*rooms, capacity))
    ]
    return min(
        fewest_sequences(rest, capacity, tuple(sorted(placement)))
        for placement in placements
        if min(placement) >= 0
    )


def sequence_lengths(patterns):
    return sorted(
        sum(pattern.elements()) for pattern, count in patterns for _ in range(count)
    )


def assert_gapless(packed_df, capacity):
    pieces_pdf = (
        packed_df.select("sequence_id", "offset", "length")
        .orderBy("sequence_id", "offset")
        .toPandas()
    )
    end_offsets = pieces_pdf.groupby("sequence_id")["length"].cumsum()
    assert (
        end_offsets - pieces_pdf["length"] == pieces_pdf["offset"]
    ).all() and end_offsets.max() <= capacity
    assert pieces_pdf["sequence_id"].nunique() == pieces_pdf["sequence_id"].max() + 1
    return pieces_pdf["sequence_id"].nunique()


@settings(max_examples=500, deadline=None)
@given(strategies.lists(strategies.integers(3, 22), max_size=9))
def test_reduction_preserves_optimal_sequence_count(lengths):
    fixed_patterns, remaining_counts = reduce_instance(Counter(lengths), 30)
    remaining_lengths = tuple(Counter(remaining_counts).elements())
    packed_lengths = [
        length
        for pattern, count in fixed_patterns
        for length in [*pattern.elements()] * count
    ]
    assert sorted([*packed_lengths, *remaining_lengths]) == sorted(lengths) and all(
        load <= 30 for load in sequence_lengths(fixed_patterns)
    )
    assert len(sequence_lengths(fixed_patterns)) + fewest_sequences(
        remaining_lengths, 30
    ) == fewest_sequences(tuple(sorted(lengths)), 30)


def test_reduction_packs_singles_pairs_and_triples():
    fixed_patterns, remaining_counts = reduce_instance(
        Counter([99, 94, 79, 64, 50, 46, 43, 37, 32, 19, 18, 7, 6, 3]), 100
    )
    assert [sorted(pattern.elements()) for pattern, _ in fixed_patterns] == [
        [99],
        [6, 94],
    ] and len(remaining_counts) == 11
    fixed_patterns, remaining_counts = reduce_instance({51: 10**9, 24: 2 * 10**9}, 100)
    assert (fixed_patterns, remaining_counts) == ([(Counter([51, 24, 24]), 10**9)], {})


@given(strategies.lists(strategies.integers(1, 20), max_size=80))
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        load = max([load for load in loads if load + length <= 20], default=0)
        if load:
            loads.remove(load)
        loads.append(load + length)
    assert sequence_lengths(best_fit_decreasing(Counter(lengths), 20)) == sorted(loads)


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)],
)
def test_edge_case_token_ids_match_reference_tokenizer(spark, name, word_by_word):
    rows = [*EDGE_CASE_ROWS, (30, "a " * 511), (31, "a " * 512)]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows, clashing=True), vocabulary(name), 512, 0, word_by_word
    )
    assert_rows_equal(pieces_df, reference_pieces(rows, vocabulary(name), 512))


@pytest.mark.parametrize("cache_bytes", [0, 10**6])
def test_word_caching_and_eviction_preserve_token_ids(
    spark, setting, monkeypatch, cache_bytes
):
    monkeypatch.setattr(tokenization, "WORD_CACHE_BYTES", cache_bytes)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rows = [(doc_id, prose(doc_id % 5)) for doc_id in range(20)]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), vocabulary(), 64, 0, word_by_word=True
    )
    assert_rows_equal(pieces_df, reference_pieces(rows, vocabulary(), 64))


def test_downcasting_ids_preserves_values_and_checksum_or_raises(spark):
    docs_df = documents(spark, [prose(0)])
    (uint16_row,), (uint32_row,) = (
        queries.standard_pieces(docs_df).collect(),
        tokenize_into_pieces(docs_df, vocabulary(), 2048, 0).collect(),
    )
    assert (
        np.frombuffer(uint16_row.ids, "<u2").astype("<u4").tobytes() == uint32_row.ids
        and uint16_row.ids_crc32 == uint32_row.ids_crc32
    )
    with pytest.raises(ValueError, match="fit"):
        tokenize_into_pieces(docs_df, vocabulary(), 2048, 0, id_bytes=1)


def test_sequences_contain_all_edge_case_pieces_at_assigned_offsets(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, EDGE_CASE_ROWS), vocabulary(), 512, 0
    )
    packed_df = pack_pieces(
        pieces_df.withColumns(
            dict.fromkeys(["offset", "row", "number", "run"], lit("extra"))
        ),
        512,
    )
    assert_gapless(packed_df, 512)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset :].startswith(piece.ids)
            and piece.run == "extra"
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
    assert packed_df.count() == pieces_df.count()


def test_packs_skewed_length_distribution(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, 0, 7 if doc_id % 3 else rng.randint(1, 100)) for doc_id in range(3000)
    ]
    sequence_count = assert_gapless(
        pack_pieces(spark.createDataFrame(rows, PIECES_SCHEMA), 100), 100
    )
    assert sequence_count <= 1.02 * sum(length for *_, length in rows) / 100


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 5), (2, 0, length)], PIECES_SCHEMA), 100
        )


def test_handles_empty_input(spark):
    assert_rows_equal(
        pack_pieces(queries.standard_pieces(documents(spark, [])), 2048), []
    )


def test_packs_sample_corpus_within_one_sequence_of_lower_bound(spark, sample_market):
    packed_df = queries.packed_pieces(spark, sample_market)
    docs_pdf = read(sample_market, "documents")
    expected = [
        (*row[:4], row[5])
        for row in reference_pieces(
            zip(docs_pdf["doc_id"], docs_pdf["text"]), vocabulary(), 2048
        )
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert assert_gapless(packed_df, 2048) < sum(row[3] for row in expected) / 2048 + 2
