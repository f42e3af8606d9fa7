"""Compute MinHash signatures for every span of words in a corpus and find spans with matching signatures.

For a given hash function, the Cartesian tree of a text's shingle hashes groups all its subsequences by MinHash.
Each node defines a compact window: the subsequences that contain the node and lie within its subtree (Peng, Wang
and Deng, SIGMOD 2023). Only about two nodes per span length are wide enough to hold a span. Intersecting the
windows of several hash functions gives intervals of spans that share a full signature.

This still yields one interval every few words, so intervals are packed into binary values rather than shuffled
as rows. Each signature's first occurrence is found per block of documents, reduced globally in the signature's
hash bucket, and joined back to the blocks. However frequent a signature is, its bucket receives it at most once
per block.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct

from marketloom.llm.batches import (
    from_binary,
    hash_words,
    map_slices,
    map_texts,
    splitmix64,
    offsets,
    ranges,
    to_binary,
    window_hashes,
)

BLOCK_BYTES = 3 << 20
NO_WORD, WORD_BYTES = 0, 4
# Maximum alignment drift, in words, between the two ends of a near-duplicate span.
MAX_DRIFT = 5
# Spans starting between ``earliest`` and ``latest`` words before word ``centre`` share this signature.
_INTERVAL_DTYPE = np.dtype(
    [("signature", "<u8"), ("centre", "<i4"), ("earliest", "<u2"), ("latest", "<u2")]
)
# A signature's first occurrence, and whether it also appears in another document.
_OCCURRENCE_DTYPE = np.dtype(
    [("signature", "<u8"), ("doc_id", "<i8"), ("centre", "<i4"), ("shared", "<i4")]
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate span detection.

    Two spans of ``min_words`` words are near-duplicates if their shingle sets meet the Jaccard ``similarity``
    threshold. They become a candidate pair if all MinHash values match in any one of the ``signatures``. The
    defaults give 98% recall for pairs at the threshold, and a longer passage has many chances to match.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    signatures: int = 4
    hashes_per_signature: int = 2

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.min_words < 1 << 16:
            raise ValueError(
                "A run must hold at least one shingle, and fewer than 65,536 words."
            )

    @property
    def width(self) -> int:
        """The number of shingles in a span."""
        return self.min_words - self.shingle_words + 1

    @property
    def edit_words(self) -> int:
        """The maximum number of words a single edit within a span may replace, insert or delete (one by default)."""
        max_changed_shingles = int(
            self.width * (1 - self.similarity) / (1 + self.similarity) + 1e-9
        )
        return max(
            min(
                max_changed_shingles - self.shingle_words + 1,
                self.min_words - 2 * self.shingle_words,
                MAX_DRIFT,
            ),
            0,
        )

    def shingles(self, words: np.ndarray) -> np.ndarray:
        return splitmix64(window_hashes(words, self.shingle_words))


def encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 32-bit hash of each word (never ``NO_WORD``) and per-text offsets."""
    hashes, bounds = hash_words(texts)
    return np.maximum(hashes.astype("<u4"), NO_WORD + 1), bounds


def find_compact_windows(
    hashes: np.ndarray, lefts: np.ndarray, rights: np.ndarray, width: int
) -> np.ndarray:
    """Find the Cartesian tree nodes of each ``hashes[left:right]`` that cover at least ``width`` positions.

    Returns the rows ``left``, ``centre`` and ``right``, sorted by centre. All trees are built together,
    breadth-first. Among tied minima the leftmost is the parent, and all ties are processed in one level, so
    repetitive text does not produce a deep tree.
    """
    nodes = [np.zeros((3, 0), np.int64)]
    candidates = _sliding_minima(hashes, width)
    prefix_counts = np.repeat(
        np.arange(len(candidates) + 1),
        np.diff(candidates, prepend=-1, append=len(hashes)),
    )
    while (is_wide_enough := rights - lefts >= width).any():
        lefts = lefts[is_wide_enough]
        rights = rights[is_wide_enough]
        counts = prefix_counts[rights] - prefix_counts[lefts]
        positions = candidates[ranges(prefix_counts[lefts], counts)]
        tree_ids = np.repeat(np.arange(len(counts)), counts)
        values = hashes[positions]
        min_indices = np.flatnonzero(
            values == np.minimum.reduceat(values, offsets(counts)[:-1])[tree_ids]
        )
        centres = positions[min_indices]
        tree_ids = tree_ids[min_indices]
        is_first = np.diff(tree_ids, prepend=-1) > 0
        starts = np.where(is_first, lefts[tree_ids], np.roll(centres, 1) + 1)
        nodes.append(np.stack([starts, centres, rights[tree_ids]]))
        lefts = np.concatenate([starts, centres[np.roll(is_first, -1)] + 1])
        rights = np.concatenate([centres, rights])
    left, centre, right = windows = np.concatenate(nodes, axis=1)
    order = np.argsort(centre)
    return windows.take(order[(right - left >= width)[order]], axis=1)


def compute_signature_intervals(
    documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each document's ``doc_id``, its packed ``intervals`` and the ``block`` it was processed in."""
    width = config.width
    multipliers = splitmix64(
        np.arange(config.signatures * config.hashes_per_signature)
    ) | np.uint64(1)

    def compute_intervals(batch: pa.RecordBatch) -> dict:
        words, bounds = encode_words(batch["text"])
        shingles = config.shingles(words)
        shingle_bounds = (bounds[:-1], bounds[1:] - config.shingle_words + 1)
        parts = []
        for band in multipliers.reshape(config.signatures, -1):
            trees = [
                find_compact_windows(
                    (shingles * multiplier >> 32).astype(np.uint32),
                    *shingle_bounds,
                    width,
                )
                for multiplier in band
            ]
            # Each tree's windows partition the span start positions, so every window start begins a new intersection.
            window_starts = [
                np.maximum(left, centre - width + 1) for left, centre, _ in trees
            ]
            first = np.sort(np.concatenate(window_starts))
            first = first[np.diff(first, prepend=-1) > 0]
            covering_windows = [
                tree.take(starts.searchsorted(first, "right") - 1, axis=1)
                for tree, starts in zip(trees, window_starts)
            ]
            _, centres, rights = np.stack(covering_windows, axis=1)
            signature = splitmix64(shingles[centres] * band[:, None]).sum(axis=0)
            parts.append(
                (
                    signature,
                    centres[0],
                    first,
                    np.minimum(centres, rights - width).min(axis=0),
                )
            )
        order = np.argsort(np.concatenate([part[1] for part in parts]), kind="stable")
        signature, centre, first, last = (
            np.concatenate(column)[order] for column in zip(*parts)
        )
        counts = np.diff(centre.searchsorted(bounds))
        columns = [
            signature,
            centre - np.repeat(bounds[:-1], counts),
            centre - first,
            centre - last,
        ]
        packed = to_binary(np.rec.fromarrays(columns, _INTERVAL_DTYPE), counts)
        return {
            "doc_id": batch["doc_id"],
            "intervals": packed,
            "block": pa.repeat(batch["doc_id"][0], len(batch)),
        }

    return map_texts(
        documents,
        compute_intervals,
        "doc_id long, intervals binary, block long",
        BLOCK_BYTES,
    )


def find_first_occurrences(intervals: DataFrame) -> DataFrame:
    """Return the packed first occurrences (``holders``) of each block's signatures that appear in multiple documents."""
    num_partitions = int(
        intervals.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Use at least as many buckets as blocks so that a bucket is no larger than a block.
    num_buckets = max(
        4 * num_partitions, intervals.agg(approx_count_distinct("block")).first()[0]
    )

    def preaggregate_blocks(batch: pa.RecordBatch) -> dict:
        parts = []
        for block in batch["block"].unique():
            block_intervals, doc_ids = _unpack_intervals(
                batch.filter(pc.equal(batch["block"], block))
            )
            first_occurrences, _ = _first_per_signature(
                block_intervals["signature"], doc_ids, block_intervals["centre"], False
            )
            bucket, packed = _pack_by_destination(
                first_occurrences,
                (first_occurrences["signature"] % num_buckets).astype(np.int64),
            )
            parts.append((bucket, pa.repeat(block, len(bucket)), packed))
        return dict(
            zip(("bucket", "block", "holders"), map(pa.concat_arrays, zip(*parts)))
        )

    def reduce_bucket(candidates: pa.Table) -> pa.Table:
        records, bounds = from_binary(candidates["holders"], _OCCURRENCE_DTYPE)
        first_occurrences, inverse = _first_per_signature(
            records["signature"],
            records["doc_id"],
            records["centre"],
            records["shared"] > 0,
        )
        is_shared = first_occurrences["shared"][inverse] > 0
        blocks = np.repeat(candidates["block"].to_numpy(), np.diff(bounds))
        block, packed = _pack_by_destination(
            first_occurrences.take(inverse[is_shared]), blocks[is_shared]
        )
        return pa.table(
            {"block": block, "holders": packed.cast(candidates["holders"].type)}
        )

    candidates = map_slices(
        intervals,
        preaggregate_blocks,
        "bucket long, block long, holders binary",
        "intervals",
        BLOCK_BYTES,
    )
    return candidates.groupBy("bucket").applyInArrow(
        reduce_bucket, "block long, holders binary"
    )


def alignments(intervals: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Join intervals to their signature's first occurrence and merge contiguous ones with the same source and shift.

    Spans of ``doc_id`` starting between ``first`` and ``last`` are candidate matches for the spans offset by
    ``shift`` words in ``source_doc_id``. Later intervals within the source document are kept, because other
    documents may be copies of them.
    """

    def align_block(interval_table: pa.Table, occurrence_table: pa.Table) -> pa.Table:
        (block_intervals, doc_ids), (sources, _) = _unpack_intervals(
            interval_table
        ), from_binary(occurrence_table["holders"], _OCCURRENCE_DTYPE)
        source_indices = (
            pc.index_in(block_intervals["signature"], pa.array(sources["signature"]))
            .fill_null(-1)
            .to_numpy()
        )
        matched = np.flatnonzero(source_indices >= 0)
        block_intervals = block_intervals.take(matched)
        doc_ids = doc_ids[matched]
        sources = sources.take(source_indices[matched])
        starts = (
            block_intervals["centre"] - block_intervals["earliest"],
            block_intervals["centre"] - block_intervals["latest"],
        )
        matches = np.stack(
            [
                doc_ids,
                sources["doc_id"],
                sources["centre"] - block_intervals["centre"],
                *starts,
            ]
        )
        matches = matches.compress(
            (matches[0] != matches[1]) | (matches[2] != 0), axis=1
        )
        matches = matches.take(np.lexsort(matches[3::-1]), axis=1)
        # Offset each (document, source, shift) group into a disjoint range so one pass merges all intervals.
        first, last = matches[3:] + (
            np.cumsum((matches[:3] != np.roll(matches[:3], 1, axis=1)).any(axis=0))
            << 32
        )
        merge_starts = np.flatnonzero(
            first > np.append(-2, np.maximum.accumulate(last))[:-1] + 1
        )
        columns = [
            *matches[:4, merge_starts],
            np.maximum.reduceat(matches[4], merge_starts),
        ]
        return pa.table(
            columns, names=["doc_id", "source_doc_id", "shift", "first", "last"]
        )

    cogrouped = intervals.groupBy("block").cogroup(first_occurrences.groupBy("block"))
    return cogrouped.applyInArrow(
        align_block,
        "doc_id long, source_doc_id long, shift long, first long, last long",
    )


def _sliding_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the positions of sliding-window minima. Only these can be nodes covering at least ``width`` hashes."""

    def rolling_reduce(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        window_size = 1
        while step := min(window_size, width - window_size):
            values = ufunc(values[:-step], values[step:])
            window_size = window_size + step
        return values

    if len(hashes) < width:
        return np.zeros(0, np.int64)
    return np.flatnonzero(
        hashes
        == rolling_reduce(
            np.maximum, np.pad(rolling_reduce(np.minimum, hashes), width - 1)
        )
    )


def _unpack_intervals(
    batch: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    intervals, bounds = from_binary(batch["intervals"], _INTERVAL_DTYPE)
    return intervals, np.repeat(batch["doc_id"].to_numpy(), np.diff(bounds))


def _first_per_signature(
    signatures: np.ndarray, doc_ids: np.ndarray, centres: np.ndarray, already_shared
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first occurrence of each distinct signature, and each input's index into that result."""
    unique_signatures, inverse = np.unique(signatures, return_inverse=True)
    first_doc, first_centre = np.full(
        (2, len(unique_signatures)), np.iinfo(np.int64).max
    )
    np.minimum.at(first_doc, inverse, doc_ids.astype(np.int64))
    in_first_doc = doc_ids == first_doc[inverse]
    np.minimum.at(
        first_centre, inverse[in_first_doc], centres[in_first_doc].astype(np.int64)
    )
    is_shared = (
        np.bincount(
            inverse[~in_first_doc | already_shared], minlength=len(unique_signatures)
        )
        > 0
    )
    return (
        np.rec.fromarrays(
            [unique_signatures, first_doc, first_centre, is_shared], _OCCURRENCE_DTYPE
        ),
        inverse,
    )


def _pack_by_destination(
    records: np.ndarray, shuffle_keys: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    order = np.argsort(shuffle_keys)
    unique_keys, counts = np.unique(shuffle_keys[order], return_counts=True)
    return pa.array(unique_keys), to_binary(records.take(order), counts)
