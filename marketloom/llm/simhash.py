"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and pivot-based filtering.

A fingerprint's coordinates are its Hamming distances to fixed pivot fingerprints. By the triangle inequality,
the largest coordinate difference is a lower bound on the distance between two fingerprints. The pivot table
therefore prunes pairs with no false negatives, and only the remaining candidates need an exact comparison.

Pivots also partition the work. They come in families, each of which is nonzero only within a subset of the bits.
Two near-duplicate fingerprints agree on all the bits of at least one family, so their coordinates in that family
are equal after subtracting their distance to zero. A regular shuffle then puts them in the same cell. Oversized
cells are split recursively using pivots over their remaining bits.
"""

import json
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    inline,
    lit,
    sort_array,
    transform,
    xxhash64,
)

from marketloom.llm.batches import (
    map_slices,
    map_texts,
    offsets,
    ranges,
    split_words,
    to_numpy,
)
from marketloom.operators.components import connected_components
from marketloom.sources import storage

FINGERPRINT_BITS = 64
# Matches the seed of Spark's xxhash64, so a shingle has the same hash in SQL.
HASH_SEED = 42
FILTER_PIVOTS = 32
_MEMBERS_PER_SLICE = 1 << 15


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the SimHash ``fingerprint``, a signed 64-bit integer, for each input row.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles, duplicates included,
    after ASCII lowercasing. A text shorter than a shingle counts as one, and a null or wordless text has fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        words = split_words(pc.ascii_lower(batch["text"]))
        counts = np.maximum(
            words.counts - shingle_words + 1, np.minimum(words.counts, 1)
        )
        starts = ranges(words.bounds[:-1], counts)
        ends = np.repeat(words.bounds[1:], counts)
        tokens = words.vocabulary.cast(pa.binary()).take(words.codes)
        parts = [
            tokens.take(pa.array(starts + step, mask=starts + step >= ends))
            for step in range(shingle_words)
        ]
        shingles = to_numpy(
            pc.binary_join_element_wise(*parts, b" ", null_handling="skip")
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            np.uint64,
            len(shingles),
        )
        fingerprints = np.zeros(len(batch), np.uint64)
        non_empty = counts > 0
        doc_offsets = offsets(counts)[:-1][non_empty]
        for bit in np.arange(FINGERPRINT_BITS, dtype=np.uint64):
            bit_counts = np.add.reduceat((hashes >> bit) & np.uint64(1), doc_offsets)
            fingerprints[non_empty] |= (2 * bit_counts > counts[non_empty]).astype(
                np.uint64
            ) << bit
        return {"doc_id": batch["doc_id"], "fingerprint": fingerprints.view(np.int64)}

    return map_texts(
        documents.select("doc_id", "text"),
        fingerprint_batch,
        "doc_id long, fingerprint long",
        1 << 19,
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_size: int = 512,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the minimum id in
    the connected component. Null and empty texts share fingerprint 0 and thus one component. Rows with a null id
    belong to a component but are ignored when choosing its id. Fingerprints are deduplicated before the search.
    ``cell_size`` only controls how finely the work is partitioned; the result is exact for any value.
    """
    fingerprints = storage.materialize(compute_fingerprints(documents, shingle_words))
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    with storage.scratch_folder(documents.sparkSession) as scratch:
        edges = _find_spanning_edges(
            _partition_into_cells(distinct, max_distance, cell_size, scratch),
            max_distance,
        )
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        members = components.join(distinct, "fingerprint")
        # Materialize first: Spark's skew join optimization applies to a stored table, but not to an aggregate.
        min_ids = storage.materialize(
            members.groupBy("component").agg(F.min("first_id").alias("least_id")),
            scratch,
        )
        labelled = storage.materialize(components.join(min_ids, "component"), scratch)
        assignments = distinct.join(labelled, "fingerprint", "left")
        component_id = coalesce("least_id", "first_id").alias("component_id")
        assignments = storage.materialize(
            assignments.select("fingerprint", component_id)
        )
    return fingerprints.join(assignments, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def walsh_pivots(bits: Sequence[int]) -> list[int]:
    """Build pivots over the given bit positions from the rows of a Hadamard matrix.

    The pivots are far apart, and because the matrix is invertible, the distances to them determine those bits.
    """
    rows = range(1 << (len(bits) - 1).bit_length())
    return [
        _bitmask(
            [
                bit
                for column, bit in enumerate(bits)
                if (row & column).bit_count() % 2 == 0
            ]
        )
        for row in rows
    ]


def _bitmask(bits: Sequence[int]) -> int:
    return int.from_bytes(
        sum(1 << bit for bit in bits).to_bytes(FINGERPRINT_BITS // 8, "big"),
        "big",
        signed=True,
    )


def _generate_pivot_families(free_mask: int, max_distance: int) -> Iterator[dict]:
    """Yield each family's pivots and remaining free bits, for cells whose members differ only within ``free_mask``.

    The bits are split into ``max_distance + 2`` groups, so a near-duplicate pair agrees on at least two of them.
    """
    bits = [bit for bit in range(FINGERPRINT_BITS) if free_mask >> bit & 1]
    for left, right in combinations(
        [bits[group :: max_distance + 2] for group in range(max_distance + 2)], 2
    ):
        yield {
            "free": free_mask & ~_bitmask(left + right),
            "pivots": walsh_pivots(left + right),
        }


def _partition_into_cells(
    distinct: DataFrame, max_distance: int, cell_size: int, scratch: str
) -> DataFrame:
    """Group fingerprints into cells of at most ``cell_size`` members, so that every near-duplicate pair shares one."""
    fingerprint = col("fingerprint")
    # Any cell above this limit has enough free bits for at least one per group.
    within_limit = col("count") <= max(cell_size, 2 ** (max_distance + 1))
    popcount = bit_count(fingerprint)
    coordinates = transform(
        "pivots", lambda pivot: bit_count(fingerprint.bitwiseXOR(pivot)) - popcount
    )
    masks, leaves = [_bitmask(range(FINGERPRINT_BITS))], []
    oversized = distinct.select(
        fingerprint, lit(0).alias("cell"), lit(masks[0]).cast("long").alias("free")
    )
    while masks:
        # The number of families depends on the distance and the recursion depth, not on the data size.
        families = json.dumps(
            {mask: list(_generate_pivot_families(mask, max_distance)) for mask in masks}
        )
        by_mask = from_json(
            lit(families), "map<string, array<struct<free: long, pivots: array<long>>>>"
        )
        assigned = oversized.select(
            fingerprint, "cell", inline(by_mask[col("free").cast("string")])
        )
        assigned = assigned.select(
            fingerprint, xxhash64("cell", "free", coordinates).alias("cell"), "free"
        )
        candidates = assigned.join(
            assigned.groupBy("cell").count().filter(col("count") > 1), "cell"
        )
        candidates = storage.materialize(candidates, scratch)
        leaves.append(candidates.filter(within_limit))
        oversized = candidates.filter(~within_limit)
        masks = [row.free for row in oversized.select("free").distinct().collect()]
    members = sort_array(collect_list(fingerprint))
    return (
        reduce(DataFrame.union, leaves)
        .groupBy("cell")
        .agg(members.alias("members"), count("*").alias("size"))
    )


def _find_spanning_edges(cells: DataFrame, max_distance: int) -> DataFrame:
    """Return a spanning forest of each cell's near-duplicate pairs: at most one edge per member, even if dense."""
    pivots = np.array(walsh_pivots(range(FINGERPRINT_BITS))[-FILTER_PIVOTS:]).view(
        np.uint64
    )

    def find_edges(batch: pa.RecordBatch) -> dict:
        sizes = batch["size"].to_numpy()
        members = batch["members"].flatten().to_numpy().view(np.uint64)
        distances = np.bitwise_count(members[:, None] ^ pivots).astype(np.int8)
        cell_ends = np.repeat(offsets(sizes)[1:], sizes)
        roots = np.arange(len(members))
        indices = np.arange(len(members))
        for gap in range(1, sizes.max()):
            indices = indices[indices + gap < cell_ends[indices]]
            candidates = indices[
                np.abs(distances[indices] - distances[indices + gap]).max(axis=1)
                <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(members[candidates] ^ members[candidates + gap])
                <= max_distance
            ]
            roots = _union_components(roots, matches, matches + gap)
        non_root = members != members[roots]
        signed = members.view(np.int64)
        return {"node": signed[non_root], "neighbour": signed[roots[non_root]]}

    return map_slices(
        cells, find_edges, "node long, neighbour long", "size", _MEMBERS_PER_SLICE
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the given pairs with union-find and return each member's root, the smallest index in its component."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
