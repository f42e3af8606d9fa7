"""Bin-pack pieces into as few training sequences as possible, without splitting any piece.

First the reduction procedure of Martello and Toth ("Lower Bounds and Reduction Procedures for the Bin Packing
Problem", 1990) fixes sets of up to three pieces that are guaranteed to appear in some optimal packing. Best-fit
decreasing then packs the rest.

Pieces of equal length are interchangeable, so both steps run on the length histogram, whose size depends only on
the capacity. The whole corpus is thus packed as one instance, and Spark assigns each piece to its position.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    element_at,
    expr,
    sort_array,
    struct,
    when,
)

from marketloom.llm.numbering import add_row_numbers
from marketloom.sources import storage

# A sequence's piece counts by length, and the number of sequences that use this pattern.
PackingPattern = tuple[Counter, int]

_RUN_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("first_number", "first_sequence", "per_sequence", "first_offset")
    ]
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id``, ``piece``, ``length`` and any other columns).

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. The two new columns overwrite
    existing columns of the same name. Every row gets a unique position, including duplicates and rows with null
    ids; pieces of equal length are assigned in the order of a hash of their ids. Raises ``ValueError`` if a length
    is null or not between 1 and ``capacity``.
    """
    df = pieces.drop("sequence_id", "offset").select(
        "doc_id", "piece", "length", struct("*").alias("row")
    )
    df = storage.materialize(df)
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length between 1 and {capacity}."
        )
    fixed, remaining = reduce_instance(histogram, capacity)
    plan = pieces.sparkSession.createDataFrame(
        _runs_by_length([*fixed, *best_fit_decreasing(remaining, capacity)])
    )

    numbered = add_row_numbers(df, ["doc_id", "piece"], within=["length"]).join(
        broadcast(plan), "length"
    )
    matching_run = element_at(
        F.filter("runs", lambda run: run["first_number"] <= col("number")), -1
    )
    run = col("run")
    index_in_run = col("number") - col("run.first_number")
    return numbered.withColumn("run", matching_run).select(
        "row.*",
        (
            run["first_sequence"]
            + call_function("div", index_in_run, run["per_sequence"])
        ).alias("sequence_id"),
        (
            run["first_offset"] + index_in_run % run["per_sequence"] * col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_into_pieces`` output into one row per sequence.

    Each row has the concatenated token ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces.
    """
    sequences = packed.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
        sort_array(collect_list(struct("offset", "doc_id"))).alias("parts"),
    )
    return sequences.withColumns(
        {"doc_ids": col("parts.doc_id"), "offsets": col("parts.offset")}
    ).drop("parts")


def reduce_instance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Return the patterns fixed by the dominance criterion, and the histogram of the remaining pieces.

    Removing pieces only eliminates alternatives, so a dominating set is reused as long as enough pieces remain.
    """
    available = _LengthMultiset(histogram)
    fixed = []
    previous_size = -1
    while len(fixed) > previous_size:
        previous_size = len(fixed)
        for length in available.lengths[::-1]:
            while available.counts[length] and (
                dominating_set := _find_dominating_set(available, length, capacity)
            ):
                num_sequences = min(
                    available.counts[member] // count
                    for member, count in dominating_set.items()
                )
                for member, count in dominating_set.items():
                    available.add(member, -count * num_sequences)
                fixed.append((dominating_set, num_sequences))
    return fixed, {length: available.counts[length] for length in available.lengths}


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces in decreasing order of length, assigning each to the fullest sequence it fits in.

    Sequences with the same content are filled together. Each length adds at most two patterns.
    """
    # (free space, content, sequence count), sorted by free space. Start with enough empty sequences for any packing.
    groups = [(capacity, Counter(), sum(histogram.values()))]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, content, num_sequences = groups.pop(
                bisect_left(groups, length, key=_remaining_capacity)
            )
            count = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // count)
            remaining -= num_filled * count
            insort(
                groups,
                (
                    free_space - count * length,
                    content + Counter({length: count}),
                    num_filled,
                ),
                key=_remaining_capacity,
            )
            if num_filled < num_sequences:
                insort(
                    groups,
                    (free_space, content, num_sequences - num_filled),
                    key=_remaining_capacity,
                )
    return [(content, num_sequences) for _, content, num_sequences in groups if content]


def _remaining_capacity(group: tuple) -> int:
    return group[0]


class _LengthMultiset:
    """A sorted multiset of piece lengths."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)

    def add(self, length: int, count: int) -> None:
        if not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] += count
        if not self.counts[length]:
            self.lengths.remove(length)

    def up_to(self, max_length: int) -> Iterator[int]:
        """Yield lengths up to ``max_length`` in ascending order, at most three of each as no rule needs more."""
        for length in takewhile(lambda length: length <= max_length, self.lengths):
            yield from [length] * min(self.counts[length], 3)


def _find_dominating_set(
    available: _LengthMultiset, length: int, capacity: int
) -> Counter | None:
    """Return a dominating set containing a piece of this length, or None if none is found.

    A set dominates if any other feasible set with that piece can be partitioned to fit into its members.
    """
    available.add(length, -1)
    partners = _find_dominating_partners(available, capacity - length)
    available.add(length, 1)
    return None if partners is None else Counter([length, *partners])


def _find_dominating_partners(
    available: _LengthMultiset, free_space: int
) -> list[int] | None:
    shortest = list(islice(available.up_to(free_space), 3))
    if not shortest:
        return []
    longest = available.lengths[bisect_right(available.lengths, free_space) - 1]
    if longest == free_space or len(shortest) == 1 or sum(shortest[:2]) > free_space:
        return [longest]
    if len(shortest) == 3 and sum(shortest) <= free_space:
        return None
    # Two more pieces fit, but never three.
    candidates = list(available.up_to(free_space))
    pairs = [
        (longer, candidates[num_partners - 1])
        for index, longer in enumerate(candidates)
        if (num_partners := bisect_right(candidates, free_space - longer, hi=index))
    ]
    if all(longer + shorter <= longest for longer, shorter in pairs):
        return [longest]
    max_longer, partner = pairs[-1]
    return (
        [longest, partner]
        if max_longer == longest and all(shorter <= partner for _, shorter in pairs)
        else None
    )


def _runs_by_length(patterns: list[PackingPattern]) -> pa.Table:
    """Build a table that maps each length's numbered pieces to sequences. Its size is bounded by the capacity."""
    runs = {}
    assigned_counts = Counter()
    first_sequence = 0
    for content, num_sequences in patterns:
        offset = 0
        for length, count in content.items():
            runs.setdefault(length, []).append(
                (assigned_counts[length], first_sequence, count, offset)
            )
            assigned_counts[length] += count * num_sequences
            offset += count * length
        first_sequence += num_sequences
    return pa.table(
        {
            "length": pa.array(list(runs), pa.int64()),
            "runs": pa.array(list(runs.values()), pa.list_(_RUN_TYPE)),
        }
    )
