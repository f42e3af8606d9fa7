"""Find spans of two texts that are similar overall, even if some or all of their individual windows are not.

A span starts and ends with a shingle that also occurs in its source. Adding the same shingle to both sides never
lowers their Jaccard similarity, so only the boundaries of matching shingle blocks need to be checked.
"""

from collections.abc import Iterator

import numpy as np

from marketloom.llm.batches import offsets
from marketloom.llm.compact_windows import SimilarityConfig

# Prevents floating-point error from pruning a span that is exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-6


def find_similar_spans(
    doc: np.ndarray,
    source: np.ndarray,
    shift: int,
    is_linked: np.ndarray,
    config: SimilarityConfig,
) -> Iterator[tuple[int, int, int, float]]:
    """Yield each maximal span's start, exclusive end and source start (in words), and its exact similarity.

    The ``doc`` shingles occur about ``shift`` positions before their ``source`` counterparts. ``is_linked`` marks
    the words already known to be in the same passage as the next word. Spans that add no new links are skipped.
    """
    vocabulary, codes = np.unique(np.concatenate([doc, source]), return_inverse=True)
    doc, source = codes[: len(doc)], codes[len(doc) :]
    doc_counts, source_counts = (
        np.bincount(side, minlength=len(vocabulary)) for side in (doc, source)
    )
    is_shared = source_counts[doc] > 0
    threshold = config.similarity
    overlap = config.shingle_words - 1
    matches = np.flatnonzero(is_shared)
    if not len(matches) or is_linked[matches[0] : matches[-1] + overlap].all():
        return
    starts, ends = _find_matching_blocks(
        doc, source, matches, (doc_counts * source_counts == 1)[doc[matches]], shift
    )
    doc_previous = _previous_occurrences(doc)
    source_previous = _previous_occurrences(source)

    # Counting all shared shingles, but others only once, gives an upper bound: prune spans with a negative score.
    doc_scores = (1 - threshold) * offsets(is_shared) - threshold * offsets(
        ~is_shared & (doc_previous < 0)
    )
    source_scores = -threshold * offsets(
        (doc_counts[source] == 0) & (source_previous < 0)
    )
    start_scores, end_scores = (
        doc_scores[doc_pos] + source_scores[source_pos]
        for doc_pos, source_pos in (starts, ends)
    )
    start_scores -= _ROUNDING_TOLERANCE
    lows = ends[0].searchsorted(starts[0] + config.width)
    highs = len(end_scores) - np.maximum.accumulate(end_scores[::-1]).searchsorted(
        start_scores
    )

    breaks = np.append(np.flatnonzero(~is_linked), len(is_linked))
    last_end = 0
    for block in np.flatnonzero(lows < highs):
        start, source_start = starts[:, block]
        next_break = breaks[breaks.searchsorted(max(start, last_end - 1))]
        candidates = np.arange(
            max(lows[block], ends[0].searchsorted(next_break + 2 - overlap)),
            highs[block],
        )
        doc_ends, source_ends = ends[
            :,
            candidates[
                (end_scores[candidates] >= start_scores[block])
                & (ends[1, candidates] > source_start)
            ],
        ]
        if not len(doc_ends):
            continue
        doc_pos = start + np.flatnonzero(doc_previous[start : doc_ends[-1]] < start)
        source_pos = source_start + np.flatnonzero(
            source_previous[source_start : source_ends.max()] < source_start
        )
        _, doc_idx, source_idx = np.intersect1d(
            doc[doc_pos], source[source_pos], assume_unique=True, return_indices=True
        )
        doc_shared = doc_pos[doc_idx]
        source_shared = source_pos[source_idx]
        sizes = doc_pos.searchsorted(doc_ends) + source_pos.searchsorted(source_ends)
        max_shared = np.minimum(
            np.sort(doc_shared).searchsorted(doc_ends),
            np.sort(source_shared).searchsorted(source_ends),
        )
        for end in np.flatnonzero(max_shared / (sizes - max_shared) >= threshold)[::-1]:
            num_shared = np.count_nonzero(
                (doc_shared < doc_ends[end]) & (source_shared < source_ends[end])
            )
            if (similarity := num_shared / (sizes[end] - num_shared)) >= threshold:
                last_end = doc_ends[end] + overlap
                yield start, last_end, source_start, similarity
                break


def _find_matching_blocks(
    doc: np.ndarray,
    source: np.ndarray,
    matches: np.ndarray,
    is_unique: np.ndarray,
    shift: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of contiguous blocks of ``matches``, as positions in both texts, in ``doc`` order.

    A repeated shingle is paired only with the occurrences that best align with ``shift`` and with the unique
    shingles before and after it, so the number of blocks doesn't grow quadratically with its frequency.
    """
    stride = len(source) + 1
    occurrences = np.sort(source * stride + np.arange(len(source)))
    base = doc[matches] * stride
    low = occurrences.searchsorted(base)
    high = occurrences.searchsorted(base + stride) - 1
    anchor_shifts = np.r_[shift, (occurrences[low] - base - matches)[is_unique], shift]
    anchor_idx = np.cumsum(is_unique)
    expected = (
        base
        + matches
        + np.stack(
            [
                anchor_shifts[anchor_idx],
                anchor_shifts[anchor_idx + 1],
                np.full(len(matches), shift),
            ]
        )
    )
    left, right = (
        occurrences[np.clip(occurrences.searchsorted(expected) - offset, low, high)]
        for offset in (1, 0)
    )
    source_pos = np.where(expected - left <= right - expected, left, right) - base
    pairs = np.unique(matches * stride + source_pos)
    is_start, is_end = (
        ~np.isin(pairs + step, pairs, assume_unique=True)
        for step in (-stride - 1, stride + 1)
    )
    return (
        np.stack(np.divmod(pairs[is_start], stride)),
        np.stack(np.divmod(pairs[is_end], stride)) + 1,
    )


def _previous_occurrences(codes: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous occurrence, or -1 if there is none."""
    order = np.argsort(codes, kind="stable")
    previous = np.full(len(codes), -1)
    previous[order[1:]] = np.where(
        codes[order[1:]] == codes[order[:-1]], order[:-1], -1
    )
    return previous
