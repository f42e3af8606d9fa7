"""Exact and near-duplicate passage detection across documents.

``compact_windows`` finds candidate runs (sliding windows of words) that share a MinHash signature. This module
verifies them against the text and merges them into passages. Each run is paired with the first document that has
its signature, so even a passage shared by a third of the corpus produces only one pair per document. Runs that fail
verification are matched against all other documents with that signature using ``single_edits``, so a dissimilar
first occurrence cannot mask an exact or single-edit duplicate. A longer passage tolerates larger edits than a run,
so all candidates, similar or not, are also merged along their alignment and searched with ``long_stretches``.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    when,
)

from marketloom.llm import compact_windows, long_stretches, single_edits
from marketloom.llm.batches import (
    WHITESPACE_CHARS,
    from_binary,
    map_slices,
    map_texts,
    splitmix64,
    offsets,
    ranges,
    to_binary,
    to_numpy,
)
from marketloom.llm.compact_windows import (
    MAX_DRIFT,
    NO_WORD,
    WORD_BYTES,
    SimilarityConfig,
    encode_words,
)
from marketloom.session import setting
from marketloom.sources import storage

# Excerpt bounds are aligned to multiples of this, so documents that match the same source reuse a few excerpts.
EXCERPT_GRID = 32
# Runs compared per section. Keeps the excerpt size independent of the document length.
SECTION_RUNS = 512
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PAIR_KEY = ["doc_id", "source_doc_id"]
_SPAN_DTYPE = np.dtype(
    [
        ("row", "<i8"),
        ("shift", "<i8"),
        ("first", "<i8"),
        ("last", "<i8"),
        ("similarity", "<f8"),
    ]
)


def find_duplicate_passages(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Find the passages of each document that also appear in a document with a smaller id.

    Returns one row per passage and source: ``doc_id``, ``start_word``, ``end_word`` (exclusive), ``source_doc_id``,
    ``source_start_word`` and ``similarity``. A passage is a union of overlapping spans of at least ``min_words``
    words, each of which is similar to a source span and starts and ends with one of that span's shingles.
    ``similarity`` is the minimum over its matching runs of ``min_words`` and the longer spans that extend them.
    Not every document containing a passage is listed as a source: the earliest represents the later ones. Repeats
    within one document are ignored. Null, empty and too-short texts have no passages, rows with a null id are
    skipped, and duplicate rows count once.
    """
    texts = documents.select("doc_id", "text").filter(col("doc_id").isNotNull())
    with storage.scratch_folder(documents.sparkSession) as scratch_dir:
        verified = _verify_candidates(
            _find_candidates(texts, config, scratch_dir), texts, config, scratch_dir
        )
        is_similar = col("similarity").isNotNull()
        inexact = verified.filter(length("words") > 0)
        inexact = inexact.withColumns(
            {"origin": col("first") - MAX_DRIFT, "seeks": ~is_similar}
        )
        with storage.scratch_folder(documents.sparkSession) as search_dir:
            exact, edited, framed = single_edits.find_earlier_sources(
                inexact, config, partial(_checkpoint_step, folder=search_dir)
            )
            edited = _verify_candidates(
                _checkpoint_step(_group_into_sections(edited, config), search_dir),
                texts,
                config,
                search_dir,
            )

            runs = (
                verified.union(edited)
                .drop("words")
                .unionByName(exact.withColumn("similarity", lit(1.0)))
            )
            runs = runs.unionByName(framed, allowMissingColumns=True)
            runs = _checkpoint_step(
                runs.filter(col("source_doc_id") < col("doc_id")), scratch_dir
            )
        long_spans = _verify_long_spans(
            _checkpoint_step(_merge_into_regions(runs, config), scratch_dir),
            texts,
            config,
            scratch_dir,
        )

        runs = (
            runs.filter(is_similar)
            .withColumn("is_run", lit(True))
            .unionByName(long_spans, allowMissingColumns=True)
        )
        passages = (
            _assign_span_ids(runs, config)
            .groupBy(*_PAIR_KEY, "stretch")
            .agg(
                F.min("first").alias("start_word"),
                (F.max("last") + config.min_words).alias("end_word"),
                F.min(col("first") + col("shift")).alias("source_start_word"),
                F.min("similarity").alias("similarity"),
                (count("is_run") > 0).alias("has_runs"),
            )
        )
        columns = [
            "doc_id",
            "start_word",
            "end_word",
            "source_doc_id",
            "source_start_word",
            "similarity",
        ]
        return _checkpoint_step(
            _drop_redundant_passages(_checkpoint_step(passages, scratch_dir)).select(
                *columns
            )
        )


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the words in ``passages`` from ``documents``, along with each word's leading whitespace.

    The remaining text, null texts and all other columns are unchanged.
    """
    removal_spans = passages.groupBy("doc_id").agg(
        collect_set(struct("start_word", "end_word")).alias("cuts")
    )
    text = col("row.text")
    words = regexp_extract_all(
        text, lit(f"[{WHITESPACE_CHARS}]*+[^{WHITESPACE_CHARS}]*+"), 0
    )

    def should_keep(_: Column, position: Column) -> Column:
        return ~exists(
            "cuts",
            lambda span: (span["start_word"] <= position)
            & (position < span["end_word"]),
        )

    cleaned_text = when(col("cuts").isNull(), text).otherwise(
        array_join(F.filter(words, should_keep), "")
    )
    joined = documents.select("doc_id", struct("*").alias("row")).join(
        removal_spans, "doc_id", "left"
    )
    return joined.select(
        col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def _find_candidates(
    texts: DataFrame, config: SimilarityConfig, scratch_dir: str
) -> DataFrame:
    """Find runs that share a signature, align them with its first occurrence and group them into sections."""
    with storage.scratch_folder(texts.sparkSession) as index_dir:
        intervals = _checkpoint_step(
            compact_windows.compute_signature_intervals(texts, config), index_dir
        )
        aligned = compact_windows.alignments(
            intervals,
            _checkpoint_step(
                compact_windows.find_first_occurrences(intervals), index_dir
            ),
        )
        return _checkpoint_step(_group_into_sections(aligned, config), scratch_dir)


def _group_into_sections(aligned: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Group ``alignments`` by document section and source section, with the excerpt bounds needed on each side."""
    first = col("first")
    last = col("last")
    shift = col("shift")
    section = col("section")
    sections = sequence(
        floor((first + shift) / SECTION_RUNS), floor((last + shift) / SECTION_RUNS)
    )
    clipped_bounds = {
        "first": greatest(first, section * SECTION_RUNS - shift),
        "last": least(last, (section + 1) * SECTION_RUNS - 1 - shift),
    }
    begin = first - MAX_DRIFT
    end = last + config.min_words + MAX_DRIFT
    exploded = aligned.withColumn("section", explode(sections)).withColumns(
        clipped_bounds
    )
    grouped = exploded.groupBy(
        *_PAIR_KEY, section, floor(first / SECTION_RUNS).alias("own_section")
    ).agg(
        collect_set(struct(shift, first, last)).alias("alignments"),
        F.sum(end - begin).alias("words_to_compare"),
        _excerpt("doc_id", begin, end).alias("own_excerpt"),
        _excerpt("source_doc_id", begin + shift, end + shift).alias("other_excerpt"),
    )
    return grouped.drop("section", "own_section")


def _merge_into_regions(runs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Merge the intervals of a document pair that one span could cover, collecting verified matches in ``known``.

    ``reach`` is the largest gap that the intervals' words could compensate for, plus two run lengths to allow for
    runs that happen to share no signature.
    """
    first = col("first")
    shift = col("shift")
    reach = col("reach")
    end = col("last") + config.min_words

    def preceding_max(column: Column, window: WindowSpec) -> Column:
        return F.max(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def split_on_gaps(
        rows: DataFrame,
        group_col: str,
        partition_cols: list[str],
        low: Column,
        high: Column,
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(low)
        flagged = rows.withColumn("begins", low > preceding_max(high, window) + reach)
        return flagged.withColumn(group_col, count_if("begins").over(window))

    pair_window = Window.partitionBy(*_PAIR_KEY)
    new_word_count = greatest(
        end - greatest(first, preceding_max(end, pair_window.orderBy(first))), lit(0)
    )
    max_gap = ceil(F.sum("fresh").over(pair_window) * (1 / config.similarity - 1))
    runs = runs.withColumn("fresh", new_word_count).withColumn(
        "reach", max_gap + 2 * config.min_words
    )
    runs = split_on_gaps(
        split_on_gaps(runs, "line", _PAIR_KEY, shift, shift),
        "region",
        [*_PAIR_KEY, "line"],
        first,
        end,
    )
    regions = runs.groupBy(*_PAIR_KEY, "line", "region").agg(
        F.max(struct(end - first, shift))["shift"].alias("shift"),
        collect_set(
            when(col("similarity").isNotNull(), struct(first, end.alias("end")))
        ).alias("known"),
        _excerpt("doc_id", greatest(first - reach, lit(0)), end + reach).alias(
            "own_excerpt"
        ),
        _excerpt(
            "source_doc_id",
            greatest(first + shift - reach, lit(0)),
            end + shift + reach,
        ).alias("other_excerpt"),
    )
    return regions.drop("line", "region")


def _excerpt(id_col: str, begin: Column, end: Column) -> Column:
    """Aggregate a group's ``begin`` to ``end`` word ranges into one grid-aligned excerpt that covers them all."""
    low = floor(F.min(begin) / EXCERPT_GRID)
    high = ceil(F.max(end) / EXCERPT_GRID)
    bounds = (low * EXCERPT_GRID).alias("begin"), (high * EXCERPT_GRID).alias("end")
    return struct(col(id_col).alias("doc_id"), *bounds)


def _assign_span_ids(runs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign the same ``stretch`` id to the intervals of a document pair whose runs overlap."""
    window = Window.partitionBy(*_PAIR_KEY).orderBy("first", "last")
    previous_end = (
        F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
        + config.min_words
    )
    flagged = runs.withColumn("begins", col("first") >= previous_end)
    return flagged.withColumn("stretch", count_if("begins").over(window))


def _drop_redundant_passages(passages: DataFrame) -> DataFrame:
    """Drop passages found only by the long-span search that are contained in a passage from an earlier source."""
    earlier = passages.select(
        "doc_id", struct("source_doc_id", "start_word", "end_word")
    ).toDF("owner", "earlier")
    is_redundant = (
        ((col("owner") == col("doc_id")) & ~col("has_runs"))
        & (col("earlier.source_doc_id") < col("source_doc_id"))
        & (
            (col("earlier.start_word") <= col("start_word"))
            & (col("end_word") <= col("earlier.end_word"))
        )
    )
    return passages.join(earlier, is_redundant, "left_anti")


def _with_excerpts(
    candidates: DataFrame, texts: DataFrame, scratch_dir: str
) -> DataFrame:
    """Add the encoded words of both excerpts as ``own`` and ``other``, padded with ``NO_WORD`` outside the text."""

    def extract_excerpts(batch: pa.RecordBatch) -> dict:
        (words, bounds), requested = (
            encode_words(batch["text"]),
            batch["wanted"].flatten(),
        )
        rows = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["wanted"]).to_numpy()
        )
        excerpts = []
        for row, begin, end in zip(
            rows,
            requested.field("begin").to_pylist(),
            requested.field("end").to_pylist(),
        ):
            excerpt_words = words[bounds[row] : bounds[row + 1]][max(begin, 0) : end]
            left_padding = bytes(WORD_BYTES * max(-begin, 0))
            excerpts.append(
                (left_padding + excerpt_words.tobytes()).ljust(
                    WORD_BYTES * (end - begin), b"\0"
                )
            )
        return {"excerpt": requested, "words": excerpts}

    sides = [
        col(f"{side}_excerpt").withField("is_own", lit(side == "own"))
        for side in ("own", "other")
    ]
    requested = candidates.select(explode(array(*sides)).alias("excerpt"))
    requested = requested.groupBy("excerpt.doc_id").agg(
        collect_set("excerpt").alias("wanted")
    )
    schema = "excerpt struct<doc_id: long, begin: long, end: long, is_own: boolean>, words binary"
    excerpts = map_texts(texts.join(requested, "doc_id"), extract_excerpts, schema)
    # Only duplicate ids produce duplicate excerpts, so check the ids first: they are far cheaper to shuffle.
    if not texts.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        excerpts = excerpts.distinct()
    excerpts = _checkpoint_step(excerpts, scratch_dir)
    for side in ("own", "other"):
        side_excerpts = excerpts.filter(col("excerpt.is_own") == (side == "own"))
        side_excerpts = side_excerpts.select(
            col("excerpt").dropFields("is_own"), "words"
        ).toDF(f"{side}_excerpt", side)
        candidates = candidates.join(side_excerpts, f"{side}_excerpt")
    return candidates


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, config: SimilarityConfig, scratch_dir: str
) -> DataFrame:
    """Return intervals of runs with their minimum ``similarity`` to the source, which is null for non-matches.

    Intervals that are not exact matches also carry their encoded ``words``, with a margin of ``MAX_DRIFT``.
    """
    width = config.width

    def verify_batch(batch: pa.RecordBatch) -> dict:
        row_indices = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["alignments"]).to_numpy()
        )
        doc_id, source_doc_id = (
            batch[name].to_numpy()[row_indices] for name in _PAIR_KEY
        )
        shift, first, last = (
            column.to_numpy() for column in batch["alignments"].flatten().flatten()
        )
        run_counts = last - first + 1
        lengths = run_counts + config.min_words - 1 + 2 * MAX_DRIFT

        def get_aligned_words(side: str, begins: np.ndarray) -> np.ndarray:
            words, bounds = from_binary(batch[side], "<u4")
            base_offsets = (
                bounds[:-1] - batch[f"{side}_excerpt"].field("begin").to_numpy()
            )
            return words[ranges(base_offsets[row_indices] + begins, lengths)]

        doc_words = get_aligned_words("own", first - MAX_DRIFT)
        source_words = get_aligned_words("other", first + shift - MAX_DRIFT)
        doc_shingles = config.shingles(doc_words)
        source_shingles = config.shingles(source_words)
        alignment_ids = np.repeat(np.arange(len(row_indices)), run_counts)
        run_positions = ranges(first, run_counts)
        starts = ranges(offsets(lengths)[:-1] + MAX_DRIFT, run_counts)

        in_source = np.any(
            [
                doc_shingles == np.roll(source_shingles, drift)
                for drift in range(-MAX_DRIFT, MAX_DRIFT + 1)
            ],
            axis=0,
        )
        is_eligible = (
            (in_source[starts] & in_source[starts + width - 1])
            & (
                (source_words[starts] != NO_WORD)
                & (source_words[starts + config.min_words - 1] != NO_WORD)
            )
            & (doc_id != source_doc_id)[alignment_ids]
        )
        similarity = np.zeros(len(starts))
        similarity[is_eligible] = _jaccard(
            doc_shingles, source_shingles, starts[is_eligible], width
        )
        is_similar = is_eligible & (similarity >= config.similarity)
        is_inexact = similarity < 1
        status_changed = (is_similar != np.roll(is_similar, 1)) | (
            is_inexact != np.roll(is_inexact, 1)
        )
        interval_starts = np.flatnonzero(
            status_changed | (np.diff(alignment_ids, prepend=-1) > 0)
        )
        sizes = (
            np.diff(interval_starts, append=len(starts))
            + config.min_words
            - 1
            + 2 * MAX_DRIFT
        ) * is_inexact[interval_starts]
        return {
            "doc_id": doc_id[alignment_ids[interval_starts]],
            "source_doc_id": source_doc_id[alignment_ids[interval_starts]],
            "shift": shift[alignment_ids[interval_starts]],
            "first": run_positions[interval_starts],
            "last": np.maximum.reduceat(run_positions, interval_starts),
            "similarity": pa.array(
                np.minimum.reduceat(similarity, interval_starts),
                mask=~is_similar[interval_starts],
            ),
            "words": to_binary(
                doc_words[ranges(starts[interval_starts] - MAX_DRIFT, sizes)], sizes
            ),
        }

    schema = "doc_id long, source_doc_id long, shift int, first int, last int, similarity double, words binary"
    with storage.scratch_folder(texts.sparkSession) as excerpts_dir:
        excerpt_pairs = _with_excerpts(candidates, texts, excerpts_dir)
        return _checkpoint_step(
            map_slices(
                excerpt_pairs, verify_batch, schema, "words_to_compare", 1 << 17
            ),
            scratch_dir,
        )


def _verify_long_spans(
    regions: DataFrame, texts: DataFrame, config: SimilarityConfig, scratch_dir: str
) -> DataFrame:
    """Find similar spans that add to a region's known runs, and return each as the interval of runs it contains."""

    def verify_batch(batch: pa.RecordBatch) -> dict:
        def compute_shingles(side: str) -> tuple[np.ndarray, np.ndarray]:
            """Return the shingles of all excerpts, salted per region, and each excerpt's offset."""
            words, bounds = from_binary(batch[side], "<u4")
            counts = np.maximum(
                np.diff(offsets(words != NO_WORD)[bounds]) - config.shingle_words + 1, 0
            )
            salts = np.repeat(splitmix64(np.arange(len(batch))), counts)
            return config.shingles(words)[ranges(bounds[:-1], counts)] + salts, offsets(
                counts
            )

        (doc_shingles, doc_bounds), (source_shingles, source_bounds) = compute_shingles(
            "own"
        ), compute_shingles("other")
        begins, source_begins = (
            batch[f"{side}_excerpt"].field("begin").to_numpy()
            for side in ("own", "other")
        )
        shifts = batch["shift"].to_numpy()
        excerpt_shifts = source_begins - begins
        matches = np.flatnonzero(
            to_numpy(pc.is_in(pa.array(doc_shingles), pa.array(source_shingles)))
        )
        match_bounds = matches.searchsorted(doc_bounds)
        rows = np.flatnonzero(np.diff(match_bounds))
        results = []
        for row in rows[
            matches[match_bounds[rows + 1] - 1] - matches[match_bounds[rows]] + 1
            >= config.width
        ]:
            doc_slice = doc_shingles[doc_bounds[row] : doc_bounds[row + 1]]
            source_slice = source_shingles[source_bounds[row] : source_bounds[row + 1]]
            begin = begins[row]
            linked_to_next = np.zeros(len(doc_slice) + config.shingle_words - 1, bool)
            for known in batch["known"][row].as_py():
                linked_to_next[
                    max(known["first"] - begin, 0) : known["end"] - begin - 1
                ] = True
            spans = long_stretches.find_similar_spans(
                doc_slice,
                source_slice,
                shifts[row] - excerpt_shifts[row],
                linked_to_next,
                config,
            )
            for start, end, source_start, similarity in spans:
                shift = excerpt_shifts[row] + source_start - start
                results.append(
                    (
                        row,
                        shift,
                        begin + start,
                        begin + end - config.min_words,
                        similarity,
                    )
                )
        results = np.array(results, _SPAN_DTYPE)
        pairs = {name: batch[name].take(results["row"]) for name in _PAIR_KEY}
        return pairs | {name: results[name] for name in _SPAN_DTYPE.names[1:]}

    schema = "doc_id long, source_doc_id long, shift long, first long, last long, similarity double"
    with storage.scratch_folder(texts.sparkSession) as excerpts_dir:
        return _checkpoint_step(
            map_slices(
                _with_excerpts(regions, texts, excerpts_dir),
                verify_batch,
                schema,
                "own",
                1 << 18,
            ),
            scratch_dir,
        )


def _jaccard(
    doc_shingles: np.ndarray,
    source_shingles: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Compute the exact Jaccard similarity of the ``width`` shingles at each start, short-circuiting identical runs."""
    similarity = np.ones(len(starts))
    cumulative_mismatches = offsets(doc_shingles != source_shingles)
    has_mismatch = cumulative_mismatches[starts + width] > cumulative_mismatches[starts]
    sizes = np.minimum(np.diff(starts[has_mismatch], append=len(doc_shingles)), width)
    stacked = np.stack([doc_shingles, source_shingles], axis=1)[
        ranges(starts[has_mismatch], sizes)
    ]
    union_size, doc_size, source_size = (
        _sliding_distinct_counts(side, width)[offsets(sizes)[:-1]]
        for side in (stacked, stacked[:, :1], stacked[:, 1:])
    )
    similarity[has_mismatch] = (doc_size + source_size - union_size) / union_size
    return similarity


def _sliding_distinct_counts(values: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct values in the window of ``width`` rows that starts at each row of a matrix.

    An occurrence counts towards the windows that contain it but not the previous occurrence of the same value.
    """
    codes = (
        pa.array(values.ravel()).dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    codes, positions = np.divmod(
        np.sort(codes * len(values) + np.arange(values.size) // values.shape[1]),
        len(values),
    )
    previous = np.where(np.diff(codes, prepend=-1) == 0, np.roll(positions, 1), -1)
    increments = np.bincount(
        np.maximum(previous, positions - width) + 1, minlength=len(values) + 1
    )
    return np.cumsum(increments - np.bincount(positions + 1, minlength=len(values) + 1))


def _checkpoint_step(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a step's result to shared storage and have Spark clean up its shuffle files immediately."""
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return storage.materialize(rows, folder)
