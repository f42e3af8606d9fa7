"""Find word n-grams that occur in an earlier document, exactly or with one edit, without pairwise comparison.

Two such n-grams share a prefix and a suffix around a gap. N-grams are first hashed into cells by their first and
last shingle, with everything in between as the gap. The gap is then narrowed, and a cell is retained only while it
contains both a query (an n-gram that needs a source) and an earlier document. Once the gap is no longer than an edit,
any member of a cell is a valid source for later ones, so the earliest is used for all, regardless of cell size.
"""

from collections.abc import Callable
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from marketloom.llm.compact_windows import WORD_BYTES, SimilarityConfig
from marketloom.operators.skew import crowded_rows

# A span is ``span`` words from ``start``. Its first ``head`` and last ``tail`` words determine its cell.
_SPAN_COLUMNS = ["doc_id", "stretch", "start", "span", "seeks", "head", "tail"]

CheckpointFn = Callable[[DataFrame], DataFrame]


def find_earlier_sources(
    segments: DataFrame, config: SimilarityConfig, checkpoint: CheckpointFn
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return alignments of query n-grams to exact earlier matches, and of the remaining ones to single-edit matches.

    The third result aligns queries without an exact match to the earliest n-gram with the same first and last
    shingle, ignoring the words in between, since it may be part of the source of a longer passage.

    Each row of ``segments`` represents the n-grams of ``doc_id`` that start between ``first`` and ``last``. ``seeks``
    is true for queries and false for rows that are only candidate sources. ``words`` holds the encoded words from
    offset ``origin``, with a margin of ``config.edit_words``. ``checkpoint`` writes a DataFrame to shared storage.
    Words are stored per segment: only hashes and positions are shuffled for each n-gram.
    """
    ngram_len = config.min_words
    edit_len = config.edit_words
    shingle_len = config.shingle_words
    doc_id, _, start, span, is_query, head, tail = map(col, _SPAN_COLUMNS)
    segments, duplicates = _deduplicate_spans(segments, checkpoint)

    def words(offset: Column | int, count: Column | int) -> Column:
        return substring(
            "words",
            (start - col("origin") + offset) * WORD_BYTES + 1,
            count * WORD_BYTES,
        )

    def with_words(spans: DataFrame) -> DataFrame:
        return spans.join(segments.select("stretch", "origin", "words"), "stretch")

    def assign_cells(
        spans: DataFrame, cell_key: Column, partition_key: Column
    ) -> DataFrame:
        return spans.select(
            partition_key.alias("lot"), *_SPAN_COLUMNS, cell_key.alias("cell")
        )

    head_tail_hash = xxhash64(words(0, head), words(span - tail, tail))
    span_hash = xxhash64(words(0, span))
    prefix_hash = F.hash(words(0, shingle_len))
    boundary_hash = xxhash64(
        words(0, shingle_len), words(span - shingle_len, shingle_len)
    )
    earliest_span = F.min(struct(doc_id, start, span))
    has_source = coalesce(col("source.doc_id") < doc_id, lit(False))

    # A source is longer or shorter than the n-gram if the edit deletes or inserts words.
    spans = segments.withColumn(
        "start", explode(sequence(col("first") - edit_len, col("last") + edit_len))
    )
    spans = spans.withColumn(
        "span", explode(sequence(lit(ngram_len - edit_len), lit(ngram_len + edit_len)))
    )
    extra_words = greatest(span - ngram_len, lit(0))
    missing_words = greatest(ngram_len - span, lit(0))
    spans = spans.filter(
        start.between(col("first") - extra_words, col("last") + missing_words)
    )
    spans = spans.withColumns(
        {
            "seeks": is_query & (span == ngram_len),
            "head": lit(shingle_len),
            "tail": lit(shingle_len),
        }
    )
    spans = with_words(
        _join_cell_sources(assign_cells(spans, boundary_hash, prefix_hash), checkpoint)
    )
    spans = _join_cell_sources(
        checkpoint(assign_cells(spans, span_hash, boundary_hash)),
        checkpoint,
        earliest_span,
        "left",
    )
    exact_matches = _build_alignments(
        spans.filter(is_query & has_source), ngram_len
    ).unionByName(duplicates)
    # ``lot`` still holds the boundary hash, so the spans can be regrouped by it without joining their words.
    spans = _join_cell_sources(
        assign_cells(spans.filter(~has_source), col("lot"), col("lot")),
        checkpoint,
        earliest_span,
    )
    boundary_matches = _build_alignments(spans.filter(is_query & has_source), ngram_len)
    if not edit_len:
        return exact_matches, exact_matches.limit(0), boundary_matches

    stride = isqrt(ngram_len)
    spans = with_words(spans)
    spans = spans.withColumn(
        "head", explode(sequence(head, ngram_len - tail - edit_len, lit(stride)))
    )
    spans = spans.withColumn(
        "tail", greatest(tail, ngram_len - head - (stride + edit_len - 1))
    )
    spans = with_words(
        _join_cell_sources(
            checkpoint(assign_cells(spans, head_tail_hash, boundary_hash)), checkpoint
        )
    )

    # Each extra word in a longer source counts against the edit budget.
    max_gap = edit_len - extra_words
    spans = spans.withColumn(
        "gap", explode(sequence(when(is_query, 0).otherwise(max_gap), max_gap))
    )
    spans = spans.withColumn(
        "head", explode(sequence(head, ngram_len - tail - col("gap")))
    )
    spans = spans.withColumn("tail", ngram_len - head - col("gap"))
    spans = _join_cell_sources(
        checkpoint(assign_cells(spans, head_tail_hash, boundary_hash)),
        checkpoint,
        earliest_span,
    )
    return (
        exact_matches,
        _build_alignments(spans.filter(is_query & has_source), ngram_len),
        boundary_matches,
    )


def _join_cell_sources(
    keyed_spans: DataFrame,
    checkpoint: CheckpointFn,
    source: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Return the spans of each ``cell`` that has a query and an earlier document, with the ``source`` aggregate.

    Spans after such a cell's last query document are dropped. With ``how="left"``, the spans of all other cells are
    kept with a null source. Each cell has a single ``lot``, the partition key, so the spans of one n-gram are
    colocated and their shared values compress well. ``keyed_spans`` is read more than once, so it should come from
    storage rather than from a join.
    """
    doc_id = col("doc_id")
    cell_window = Window.partitionBy("cell", "lot")
    aggregates = {
        "earliest": F.min(doc_id),
        "latest": F.max(when(col("seeks"), doc_id)),
    }
    if source is not None:
        aggregates["source"] = source
    has_candidate = col("earliest") < col("latest")

    def aggregate_by_window(spans: DataFrame) -> DataFrame:
        """Aggregate in one shuffle. Most cells hold one document, so map-side aggregation would not reduce the data."""
        spans = spans.repartition("lot")
        return spans.withColumns(
            {name: expr.over(cell_window) for name, expr in aggregates.items()}
        )

    def aggregate_by_join(spans: DataFrame) -> DataFrame:
        """Aggregate in two shuffles, neither of which sends all spans of a cell to a single task."""
        cells = spans.groupBy("cell").agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )
        # Checkpoint first: Spark's skew join optimization applies to a stored table, but not to an aggregate.
        return spans.join(checkpoint(cells.filter(has_candidate)), "cell", how)

    is_skewed = crowded_rows(
        keyed_spans,
        ["lot"],
        int(keyed_spans.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    if is_skewed is None:
        result = aggregate_by_window(keyed_spans)
    else:
        result = aggregate_by_window(keyed_spans.filter(~is_skewed)).unionByName(
            aggregate_by_join(keyed_spans.filter(is_skewed))
        )
    result = result.filter(
        when(has_candidate, doc_id <= col("latest")).otherwise(how == "left")
    )
    if source is not None:
        result = result.withColumn("source", when(has_candidate, col("source")))
    return checkpoint(result.drop("cell", "earliest", "latest"))


def _deduplicate_spans(
    segments: DataFrame, checkpoint: CheckpointFn
) -> tuple[DataFrame, DataFrame]:
    """Return the segments not found in an earlier document, with ids, and alignments of duplicate queries to them."""
    hashed = segments.withColumn(
        "content", xxhash64("words", F.expr("first - origin"), F.expr("last - origin"))
    )
    first_occurrences = checkpoint(
        hashed.groupBy("content").agg(F.min(struct("doc_id", "first")).alias("source"))
    )
    joined = hashed.join(first_occurrences, "content")
    is_duplicate = col("source.doc_id") < col("doc_id")
    originals = joined.filter(~is_duplicate).groupBy(
        "doc_id", "first", "last", "origin", "words"
    )
    # Every span carries this id, and sequential ids compress better than hashes. The checkpoint makes them stable.
    originals = originals.agg(F.max("seeks").alias("seeks")).withColumn(
        "stretch", monotonically_increasing_id()
    )
    source_cols = col("source.doc_id").alias("source_doc_id"), (
        col("source.first") - col("first")
    ).alias("shift")
    duplicates = joined.filter(is_duplicate & col("seeks")).select(
        "doc_id", *source_cols, "first", "last"
    )
    return checkpoint(originals), duplicates


def _build_alignments(matches: DataFrame, ngram_len: int) -> DataFrame:
    """Align each n-gram to both ends of its earliest source, and merge consecutive n-grams into intervals."""
    sources = matches.groupBy("doc_id", "start").agg(F.min("source").alias("source"))
    shift = col("source.start") - col("start")
    shifts = explode(
        array_distinct(array(shift, shift + col("source.span") - ngram_len))
    )
    ngrams = sources.select(
        "doc_id",
        col("source.doc_id").alias("source_doc_id"),
        shifts.alias("shift"),
        "start",
    )
    keys = ["doc_id", "source_doc_id", "shift"]
    ngrams = ngrams.withColumn(
        "interval",
        col("start") - row_number().over(Window.partitionBy(*keys).orderBy("start")),
    )
    merged = ngrams.groupBy(*keys, "interval").agg(
        F.min("start").alias("first"), F.max("start").alias("last")
    )
    return merged.drop("interval")
