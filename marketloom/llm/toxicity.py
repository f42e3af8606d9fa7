"""Clause-level toxicity scoring: "you are trash" scores high, while "take out the trash" and "not an idiot" score low.

``abuse_grammar`` defines the patterns and a small seed lexicon. ``learn_insults`` extends the lexicon from labelled
documents, adapting the grammar to the slang and languages of a corpus.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat,
    count,
    dense_rank,
    desc,
    explode,
    flatten,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    sort_array,
    transform,
    when,
    xxhash64,
)

from marketloom.llm.abuse_grammar import (
    INSULT,
    OTHER,
    PEJORATIVE,
    SEED_WORDS,
    VIOLENCE,
    Grammar,
)
from marketloom.llm.batches import broadcast, find_tokens, map_texts, to_numpy

# A cue is a lowercase word, or a prefix followed by a ``*`` wildcard that matches all its inflections.
STEM_LENGTHS = (5, 4)
SEED_WEIGHT = 0.95
# Discount applied to each clause relative to the next stronger clause in the same text.
CLAUSE_DISCOUNT = 0.8
_ABUSIVE_SYMBOLS = (INSULT, PEJORATIVE, VIOLENCE)
_WORD_PATTERN = r"\p{L}+(?:['’]\p{L}+)?"
_TOKEN_PATTERN = regex.compile(_WORD_PATTERN + '|[,:"“”«»]')
_CLAUSE_PATTERN = regex.compile(r'[^.!?;\s][^.!?;\n]*(?:[.!?;]+["”»]?)?')


def learn_insults(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    cues_per_example: int = 3,
    min_weight: float = 0.6,
) -> dict[str, float]:
    """Learn weighted cues that identify the documents labelled 1 in ``labels`` (``doc_id``, ``toxic``).

    A cue's weight is the smoothed fraction of documents containing it that are toxic. Each toxic document
    contributes only its top cues, so ordinary words in a heavily duplicated one are not mistaken for insults.
    At most ``max_examples`` labelled ids are sampled by hash, which bounds the broadcast size and limits the result
    to ``cues_per_example`` times as many cues. Null ids and labels are ignored, and conflicting labels resolve to
    toxic. The result is empty if there are no toxic examples.
    """
    labelled = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    id_hash = pmod(xxhash64("doc_id"), lit(1 << 32))
    fraction = 2 * max_examples / max(labelled.count(), 1)
    sampled = (
        labelled.filter(id_hash < fraction * (1 << 32))
        .orderBy(id_hash, "doc_id")
        .limit(max_examples)
    )
    examples = documents.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    cues = examples.select("doc_id", "toxic", explode(_cues(col("text"))).alias("cue"))

    weights = cues.groupBy("cue").agg(
        (F.sum("toxic") / (count("*") + 2)).alias("weight")
    )
    candidates = cues.filter(col("toxic") == 1).join(
        weights.filter(col("weight") >= min_weight), "cue"
    )
    rank_window = Window.partitionBy("doc_id").orderBy(
        desc("weight"), col("cue").endswith("*"), desc("cue")
    )
    ranked = candidates.withColumn("rank", dense_rank().over(rank_window))
    return dict(
        ranked.filter(col("rank") <= cues_per_example)
        .select("cue", "weight")
        .distinct()
        .collect()
    )


def score_toxicity(
    documents: DataFrame, insults: Mapping[str, float] | None = None
) -> DataFrame:
    """Return ``doc_id``, a toxicity ``score`` from 0 to 1, and the matched ``clauses`` for each input row.

    Each clause has ``start`` and ``end`` offsets in code points, a ``kind`` of abuse and a ``weight``. The score is
    the probability that at least one clause is abusive. Clauses are discounted by rank, so that many weak matches
    in a long text don't add up to a high score. Texts with no match, including null and empty ones, score 0.
    Duplicate rows and rows with a null id are scored like any other row.
    """
    matcher = broadcast(documents.sparkSession, _Matcher(insults or {}))
    matched = map_texts(
        documents.select("doc_id", "text"),
        lambda batch: {
            "doc_id": batch["doc_id"],
            "clauses": matcher.value.match(batch["text"]),
        },
        "doc_id long, clauses array<struct<start: int, end: int, kind: string, weight: double>>",
    )
    weights = sort_array(col("clauses.weight"), asc=False)
    discounted = transform(
        weights, lambda weight, rank: weight * F.pow(CLAUSE_DISCOUNT, rank)
    )
    non_toxic_prob = aggregate(
        discounted, lit(1.0), lambda acc, weight: acc * (1 - weight)
    )
    return matched.select("doc_id", (1 - non_toxic_prob).alias("score"), "clauses")


def _cues(text: Column) -> Column:
    def add_stems(word: Column) -> Column:
        stems = [
            when(length(word) >= size, concat(word.substr(1, size), lit("*")))
            for size in STEM_LENGTHS
        ]
        return array(word, *[stem.otherwise(word) for stem in stems])

    words = regexp_extract_all(
        replace(lower(text), lit("’"), lit("'")), lit(_WORD_PATTERN), 0
    )
    return array_distinct(flatten(transform(array_distinct(words), add_stems)))


class _Matcher:
    """Tags words with weighted grammar symbols and runs the grammar on clauses that contain an abusive word."""

    def __init__(self, insults: Mapping[str, float]):
        self._grammar = Grammar()
        self._context, self._abusive = {}, {}
        for symbol, words in SEED_WORDS.items():
            if symbol in _ABUSIVE_SYMBOLS:
                self._abusive.update(
                    {word: {OTHER: 1.0, symbol: SEED_WEIGHT} for word in words.split()}
                )
            else:
                self._context.update({word: {symbol: 1.0} for word in words.split()})
        for cue, weight in insults.items():
            tags = self._abusive.setdefault(cue, {OTHER: 1.0})
            tags[INSULT] = max(weight, tags.get(INSULT, 0.0))
        self._cues = pa.array(list(self._abusive))

    def match(self, texts: pa.Array) -> list[list[tuple]]:
        clauses = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(self._cue_counts(texts)):
            for clause in _CLAUSE_PATTERN.finditer(texts[row].as_py()):
                words = _TOKEN_PATTERN.findall(clause[0].lower().replace("’", "'"))
                abuse_tags = [self._abusive_readings(word) for word in words]
                if any(abuse_tags):
                    tagged = [
                        tags or self._context.get(word, {OTHER: 1.0})
                        for word, tags in zip(words, abuse_tags)
                    ]
                    weight, kind = self._grammar.best_path(tagged)
                    clauses[row].append((*clause.span(), kind, weight))
        return clauses

    def _cue_counts(self, texts: pa.Array) -> np.ndarray:
        words = find_tokens(texts, _WORD_PATTERN)
        normalized = pc.replace_substring(pc.utf8_lower(words.vocabulary), "’", "'")
        stems = [
            pc.utf8_rpad(pc.utf8_slice_codeunits(normalized, 0, size), size + 1, "*")
            for size in STEM_LENGTHS
        ]
        is_cue = np.any(
            [to_numpy(pc.is_in(form, self._cues)) for form in (normalized, *stems)],
            axis=0,
        )
        return words.totals(is_cue[words.codes])

    def _abusive_readings(self, word: str) -> dict[str, float]:
        tags = self._abusive.get(word, {})
        for size in STEM_LENGTHS:
            if stem_tags := self._abusive.get(f"{word[:size]}*"):
                tags = stem_tags | tags
        return tags
