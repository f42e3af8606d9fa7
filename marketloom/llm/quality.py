"""Quality filtering by weak supervision (Ratner et al., "Data Programming", NeurIPS 2016).

Each rule is a labelling function that votes good, votes bad or abstains. No labels are needed:
expectation-maximisation (EM) estimates each rule's accuracy from the agreement between rules across the corpus,
and a document is scored by its posterior probability of being good. A single bad vote can therefore be
outweighed by good votes from other rules.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    exp,
    lit,
    size,
    split,
    sqrt,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from marketloom.llm.batches import (
    WHITESPACE_CHARS,
    TokenizedTexts,
    map_texts,
    splitmix64,
    split_words,
    to_numpy,
    window_hashes,
)
from marketloom.llm.function_words import FUNCTION_WORDS
from marketloom.sources import storage

GOOD, ABSTAIN, BAD = 1, 0, -1
REPEAT_WINDOW = 5
# Fitting collects one row per combination of votes, so at most 3 ** MAX_RULES rows for a corpus of any size.
MAX_RULES = 12
# The label model's priors, and their weight as a pseudo-count of documents.
PRIOR_ACCURACY = 0.8
PRIOR_GOOD_SHARE = 0.7
PRIOR_DOCUMENTS = 20

_COUNT_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_distinct_words n_stutters n_letter_words "
    "n_plain_words n_upper_words n_function_words n_sentence_ends n_exclamations"
).split()


@dataclass(frozen=True)
class LabelModel:
    """Label model parameters: the fraction of good documents and the accuracy of each rule."""

    good_share: float
    accuracies: Mapping[str, float]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its ``votes`` struct."""
        weighted_votes = (
            votes[rule] * float(_logit(accuracy))
            for rule, accuracy in self.accuracies.items()
        )
        return 1 / (1 + exp(-sum(weighted_votes, lit(float(_logit(self.good_share))))))


def score_quality(
    documents: DataFrame,
    rules: Mapping[str, Column] | None = None,
    threshold: float = 0.5,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    with_rows: bool = False,
) -> DataFrame:
    """Return the text signals, ``votes``, ``quality``, ``base_failed`` and ``kept`` for each input row.

    ``base_failed`` is true for documents with fewer than ``min_words`` words (including null and empty texts) or
    with more than ``max_repeat_percent`` of their words in repeated windows. Any other document is ``kept`` if its
    posterior ``quality`` is at least ``threshold``. Duplicate rows and null ids are scored like any other row.

    ``with_rows`` adds the input row as the struct ``row``. This computes the signals twice, but lets callers
    filter the corpus without a join, which would shuffle all texts.
    """
    votes = struct(
        *[rule.alias(name) for name, rule in (rules or standard_rules()).items()]
    )
    signals = (
        compute_text_signals(documents)
        if with_rows
        else storage.materialize(compute_text_signals(documents))
    )
    quality = fit_label_model(
        signals.select(votes.alias("votes")).select("votes.*")
    ).posterior(col("votes"))
    with_votes = (
        compute_text_signals(documents, with_rows) if with_rows else signals
    ).withColumn("votes", votes)
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    scored = with_votes.withColumns({"quality": quality, "base_failed": base_failed})
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= threshold)
    )


def vote(bad: Column, good: Column | None = None) -> Column:
    """Build a rule from conditions on the signals. It abstains when both conditions are false or null."""
    return (
        when(bad, BAD)
        .when(lit(False) if good is None else good, GOOD)
        .otherwise(ABSTAIN)
    )


def standard_rules() -> dict[str, Column]:
    """Return the default rules, intended for prose in scripts that separate words with spaces."""
    n_words = col("n_words")
    ratios = {name: try_divide(name, n_words) for name in _COUNT_COLUMNS}
    plain_ratio = ratios["n_plain_words"] - ratios["n_stutters"]
    lexical_diversity = try_divide("n_distinct_words", sqrt(n_words))
    return {
        "symbols": vote(ratios["n_symbols"] > 0.1),
        "letters": vote(ratios["n_letter_words"] < 0.8),
        "word_length": vote(~ratios["word_chars"].between(3, 10)),
        "plain_words": vote(plain_ratio < 0.65, good=plain_ratio >= 0.85),
        "shouting": vote(ratios["n_upper_words"] > 0.3),
        "exclamations": vote(ratios["n_exclamations"] > 0.2),
        "function_words": vote(
            (ratios["n_function_words"] < 0.03) & (n_words >= 40),
            ratios["n_function_words"] >= 0.15,
        ),
        "sentences": vote(
            (ratios["n_sentence_ends"] < 0.01) & (n_words >= 100),
            ratios["n_sentence_ends"] >= 0.03,
        ),
        "variety": vote(lexical_diversity < 2),
        "stutters": vote(ratios["n_stutters"] > 0.2),
        "repeated_lines": vote(try_divide("n_dup_lines", "n_lines") > 0.3),
        "repeated_windows": vote(ratios["n_repeat_words"] > 0.15),
    }


def fit_label_model(votes: DataFrame, tolerance: float = 1e-8) -> LabelModel:
    """Fit the label model with EM on ``votes``, which has one column per rule. Empty input returns the priors.

    The counts of the vote combinations are sufficient statistics, so Spark aggregates them in one pass and EM
    runs on the driver. Accuracies are floored at 0.5 (chance) to prevent label switching.
    """
    if len(votes.columns) > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules can vote; combine related ones.")
    combinations = votes.groupBy(array(*votes.columns).alias("votes")).count().toArrow()
    vote_matrix = (
        pc.list_flatten(combinations["votes"])
        .to_numpy()
        .reshape(-1, len(votes.columns))
    )
    order = np.lexsort(vote_matrix.T)
    vote_matrix = vote_matrix[order]
    counts = combinations["count"].to_numpy()[order]

    good_share = PRIOR_GOOD_SHARE
    accuracies = np.full(len(votes.columns), PRIOR_ACCURACY)
    delta = 1.0
    while delta > tolerance:
        expected_good = counts / (
            1 + np.exp(-_logit(good_share) - vote_matrix @ _logit(accuracies))
        )
        expected_correct = expected_good @ (vote_matrix == GOOD) + (
            counts - expected_good
        ) @ (vote_matrix == BAD)
        n_votes = counts @ (vote_matrix != ABSTAIN)
        new_accuracies = np.maximum(
            (expected_correct + PRIOR_DOCUMENTS * PRIOR_ACCURACY)
            / (n_votes + PRIOR_DOCUMENTS),
            0.5,
        )
        new_share = (expected_good.sum() + PRIOR_DOCUMENTS * PRIOR_GOOD_SHARE) / (
            counts.sum() + PRIOR_DOCUMENTS
        )
        delta = max(
            np.abs(new_accuracies - accuracies).max(), abs(new_share - good_share)
        )
        good_share, accuracies = new_share, new_accuracies
    return LabelModel(float(good_share), dict(zip(votes.columns, accuracies.tolist())))


def compute_text_signals(documents: DataFrame, with_rows: bool = False) -> DataFrame:
    """Return each row's ``doc_id`` and the counts used by the rules, which are all zero for null or empty text.

    ``word_chars`` counts the code points in words and ``n_symbols`` those among ``#*$%&|<>``. ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words covered by a
    five-word window that occurs more than once in the text, including its first occurrence.
    """
    lines = F.filter(
        split(coalesce("text", lit("")), "\n"),
        lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]"),
    )
    passthrough = {
        "doc_id": col("doc_id"),
        **({"row": struct("*")} if with_rows else {}),
    }
    lines_df = documents.select(*passthrough.values(), "text", lines).toDF(
        *passthrough, "text", "lines"
    )
    n_lines = size("lines")
    lines_df = lines_df.withColumns(
        {"n_lines": n_lines, "n_dup_lines": n_lines - size(array_distinct("lines"))}
    )
    schema = StructType(
        [
            *lines_df.select(*passthrough).schema,
            *[StructField(name, LongType()) for name in _COUNT_COLUMNS],
        ]
    )
    return map_texts(lines_df.drop("lines"), _count_words, schema)


def _count_words(batch: pa.RecordBatch) -> dict:
    words = split_words(batch["text"])
    vocabulary = words.vocabulary
    stripped = pc.utf8_trim(vocabulary, ".,;:?()\"'«»“”¿")
    lengths = to_numpy(pc.utf8_length(vocabulary))
    is_upper = to_numpy(pc.utf8_is_upper(vocabulary)) & (
        to_numpy(pc.utf8_length(stripped)) > 1
    )
    word_features = {
        "word_chars": lengths,
        "n_symbols": to_numpy(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_letter_words": to_numpy(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_plain_words": to_numpy(
            pc.match_substring_regex(stripped, r"^\pL[\pL\pM'’-]*!?$")
        )
        & ~is_upper,
        "n_upper_words": is_upper,
        "n_function_words": to_numpy(
            pc.is_in(pc.utf8_lower(stripped), pa.array(FUNCTION_WORDS))
        ),
        "n_sentence_ends": to_numpy(
            pc.match_substring_regex(vocabulary, r"[^.!?][.!?][\"'»”)]?$")
        ),
        "n_exclamations": to_numpy(pc.count_substring(vocabulary, "!")),
    }
    text_indices = np.repeat(np.arange(len(batch)), words.counts)
    text_word_keys = text_indices * len(vocabulary) + words.codes
    return {
        **{name: batch[name] for name in batch.schema.names},
        **{
            name: words.totals(values[words.codes])
            for name, values in word_features.items()
        },
        "n_words": words.counts,
        "n_repeat_words": words.totals(_in_repeated_window(words, text_word_keys)),
        "n_distinct_words": words.totals(
            np.diff(np.sort(text_word_keys), prepend=-1) != 0
        ),
        "n_stutters": words.totals(np.diff(text_word_keys, prepend=-1) == 0),
    }


def _in_repeated_window(
    words: TokenizedTexts, text_word_keys: np.ndarray
) -> np.ndarray:
    """Flag the words in repeated windows. Candidates are found by hash, then verified by exact comparison."""
    starts = words.window_starts(REPEAT_WINDOW)
    candidates = starts[
        _is_duplicate(
            pa.array(window_hashes(splitmix64(text_word_keys), REPEAT_WINDOW)[starts])
        )
    ]
    positions = candidates[:, None] + np.arange(REPEAT_WINDOW)
    windows = pa.py_buffer(text_word_keys[positions])
    is_repeated = np.zeros(len(text_word_keys), bool)
    is_repeated[
        positions[
            _is_duplicate(
                pa.Array.from_buffers(
                    pa.binary(8 * REPEAT_WINDOW), len(positions), [None, windows]
                )
            )
        ]
    ] = True
    return is_repeated


def _is_duplicate(values: pa.Array) -> np.ndarray:
    codes = values.dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes] > 1


def _logit(probability):
    return np.log(probability / (1 - probability))
