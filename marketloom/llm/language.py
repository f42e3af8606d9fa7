"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketloom.llm.batches import broadcast, map_texts, offsets

UNDETERMINED = "und"
# Maximum model size (languages times buckets), which caps the broadcast at 128 MiB.
MAX_MODEL_CELLS = 1 << 25
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramFeatures:
    """Character 1- to ``max_order``-grams of lowercased text, hashed into ``2 ** bits`` buckets.

    Runs of non-letters collapse to a single space, so digits and markup characters don't affect the prediction.
    """

    max_order: int = 4
    bits: int = 17

    def matrices(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a sparse text-by-bucket matrix per n-gram order, as bucket indices and entry counts per row."""
        letters, bounds = _extract_letter_runs(texts)
        hashes = np.zeros(len(letters) + 1, np.uint32)
        within_text = np.ones(len(letters), bool)
        for order in range(1, self.max_order + 1):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 15) ^ letters[order - 1 :]
            ) * _HASH_MULTIPLIER
            counts = np.maximum(np.diff(bounds) - order + 1, 0)
            yield hashes[within_text[: len(hashes)]] >> (32 - self.bits), counts
            within_text[(bounds[1:] - order)[counts > 0]] = False


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model. ``log_probabilities`` is a language-by-bucket matrix; ``languages`` is alphabetical."""

    features: NgramFeatures
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(
    labelled: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model on the n-grams of every ``text`` with a non-null ``lang``. Texts without letters add no n-grams.

    Counts are pre-aggregated per batch and then summed by Spark, so only the model is collected to the driver.
    """
    examples = labelled.select("lang", "text").filter(col("lang").isNotNull())
    num_buckets = 1 << features.bits
    max_languages = MAX_MODEL_CELLS // num_buckets
    doc_counts = dict(
        examples.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need fewer than {features.bits} bits of buckets."
        )
    languages = sorted(doc_counts)

    def count_ngrams(batch: pa.RecordBatch) -> dict:
        cells, counts = [], []
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            totals = sum(
                np.bincount(bucket_ids, minlength=num_buckets)
                for bucket_ids, _ in features.matrices(texts)
            )
            cells.append(
                languages.index(language.as_py()) * num_buckets + np.flatnonzero(totals)
            )
            counts.append(totals[totals > 0])
        return {"cell": np.concatenate(cells), "count": np.concatenate(counts)}

    counts_df = (
        map_texts(examples, count_ngrams, "cell int, count long")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
    )
    table = counts_df.toArrow()
    counts = np.zeros((len(languages), num_buckets), np.float32)
    counts.flat[table["cell"].to_numpy()] = table["count"].to_numpy()
    has_ngrams = counts.any(axis=1)
    trained_languages = [
        language for language, has_letters in zip(languages, has_ngrams) if has_letters
    ]
    smoothed = counts[has_ngrams] + np.float32(smoothing)
    log_priors = np.log([doc_counts[language] for language in trained_languages])
    return LanguageModel(
        features,
        trained_languages,
        log_priors,
        np.log(smoothed / smoothed.sum(axis=1, keepdims=True)),
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (the prediction's posterior probability) for each input row.

    Texts without letters, including null and empty ones, get ``und`` with score 0, as do all texts if the model has
    no languages. Ties resolve to the first language. Duplicate rows and null ids get no special handling.
    """
    broadcast_model = broadcast(documents.sparkSession, model)
    return map_texts(
        documents.select("doc_id", "text"),
        lambda batch: {
            "doc_id": batch["doc_id"],
            **_predict(broadcast_model.value, batch["text"]),
        },
        "doc_id long, lang_pred string, score double",
    )


def _predict(model: LanguageModel, texts: pa.Array) -> dict:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    log_joint = np.repeat(model.log_priors[:, None], len(texts), axis=1)
    has_letters = np.zeros(len(texts), bool)
    for bucket_ids, counts in model.features.matrices(texts):
        has_ngrams = counts > 0
        columns = bucket_ids.astype(np.intp)
        has_letters |= has_ngrams
        for totals, weights in zip(log_joint, model.log_probabilities):
            totals[has_ngrams] += np.add.reduceat(
                weights[columns], offsets(counts)[:-1][has_ngrams], dtype=np.float64
            )
    if model.languages:
        log_joint = log_joint[:, has_letters]
        predictions[has_letters] = np.array(model.languages, object)[
            log_joint.argmax(axis=0)
        ]
        scores[has_letters] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
    return {"lang_pred": predictions, "score": scores}


def _extract_letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all letter runs, with a space around each run, and the offsets of the texts."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    starts = offsets([len(text) for text in padded])[:-1]
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    letter_lookup = np.zeros(unique_code_points[-1] + 1, bool)
    letter_lookup[unique_code_points] = [
        chr(code_point).isalpha() for code_point in unique_code_points
    ]
    is_letter = letter_lookup[code_points]
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[starts] = np.logical_or.reduceat(is_letter, starts)
    normalized = np.where(is_letter, code_points, np.uint32(ord(" ")))
    return normalized[keep_mask], offsets(
        np.add.reduceat(keep_mask, starts, dtype=np.int64)
    )
