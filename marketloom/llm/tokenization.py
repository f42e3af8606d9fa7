"""Tokenize documents with a pretrained tokenizer and split the token ids into pieces."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from marketloom.llm.batches import broadcast, map_texts, offsets, ranges, split_words

# A worker clears its cache of encoded words once it exceeds this many bytes.
WORD_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 2000


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    eos_id: int,
    word_by_word: bool = False,
    id_bytes: int = 4,
) -> DataFrame:
    """Encode each text, append ``eos_id``, and split sequences longer than ``max_tokens`` into pieces of that size.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length``, ``ids`` (little-endian unsigned integers of ``id_bytes`` bytes) and ``ids_crc32`` (checksum of the ids
    as 32-bit integers). A null or empty text yields one piece containing ``eos_id``. Duplicate rows and rows with a
    null id are encoded like any other row.

    ``tokenizer_file`` is a JSON file in the ``tokenizers`` format and only needs to exist on the driver.
    ``word_by_word`` encodes each distinct word once, which is several times faster. It produces the same ids if and
    only if the tokenizer splits on whitespace and discards it.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    if max(eos_id, *tokenizer.get_vocab().values()) >= 256**id_bytes:
        raise ValueError(
            f"The ids of {tokenizer_file} don't fit into {id_bytes} bytes."
        )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder = broadcast(documents.sparkSession, _Encoder(tokenizer))

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        ids, bounds = (encoder.value.by_word if word_by_word else encoder.value.whole)(
            batch["text"]
        )
        ids = np.insert(ids, bounds[1:], eos_id).astype("<u4")
        doc_lengths = np.diff(bounds) + 1
        piece_counts = -(-doc_lengths // max_tokens)
        rows = np.repeat(np.arange(len(batch)), piece_counts)
        pieces = ranges(np.zeros(len(batch), int), piece_counts)
        lengths = np.minimum(doc_lengths[rows] - pieces * max_tokens, max_tokens)
        chunks = np.split(ids, offsets(lengths)[1:-1])
        return {
            "doc_id": batch["doc_id"].take(rows),
            "piece": pieces,
            "start": pieces * max_tokens,
            "length": lengths,
            "ids": [chunk.astype(f"<u{id_bytes}").tobytes() for chunk in chunks],
            "ids_crc32": [zlib.crc32(chunk) for chunk in chunks],
        }

    schema = (
        "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long"
    )
    return map_texts(
        documents.select("doc_id", "text"),
        tokenize_batch,
        schema,
        (4 if word_by_word else 1) << 20,
    )


class _Encoder:
    """Batch text encoder. ``whole`` and ``by_word`` both return the concatenated token ids and each text's offset.

    As a broadcast variable, the encoder and its word cache persist across tasks on the same worker.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._forget()

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.uint32())).flatten().to_numpy(), offsets(
            [len(text_ids) for text_ids in ids]
        )

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        cache_indices = self._entries(words.vocabulary.cast(pa.string()))
        starts = self._bounds[cache_indices]
        counts = self._bounds[cache_indices + 1] - self._bounds[cache_indices]
        counts = counts[words.codes]
        return (
            self._ids[ranges(starts[words.codes], counts)],
            offsets(counts)[words.bounds],
        )

    def _entries(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any missing words."""
        if (
            self._words.nbytes + self._ids.nbytes + self._bounds.nbytes
            > WORD_CACHE_BYTES
        ):
            self._forget()
        cache_indices = np.full(len(vocabulary), -1)
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        new_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids, bounds = [self._ids], [self._bounds]
        for start in range(0, len(new_words), _WORDS_PER_CALL):
            words = new_words.slice(start, _WORDS_PER_CALL).to_pylist()
            encoded = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.uint32))
            bounds.append(
                bounds[-1][-1]
                + np.bincount(
                    np.array(encoded.word_ids, int), minlength=len(words)
                ).cumsum()
            )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids, self._bounds = np.concatenate(ids), np.concatenate(bounds)
        return cache_indices

    def _forget(self) -> None:
        self._words, self._ids, self._bounds = (
            pa.array([], pa.string()),
            np.zeros(0, np.uint32),
            np.zeros(1, np.int64),
        )
