"""Shared Arrow batch utilities: size-bounded slicing, dictionary-encoded tokenization and rolling hashes."""

import pickle
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WHITESPACE_CHARS = r"\x20\x09-\x0D"
SLICE_BYTES = 2 << 20
# Lower than Spark's 64 MB default, as batches are held off-heap by both the executor and each Python worker.
BATCH_BYTES = 8 << 20
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

Kernel = Callable[[pa.RecordBatch], Mapping[str, object]]
Schema = StructType | str


def map_slices(
    df: DataFrame,
    kernel: Kernel,
    schema: Schema,
    size_col: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each slice of ``df``, producing the columns of ``schema``.

    A row's size is the value of ``size_col`` if it is an integer, and its byte length otherwise. Each slice totals
    about ``slice_size``, which bounds a task's working memory to that plus its largest row. Rows are never split.
    To limit memory use, this also lowers the session's maximum Arrow batch size.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_sizes = (
                batch[size_col]
                if pa.types.is_integer(batch[size_col].type)
                else pc.binary_length(batch[size_col])
            )
            slice_ids = offsets(row_sizes.to_numpy())[:-1] // slice_size
            _, starts, counts = np.unique(
                slice_ids, return_index=True, return_counts=True
            )
            for start, count in zip(starts, counts):
                yield pa.RecordBatch.from_pydict(
                    kernel(batch.slice(start, count)), schema=arrow_schema
                )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def map_texts(
    df: DataFrame, kernel: Kernel, schema: Schema, slice_size: int = SLICE_BYTES
) -> DataFrame:
    """Run ``map_slices`` sized by ``text``, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    text = make_valid_utf8(coalesce("text", lit("")))
    return map_slices(df.withColumn("text", text), kernel, schema, "text", slice_size)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model along with its class definition, so executors do not need the class installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def to_binary(records: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack each group of ``counts[i]`` records into one binary value.

    Spark transfers packed values much faster than one row per record.
    """
    buffers = [
        None,
        pa.py_buffer(offsets(counts) * records.itemsize),
        pa.py_buffer(records.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers)


def from_binary(
    values: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack non-null binary or string ``values`` into a flat array of records and per-value offsets."""
    values = pa.chunked_array(values).cast(pa.large_binary()).combine_chunks()
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer((data or b"")[bounds[0] : bounds[-1]], dtype),
        (bounds - bounds[0]) // np.dtype(dtype).itemsize,
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Map positions in ``codes`` to the indices of the texts that contain them."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token ``values`` for each text."""
        return np.diff(offsets(values)[self.bounds])

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every ``width``-token window that fits within a single text."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))


def split_words(texts: pa.Array) -> TokenizedTexts:
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_nonempty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def find_tokens(texts: pa.Array, pattern: str) -> TokenizedTexts:
    """Extract matches of an RE2 ``pattern`` within each word. Each distinct word is searched only once."""
    words = split_words(texts)
    vocab_tokens = split_words(
        pc.replace_substring_regex(words.vocabulary, f"({pattern})|.", r"\1 ")
    )
    counts = vocab_tokens.counts[words.codes]
    codes = vocab_tokens.codes[ranges(vocab_tokens.bounds[words.codes], counts)]
    return TokenizedTexts(vocab_tokens.vocabulary, codes, offsets(counts)[words.bounds])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    data, bounds = from_binary(strings, np.uint8)
    return splitmix64(span_hashes(data + np.uint8(1), bounds[:-1], bounds[1:]))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's ``hash_strings`` hash and per-text offsets, without materializing the words."""
    data, bounds = from_binary(
        pc.binary_join_element_wise(texts, *pa.array(["", " "], texts.type)), np.uint8
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    return splitmix64(span_hashes(data + np.uint8(1), starts, ends)), np.searchsorted(
        starts, bounds
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits using the bijective SplitMix64 output function."""
    values = values.astype(np.uint64) + np.uint64(_HASH_MULTIPLIER)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the polynomial rolling hash of every full window ``hashes[i:i + width]``."""
    return span_hashes(hashes, slice(None, -width), slice(width, None))


def span_hashes(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a polynomial hash of each ``values[start:end]`` using prefix sums."""
    powers = np.cumprod(np.broadcast_to(np.uint64(_HASH_MULTIPLIER), len(values) + 1))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        np.multiply(values, powers[:-1], out=prefix_sums[1:]), out=prefix_sums[1:]
    )
    # Scale every span to the highest power, then apply its modular inverse to make the hash position-independent.
    return (
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[::-1][starts]
        * np.uint64(pow(int(powers[-1]), -1, 1 << 64))
    )
