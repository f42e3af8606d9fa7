"""Detect benchmark contamination in a corpus, including items whose numbers, names or units have been changed.

Texts are normalized to templates that replace those tokens with typed placeholders (slots), so "Tom buys 3 kg"
matches "Ann buys 12 pounds". Template windows are hash-joined, and aligned windows are checked for slot
consistency: every occurrence of Tom in the item must map to the same name in the document.
Items that share a template are indexed and aligned once; only the consistency check runs per item.
"""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    exists,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    lower,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from marketloom.llm.batches import (
    broadcast,
    find_tokens,
    hash_strings,
    map_texts,
    splitmix64,
    offsets,
    ranges,
    to_numpy,
    window_hashes,
)
from marketloom.llm.function_words import FUNCTION_WORDS
from marketloom.sources import storage

# English number words, units of measure, and the pronouns that change along with a name.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen half""".split()
UNIT_SIGNS = "mm cm m km ft mg g kg lb lbs oz ml l min h mph kph percent inch inches foot feet yen".split()
UNIT_NOUNS = """meter metre kilometer kilometre centimeter centimetre yard mile gram kilogram ounce pound ton liter
    litre gallon cup second minute hour day week month year cent dollar euro peso rupee degree""".split()
UNITS = [*UNIT_SIGNS, *UNIT_NOUNS, *[f"{noun}s" for noun in UNIT_NOUNS]]
PRONOUNS = "he she him her his hers himself herself".split()

LITERAL, PRONOUN, NUMBER, UNIT, NAME = range(5)
# The Bloom filter drops most corpus windows before the shuffle. Cap it at 32 MiB regardless of benchmark size.
MAX_FILTER_BITS = 1 << 28
_TOKEN_PATTERN = r"[$€£¥]?\d+(?:[.,]\d+)*%?|[\pL\pM]+"
_WINDOW_SCHEMA = "id long, tokens int, place int, key long, slots array<long>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_tokens: int = 13,
    fragment_tokens: int = 8,
    min_item_tokens: int = 5,
    min_consistency: float = 0.8,
) -> DataFrame:
    """Return one row for each document and each ``benchmark`` item (``item_id``, ``text``) it contains.

    Tokens are numbers and runs of letters; punctuation is ignored. A document contains an item if its matches
    cover ``min_tokens`` of the item's tokens, or all tokens of a shorter item. Coverage may be fragmented, e.g. by
    an edit, if each fragment has at least ``fragment_tokens`` tokens. A match counts if it contains a full window
    verbatim, or if its slots are consistent: on each side, the ratio of distinct slot values to distinct value
    pairs must be at least ``min_consistency``.

    Columns: ``doc_id``, ``item_id``, ``matched_tokens``, ``item_tokens``, and ``reparameterised``, which is true if
    any slot value differs. Items are evaluated independently, so a document gets a row for every matching item,
    even if several share a text or template. Items shorter than ``min_item_tokens``, including null and empty ones,
    are skipped as too generic. Duplicate rows count once, and null ids are treated as a single id.
    """
    index, template_items = _build_benchmark_index(
        benchmark, min_tokens, fragment_tokens, min_item_tokens
    )
    keys = index.select("key").distinct()
    widths = [row[0] for row in index.select("width").distinct().collect()] or [
        min_tokens
    ]
    bloom_filter = broadcast(documents.sparkSession, _BloomFilter(keys))

    def extract_candidate_windows(batch: pa.RecordBatch) -> dict:
        return _Templates(batch).windows(
            widths, lambda width, starts, keys: bloom_filter.value.may_hold(keys)
        )

    hits = map_texts(
        documents.select(col("doc_id").alias("id"), "text"),
        extract_candidate_windows,
        _WINDOW_SCHEMA,
        4 << 20,
    )
    # Wrap the id in a struct to make joins on it null-safe.
    hits = hits.select(struct("id"), "place", "key", "slots").toDF(
        "doc", "doc_place", "key", "found"
    )
    hits = storage.materialize(hits.join(keys, "key", "left_semi"))

    position = col("place")
    required_tokens = least(lit(min_tokens), "item_tokens")
    windows = hits.join(_find_candidates(hits, index, required_tokens), "doc").join(
        index, ["template", "key"]
    )
    tokens = windows.select("*", posexplode("found").alias("step", "value"))
    is_full_window = (col("width") == required_tokens) & (col("step") == 0)
    aligned = tokens.groupBy(
        "doc", "template", "item_tokens", (col("doc_place") - position).alias("shift")
    ).agg(
        collect_set(when(is_full_window, struct(position, "found"))).alias("wholes"),
        collect_set(struct((position + col("step")).alias("place"), "value")).alias(
            "tokens"
        ),
    )

    def is_verbatim(window: Column) -> Column:
        return (
            F.slice("values", window["place"] + 1, required_tokens) == window["found"]
        )

    def pair_slot_values(token: Column) -> Column:
        return struct(
            get("values", token["place"]).alias("wanted"), token["value"].alias("found")
        )

    group_cols = ["doc_id", "item_id", "item_tokens"]
    slots = F.filter(
        transform("tokens", pair_slot_values), lambda slot: slot["wanted"] != 0
    )
    by_item = aligned.join(template_items, "template").withColumn(
        "doc_id", col("doc.id")
    )
    alignments = by_item.groupBy(*group_cols, "shift").agg(
        bool_or(exists("wholes", is_verbatim)).alias("verbatim"),
        array_distinct(flatten(collect_list("tokens.place"))).alias("places"),
        array_distinct(flatten(collect_list(slots))).alias("slots"),
    )
    matches = alignments.filter(
        col("verbatim") | (_slot_consistency(col("slots")) >= min_consistency)
    )
    coverage = matches.groupBy(*group_cols).agg(
        size(array_distinct(flatten(collect_set(sort_array("places"))))).alias(
            "matched_tokens"
        ),
        bool_or(exists("slots", lambda slot: slot["wanted"] != slot["found"])).alias(
            "reparameterised"
        ),
    )
    contaminated = coverage.filter(col("matched_tokens") >= required_tokens)
    return contaminated.select(
        "doc_id", "item_id", "matched_tokens", "item_tokens", "reparameterised"
    )


def _build_benchmark_index(
    benchmark: DataFrame, min_tokens: int, fragment_tokens: int, min_item_tokens: int
) -> tuple[DataFrame, DataFrame]:
    """Return the windows of each distinct ``template``, and a template-to-item mapping with slot ``values``."""

    def extract_item_windows(batch: pa.RecordBatch) -> dict:
        templates = _Templates(batch)

        def should_index(
            width: int, starts: np.ndarray, keys: np.ndarray
        ) -> np.ndarray:
            lengths = templates.tokens.counts[templates.tokens.text_of(starts)]
            return (np.minimum(lengths, min_tokens) == width) | (
                (width == fragment_tokens) & (lengths >= min_tokens)
            )

        return templates.windows(
            {fragment_tokens, min_tokens, *range(min_item_tokens, min_tokens)},
            should_index,
        )

    # Names can't be detected in an all-lowercase or all-uppercase copy, so also index each item in lowercase.
    case_variants = explode(array("text", lower("text"))).alias("text")
    items = benchmark.select("item_id", case_variants).withColumn(
        "id", xxhash64("text")
    )
    texts = items.select("id", "text").distinct()
    window = struct(
        "place", "key", size("slots").alias("width"), col("tokens").alias("item_tokens")
    )
    templates = map_texts(texts, extract_item_windows, _WINDOW_SCHEMA).groupBy("id")
    templates = templates.agg(sort_array(collect_list(window)).alias("windows"))
    values = map_texts(
        texts,
        lambda batch: _Templates(batch).slot_values(),
        "id long, values array<long>",
    )
    with storage.scratch_folder(benchmark.sparkSession) as scratch_dir:
        templates = storage.materialize(
            templates.withColumn("template", xxhash64("windows")), scratch_dir
        )
        index = templates.select("template", inline("windows")).distinct()
        template_items = (
            items.join(templates, "id")
            .join(values, "id")
            .select("template", "item_id", "values")
            .distinct()
        )
        return storage.materialize(index), storage.materialize(template_items)


def _find_candidates(
    hits: DataFrame, index: DataFrame, required_tokens: Column
) -> DataFrame:
    """Return (``doc``, ``template``) pairs where the document's windows cover ``required_tokens`` of the template.

    Documents with the same key set are evaluated together, which avoids a join explosion when many documents and
    many templates share a phrase.
    """
    doc_keys = hits.groupBy("doc").agg(sort_array(collect_set("key")).alias("keys"))
    doc_keys = doc_keys.withColumn("profile", xxhash64("keys"))
    windows = (
        doc_keys.select("profile", explode("keys").alias("key"))
        .distinct()
        .join(index, "key")
    )
    tokens = windows.withColumn(
        "token", explode(sequence("place", col("place") + col("width") - 1))
    )
    coverage = tokens.groupBy("profile", "template", "item_tokens").agg(
        count_distinct("token").alias("covered")
    )
    return doc_keys.join(
        coverage.filter(col("covered") >= required_tokens), "profile"
    ).select("doc", "template")


def _slot_consistency(slots: Column) -> Column:
    distinct_count = least(
        *[size(array_distinct(slots[side])) for side in ("wanted", "found")]
    )
    return coalesce(try_divide(distinct_count, size(slots)), lit(1.0))


def _classify_tokens(tokens: pa.Array, lowercase: pa.Array) -> np.ndarray:
    def is_in(words: Sequence[str]) -> np.ndarray:
        return to_numpy(pc.is_in(lowercase, pa.array(words)))

    is_number = to_numpy(pc.match_substring_regex(lowercase, r"^.?\d")) | is_in(
        NUMBER_WORDS
    )
    is_name = (
        to_numpy(pc.utf8_is_title(tokens))
        & (to_numpy(pc.utf8_length(tokens)) > 1)
        & ~is_in(FUNCTION_WORDS)
    )
    return np.select(
        [is_number, is_in(UNITS), is_in(PRONOUNS), is_name],
        [NUMBER, UNIT, PRONOUN, NAME],
        LITERAL,
    )


class _Templates:
    """A tokenized batch of texts, with a value hash and a template hash for each token."""

    def __init__(self, batch: pa.RecordBatch):
        self._ids = batch["id"]
        self.tokens = find_tokens(batch["text"], _TOKEN_PATTERN)
        lowercase = pc.utf8_lower(self.tokens.vocabulary)
        codes = self.tokens.codes
        values = hash_strings(lowercase)
        types = _classify_tokens(self.tokens.vocabulary, lowercase)
        self._values = values[codes]
        self._template = np.where(types == LITERAL, values, splitmix64(types))[codes]
        self._is_slot = (types > PRONOUN)[codes]
        self._literals_before = offsets((types == LITERAL)[codes])

    def windows(
        self, widths: Iterable[int], predicate: Callable[..., np.ndarray]
    ) -> dict:
        """Return the windows selected by ``predicate(width, starts, keys)``, with the values of their ``slots``.

        A window that is mostly placeholders would match any numeric table, so it is keyed by its token values.
        """
        selected = []
        for width in widths:
            starts = self.tokens.window_starts(width)
            has_enough_literals = (
                2 * (self._literals_before[width:] - self._literals_before[:-width])
                >= width
            )
            template_hashes = window_hashes(self._template, width)
            value_hashes = window_hashes(self._values, width)
            keys = splitmix64(
                np.where(has_enough_literals, template_hashes, value_hashes)[starts]
            )
            mask = predicate(width, starts, keys)
            selected.append((starts[mask], keys[mask], np.full(mask.sum(), width)))
        starts, keys, sizes = map(np.concatenate, zip(*selected))
        rows = self.tokens.text_of(starts)
        positions = ranges(starts, sizes)
        slots = np.where(
            self._is_slot[positions], self._values[positions].view(np.int64), 0
        )
        return {
            "id": self._ids.take(rows),
            "tokens": self.tokens.counts[rows],
            "place": starts - self.tokens.bounds[rows],
            "key": keys.view(np.int64),
            "slots": pa.ListArray.from_arrays(offsets(sizes), slots),
        }

    def slot_values(self) -> dict:
        """Return each text's token hashes as ``values``, with 0 for non-slot tokens."""
        values = np.where(self._is_slot, self._values.view(np.int64), 0)
        return {
            "id": self._ids,
            "values": pa.ListArray.from_arrays(self.tokens.bounds, values),
        }


class _BloomFilter:
    """A two-probe Bloom filter over the ``key`` column. Saturation adds false positives, never false negatives."""

    def __init__(self, keys: DataFrame):
        num_bits = min(64 << (4 * keys.count()).bit_length(), MAX_FILTER_BITS)
        halves = array("key", shiftrightunsigned("key", 32))
        probes = keys.select(explode(halves).alias("half")).select(
            col("half").bitwiseAND(num_bits - 1).alias("bit")
        )
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), (col("bit") % 64).cast("int")
        )
        words = (
            probes.groupBy(shiftright("bit", 6).alias("word"))
            .agg(bit_or(bit_mask).alias("flags"))
            .toArrow()
        )
        self._words = np.zeros(num_bits // 64, np.int64)
        self._words[words["word"].to_numpy()] = words["flags"].to_numpy()

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        probes = [
            half.view(np.int64) & (64 * len(self._words) - 1)
            for half in (keys, keys >> np.uint64(32))
        ]
        return np.all(
            [(self._words[probe >> 6] >> (probe & 63)) & 1 for probe in probes], axis=0
        )
