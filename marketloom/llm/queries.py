"""Predefined corpus queries. Each takes a Spark session and the folder that contains the tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Each ``_SQL`` constant is a DuckDB reference
implementation of the exactly computable part of the query above it, and the tests compare the two.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    lower,
    lpad,
    max_by,
    sha1,
    sha2,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from marketloom.llm import (
    decontamination,
    language,
    packing,
    passages,
    quality,
    secret_scan,
    sharding,
    simhash,
    tokenization,
    toxicity,
    warc,
)
from marketloom.sources import storage

SHARDS = 16
TOXICITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# A BPE vocabulary that drops whitespace. Its folder is set by the TOKENIZER_DIR environment variable.
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic counts, its posterior quality score and whether it passes the filter."""
    scored = quality.score_quality(read_table(spark, folder, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality")


TEXT_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), windows AS (
    SELECT doc_id, place, n_words, string_agg(word, ' ') OVER next_five AS five FROM placed
    WINDOW next_five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE place + 4 <= n_words QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS words_covered FROM repeated, range(5) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(words_covered, 0) AS n_repeat_words,
       len(words) < 10 OR 100 * coalesce(words_covered, 0) > 20 * len(words) AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot in a deterministic shuffle, with its size and checksum for a manifest.

    The ``law`` column records the sharding strategy: balanced by row count. Assignments are not stable when a
    shard is added, so ``grown_shard`` is null.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharding.assign_shards(
        read_table(spark, folder, "documents"), SHARDS
    ).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


TEXT_SIZES_SQL = "SELECT doc_id, strlen(coalesce(text, '')) + 1 AS size FROM documents"


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. Insults are learned without the labels of the 25% ``held_out`` fold."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    insults = toxicity.learn_insults(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    scored = toxicity.score_toxicity(documents, insults)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base rules' findings.

    The scan starts from an empty ledger in the shared folder.
    """

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings,
                lambda finding: concat_ws(
                    ":", finding.kind, finding.start, finding.end
                ),
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.scan_secrets(
        read_table(spark, folder, "documents"), storage.new_folder_path(spark)
    ).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum id among its near-duplicates."""
    components = simhash.find_near_duplicates(read_table(spark, folder, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive in the shared folder, read it back and return each record's metadata.

    A response's size and digest are computed from its payload. A revisit has no payload, so its headers are used.
    """
    archive_path = storage.new_folder_path(spark)
    warc.write_warc(read_table(spark, folder, "pages"), archive_path)
    is_revisit = col("record_type") == "revisit"
    header_size = warc.header_field(col("http_header"), "Content-Length").cast("long")
    header_digest = substring_index("payload_digest", ":", -1)
    return warc.read_warc(spark, archive_path).select(
        warc.parse_page_id(col("record_id")).alias("page_id"),
        when(is_revisit, header_size)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, header_digest)
        .otherwise(sha1("payload"))
        .alias("payload_digest"),
        "record_type",
        warc.parse_page_id(col("refers_to")).alias("refers_to"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return documents containing benchmark items, with the item count and the item with the highest matched share.

    Ties prefer items that are not reparameterised, i.e. that keep their original numbers, names and units.
    """
    matches = decontamination.find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    matched_share = (col("matched_tokens") / col("item_tokens")).alias("matched_share")
    sort_key = struct(matched_share, ~col("reparameterised"), "item_id")
    best_match = max_by(
        struct(matched_share, "item_id", "reparameterised"), sort_key
    ).alias("fullest")
    return (
        matches.groupBy("doc_id")
        .agg(count("*").alias("n_items"), best_match)
        .select("doc_id", "n_items", "fullest.*")
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% ``held_out`` fold."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    model = language.train_language_model(documents.filter(~held_out))
    predictions = language.identify_language(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with the checksum of its token ids."""
    return packing.pack_pieces(
        standard_pieces(read_table(spark, folder, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def standard_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``tokenize_into_pieces`` with the standard vocabulary (two-byte token ids) and sequence length."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenization.tokenize_into_pieces(
        documents,
        tokenizer_path,
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
        word_by_word=True,
        id_bytes=2,
    )


def duplicate_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return passages of at least 50 words that have an exact or near duplicate in an earlier document."""
    return passages.find_duplicate_passages(read_table(spark, folder, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold
