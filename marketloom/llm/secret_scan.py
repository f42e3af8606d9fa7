"""Incremental secret scanning across all versions of a set of texts.

A blob is a text, content-addressed by its SHA-256. The ledger, an append-only Parquet folder, records which rule
versions have scanned each blob, and their findings. A run scans only the (blob, rule version) pairs missing from
the ledger, so copies, moves and reverts need no rescan, and changing a rule reruns only that rule.
The ledger stores offsets, never the secrets themselves.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    lit,
    make_valid_utf8,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from marketloom.llm.batches import map_texts
from marketloom.sources import storage

LEDGER_SCHEMA = (
    "blob binary, rule_versions array<string>, "
    "findings array<struct<start: int, end: int, secret_start: int, kind: string, rule_version: string>>"
)


@dataclass(frozen=True)
class SecretRule:
    """Finds leftmost, non-overlapping matches of ``pattern`` whose ``secret_group`` is at least ``min_length`` long."""

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Hash of the rule's fields, so changing a rule needs no manual version bump."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]

    def find(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield the ``(start, end, secret_start)`` offsets of each match."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.secret_group]) >= self.min_length:
                yield *match.span(), match.start(self.secret_group)


# Assignments to credential-like names, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus other credentials with a published format.
STANDARD_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{20,}-----END [A-Z ]{0,31}-----",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("forge_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("bearer", r"Bearer +([\w.~+/=-]{20,})", 1),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]{3,})(?=@)", 1),
)


def scan_secrets(
    versions: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule] = STANDARD_RULES,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Update the ledger at ``ledger_path`` and return the ``key``, ``blob`` and ``findings`` of each input row.

    ``versions`` has a ``text`` for each ``key``, such as a path and a commit. A finding has a ``kind`` and the
    code point offsets ``start``, ``end`` (exclusive) and ``secret_start``. Only findings from ``rules`` are
    returned, sorted by start and then by rule order. A null text is treated as the empty blob, which has no
    findings. Null and duplicate keys are handled like any other. An interrupted run is completed by the next one,
    because a scan and its findings are stored in the same ledger row.
    """
    spark = versions.sparkSession
    rule_versions = array(*[lit(rule.version) for rule in rules]).cast("array<string>")
    texts = versions.select(
        struct(*key).alias("key"), _content_hash(col("text")).alias("blob"), "text"
    )
    key_to_blob = storage.materialize(texts.select("key", "blob"))

    key_hash = xxhash64("key")
    scan_history = (
        read_ledger(spark, ledger_path)
        .groupBy("blob")
        .agg(flatten(collect_set("rule_versions")).alias("seen"))
    )
    pending_versions = coalesce(array_except(rule_versions, "seen"), rule_versions)
    blobs = (
        key_to_blob.groupBy("blob")
        .agg(F.min(key_hash).alias("holder"))
        .join(scan_history, "blob", "left")
    )
    pending_blobs = blobs.select(
        "blob", "holder", pending_versions.alias("rule_versions")
    ).filter(size("rule_versions") > 0)
    with storage.scratch_folder(spark) as scratch_dir:
        pending_blobs = storage.materialize(pending_blobs, scratch_dir)
        if not pending_blobs.isEmpty():
            # Read each blob's text from one key. Joining on the key hash avoids skew from heavily duplicated blobs.
            scans = _scan_blobs(
                texts.select("blob", key_hash.alias("holder"), "text").join(
                    pending_blobs, ["blob", "holder"]
                ),
                rules,
            )
            scans.distinct().write.mode("append").parquet(ledger_path)

    findings = read_ledger(spark, ledger_path).select("blob", inline("findings"))
    ranked = findings.withColumn(
        "rank", array_position(rule_versions, col("rule_version"))
    ).filter(col("rank") > 0)
    finding = struct("kind", "start", "end", "secret_start").alias("finding")
    sorted_findings = sort_array(collect_set(struct("start", "rank", finding)))[
        "finding"
    ]
    # Materialize first: Spark splits skewed partitions when joining a written table, but not an aggregate.
    findings_by_key = key_to_blob.join(
        storage.materialize(
            ranked.groupBy("blob").agg(sorted_findings.alias("findings"))
        ),
        "blob",
        "left",
    )
    return findings_by_key.select(
        "key.*", "blob", coalesce("findings", array()).alias("findings")
    )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger: one row per blob scan, with the ``rule_versions`` that ran and their ``findings``."""
    schema = StructType.fromDDL(LEDGER_SCHEMA)
    if storage.exists(spark, ledger_path):
        return spark.read.schema(schema).parquet(ledger_path)
    return storage.empty_dataframe(spark, schema)


def redact_secrets(
    documents: DataFrame, scan_results: DataFrame, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in ``documents`` with ``mask``, using the ``scan_results`` from ``scan_secrets``.

    Overlapping secrets share one mask. The remaining text, null texts and all other columns are unchanged.
    """
    secrets = storage.materialize(
        scan_results.filter(size("findings") > 0).select("blob", "findings").distinct()
    )
    hashed_docs = documents.select(
        struct("*").alias("row"), _content_hash(col("text")).alias("blob")
    )

    def redact_text(text: str, findings: list[dict]) -> str:
        parts, cursor = [], 0
        for start, end in sorted(
            (finding["secret_start"], finding["end"]) for finding in findings
        ):
            parts += [text[cursor:start], mask] if start >= cursor else []
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    @arrow_udf("string")
    def redact_udf(texts: pa.Array, findings: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), findings.to_pylist())
        return pa.array(
            [
                text and redact_text(text, text_findings)
                for text, text_findings in pairs
            ],
            pa.string(),
        )

    text = col("row.text")
    redacted_text = redact_udf(
        when(col("findings").isNotNull(), make_valid_utf8(text)), "findings"
    )
    redacted_row = col("row").withField("text", coalesce(redacted_text, text))
    return (
        hashed_docs.join(secrets, "blob", "left")
        .select(redacted_row.alias("row"))
        .select("row.*")
    )


def _content_hash(text: Column) -> Column:
    return unhex(sha2(coalesce(text, lit("")), 256))


def _scan_blobs(pending_blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    rules_by_version = {rule.version: rule for rule in rules}

    def scan_text(text: str, pending_versions: list[str]) -> list[tuple]:
        pending_rules = {
            version: rules_by_version[version] for version in pending_versions
        }
        return [
            (*span, rule.kind, version)
            for version, rule in pending_rules.items()
            for span in rule.find(text)
        ]

    def scan_batch(batch: pa.RecordBatch) -> dict:
        findings = list(
            map(
                scan_text, batch["text"].to_pylist(), batch["rule_versions"].to_pylist()
            )
        )
        return {
            "blob": batch["blob"],
            "rule_versions": batch["rule_versions"],
            "findings": findings,
        }

    return map_texts(pending_blobs, scan_batch, LEDGER_SCHEMA)
