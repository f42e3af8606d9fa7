"""Secret scans. Every credential here is made up for the tests."""

import hashlib
import re

import pytest
from pyspark.sql.functions import explode, size

from marketloom.llm import queries
from marketloom.llm.secret_scan import (
    BASE_RULES,
    SecretRule,
    read_ledger,
    redact_secrets,
    scan_secrets,
)
from tests.comparison import as_tuples, assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, read

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HEX = "0123abcd" * 3
EDGE_CASE_TEXTS = [
    f'😀 é Api_Key\' : "{HEX}" and {ACCESS_KEY}{ACCESS_KEY} {ACCESS_KEY[:-1]} {HEX[:-1]}',
    "token:token:abcdefgh password=short passwd=sixsix",
    "toKen=kelvinsign ſecret=longessss token\t=tabbedvalue",
    f"{prose(5, 30_000)} secret = at.the.very.end",
    None,
]


@pytest.fixture
def ledger(tmp_path):
    return str(tmp_path / "ledger")


def reference_base_findings(text):
    keyword_pattern = "".join(
        f"[{c}{c.upper()}]" if c.isalpha() else c
        for c in "password|passwd|secret|token|api_?key"
    )
    patterns = [
        (
            "assign",
            rf"""({keyword_pattern})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    findings = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(patterns)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(rule_index == i for _, rule_index, _ in findings) for i in range(3)]
    return (
        *counts,
        hashlib.sha256(",".join(span for *_, span in findings).encode()).hexdigest(),
    )


def test_base_findings_match_reference_scan(spark, sample_market, tmp_path):
    texts = [*read(sample_market, "documents")["text"], *EDGE_CASE_TEXTS]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, *reference_base_findings(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        queries.secret_findings(spark, str(tmp_path)).drop("spans"), expected
    )


def test_detects_known_secret_formats(spark, ledger):
    pem_boundary = "-----{} TEST PRIVATE KEY-----"
    samples = {
        "private_key": f"{pem_boundary.format('BEGIN')}\n{'MADEUP' * 8}\n{pem_boundary.format('END')}",
        "web_token": ".".join(["eyJ" + "MADEUP" * 2] * 3),
        "forge_token": "ghp_" + "MADEUP" * 6,
        "chat_token": "xoxb-" + "MADEUP" * 2,
        "bearer": "Bearer " + "MADEUP" * 4,
        "url_password": "postgres://nobody:madeup@db.example.org",
    }
    scanned_df = scan_secrets(documents(spark, samples.values()), ledger)
    assert_rows_equal(
        scanned_df.select("doc_id", "findings.kind"),
        enumerate([kind] for kind in samples),
    )


def test_scans_only_new_blob_and_rule_version_pairs(spark, ledger):
    def run_scan(rows, rules):
        versions_df = spark.createDataFrame(
            rows, "path string, commit int, text string"
        )
        findings_df = scan_secrets(
            versions_df, ledger, rules, key=["path", "commit"]
        ).select("path", "commit", "findings.kind")
        return (
            sorted(as_tuples(findings_df)),
            read_ledger(spark, ledger).select(explode("rule_versions")).count(),
        )

    history = [
        ("a", 1, f"key {HEX}"),
        ("a", 2, "key removed"),
        ("copy", 2, f"key {HEX}"),
    ]
    findings = [("a", 1, ["hex"]), ("a", 2, []), ("copy", 2, ["hex"])]
    assert run_scan(history, BASE_RULES) == (findings, 2 * 3)
    assert run_scan([*history, ("moved", 3, f"key {HEX}")], BASE_RULES) == (
        [*findings, ("moved", 3, ["hex"])],
        6,
    )
    assert run_scan([*history, ("new", 3, "fresh")], BASE_RULES) == (
        [*findings, ("new", 3, [])],
        6 + 3,
    )
    updated_rules = [*BASE_RULES[:2], SecretRule("hex", "removed")]
    assert run_scan(history, updated_rules) == (
        [("a", 1, []), ("a", 2, ["hex"]), ("copy", 2, [])],
        9 + 2,
    )
    assert run_scan(history, BASE_RULES) == (findings, 11)


def test_duplicate_ledger_entries_do_not_duplicate_findings(spark, ledger):
    docs_df = documents(spark, [HEX])
    scan_secrets(docs_df, ledger)
    read_ledger(spark, ledger).write.mode("append").parquet(ledger)
    assert_rows_equal(scan_secrets(docs_df, ledger).select(size("findings")), [(1,)])


def test_redacts_secrets_and_preserves_edge_case_rows(spark, ledger):
    secret_rows = [
        (None, f'😀 token = "{HEX}Z" {ACCESS_KEY}, done'),
        (30, HEX),
        (30, HEX),
    ]
    redacted_rows = [
        (None, '😀 token = "[REDACTED]" [REDACTED], done'),
        (30, "[REDACTED]"),
        (30, "[REDACTED]"),
    ]
    docs_df = documents(spark, EDGE_CASE_ROWS + secret_rows, clashing=True)
    scanned_df = scan_secrets(docs_df, ledger)
    assert_rows_equal(scanned_df.select("doc_id"), as_tuples(docs_df.select("doc_id")))
    redacted_df = redact_secrets(docs_df, scanned_df)
    assert_rows_equal(
        redacted_df,
        as_tuples(documents(spark, EDGE_CASE_ROWS + redacted_rows, clashing=True)),
    )
    assert scan_secrets(redacted_df, ledger).filter(size("findings") > 0).isEmpty()


def test_empty_input(spark, ledger):
    assert_rows_equal(
        redact_secrets(
            documents(spark, []), scan_secrets(documents(spark, []), ledger)
        ),
        [],
    )
