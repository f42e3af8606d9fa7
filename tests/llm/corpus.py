"""Synthetic texts for testing the corpus operators."""

import random
import re

import pyarrow.parquet as pq

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()
STOP_WORDS = "the of and to in is that for".split()


def words(seed: int, count: int) -> list[str]:
    """Generate synthetic words that are unlikely to overlap across seeds."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=4)) for _ in range(count)]


def prose(seed: int, count: int = 120) -> str:
    """Generate synthetic text with stop words and full stops to resemble natural prose."""
    rng = random.Random(seed)
    tokens = [
        rng.choice(STOP_WORDS) if pos % 3 == 0 else word
        for pos, word in enumerate(words(seed, count))
    ]
    return " ".join(
        f"{word}." if pos % 11 == 10 else word for pos, word in enumerate(tokens)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Null, empty, whitespace-only, short, non-ASCII, repetitive and very long texts, plus an exact duplicate.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "  Two halves and\x1cmore  ",
    "İstanbul ΟΔΟΣ ẞ é ́x 😀 日本語のテキスト \x00 <|endoftext|> it's",
    "12 34 5.6 !!!",
    "again " * 3000,
    "a line\n\n  \na line\r\na line\n  \n#$ | <b>\na line",
    "x" * 20_000,
    prose(1, 40_000),
    prose(2),
    prose(2),
]
# The edge-case texts with ids, plus a duplicate row and a row with a null id.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, prose(3)),
    (20, prose(3)),
    (None, prose(4)),
]
# Extra input columns whose names collide with columns the operators create.
CONFLICTING_COLUMNS = "row key count number range position blob findings fingerprint score length votes cuts first".split()


def documents(spark, rows, clashing: bool = False):
    """Build a DataFrame from ``(doc_id, text)`` rows, or from texts assigned sequential ids starting at 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    return (
        df.selectExpr("*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS])
        if clashing
        else df
    )


def read(folder: str, table_name: str):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pandas()
