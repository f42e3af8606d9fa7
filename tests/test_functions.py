"""Edge case tests for column expressions."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import col, concat, length, lit, parse_json, repeat

from marketloom.functions.dates import Period, day_start, hour_start, leading_day
from marketloom.functions.json_values import (
    json_integer,
    json_number,
    json_string,
    with_parsed_json,
)
from marketloom.functions.keys import cik_number, hash_id, normalize_cik
from marketloom.functions.symbols import clean_symbol, file_ticker
from marketloom.operators.documents import flatten_company_facts
from tests.builders import timestamp_at, company, fact
from tests.comparison import assert_rows_equal


def create_text_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def assert_function_outputs(spark, function, expected):
    assert_rows_equal(
        create_text_df(spark, expected).select("text", function(col("text"))),
        expected.items(),
    )


def test_clean_symbol_normalizes_symbols(spark):
    expected = {
        "BRK.B": "BRK-B",
        "ms^q": "MS-Q",
        " a b\t": "A B",
        "NA": "NA",
        " ": None,
        None: None,
    }
    assert_function_outputs(spark, clean_symbol, expected)


def test_clean_symbol_preserves_long_inner_whitespace(spark):
    assert_function_outputs(
        spark, clean_symbol, {f" a{' ' * 500_000}b ": f"A{' ' * 500_000}B"}
    )


def test_file_ticker_requires_parquet_suffix(spark):
    assert_function_outputs(
        spark,
        file_ticker,
        {"a.b.parquet": "A.B", "a.PARQUET": None, "a.parquet.tmp": None, "a": None},
    )


def test_cik_is_normalized_without_truncation(spark):
    padded = {
        "320193": "0000320193",
        "CIK-42": "0000000042",
        "12345678901": "12345678901",
        "abc": None,
        "٣": None,
    }
    assert_function_outputs(spark, normalize_cik, padded)
    assert_function_outputs(
        spark, cik_number, {"0,042": "42", "000": "0", "9" * 30: "9" * 30, "n/a": None}
    )


def test_hash_id_is_signed(spark):
    assert_function_outputs(
        spark, hash_id, {"shares": -1498349305466487468, "a": 0x0CC175B9C0F1B6A8}
    )


def test_date_functions_ignore_session_time_zone(spark, setting):
    setting("spark.sql.session.timeZone", "America/St_Johns")
    dates = {
        "2024-02-29T00:00:00.000Z": date(2024, 2, 29),
        "2025-02-29": None,
        "2025-1-5": None,
        "2025": None,
    }
    assert_function_outputs(spark, leading_day, dates)
    assert_rows_equal(
        spark.range(1).select(
            day_start("2025-11-18"), hour_start(lit(timestamp_at(3.9)))
        ),
        [(timestamp_at(0), timestamp_at(3))],
    )


def test_period_rejects_invalid_date():
    with pytest.raises(ValueError):
        Period.of("2025-13-01")


def test_json_parsing_requires_exactly_one_value(spark):
    # Synthetic invalid inputs.
    invalid = ["[1] x", "[1]]", "[1],[2]", "[1", "[1,]", "[NaN]", "{}", "", None]
    expected = {
        " [1, 2]\n": [1, 2],
        "[]": [],
        "[1, {}, 3]": [1, None, 3],
        **dict.fromkeys(invalid),
    }
    assert_rows_equal(
        with_parsed_json(
            create_text_df(spark, expected), "found", col("text"), "array<int>"
        ),
        expected.items(),
    )


def test_duplicate_json_key_keeps_last_value(spark):
    parsed_df = with_parsed_json(
        create_text_df(spark, ['{"a": 1, "a": 2}']),
        "found",
        col("text"),
        "struct<a: int>",
    )
    assert_rows_equal(parsed_df.select("found.a"), [(2,)])


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            json_number,
            {
                "7": 7.0,
                "7.0": 7.0,
                "1e-2": 0.01,
                "0.30000000000000004": 0.1 + 0.2,
                '"7"': None,
            },
        ),
        (
            json_integer,
            {
                "9007199254740993": 2**53 + 1,
                "7.0": None,
                "1e2": None,
                '"7"': None,
                "9" * 20: None,
            },
        ),
        (json_string, {'"caf\\u00e9"': "café", '""': "", "7": None}),
    ],
)
def test_json_extractors_do_not_coerce_types(spark, function, expected):
    null_cases = dict.fromkeys(["true", "null", "[7]", '{"a": 7}'])
    assert_function_outputs(
        spark, lambda text: function(parse_json(text)), expected | null_cases
    )


def test_malformed_json_cannot_escape_parser_wrapper(spark):
    # Synthetic malformed inputs.
    malformed = [
        '{"name":"X"}],"z":[1',
        '[{"date":"2025-11-17","close":1}]],"more":[2',
        '{},"end"]',
        "{}]",
        "{'a': 1}",
    ]
    parsed_df = with_parsed_json(
        create_text_df(spark, malformed), "found", col("text"), "variant"
    )
    assert parsed_df.filter("found IS NULL").count() == len(malformed)


def test_document_with_long_string_loads_without_truncation(spark):
    prefix, suffix = json.dumps(
        company(1, Note=[fact(val="TEXT")], Revenues=[fact(val=5)])
    ).split("TEXT")
    body = concat(
        lit(prefix), repeat(lit("x"), (col("id") + 21_000_000).cast("int")), lit(suffix)
    )
    documents_df = spark.range(1).select(
        col("id").alias("doc_id"),
        lit(timestamp_at(0)).alias("fetched_at"),
        body.alias("body"),
    )
    result_df = flatten_company_facts(documents_df).select(
        "concept", "value", length("value_text")
    )
    assert_rows_equal(result_df, [("Note", None, 21_000_000), ("Revenues", 5.0, None)])


def test_oversized_json_raises_error_with_record_id(spark):
    body = concat(
        lit('"'), repeat(lit("x"), (col("id") * 20_000_000).cast("int")), lit('"')
    )
    with pytest.raises(Exception, match="JSON of id 7 is too large"):
        with_parsed_json(spark.range(7, 8), "found", body, "string", "id").select(
            length("found")
        ).collect()
