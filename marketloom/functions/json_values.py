"""Strict JSON parsing.

``from_json`` is too permissive for vendor payloads: it accepts a single object as an array and the string
``"NaN"`` as a number, and a schema mismatch in one field can null out the rest of the document. Parsing
via VARIANT preserves each value's JSON type and isolates errors to the affected field.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    format_string,
    from_json,
    json_array_length,
    lit,
    octet_length,
    raise_error,
    schema_of_variant,
    to_json,
    transform,
    try_variant_get,
    when,
)

# Matches a number as defined by the JSON grammar.
JSON_NUMBER = r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"
# Enforce standard JSON and lift the parser's default limits on string and number length.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}
# A VARIANT is less than 8x the size of its JSON, so a parse failure below this size means malformed input.
_SAFE_PARSE_BYTES = 16 << 20
# The sentinel is random so that a payload cannot spoof the end of input.
_END_MARKER = uuid.uuid4().hex


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys in this session, keeping the last value for each key."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, schema: str, id_col: str | None = None
) -> DataFrame:
    """Add ``output_col`` with ``text`` parsed as ``schema``, or null if it is not exactly one JSON value.

    Fields that don't match the schema are null. Duplicate keys resolve to the last value, which sets a
    session config as a side effect. Valid JSON that exceeds the VARIANT size limit (128 MB) fails the
    job instead of being treated as malformed, and the error includes the row's ``id_col`` value.
    """
    allow_duplicate_keys(df.sparkSession)
    # The parser ignores trailing content. The sentinel is this array's second element only if there is none.
    wrapped_json = concat(lit("["), text, lit(f',"{_END_MARKER}"]'))
    is_oversized = (octet_length(text) > _SAFE_PARSE_BYTES) & (
        json_array_length(wrapped_json) == 2
    )
    error_context = format_string(f" of {id_col} %s", id_col) if id_col else lit("")
    size_error = raise_error(
        format_string("The JSON%s is too large for Spark to decode.", error_context)
    )

    def unwrap(parsed: Column) -> Column:
        has_sentinel = try_variant_get(parsed, "$[1]", "string") == _END_MARKER
        return when(has_sentinel, try_variant_get(parsed, "$[0]", schema)).when(
            parsed.isNull() & is_oversized, size_error
        )

    # The generator blocks predicate pushdown, so each string is parsed once however often the result is referenced.
    return df.withColumn(
        output_col,
        explode(
            transform(
                array(from_json(wrapped_json, "variant", _STRICT_JSON_OPTIONS)), unwrap
            )
        ),
    )


def json_number(value: Column) -> Column:
    """Cast a VARIANT to double if it is a JSON number. Return null for other types, such as ``"1.5"`` or ``true``."""
    return to_json(value).try_cast("double")


def json_integer(value: Column) -> Column:
    """Cast a VARIANT to bigint if it is an integer literal, otherwise return null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_string(value: Column) -> Column:
    """Cast a VARIANT to string if it is a JSON string, otherwise return null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def is_json_number(text: Column) -> Column:
    """Check whether the entire string is a valid JSON number. Rejects values such as ``1,250`` and ``+1``."""
    return text.rlike(JSON_NUMBER)
