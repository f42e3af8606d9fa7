"""Company identifiers (CIK), hash bucketing and surrogate keys for the star schema."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    conv,
    greatest,
    length,
    lit,
    lpad,
    md5,
    pmod,
    regexp_replace,
    substring,
    when,
    xxhash64,
)

CIK_DIGITS = 10


def normalize_cik(text: Column) -> Column:
    """Strip non-digits and zero-pad to ten digits without truncating. Return null if there are no digits."""
    digits = regexp_replace(text, "[^0-9]", "")
    return when(
        digits != "", lpad(digits, greatest(length(digits), lit(CIK_DIGITS)), "0")
    )


def cik_number(text: Column) -> Column:
    """Return the CIK digits without leading zeros, as a string to avoid integer overflow."""
    return regexp_replace(normalize_cik(text), "^0+(?=[0-9])", "")


def hash_id(text: Column) -> Column:
    """Return the first 64 bits of the MD5 hash as a signed integer key that tasks can compute independently."""
    return conv(substring(md5(text), 1, 16), 16, -10).cast("bigint")


def hash_bucket(value: Column, num_buckets: int) -> Column:
    """Return the hash bucket index for a ticker or company."""
    return pmod(xxhash64(value.cast("string")), lit(num_buckets)).cast("int")


def concept_id(namespace: Column, name: Column) -> Column:
    """Return the surrogate key for a concept."""
    return hash_id(concat_ws(":", namespace, name))


def fact_id(
    accn: Column, concept: Column, end: Column, start: Column, unit_key: Column
) -> Column:
    """Return the surrogate key for a fact. Start date and unit distinguish quarterly from year-to-date values."""
    start_text = coalesce(start.cast("string"), lit(""))
    return hash_id(
        concat_ws(
            ":", accn, concept.cast("string"), end.cast("string"), start_text, unit_key
        )
    )
