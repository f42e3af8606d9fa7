"""Parse profile vendor responses. The full response body is retained, so no vendor field is lost."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, upper

from marketloom.functions.json_values import json_number, json_string, with_parsed_json
from marketloom.operators.merge import dedupe_by_key

PROFILE_SCHEMA = "struct<name: variant, marketCapitalization: variant>"
RESPONSE_ORDER = ("fetched_at", "response_id")


def decode_profile_payloads(responses: DataFrame) -> DataFrame:
    """Parse a profile from each valid response (status 200 and a JSON object with a non-empty ``name``)."""
    profile = col("profile")
    return (
        with_parsed_json(
            responses.filter(col("status") == 200),
            "profile",
            col("body"),
            PROFILE_SCHEMA,
            "response_id",
        )
        .select(
            upper("ticker").alias("ticker"),
            json_string(profile["name"]).alias("name"),
            json_number(profile["marketCapitalization"]).alias("market_cap"),
            "body",
            *RESPONSE_ORDER,
        )
        .filter(col("name") != "")
    )


def get_latest_profiles(responses: DataFrame) -> DataFrame:
    """Return each ticker's profile from its latest valid response."""
    return dedupe_by_key(decode_profile_payloads(responses), ["ticker"], RESPONSE_ORDER)


def get_earliest_profiles(responses: DataFrame) -> DataFrame:
    """Return each ticker's profile from its earliest valid response."""
    return dedupe_by_key(
        decode_profile_payloads(responses), ["ticker"], RESPONSE_ORDER, keep="first"
    )


def get_latest_names_and_market_caps(responses: DataFrame) -> DataFrame:
    """Return each ticker's latest name and market cap. Response bodies are dropped before the shuffle."""
    profiles = decode_profile_payloads(responses).drop("body")
    return dedupe_by_key(profiles, ["ticker"], RESPONSE_ORDER).drop(*RESPONSE_ORDER)
