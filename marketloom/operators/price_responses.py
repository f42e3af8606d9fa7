"""Parse price vendor responses. A successful response has status 200 and a JSON array of bar objects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    inline,
    isnull,
    lit,
    map_filter,
    max_by,
    nullif,
    posexplode,
    size,
    struct,
    to_json,
    transform,
    upper,
    when,
)

from marketloom.functions.dates import Day, hour_start, in_range, leading_day
from marketloom.functions.json_values import json_integer, json_number, with_parsed_json
from marketloom.operators.merge import dedupe_by_key

HISTORY_START = "2000-01-01"

# JSON keys of a vendor bar. Values are parsed as VARIANT so that only actual JSON numbers are accepted.
BAR_KEYS = ("date", "open", "high", "low", "close", "adjClose", "volume", "divCash")
DATES_SCHEMA = "array<struct<date: string>>"
BARS_SCHEMA = """array<struct<
    date: string, open: variant, high: variant, low: variant, close: variant, adjClose: variant, volume: variant
>>"""
ALL_FIELDS_SCHEMA = "array<map<string, variant>>"


def _parse_responses(responses: DataFrame, schema: str) -> DataFrame:
    """Add the parsed ``bars`` and ``outcome`` columns, and upper-case the ticker."""
    status, bars = col("status"), col("bars")
    outcome = (
        when(status.isNull(), "timeout")
        .when(status != 200, "http_error")
        .when(bars.isNull() | exists(bars, lambda bar: bar.isNull()), "malformed")
        .when(size(bars) == 0, "empty")
        .otherwise("ok")
    )
    parsed_df = with_parsed_json(
        responses, "bars", when(status == 200, col("body")), schema, "response_id"
    )
    return parsed_df.withColumns({"ticker": upper("ticker"), "outcome": outcome})


def _bar_value_columns(bar: Column) -> list[Column]:
    prices = [
        json_number(bar[key]).alias(key) for key in ("open", "high", "low", "close")
    ]
    return [
        *prices,
        json_number(bar["adjClose"]).alias("adj_close"),
        json_integer(bar["volume"]).alias("volume"),
    ]


def decode_price_payloads(
    responses: DataFrame, start: Day = HISTORY_START, end: Day | None = None
) -> DataFrame:
    """Explode successful responses into one row per bar, keeping bars with a valid date in the range."""
    parsed_df = _parse_responses(
        responses.filter(col("status") == 200).dropDuplicates(["response_id"]),
        BARS_SCHEMA,
    )
    bar = col("bar")
    return (
        parsed_df.filter(col("outcome") == "ok")
        .select("response_id", "ticker", posexplode("bars").alias("position", "bar"))
        .select(
            "response_id",
            "position",
            "ticker",
            leading_day(bar["date"]).alias("dt"),
            *_bar_value_columns(bar),
        )
        .filter(in_range(col("dt"), start, end))
    )


def get_latest_histories(
    responses: DataFrame, start: Day = HISTORY_START, end: Day | None = None
) -> DataFrame:
    """Return each ticker's raw history from its latest successful response with bars in the date range.

    No validation is applied, so bars with unparseable dates are retained. Unknown vendor fields are
    preserved as a JSON object in ``other_fields``.
    """

    def should_keep_date(date_str: Column) -> Column:
        return coalesce(in_range(leading_day(date_str), start, end), lit(True))

    candidates = _parse_responses(
        responses.filter(col("status") == 200), DATES_SCHEMA
    ).filter(
        (col("outcome") == "ok")
        & exists("bars", lambda bar: should_keep_date(bar["date"]))
    )
    latest_responses = dedupe_by_key(
        candidates.select("ticker", "fetched_at", "response_id", "body"),
        ["ticker"],
        ["fetched_at", "response_id"],
    )
    bar = col("bar")
    other_fields = to_json(map_filter(bar, lambda key, _: ~key.isin(*BAR_KEYS)))
    return (
        with_parsed_json(latest_responses, "bars", col("body"), ALL_FIELDS_SCHEMA)
        .select("ticker", "fetched_at", explode("bars").alias("bar"))
        .select(
            "ticker",
            col("fetched_at").alias("landed_at"),
            bar["date"].try_cast("string").alias("date"),
            *_bar_value_columns(bar),
            json_number(bar["divCash"]).alias("divcash"),
            nullif(other_fields, lit("{}")).alias("other_fields"),
        )
        .withColumnRenamed("adj_close", "adjclose")
        .filter(should_keep_date(col("date")))
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return each response with its typed ``bars`` and a validation ``status``.

    The status is ``accepted``, ``rejected`` if any date is invalid, or the request's failure reason.
    """
    parsed_df = _parse_responses(responses.dropDuplicates(["response_id"]), BARS_SCHEMA)
    bars = transform(
        "bars",
        lambda bar: struct(
            leading_day(bar["date"]).alias("dt"), *_bar_value_columns(bar)
        ),
    )
    status = (
        when(col("outcome") != "ok", col("outcome"))
        .when(exists("bars", lambda bar: bar["dt"].isNull()), "rejected")
        .otherwise("accepted")
    )
    return parsed_df.withColumn("bars", bars).select(
        "response_id", "ticker", "fetched_at", status.alias("status"), "bars"
    )


def extract_accepted_bars(
    validated_responses: DataFrame, start: Day = HISTORY_START
) -> DataFrame:
    """Return bars dated on or after ``start`` from responses accepted by ``validate_responses``."""
    return (
        validated_responses.filter(col("status") == "accepted")
        .select("ticker", col("fetched_at").alias("landed_at"), inline("bars"))
        .filter(in_range(col("dt"), start))
    )


def fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Count responses and delivered bars per UTC hour and outcome. ``responses`` may be a streaming DataFrame."""
    num_bars = when(col("outcome") == "ok", size("bars")).otherwise(0)
    return (
        _parse_responses(responses, DATES_SCHEMA)
        .select(
            "response_id",
            hour_start(col("fetched_at")).alias("hour_start"),
            "outcome",
            num_bars.alias("bars"),
        )
        .dropDuplicates(["response_id"])
        .groupBy("hour_start", "outcome")
        .agg(count("*").alias("responses"), F.sum("bars").alias("bars"))
    )


def failing_tickers(responses: DataFrame) -> DataFrame:
    """Return tickers with failed or empty responses since their last success (if any), with the latest failure."""
    attempt = struct("fetched_at", "response_id")
    attempts = _parse_responses(responses, DATES_SCHEMA).select(
        "ticker", attempt.alias("attempt"), "outcome", "status"
    )
    # Both branches below reuse this shuffle, so response bodies are parsed only once.
    attempts = dedupe_by_key(attempts, ["attempt"], [])
    is_ok = col("outcome") == "ok"
    latest_successes = (
        attempts.filter(is_ok).groupBy("ticker").agg(F.max("attempt").alias("success"))
    )
    return (
        attempts.filter(~is_ok)
        .join(latest_successes, "ticker", "left")
        .filter(isnull("success") | (col("attempt") > col("success")))
        .groupBy("ticker", col("success.fetched_at").alias("last_success_at"))
        .agg(
            count("*").alias("failures"),
            F.max("attempt.fetched_at").alias("last_attempt_at"),
            max_by("outcome", "attempt").alias("last_outcome"),
            max_by("status", "attempt").alias("last_status"),
        )
    )
