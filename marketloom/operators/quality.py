"""Data quality audits of raw bars: profiling, validation and the changes a load would make."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lag,
    least,
    lit,
    max_by,
    min_by,
    struct,
    year,
)

from marketloom.functions.dates import hour_start
from marketloom.functions.measures import approx_distinct, varies
from marketloom.operators.merge import dedupe_by_key
from marketloom.operators.raw_bars import (
    BAR_KEY_COLUMNS,
    BAR_VALUE_COLUMNS,
    get_accepted_bars,
    conform_bars,
    deduplicate_bars,
)
from marketloom.sources import storage

PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")


def invalid_bar_conditions() -> dict[str, Column]:
    """Return conditions that flag missing or invalid bar values, keyed by check name."""
    high, low = col("high"), col("low")
    return {
        "null_prices": reduce(or_, map(isnull, PRICE_COLUMNS)),
        "nonpositive_prices": least(*PRICE_COLUMNS) <= 0,
        "out_of_range": (high < greatest("low", "open", "close"))
        | (low > least("open", "close")),
        "bad_volumes": col("volume").isNull() | (col("volume") < 0),
    }


def bar_quality_report(raw_bars: DataFrame) -> DataFrame:
    """Count the raw rows that fail each check per ticker, including duplicates and rows from rejected files."""
    return (
        conform_bars(raw_bars)
        .groupBy("ticker")
        .agg(
            count("*").alias("row_count"),
            count_distinct("dt").alias("distinct_days"),
            count_if(col("dt").isNull()).alias("bad_dates"),
            *[
                count_if(condition).alias(check_name)
                for check_name, condition in invalid_bar_conditions().items()
            ],
        )
    )


def approx_landing_summary(raw_bars: DataFrame) -> DataFrame:
    """Return the raw row count, date range and approximate distinct ticker and bar counts per year."""
    return (
        conform_bars(raw_bars)
        .groupBy(year("dt").alias("year"))
        .agg(
            count("*").alias("total_rows"),
            F.min("dt").alias("earliest_date"),
            F.max("dt").alias("latest_date"),
            approx_distinct("ticker").alias("num_tickers"),
            approx_distinct(*BAR_KEY_COLUMNS).alias("num_bars"),
        )
        .filter(col("earliest_date").isNotNull())
    )


def load_change_audit(raw_bars: DataFrame, prices: DataFrame) -> DataFrame:
    """Dry-run the load, counting inserted, changed, unchanged and untouched rows per ticker."""
    incoming = deduplicate_bars(get_accepted_bars(raw_bars)).select(
        *BAR_KEY_COLUMNS, struct(*BAR_VALUE_COLUMNS).alias("new")
    )
    existing = prices.select(*BAR_KEY_COLUMNS, struct(*BAR_VALUE_COLUMNS).alias("old"))
    new, old = col("new"), col("old")
    return (
        incoming.join(existing, list(BAR_KEY_COLUMNS), "full")
        .groupBy("ticker")
        .agg(
            count_if(old.isNull()).alias("inserted"),
            count_if(new != old).alias("changed"),
            count_if(new == old).alias("unchanged"),
            count_if(new.isNull()).alias("untouched"),
        )
    )


def bar_revisions(raw_bars: DataFrame) -> DataFrame:
    """Return bars whose close or volume changed between deliveries, with their first and last values.

    A ticker can be delivered any number of times, so versions are aggregated in two stages: within each hour,
    then across hours. This avoids putting every version of a bar in one window partition. The keys of
    conflicting bars are eagerly materialized to shared storage.
    """

    def has_conflicting_values(col_name: str) -> Column:
        return varies(col_name) | count(col_name).between(1, count("*") - 1)

    # Revisions are rare, so find them with a hash aggregation first to avoid sorting all other bars below.
    bars = get_accepted_bars(raw_bars)
    conflict_flags = bars.groupBy(*BAR_KEY_COLUMNS).agg(
        (has_conflicting_values("close") | has_conflicting_values("volume")).alias(
            "disputed"
        )
    )
    conflicting_bars = bars.join(
        storage.materialize(conflict_flags.filter("disputed")),
        list(BAR_KEY_COLUMNS),
        "left_semi",
    )
    tracked_values = struct("close", "volume")
    versions = dedupe_by_key(
        conflicting_bars, [*BAR_KEY_COLUMNS, "landed_at"], BAR_VALUE_COLUMNS
    ).select(
        *BAR_KEY_COLUMNS,
        hour_start(col("landed_at")).alias("hour"),
        "landed_at",
        lit(1).alias("versions"),
        lit(0).alias("revisions"),
        tracked_values.alias("first"),
        tracked_values.alias("last"),
    )
    return (
        _merge_version_runs(
            _merge_version_runs(versions, [*BAR_KEY_COLUMNS, "hour"]),
            list(BAR_KEY_COLUMNS),
        )
        .filter(col("revisions") > 0)
        .select(
            *BAR_KEY_COLUMNS,
            "versions",
            "revisions",
            col("first.close").alias("first_close"),
            col("last.close").alias("last_close"),
            col("first.volume").alias("first_volume"),
            col("last.volume").alias("last_volume"),
        )
    )


def _merge_version_runs(runs: DataFrame, key_cols: list[str]) -> DataFrame:
    """Merge version runs per key, adding a revision when a run's first values differ from the previous run's last."""
    previous_values = lag("last").over(
        Window.partitionBy(*key_cols).orderBy("landed_at")
    )
    return (
        runs.withColumn("revises", previous_values != col("first"))
        .groupBy(*key_cols)
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.sum("versions").alias("versions"),
            (F.sum("revisions") + count_if("revises")).alias("revisions"),
            min_by("first", "landed_at").alias("first"),
            max_by("last", "landed_at").alias("last"),
        )
    )
