"""Streaming tables for fetch outcomes, latest bars, volume surges and moving averages.

Streams of raw bars must deliver all rows of a file in one micro-batch.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_sub, year
from pyspark.sql.streaming import StreamingQuery

from marketloom.operators.indicators import moving_average
from marketloom.operators.lookups import within
from marketloom.operators.merge import dedupe_by_key
from marketloom.operators.price_responses import fetch_outcomes
from marketloom.operators.raw_bars import (
    BAR_PRECEDENCE,
    get_accepted_bars,
    deduplicate_bars,
)
from marketloom.operators.screens import VolumeChange, compute_comparisons
from marketloom.session import run_concurrently
from marketloom.sources import storage
from marketloom.sources.catalog import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    PRICES,
    STRING,
    TIMESTAMP,
    TableSpec,
    columns,
)
from marketloom.sources.tables import ParquetTable
from marketloom.sources.warehouse import Warehouse
from marketloom.streaming.runner import start_stream

FETCH_OUTCOMES = TableSpec(
    "fetch_outcomes",
    columns(hour_start=TIMESTAMP, outcome=STRING, responses=BIGINT, bars=BIGINT),
    key=("hour_start", "outcome"),
)
LATEST_BARS = replace(PRICES, name="latest_bars", key=("ticker",), year_of=None)
# Each ticker's first year, negated because the upsert keeps the largest value.
HISTORY_STARTS = TableSpec(
    "starts", columns(ticker=STRING, seniority=INT), key=("ticker",), bucket_by="ticker"
)


def stream_fetch_outcomes(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Count responses by hour and outcome, and upsert the counts into ``FETCH_OUTCOMES``.

    Duplicates can arrive at any time, so the on-disk state store retains every response id along with the counts.
    """

    def upsert_batch(hourly_counts_df: DataFrame, _: str) -> None:
        warehouse.table(FETCH_OUTCOMES).upsert(hourly_counts_df)

    return start_stream(
        fetch_outcomes(responses), warehouse, FETCH_OUTCOMES.name, upsert_batch, every
    )


def stream_latest_bars(
    raw_bars: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest bar for each ticker into ``LATEST_BARS``."""
    precedence = ("dt", *BAR_PRECEDENCE)

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        with storage.scratch_folder(warehouse.spark) as scratch_dir:
            latest_df = dedupe_by_key(
                get_accepted_bars(batch_df, scratch_dir), ["ticker"], precedence
            )
            warehouse.table(LATEST_BARS).upsert(latest_df, newest_by=precedence)

    return start_stream(raw_bars, warehouse, LATEST_BARS.name, upsert_batch, every)


def volume_ratio_table(change: VolumeChange) -> TableSpec:
    """Return the table spec for per-ticker volume ratios. Each pair of periods uses a separate table."""
    period_suffix = "_".join(
        f"{period.start:%Y%m%d}_{period.end:%Y%m%d}" for period in change.periods
    )
    schema = columns(
        ticker=STRING, avg_volume_xy=DOUBLE, avg_volume_zw=DOUBLE, actual_ratio=DOUBLE
    )
    return TableSpec(
        f"volume_ratio_{period_suffix}", schema, key=("ticker",), bucket_by="ticker"
    )


def stream_volume_ratios(
    raw_bars: DataFrame,
    warehouse: Warehouse,
    change: VolumeChange,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the bars in both periods and recompute volume ratios for the tickers in each micro-batch."""
    ratios_table = warehouse.table(volume_ratio_table(change))
    bars_table = warehouse.table(replace(PRICES, name=f"{ratios_table.spec.name}_bars"))

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        with storage.scratch_folder(warehouse.spark) as scratch_dir:
            period_bars_df = within(
                get_accepted_bars(batch_df, scratch_dir), *change.periods
            )
            incoming_df = storage.materialize(
                deduplicate_bars(period_bars_df), scratch_dir
            )
            bars_table.upsert(incoming_df, newest_by=BAR_PRECEDENCE)
            ratios_table.upsert(
                compute_comparisons(bars_table.read_for(incoming_df), change)
            )

    return start_stream(
        raw_bars, warehouse, ratios_table.spec.name, upsert_batch, every
    )


def current_volume_surges(
    warehouse: Warehouse, change: VolumeChange, threshold: float
) -> DataFrame:
    """Return tickers whose current volume ratio meets the threshold. A ticker can drop out after a correction."""
    return (
        warehouse.table(volume_ratio_table(change))
        .read()
        .filter(col("actual_ratio") >= threshold)
    )


def moving_average_table(span: int = 20) -> TableSpec:
    """Return the table spec for moving averages. Each span uses a separate table."""
    schema = columns(ticker=STRING, dt=DATE, close=DOUBLE, **{f"ma_{span}": DOUBLE})
    return TableSpec(
        f"moving_average_{span}",
        schema,
        key=("ticker", "dt"),
        bucket_by="ticker",
        year_of="dt",
    )


def stream_moving_average(
    raw_bars: DataFrame, warehouse: Warehouse, every: str | None = None, span: int = 20
) -> StreamingQuery:
    """Update moving averages incrementally, recomputing each ticker from its earliest bar in the micro-batch."""
    averages_table = warehouse.table(moving_average_table(span))
    bars_table = warehouse.table(
        replace(PRICES, name=f"{averages_table.spec.name}_bars")
    )
    starts_table = warehouse.table(
        replace(HISTORY_STARTS, name=f"{averages_table.spec.name}_starts")
    )

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        with storage.scratch_folder(warehouse.spark) as scratch_dir:
            incoming_df = storage.materialize(
                deduplicate_bars(get_accepted_bars(batch_df, scratch_dir)), scratch_dir
            )
            affected_df = incoming_df.groupBy("ticker").agg(F.min("dt").alias("since"))
            run_concurrently(
                warehouse.spark,
                lambda: bars_table.upsert(incoming_df, newest_by=BAR_PRECEDENCE),
                lambda: starts_table.upsert(
                    affected_df.withColumn("seniority", -year("since")),
                    newest_by=["seniority"],
                ),
            )
            history_df = _get_bars_with_lookback(
                bars_table,
                affected_df.join(starts_table.read_for(affected_df), "ticker"),
                span,
                scratch_dir,
            )
            averages_table.upsert(
                moving_average(history_df, span)
                .join(affected_df, "ticker")
                .filter(col("dt") >= col("since"))
            )

    return start_stream(
        raw_bars, warehouse, averages_table.spec.name, upsert_batch, every
    )


def _get_bars_with_lookback(
    bars_table: ParquetTable, affected_df: DataFrame, span: int, scratch_dir: str
) -> DataFrame:
    """Return each affected ticker's bars from ``since`` onwards, plus at least ``span - 1`` prior bars if available.

    A lookback of ``2 * span`` calendar days is enough unless trading was paused, so older year partitions are read
    only for tickers with too few bars in that range.
    """
    lookback_start = date_sub("since", 2 * span)
    recent_df = bars_table.read_for(affected_df, since=lookback_start)
    with_older_history_df = affected_df.filter(-col("seniority") < year(lookback_start))
    prior_bar_count = count_if(col("dt") < col("since")).alias("earlier")
    prior_counts_df = (
        recent_df.join(with_older_history_df, "ticker")
        .groupBy("ticker")
        .agg(prior_bar_count)
    )
    short_lookback_df = storage.materialize(
        prior_counts_df.filter(col("earlier") < span - 1), scratch_dir
    )
    return recent_df.join(short_lookback_df, "ticker", "left_anti").unionByName(
        bars_table.read_for(short_lookback_df)
    )
