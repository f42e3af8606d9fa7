"""Detect vendor errors in ingested bars and distinguish them from real price moves.

A real move, however large, is confirmed by the other prices in its bar or by the next bar, while an
error is an isolated outlier. Each field is therefore scored by its deviation from its reference values,
in units of the ticker's typical daily range, against thresholds fitted on the stored history.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from marketloom.operators.merge import dedupe_by_key
from marketloom.operators.quality import invalid_bar_conditions
from marketloom.operators.raw_bars import BAR_KEY_COLUMNS, conform_bars
from marketloom.sources import storage

# Stored bars also contain errors, so each threshold is a multiple of a quantile that is robust to them.
NORMAL_QUANTILE = 0.99
PRICE_MARGIN = 6.0
VOLUME_MARGIN = 3.0
# Minimum threshold, in typical daily ranges for prices and as a natural log ratio for volume.
MIN_LIMIT = 4.0
# Weight of the prior, in bars, when shrinking a ticker's typical range toward the market's.
PRIOR_BARS = 20
# Fallback daily log range, used when there is no history to estimate it from.
DEFAULT_RANGE = 0.03
# The latest bar has no next bar to confirm it. Splits and crashes rarely move a price by more than this factor.
LARGEST_UNCONFIRMED_JUMP = 12
REFERENCE_COLUMNS = ("close", "adj_close", "volume")


@dataclass(frozen=True)
class TickModel:
    """Fitted parameters: per-ticker ``usual_range``, the market range, and a threshold per deviation type."""

    ranges: DataFrame
    market_range: float
    limits: dict[str, float]


def fit_tick_model(prices: DataFrame) -> TickModel:
    """Estimate typical daily ranges and deviation thresholds from the stored bars."""
    ranges = (
        prices.filter((col("low") > 0) & (col("high") > col("low")))
        .groupBy("ticker")
        .agg(
            exp(avg(log(_log_deviation("high", "low")))).alias("own"),
            count("*").alias("bars"),
        )
    )
    ranges = storage.materialize(ranges)
    market_range = ranges.agg(percentile_approx("own", 0.5)).first()[0] or DEFAULT_RANGE
    smoothed_range = (col("own") * col("bars") + market_range * PRIOR_BARS) / (
        col("bars") + PRIOR_BARS
    )
    ranges = ranges.select("ticker", smoothed_range.alias("usual_range"))

    quantile_exprs = [
        percentile_approx(value, NORMAL_QUANTILE, 1000).alias(name)
        for name, value in _deviations_by_reason().items()
    ]
    quantiles = (
        _with_neighbours(prices)
        .join(ranges, "ticker")
        .agg(*quantile_exprs)
        .first()
        .asDict()
    )
    margins = dict.fromkeys(quantiles, PRICE_MARGIN) | {"wild_volume": VOLUME_MARGIN}
    limits = {
        name: max(margins[name] * (quantiles[name] or 0), MIN_LIMIT)
        for name in quantiles
    }
    return TickModel(
        ranges,
        market_range,
        limits | {"unconfirmed_close": math.log(LARGEST_UNCONFIRMED_JUMP)},
    )


def flag_ticks(raw_bars: DataFrame, prices: DataFrame, model: TickModel) -> DataFrame:
    """Return anomalous ingested bars that have a valid date, once per file, with ``score`` and ``reason``.

    The score is the bar's largest deviation-to-threshold ratio. If it exceeds 1, that deviation is the
    reason; otherwise the reason is the validity check that the bar failed.
    """
    ingested_bars = conform_bars(raw_bars).filter(col("dt").isNotNull())
    all_bars = ingested_bars.select(
        *BAR_KEY_COLUMNS, "landed_at", *REFERENCE_COLUMNS
    ).unionByName(
        prices.select(*BAR_KEY_COLUMNS, *REFERENCE_COLUMNS), allowMissingColumns=True
    )
    reference_values = (
        _with_neighbours(dedupe_by_key(all_bars, BAR_KEY_COLUMNS, ["landed_at"]))
        .filter(col("landed_at").isNotNull())
        .drop("landed_at", *REFERENCE_COLUMNS)
        .join(model.ranges, "ticker", "left")
        .fillna({"usual_range": model.market_range})
    )
    scores = struct(
        *[
            (value / model.limits[name]).alias(name)
            for name, value in _deviations_by_reason().items()
        ]
    )
    invalid_conditions = invalid_bar_conditions() | {
        "move_without_volume": (col("volume") == 0) & (col("high") > col("low"))
    }
    score = greatest(*model.limits)
    reason_conditions = {
        name: (score > 1) & (col(name) == score) for name in model.limits
    } | invalid_conditions
    reason = coalesce(
        *[when(condition, name) for name, condition in reason_conditions.items()]
    )
    return (
        ingested_bars.join(reference_values, list(BAR_KEY_COLUMNS))
        # The generator stops Spark from inlining the scores into the filter, which produces too much code for the JIT.
        .select(*ingested_bars.columns, inline(array(scores)))
        .filter(reduce(or_, invalid_conditions.values(), score > 1))
        # Spark splits a skewed join partition only if nothing downstream relies on the join's partitioning.
        .hint("rebalance")
        .distinct()
        .select(*ingested_bars.columns, score.alias("score"), reason.alias("reason"))
    )


def detect_bad_ticks(raw_bars: DataFrame, prices: DataFrame) -> DataFrame:
    """Eagerly fit the model on the stored bars and use it to flag anomalous ingested bars."""
    return flag_ticks(raw_bars, prices, fit_tick_model(prices))


def _with_neighbours(bars: DataFrame) -> DataFrame:
    """Add the previous and next positive value of each column in ``REFERENCE_COLUMNS`` to each bar."""
    expr_template = "{look}(if({name} > 0, {name}, null)) IGNORE NULLS OVER (PARTITION BY ticker ORDER BY dt)"
    return bars.withColumns(
        {
            f"{prefix}_{name}": expr(expr_template.format(look=window_func, name=name))
            for name in REFERENCE_COLUMNS
            for prefix, window_func in (("last", "lag"), ("next", "lead"))
        }
    )


def _log_deviation(value_expr: str, *reference_exprs: str) -> Column:
    """Return the log ratio by which a value falls outside its references' range, ignoring non-positive values."""
    value, *references = [
        when(column > 0, column) for column in map(expr, (value_expr, *reference_exprs))
    ]
    ratio_above = try_divide(value, reduce(greatest, references))
    ratio_below = try_divide(reduce(least, references), value)
    return log(greatest(ratio_above, ratio_below, lit(1.0)))


def _deviations_by_reason() -> dict[str, Column]:
    usual_range = col("usual_range")
    has_both_neighbours = col("last_close").isNotNull() & col("next_close").isNotNull()
    # An older delivery reflects fewer splits and dividends than its neighbours' latest, so its factor is closer to 1.
    adj_factors = [
        f"try_divide({prefix}adj_close, {prefix}close)"
        for prefix in ("", "last_", "next_")
    ]
    adj_close_deviation = least(
        _log_deviation(*adj_factors, "1d"),
        _log_deviation("adj_close", "last_adj_close", "next_adj_close"),
    )
    unconfirmed_jump = _log_deviation("close", "last_close", "last_adj_close")
    return {
        "wild_open": _log_deviation("open", "close", "last_close") / usual_range,
        "wild_high": _log_deviation("high", "open", "close") / usual_range,
        "wild_low": _log_deviation("low", "open", "close") / usual_range,
        # A split or crash is a persistent level shift, so one of the adjacent bars confirms the close.
        "wild_close": when(
            has_both_neighbours,
            _log_deviation("close", "last_close", "next_close") / usual_range,
        ),
        "unconfirmed_close": when(col("next_close").isNull(), unconfirmed_jump),
        "wild_adj_close": adj_close_deviation / usual_range,
        "wild_volume": _log_deviation("volume", "last_volume", "next_volume"),
    }
