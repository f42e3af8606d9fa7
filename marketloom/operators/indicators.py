"""Per-ticker technical indicators. Windows are measured in bars, not calendar days, and never look ahead."""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    datediff,
    floor,
    lag,
    lit,
    pmod,
    row_number,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    when,
)

from marketloom.functions.measures import ratio_to_positive, simple_return
from marketloom.operators.ranking import with_rank

# Maximum base-10 exponent of an EMA weight; doubles overflow at about 1e308.
MAX_WEIGHT_EXPONENT = 100


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("dt")


def trailing_window(bars: int) -> WindowSpec:
    """Return a window over the last ``bars`` bars, including the current one."""
    if bars < 1:
        raise ValueError(f"A span needs at least one bar, not {bars}.")
    return ticker_window().rowsBetween(1 - bars, 0)


def preceding_window(bars: int | None = None) -> WindowSpec:
    """Return a window over the previous ``bars`` bars (unbounded if ``None``), excluding the current one."""
    return ticker_window().rowsBetween(
        Window.unboundedPreceding if bars is None else -bars, -1
    )


def expanding_window() -> WindowSpec:
    """Return a window over all bars up to and including the current one."""
    return ticker_window().rowsBetween(Window.unboundedPreceding, 0)


def lag_bars(column: Column | str, bars: int = 1) -> Column:
    """Lag ``column`` by ``bars`` bars within each ticker."""
    return lag(column, bars).over(ticker_window())


def daily_returns(prices: DataFrame) -> DataFrame:
    """Compute ``daily_return`` between each ticker's consecutive bars, skipping any without a positive adjusted close."""
    daily_return = simple_return(lag_bars("adj_close"), col("adj_close"))
    valid_df = prices.filter(col("adj_close") > 0)
    return valid_df.select("ticker", "dt", daily_return.alias("daily_return")).filter(
        col("daily_return").isNotNull()
    )


def moving_average(prices: DataFrame, bars: int = 20) -> DataFrame:
    """Compute ``ma_<bars>``, the simple moving average of the close over ``bars`` bars, allowing partial windows."""
    return prices.select(
        "ticker",
        "dt",
        "close",
        avg("close").over(trailing_window(bars)).alias(f"ma_{bars}"),
    )


def moving_average_crossings(
    prices: DataFrame, bars: int = 20, tolerance: float = 1e-6
) -> DataFrame:
    """Return bars where the close crosses its full-window moving average, with the new ``side``.

    Closes within ``tolerance`` of the average are ignored, so flat prices produce no crossovers.
    """
    deviation = when(
        row_number().over(ticker_window()) >= bars, col("close") - col(f"ma_{bars}")
    )
    return (
        moving_average(prices, bars)
        .withColumn("lead", deviation)
        .withColumn(
            "side",
            when(col("lead") > tolerance, "above").when(
                col("lead") < -tolerance, "below"
            ),
        )
        .filter(col("side").isNotNull())
        .withColumn("prior_side", lag_bars("side"))
        .filter(col("side") != col("prior_side"))
        .drop("lead", "prior_side")
    )


def exponential_moving_average(prices: DataFrame, span: int = 20) -> DataFrame:
    """Compute ``ema_<span>`` over the full history, seeded with the first close and forward-filled on null closes.

    The recurrence unrolls to a running sum of closes weighted by ``decay ** -step``, which a window function
    computes without leaving the JVM. To avoid overflow, the weights reset in each block (typically a few
    thousand closes), and the EMA at the end of a block is carried into the next.
    """
    if span < 2:
        raise ValueError(
            f"An exponential average needs a span of at least 2, not {span}."
        )
    decay = (span - 1) / (span + 1)
    block_size = int(MAX_WEIGHT_EXPONENT / -math.log10(decay))
    index, step = col("index"), col("step")

    weight = when(index == 0, 1.0).otherwise(2 / (span + 1)) * F.pow(decay, -step)
    block_window = (
        Window.partitionBy("ticker", "block")
        .orderBy("dt")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_contribution = F.sum(weight * col("close")).over(block_window) * F.pow(
        decay, step
    )

    is_block_end = (step == block_size - 1) & col("close").isNotNull()
    prior_blocks_window = (
        Window.partitionBy("ticker")
        .orderBy("block")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    block_end_values = collect_list(when(is_block_end, col("from_block"))).over(
        prior_blocks_window
    )
    prior_block_ema = aggregate(
        "block_ends", lit(0.0), lambda acc, value: acc * decay**block_size + value
    )
    ema = col("from_block") + prior_block_ema * F.pow(decay, step + 1)
    return (
        prices.select(
            "ticker",
            "dt",
            "close",
            (count("close").over(expanding_window()) - 1).alias("index"),
        )
        .withColumns(
            {"block": floor(index / block_size), "step": pmod(index, lit(block_size))}
        )
        .withColumn("from_block", block_contribution)
        .withColumn("block_ends", block_end_values)
        .select("ticker", "dt", "close", ema.alias(f"ema_{span}"))
    )


def daily_features(prices: DataFrame, bars: int = 20) -> DataFrame:
    """Compute research features for every bar with a positive adjusted close.

    Includes returns over 1 and ``bars`` bars, rolling volatility of the 1-bar return, volume relative to the
    preceding bars' average, drawdown from the running peak, and the daily cross-sectional rank of the longer return.
    """
    price = col("adj_close")
    momentum = f"return_{bars}"
    returns = prices.filter(price > 0).withColumns(
        {
            "return_1": simple_return(lag_bars(price), price),
            momentum: simple_return(lag_bars(price, bars), price),
        }
    )
    volatility = when(
        col(momentum).isNotNull(), stddev_samp("return_1").over(trailing_window(bars))
    )
    features = returns.select(
        "ticker",
        "dt",
        "return_1",
        momentum,
        volatility.alias(f"volatility_{bars}"),
        ratio_to_positive(
            col("volume"), avg("volume").over(preceding_window(bars))
        ).alias("relative_volume"),
        simple_return(F.max(price).over(expanding_window()), price).alias("drawdown"),
    )
    return with_rank(features, ["dt"], momentum, "momentum_rank")


def split_events(prices: DataFrame, min_ratio: float = 1.25) -> DataFrame:
    """Detect splits and reverse splits as bars where the adjustment factor changes at least ``min_ratio``-fold.

    ``close_change`` is the spurious return that a screen on unadjusted closes would report.
    """
    close = col("close")
    split_ratio = col("split_ratio")
    adjustment_factor = try_divide(close, col("adj_close"))
    return (
        prices.filter((close > 0) & (col("adj_close") > 0))
        .select(
            "ticker",
            "dt",
            lag_bars("dt").alias("prior_dt"),
            try_divide(lag_bars(adjustment_factor), adjustment_factor).alias(
                "split_ratio"
            ),
            simple_return(lag_bars(close), close).alias("close_change"),
        )
        .filter((split_ratio >= min_ratio) | (split_ratio <= 1 / min_ratio))
    )


def weekly_volume_surges(prices: DataFrame, threshold: float) -> DataFrame:
    """Return calendar weeks in which a ticker's mean volume is at least ``threshold`` times the previous week's."""
    weekly_volume = prices.groupBy(
        "ticker", trunc("dt", "week").alias("week_start")
    ).agg(avg("volume").alias("avg_volume"), count("*").alias("days"))
    prior = lag(struct("week_start", "avg_volume", "days")).over(
        Window.partitionBy("ticker").orderBy("week_start")
    )
    return (
        weekly_volume.withColumn("prior", prior)
        .filter(datediff("week_start", "prior.week_start") == 7)
        .select(
            "ticker",
            "week_start",
            "avg_volume",
            col("prior.avg_volume").alias("prior_avg_volume"),
            ratio_to_positive(col("avg_volume"), col("prior.avg_volume")).alias(
                "actual_ratio"
            ),
            "days",
            col("prior.days").alias("prior_days"),
        )
        .filter(col("actual_ratio") >= threshold)
    )
