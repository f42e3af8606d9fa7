"""Exact top-N most correlated industry peers for each ticker.

An exact result must evaluate every pair of peers, but need not materialize the pairs as rows. Each
industry is split into blocks of tickers, and each pair of blocks forms a tile whose correlations take a
few matrix products. A tile emits only each ticker's local top N, which together contain the global top N.
A task therefore holds two blocks regardless of industry size, and large industries span many tasks.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    unix_date,
    xxhash64,
)

from marketloom.functions.measures import varies
from marketloom.operators.companies import ticker_industries
from marketloom.operators.indicators import daily_returns

# Pickle this module's functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Correlations equal to this many decimals are ties, so ranks don't depend on floating-point summation order.
TIE_DECIMALS = 12
# Below this fraction of the sum of squares, catastrophic cancellation makes a one-pass variance unreliable.
CANCELLATION_LIMIT = 1e-4
DAYS_PER_PRODUCT = 256


def peer_correlations(
    prices: DataFrame,
    entities: DataFrame,
    top_n: int = 5,
    min_days: int = 60,
    block_size: int = 1000,
) -> DataFrame:
    """Return each ticker's ``top_n`` peers by return correlation, requiring at least ``min_days`` common days."""
    return_series = (
        daily_returns(prices)
        .groupBy("ticker")
        .agg(
            collect_list(struct(unix_date("dt").alias("day"), "daily_return")).alias(
                "series"
            ),
            varies("daily_return").alias("varies"),
        )
        .where(col("varies") & (size("series") >= min_days))
        .select(
            "ticker",
            col("series.day").alias("days"),
            col("series.daily_return").alias("returns"),
        )
    )
    industries = ticker_industries(entities)
    block_counts = industries.groupBy("industry").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    tiles = (
        return_series.join(industries.join(block_counts, "industry"), "ticker")
        .withColumn("block", pmod(xxhash64("ticker"), "blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .groupBy("industry", "low_block", "high_block")
    )
    candidates = tiles.applyInPandas(
        lambda tile: _top_peers_in_tile(tile, top_n, min_days),
        "ticker string, peer string, common_days bigint, correlation double",
    )
    rank_window = Window.partitionBy("ticker").orderBy(
        F.round("correlation", TIE_DECIMALS).desc(), "peer"
    )
    return candidates.select(
        "ticker",
        row_number().over(rank_window).alias("rank"),
        "peer",
        "common_days",
        "correlation",
    ).where(col("rank") <= top_n)


def _top_peers_in_tile(tile: pd.DataFrame, top_n: int, min_days: int) -> pd.DataFrame:
    """For each ticker in either block, return its most correlated peers in the other block."""
    tile = tile.sort_values("ticker")
    calendar = np.unique(np.concatenate(tile["days"].to_list()))
    low_block = tile[tile["block"] == tile["low_block"]]
    high_block = tile[tile["block"] == tile["high_block"]]
    common_days, correlation = _correlate(
        _to_returns_matrix(low_block, calendar),
        _to_returns_matrix(high_block, calendar),
        min_days,
    )
    low_tickers = low_block["ticker"].to_numpy()
    high_tickers = high_block["ticker"].to_numpy()
    if tile["low_block"].iloc[0] == tile["high_block"].iloc[0]:
        np.fill_diagonal(correlation, np.nan)
        return _select_top_peers(
            low_tickers, high_tickers, common_days, correlation, top_n
        )
    low_to_high = _select_top_peers(
        low_tickers, high_tickers, common_days, correlation, top_n
    )
    high_to_low = _select_top_peers(
        high_tickers, low_tickers, common_days.T, correlation.T, top_n
    )
    return pd.concat([low_to_high, high_to_low])


def _to_returns_matrix(block: pd.DataFrame, calendar: np.ndarray) -> np.ndarray:
    """Build a ticker-by-day matrix of returns, with NaN for missing values."""
    matrix = np.full((len(block), len(calendar)), np.nan)
    for row, days, returns in zip(matrix, block["days"], block["returns"]):
        row[np.searchsorted(calendar, days)] = returns
    return matrix


def _pairwise_sums(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the count and the sums of x, y, x^2, y^2 and xy for each pair of rows over their common days.

    Most histories are short, so the products run in one-year chunks over only the rows with data in that chunk.
    """
    sums = np.zeros((6, len(left), len(right)))
    for start in range(0, left.shape[1], DAYS_PER_PRODUCT):
        x = left[:, start : start + DAYS_PER_PRODUCT]
        y = right[:, start : start + DAYS_PER_PRODUCT]
        row_mask = np.isfinite(x).any(axis=1)
        column_mask = np.isfinite(y).any(axis=1)
        x, y = x[row_mask], y[column_mask].T
        has_x = np.isfinite(x).astype(float)
        has_y = np.isfinite(y).astype(float)
        x = np.where(has_x, x, 0)
        y = np.where(has_y, y, 0)
        operands = [
            (has_x, has_y),
            (x, has_y),
            (has_x, y),
            (x * x, has_y),
            (has_x, y * y),
            (x, y),
        ]
        for total, (lhs, rhs) in zip(sums, operands):
            total[np.ix_(row_mask, column_mask)] += lhs @ rhs
    return sums


def _centre_on_median(returns: np.ndarray) -> np.ndarray:
    """Subtract each row's median to limit cancellation in the sums of squares. Correlations are unaffected."""
    return returns - np.nanmedian(returns, axis=1, keepdims=True)


def _correlate(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the common day count for each pair of rows and their correlation over those days, or NaN."""
    common_days, sum_x, sum_y, sum_xx, sum_yy, sum_xy = _pairwise_sums(
        _centre_on_median(left), _centre_on_median(right)
    )
    is_eligible = (common_days >= min_days) & (sum_xx > 0) & (sum_yy > 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        centred_xx = sum_xx - sum_x**2 / common_days
        centred_yy = sum_yy - sum_y**2 / common_days
        correlation = np.where(
            is_eligible,
            (sum_xy - sum_x * sum_y / common_days) / np.sqrt(centred_xx * centred_yy),
            np.nan,
        )
    is_unstable = (centred_xx < CANCELLATION_LIMIT * sum_xx) | (
        centred_yy < CANCELLATION_LIMIT * sum_yy
    )
    for row, column in np.argwhere(is_eligible & is_unstable):
        correlation[row, column] = _correlate_pair(left[row], right[column])
    return common_days.astype(np.int64), np.clip(correlation, -1, 1)


def _correlate_pair(x: np.ndarray, y: np.ndarray) -> float:
    """Return the two-pass correlation of one pair, or NaN if either series is constant."""
    common_mask = np.isfinite(x) & np.isfinite(y)
    x, y = x[common_mask], y[common_mask]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) > 0 and np.ptp(y) > 0 else np.nan


def _select_top_peers(
    tickers: np.ndarray,
    peers: np.ndarray,
    common_days: np.ndarray,
    correlation: np.ndarray,
    top_n: int,
) -> pd.DataFrame:
    """Select each ticker's ``top_n`` peers. Peers are sorted by name, so the stable sort breaks ties by name."""
    top_indices = np.argsort(-correlation.round(TIE_DECIMALS), axis=1, kind="stable")[
        :, :top_n
    ]
    rows = np.indices(top_indices.shape)[0].ravel()
    columns = top_indices.ravel()
    top_peers = {
        "ticker": tickers[rows],
        "peer": peers[columns],
        "common_days": common_days[rows, columns],
        "correlation": correlation[rows, columns],
    }
    return pd.DataFrame(top_peers).dropna(subset="correlation")
