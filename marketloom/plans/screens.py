"""Price and volume screens, and the queries derived from them."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators import backtest, indicators, market, screens
from marketloom.operators.profiles import get_latest_names_and_market_caps
from marketloom.operators.screens import Band, PriceMove, VolumeChange
from marketloom.plans import sql_parts as sql
from marketloom.plans.companies import WRITE_PROFILES_SQL
from marketloom.plans.standard import (
    BANDS,
    JUMP_BAND,
    MONTH_OVER_MONTH,
    TWO_WEEK_MOVE,
    WEEK_OVER_MONTH_START,
    WEEK_OVER_WEEK,
)
from marketloom.sources import exports, storage
from marketloom.sources.catalog import PROFILE_RESPONSES
from marketloom.sources.warehouse import Warehouse


def _two_week_moves_sql(price_col: str) -> str:
    return f"""(
        SELECT ticker, earlier.dt AS start_date, earlier.{price_col} AS start_price, later.dt AS end_date,
               later.{price_col} AS end_price, end_price - start_price AS price_change,
               price_change / nullif(start_price, 0) AS pct_change
        FROM fact_price_daily earlier JOIN fact_price_daily later USING (ticker)
        WHERE earlier.dt = '2025-11-04' AND later.dt = '2025-11-17'
    )"""


_TWO_WEEK_MOVES = _two_week_moves_sql("close")


def price_change_screen(
    spark: SparkSession,
    folder: str,
    move: PriceMove = TWO_WEEK_MOVE,
    band: Band = BANDS["broad"],
    export_to: str | None = None,
) -> DataFrame:
    """Select tickers whose close-to-close return between two dates is within ``band``, highest first."""
    return exports.export_if_requested(
        screens.price_change_screen(Warehouse(spark, folder).prices(), move, band),
        export_to,
    )


PRICE_CHANGE_SCREEN_SQL = f"""
    SELECT * FROM {_TWO_WEEK_MOVES} WHERE pct_change BETWEEN -0.05 AND 0.30 ORDER BY pct_change DESC, ticker
"""


def adjusted_price_screen(
    spark: SparkSession,
    folder: str,
    move: PriceMove = TWO_WEEK_MOVE,
    band: Band = BANDS["broad"],
) -> DataFrame:
    """Run the price screen on adjusted closes so splits and dividends are not treated as price moves."""
    return price_change_screen(spark, folder, replace(move, adjusted=True), band)


ADJUSTED_PRICE_SCREEN_SQL = f"""
    SELECT * FROM {_two_week_moves_sql("adj_close")}
    WHERE pct_change BETWEEN -0.05 AND 0.30 ORDER BY pct_change DESC, ticker
"""


def volume_surge_screen(
    spark: SparkSession,
    folder: str,
    change: VolumeChange = MONTH_OVER_MONTH,
    threshold: float = 2.0,
    export_to: str | None = None,
) -> DataFrame:
    """Select tickers whose ratio of recent to baseline mean volume is at least ``threshold``, highest first."""
    prices = Warehouse(spark, folder).prices()
    return exports.export_if_requested(
        screens.volume_surge_screen(prices, change, threshold), export_to
    )


VOLUME_SURGE_SCREEN_SQL = f"""
    SELECT * FROM {sql.volume_ratios("fact_price_daily", ("2025-11-10", "2025-11-17"), ("2025-10-10", "2025-10-17"))}
    WHERE actual_ratio >= 2 ORDER BY actual_ratio DESC, ticker
"""


def read_result_csv(
    spark: SparkSession,
    folder: str,
    move: PriceMove = TWO_WEEK_MOVE,
    band: Band = BANDS["gainers"],
) -> DataFrame:
    """Export the price screen results to CSV and read them back."""
    path = storage.new_folder_path(spark)
    screen_df = price_change_screen(spark, folder, move, band, export_to=path)
    return exports.read_result_csv(spark, path, screen_df.schema)


STRONG_GAINS_SQL = (
    f"SELECT * FROM {_TWO_WEEK_MOVES} WHERE pct_change BETWEEN 0.10 AND 0.50"
)


def price_screen_stats(
    spark: SparkSession,
    folder: str,
    move: PriceMove = TWO_WEEK_MOVE,
    band: Band = BANDS["broad"],
) -> DataFrame:
    """Return one row of summary statistics for the price screen."""
    return screens.price_screen_stats(Warehouse(spark, folder).prices(), move, band)


PRICE_SCREEN_STATS_SQL = f"""
    SELECT count(*) AS num_tickers, avg(pct_change) AS avg_pct_change, median(pct_change) AS median_pct_change,
           first(ticker ORDER BY pct_change DESC, ticker) AS best_ticker, max(pct_change) AS best_pct_change,
           last(ticker ORDER BY pct_change DESC, ticker) AS worst_ticker, min(pct_change) AS worst_pct_change
    FROM ({PRICE_CHANGE_SCREEN_SQL})
"""


def volume_screen_stats(
    spark: SparkSession,
    folder: str,
    change: VolumeChange = WEEK_OVER_WEEK,
    threshold: float = 3.0,
) -> DataFrame:
    """Return one row of summary statistics for the volume screen, week over week by default."""
    return screens.volume_screen_stats(
        Warehouse(spark, folder).prices(), change, threshold
    )


VOLUME_SCREEN_STATS_SQL = f"""
    SELECT count(*) AS num_tickers, avg(actual_ratio) AS avg_ratio, median(actual_ratio) AS median_ratio,
           max(actual_ratio) AS max_ratio, first(ticker ORDER BY actual_ratio DESC, ticker) AS top_ticker
    FROM {sql.volume_ratios("fact_price_daily", ("2025-11-11", "2025-11-17"), ("2025-11-04", "2025-11-10"))}
    WHERE actual_ratio >= 3
"""


def top_movers(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` tickers from each of the three standard price screens and the volume screen."""
    return screens.top_movers(
        Warehouse(spark, folder).prices(),
        TWO_WEEK_MOVE,
        BANDS,
        MONTH_OVER_MONTH,
        2.0,
        count,
    )


TOP_MOVERS_SQL = f"""
    SELECT screen, row_number() OVER (PARTITION BY screen ORDER BY metric DESC, ticker)::INT AS rank, ticker, metric
    FROM (
        SELECT 'broad' AS screen, ticker, pct_change AS metric FROM ({PRICE_CHANGE_SCREEN_SQL})
        UNION ALL SELECT 'gainers', ticker, pct_change FROM ({STRONG_GAINS_SQL})
        UNION ALL SELECT 'losers', ticker, pct_change FROM {_TWO_WEEK_MOVES} WHERE pct_change BETWEEN -0.20 AND -0.05
        UNION ALL SELECT 'volume', ticker, actual_ratio FROM ({VOLUME_SURGE_SCREEN_SQL})
    ) QUALIFY rank <= 10
"""


def breakout_screen(
    spark: SparkSession,
    folder: str,
    band: Band = BANDS["gainers"],
    threshold: float = 1.5,
) -> DataFrame:
    """Select tickers with strong gains on rising volume, enriched with company name and market cap."""
    warehouse = Warehouse(spark, folder)
    profiles = get_latest_names_and_market_caps(warehouse.read(PROFILE_RESPONSES))
    return screens.breakout_screen(
        warehouse.prices(),
        profiles,
        TWO_WEEK_MOVE,
        band,
        WEEK_OVER_MONTH_START,
        threshold,
    )


BREAKOUT_SCREEN_SQL = f"""
    SELECT ticker, pct_change, actual_ratio, name, market_cap
    FROM {sql.volume_ratios("fact_price_daily", ("2025-11-11", "2025-11-17"), ("2025-11-01", "2025-11-10"))}
    JOIN ({STRONG_GAINS_SQL}) USING (ticker)
    LEFT JOIN ({WRITE_PROFILES_SQL}) USING (ticker)
    WHERE actual_ratio >= 1.5
"""


def daily_jump_history(
    spark: SparkSession, folder: str, band: Band = JUMP_BAND
) -> DataFrame:
    """Find all returns between consecutive trading days that fall within ``band``, over the full history."""
    return market.daily_jump_history(Warehouse(spark, folder).prices(), band)


DAILY_JUMP_HISTORY_SQL = """
    WITH steps AS (
        SELECT lag(dt) OVER (ORDER BY dt) AS start_date, dt AS end_date FROM (SELECT DISTINCT dt FROM fact_price_daily)
    )
    SELECT later.ticker, start_date, earlier.close AS start_price, end_date, later.close AS end_price,
           (end_price - start_price) / nullif(start_price, 0) AS pct_change
    FROM steps
    JOIN fact_price_daily later ON later.dt = end_date
    JOIN fact_price_daily earlier ON earlier.dt = start_date AND earlier.ticker = later.ticker
    WHERE pct_change BETWEEN 0.2 AND 0.3
"""


def weekly_volume_surges(
    spark: SparkSession, folder: str, threshold: float = 3.0
) -> DataFrame:
    """Run the week-over-week volume screen for every week in the price history."""
    return indicators.weekly_volume_surges(Warehouse(spark, folder).prices(), threshold)


WEEKLY_VOLUME_SURGES_SQL = """
    WITH weeks AS (
        SELECT ticker, date_trunc('week', dt)::DATE AS week_start, avg(volume) AS mean, count(*) AS days
        FROM fact_price_daily GROUP BY 1, 2
    )
    SELECT later.ticker, later.week_start, later.mean AS avg_volume, earlier.mean AS prior_avg_volume,
           later.mean / earlier.mean AS actual_ratio, later.days, earlier.days AS prior_days
    FROM weeks later JOIN weeks earlier ON earlier.ticker = later.ticker AND earlier.week_start = later.week_start - 7
    WHERE earlier.mean > 0 AND actual_ratio >= 3
"""


def screen_forward_returns(
    spark: SparkSession, folder: str, threshold: float = 3.0
) -> DataFrame:
    """Backtest the gainer, loser and volume screens over the full history, comparing forward returns to the market."""
    bands = {name: BANDS[name] for name in ("gainers", "losers")}
    return backtest.screen_forward_returns(
        Warehouse(spark, folder).prices(), bands, threshold
    )


SCREEN_FORWARD_RETURNS_SQL = """
    WITH bars AS (
        SELECT ticker, dt, adj_close, row_number() OVER history AS place,
               (adj_close - lag(adj_close, 9) OVER history) / lag(adj_close, 9) OVER history AS change,
               avg(volume) OVER (history ROWS 4 PRECEDING) AS recent,
               avg(volume) OVER (history ROWS BETWEEN 9 PRECEDING AND 5 PRECEDING) AS baseline
        FROM fact_price_daily WHERE adj_close > 0 WINDOW history AS (PARTITION BY ticker ORDER BY dt)
    ), outcomes AS (
        SELECT bars.*, later.adj_close / bars.adj_close - 1 AS gain,
               avg(later.adj_close / bars.adj_close - 1) OVER (PARTITION BY bars.dt, horizon) AS market
        FROM (SELECT *, unnest([5, 20, 60]) AS horizon FROM bars) bars
        JOIN bars later ON later.ticker = bars.ticker AND later.place = bars.place + horizon
    ), signals AS (
        SELECT 'gainers' AS screen, * FROM outcomes WHERE change BETWEEN 0.10 AND 0.50
        UNION ALL SELECT 'losers', * FROM outcomes WHERE change BETWEEN -0.20 AND -0.05
        UNION ALL SELECT 'volume', * FROM outcomes WHERE place > 9 AND baseline > 0 AND recent / baseline >= 3
    )
    SELECT screen, horizon, year(dt)::INT AS year, count(*) AS num_signals, avg(gain) AS avg_return,
           avg((gain > 0)::INT) AS win_rate, avg(market) AS market_return
    FROM signals GROUP BY ALL
"""
