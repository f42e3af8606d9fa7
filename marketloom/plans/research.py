"""Technical indicators and market statistics over the full price history."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators import correlations, indicators, market
from marketloom.plans import sql_parts as sql
from marketloom.sources.catalog import ENTITIES
from marketloom.sources.warehouse import Warehouse


def moving_average(spark: SparkSession, folder: str, bars: int = 20) -> DataFrame:
    """Compute the moving average of the closing price per ticker and day."""
    return indicators.moving_average(Warehouse(spark, folder).prices(), bars)


MOVING_AVERAGE_SQL = sql.moving_averages("fact_price_daily")


def moving_average_crossings(
    spark: SparkSession, folder: str, bars: int = 20
) -> DataFrame:
    """Find the days on which a ticker's closing price crosses its moving average."""
    return indicators.moving_average_crossings(Warehouse(spark, folder).prices(), bars)


MOVING_AVERAGE_CROSSINGS_SQL = f"""
    SELECT * FROM (
        SELECT *, CASE WHEN close - ma_20 > 1e-6 THEN 'above' WHEN ma_20 - close > 1e-6 THEN 'below' END AS side
        FROM ({MOVING_AVERAGE_SQL}) QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY dt) >= 20
    )
    QUALIFY side <> lag(side IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY dt)
"""


def exponential_moving_average(
    spark: SparkSession, folder: str, span: int = 20
) -> DataFrame:
    """Compute the exponential moving average of the closing price per ticker and day."""
    return indicators.exponential_moving_average(
        Warehouse(spark, folder).prices(), span
    )


EXPONENTIAL_MOVING_AVERAGE_SQL = """
    SELECT ticker, dt, close,
           CASE WHEN len(closes) > 0 THEN list_reduce(closes, lambda ema, x: 2 / 21 * x + 19 / 21 * ema) END AS ema_20
    FROM (
        SELECT *, list(close) FILTER (close IS NOT NULL) OVER (PARTITION BY ticker ORDER BY dt) AS closes
        FROM fact_price_daily
    )
"""


def daily_features(spark: SparkSession, folder: str, bars: int = 20) -> DataFrame:
    """Compute returns, volatility, relative volume, drawdown and momentum rank per ticker and day."""
    return indicators.daily_features(Warehouse(spark, folder).prices(), bars)


DAILY_FEATURES_SQL = """
    SELECT ticker, dt, return_1, return_20,
           if(count(return_1) OVER recent = 20, stddev_samp(return_1) OVER recent, NULL) AS volatility_20,
           if(avg(volume) OVER earlier > 0, volume / avg(volume) OVER earlier, NULL) AS relative_volume,
           adj_close / max(adj_close) OVER (PARTITION BY ticker ORDER BY dt) - 1 AS drawdown,
           if(return_20 IS NULL, NULL, rank() OVER same_day) AS momentum_rank
    FROM (
        SELECT *, adj_close / lag(adj_close) OVER w - 1 AS return_1,
               adj_close / lag(adj_close, 20) OVER w - 1 AS return_20
        FROM fact_price_daily WHERE adj_close > 0 WINDOW w AS (PARTITION BY ticker ORDER BY dt)
    )
    WINDOW recent AS (PARTITION BY ticker ORDER BY dt ROWS 19 PRECEDING),
           earlier AS (PARTITION BY ticker ORDER BY dt ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING),
           same_day AS (PARTITION BY dt ORDER BY return_20 DESC NULLS LAST)
"""


def split_events(spark: SparkSession, folder: str) -> DataFrame:
    """Detect stock splits from jumps in the adjustment factor."""
    return indicators.split_events(Warehouse(spark, folder).prices())


SPLIT_EVENTS_SQL = """
    SELECT ticker, dt, lag(dt) OVER w AS prior_dt, lag(close / adj_close) OVER w / (close / adj_close) AS split_ratio,
           close / lag(close) OVER w - 1 AS close_change
    FROM fact_price_daily WHERE close > 0 AND adj_close > 0
    WINDOW w AS (PARTITION BY ticker ORDER BY dt)
    QUALIFY split_ratio >= 1.25 OR split_ratio <= 0.8
"""


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of missing trading days in each ticker's history. Screens skip the ticker during these gaps."""
    return market.find_coverage_gaps(Warehouse(spark, folder).prices())


COVERAGE_GAPS_SQL = """
    SELECT ticker, min(dt) AS gap_start, max(dt) AS gap_end, count(*) AS missing_days
    FROM (SELECT ticker, lag(dt) OVER (PARTITION BY ticker ORDER BY dt) AS stopped, dt AS resumed FROM fact_price_daily)
    JOIN (SELECT DISTINCT dt FROM fact_price_daily) ON dt > stopped AND dt < resumed
    GROUP BY ticker, stopped
"""


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily market breadth: advancer and decliner counts, and mean and median return."""
    return market.market_breadth(Warehouse(spark, folder).prices())


MARKET_BREADTH_SQL = f"""
    SELECT dt, count(*) AS num_tickers, count(*) FILTER (r > 0) AS advancers, count(*) FILTER (r < 0) AS decliners,
           count(*) FILTER (r = 0) AS unchanged, avg(r) AS avg_return, median(r) AS median_return
    FROM {sql.DAILY_RETURNS} GROUP BY dt
"""


def market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each ticker's alpha and beta against the equal-weighted market return."""
    return market.market_beta(Warehouse(spark, folder).prices())


MARKET_BETA_SQL = f"""
    SELECT ticker, count(*) AS num_returns, regr_intercept(r, m) AS alpha, regr_slope(r, m) AS beta,
           if(min(r) < max(r), regr_r2(r, m), NULL) AS r_squared
    FROM (SELECT *, avg(r) OVER (PARTITION BY dt) AS m FROM {sql.DAILY_RETURNS})
    GROUP BY ticker HAVING num_returns >= 60 AND min(m) < max(m)
"""


def industry_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily equal-weighted return and compounded index for each industry."""
    warehouse = Warehouse(spark, folder)
    return market.industry_returns(warehouse.prices(), warehouse.read(ENTITIES))


_LABELLED_RETURNS = f"(FROM {sql.DAILY_RETURNS} JOIN {sql.TICKER_COMPANIES} USING (ticker) WHERE industry IS NOT NULL)"
INDUSTRY_RETURNS_SQL = f"""
    SELECT industry, dt, count(*) AS num_tickers, avg(r) AS avg_return,
           100 * product(1 + avg(r)) OVER (PARTITION BY industry ORDER BY dt) AS index_level
    FROM {_LABELLED_RETURNS} GROUP BY industry, dt
"""


def peer_correlations(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Return each ticker's top ``count`` industry peers by daily return correlation."""
    warehouse = Warehouse(spark, folder)
    return correlations.peer_correlations(
        warehouse.prices(), warehouse.read(ENTITIES), count
    )


PEER_CORRELATIONS_SQL = f"""
    WITH labelled AS {_LABELLED_RETURNS}
    SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 12) DESC, peer)::INT AS rank,
           peer, common_days, correlation
    FROM (
        SELECT a.ticker, b.ticker AS peer, count(*) AS common_days, corr(a.r, b.r) AS correlation
        FROM labelled a JOIN labelled b USING (industry, dt) WHERE a.ticker <> b.ticker
        GROUP BY 1, 2 HAVING common_days >= 60 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
    ) QUALIFY rank <= 5
"""


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of daily returns per month, to help choose screen bands."""
    return market.approx_return_quantiles(Warehouse(spark, folder).prices())


def approx_liquidity_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Assign tickers to ten liquidity tiers per month so screens can exclude thinly traded ones."""
    return market.approx_liquidity_tiers(Warehouse(spark, folder).prices())


MONTHLY_DOLLAR_VOLUME_SQL = """
    SELECT ticker, date_trunc('month', dt)::DATE AS month_start, avg(close * volume) AS dollar_volume
    FROM fact_price_daily WHERE close > 0 AND volume >= 0 GROUP BY 1, 2
"""
