"""Plans for training and applying ML models on the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.dates import Day
from marketloom.models import bad_ticks, clustering, industry, volume
from marketloom.plans import sql_parts as sql
from marketloom.plans.standard import MODEL_CUTOFF
from marketloom.sources.catalog import ENTITIES, RAW_BARS
from marketloom.sources.warehouse import Warehouse


def cluster_tickers(spark: SparkSession, folder: str, clusters: int = 4) -> DataFrame:
    """Cluster tickers by volatility, price and volume to form peer groups for screening."""
    return clustering.cluster_tickers(Warehouse(spark, folder).prices(), clusters)


TICKER_FEATURES_SQL = f"""
    SELECT ticker, stddev_samp(r) AS volatility, avg(adj_close) AS avg_price, avg(volume) AS avg_volume
    FROM fact_price_daily LEFT JOIN {sql.DAILY_RETURNS} USING (ticker, dt) WHERE adj_close > 0
    GROUP BY ticker HAVING count(r) >= 20 AND volatility > 0 AND avg_volume > 0
"""


def forecast_volume(
    spark: SparkSession, folder: str, cutoff: Day = MODEL_CUTOFF
) -> DataFrame:
    """Forecast next-bar volume from ``cutoff`` onward, as a baseline for detecting unusual trading."""
    return volume.forecast_volume(Warehouse(spark, folder).prices(), cutoff)


_HELD_OUT_BARS = """
    FROM fact_price_daily WHERE volume > 0
    WINDOW earlier AS (PARTITION BY ticker ORDER BY dt ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 20 AND dt >= '2025-10-01'
"""
HELD_OUT_VOLUMES_SQL = f"""
    SELECT ticker, dt, ln(volume) AS log_volume, ln(last_value(volume) OVER earlier) AS prior_log_volume
    {_HELD_OUT_BARS}
"""


def predict_volume_surge(
    spark: SparkSession, folder: str, cutoff: Day = MODEL_CUTOFF
) -> DataFrame:
    """Predict the probability that next-bar volume is at least twice its trailing mean, from ``cutoff`` onward."""
    return volume.predict_volume_surge(Warehouse(spark, folder).prices(), cutoff)


HELD_OUT_SURGES_SQL = f"SELECT ticker, dt, 10 * volume >= sum(volume) OVER earlier AS surged {_HELD_OUT_BARS}"


def infer_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each company's industry from its returns, to impute missing labels and validate existing ones."""
    source = Warehouse(spark, folder)
    return industry.infer_industry(source.prices(), source.read(ENTITIES))


COMPANIES_WITH_HISTORY_SQL = f"""
    SELECT cik, ticker, industry FROM dim_entity
    WHERE ticker IN (SELECT ticker FROM {sql.DAILY_RETURNS} GROUP BY 1 HAVING count(*) >= 60)
"""


def detect_bad_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw bars that are likely vendor errors, each with an anomaly score and a reason."""
    source = Warehouse(spark, folder)
    return bad_ticks.detect_bad_ticks(source.read(RAW_BARS), source.prices())
