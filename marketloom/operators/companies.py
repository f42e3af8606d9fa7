"""Map tickers to companies by SEC Central Index Key (CIK)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, upper

from marketloom.functions.keys import cik_number, normalize_cik
from marketloom.operators.components import connected_components
from marketloom.operators.summaries import ticker_coverage


def resolve_cik(tickers: DataFrame, cik_map: DataFrame) -> DataFrame:
    """Add each ticker's ten-digit ``cik``: the lowest if there are several matches, null if there are none."""
    cik_by_ticker = cik_map.groupBy(upper("ticker").alias("ticker")).agg(
        F.min(normalize_cik(col("cik"))).alias("cik")
    )
    return tickers.join(cik_by_ticker, "ticker", "left")


def company_tickers(cik_map: DataFrame) -> DataFrame:
    """Return the alphabetically first ticker per numeric ``cik``, so share classes don't duplicate a company."""
    cik = normalize_cik(col("cik")).try_cast("bigint")
    return cik_map.groupBy(cik.alias("cik")).agg(F.min(upper("ticker")).alias("ticker"))


def ticker_companies(entities: DataFrame) -> DataFrame:
    """Return the company with the lowest ``cik`` for each ticker, along with its ``industry``."""
    return (
        entities.filter(col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(F.min("cik").alias("cik"), min_by("industry", "cik").alias("industry"))
    )


def ticker_industries(entities: DataFrame) -> DataFrame:
    """Return the ``industry`` of each ticker whose company has one."""
    return ticker_companies(entities).select("ticker", "industry").dropna()


def security_master(
    universe: DataFrame,
    prices: DataFrame,
    cik_map: DataFrame,
    entities: DataFrame,
    profiles: DataFrame,
) -> DataFrame:
    """Return one row per listed or priced ticker, with its CIK, industry, profile and price coverage."""
    tickers = universe.withColumn("listed", lit(True)).join(
        ticker_coverage(prices), "ticker", "full"
    )
    industries = entities.select(col("cik").alias("number"), "industry")
    return (
        resolve_cik(tickers, cik_map)
        .join(profiles.select("ticker", "name", "market_cap"), "ticker", "left")
        .join(industries, col("cik").try_cast("bigint") == col("number"), "left")
        .select(
            "ticker",
            "listed",
            "cik",
            "industry",
            "name",
            "market_cap",
            "latest_date",
            "days",
        )
        .fillna({"listed": False, "days": 0})
    )


def company_identity_groups(cik_map: DataFrame, entities: DataFrame) -> DataFrame:
    """Group tickers that are transitively connected by shared CIKs.

    If a group has several companies, joining prices to filings by ticker is ambiguous.
    """
    ticker = upper("ticker").alias("ticker")
    ticker_ciks = (
        cik_map.select(ticker, cik_number(col("cik")).alias("number"))
        .unionByName(entities.select(ticker, col("cik").cast("string").alias("number")))
        .filter((col("ticker") != "") & col("number").isNotNull())
    )
    # Link each company's tickers to the alphabetically first one. This star graph avoids an edge for every pair.
    anchors = ticker_ciks.groupBy("number").agg(F.min("ticker").alias("anchor"))
    edges = ticker_ciks.join(anchors, "number").select(
        col("ticker").alias("node"), col("anchor").alias("neighbour")
    )
    components = connected_components(edges).withColumnRenamed("node", "ticker")

    members = (
        ticker_ciks.select("ticker", lit(0).alias("companies"))
        .unionByName(
            anchors.select(col("anchor").alias("ticker"), lit(1).alias("companies"))
        )
        .groupBy("ticker")
        .agg(F.sum("companies").alias("companies"))
        .join(components, "ticker", "left")
        .withColumn("component", coalesce("component", "ticker"))
    )
    groups = members.groupBy("component").agg(
        F.min("ticker").alias("group_ticker"),
        count("*").alias("num_tickers"),
        F.sum("companies").alias("num_companies"),
    )
    return members.join(groups, "component").select(
        "ticker", "group_ticker", "num_tickers", "num_companies"
    )
