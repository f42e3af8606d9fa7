"""Infer a company's industry from its daily returns.

Companies in the same industry have correlated residual (market-adjusted) returns. Averaging these over
the labelled companies gives a daily factor per industry, and each company is assigned to the most
similar factor. This is a nearest-centroid classifier, so it avoids pairwise comparison of companies.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    rint,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from marketloom.operators.indicators import daily_returns
from marketloom.operators.merge import dedupe_by_key
from marketloom.sources import storage

# Returns are clipped to this multiple of the ticker's mean absolute return.
MAX_MOVE = 3.0
# Fixed-point scale. Residuals are summed as integers so that subtracting one company from a sum is exact.
MOVE_RESOLUTION = 10_000
# Shrink each factor as if this many extra companies had zero residuals, to reduce noise on thinly traded days.
SHRINKAGE = 3


def compute_residual_returns(prices: DataFrame, min_returns: int) -> DataFrame:
    """Compute the scaled residual return (``move``) per ticker and day after removing the market component."""
    by_ticker = Window.partitionBy("ticker")
    scaled, market = col("scaled"), col("market")
    normalised_return = zeroifnull(
        try_divide("daily_return", avg(F.abs("daily_return")).over(by_ticker))
    )
    returns = (
        daily_returns(prices)
        .withColumns(
            {"returns": F.count("*").over(by_ticker), "scaled": normalised_return}
        )
        .filter(col("returns") >= min_returns)
        .withColumn("scaled", greatest(least(scaled, lit(MAX_MOVE)), lit(-MAX_MOVE)))
    )
    # Safe to broadcast: there is only one row per day.
    market_returns = broadcast(returns.groupBy("dt").agg(avg(scaled).alias("market")))
    beta = zeroifnull(
        try_divide(
            F.sum(scaled * market).over(by_ticker),
            F.sum(market * market).over(by_ticker),
        )
    )
    residual = rint((scaled - beta * market) * MOVE_RESOLUTION).cast("bigint")
    return returns.join(market_returns, "dt").select(
        "ticker", "dt", residual.alias("move")
    )


def infer_industry(
    prices: DataFrame, entities: DataFrame, min_returns: int = 60
) -> DataFrame:
    """Return ``predicted_industry`` for each company whose ticker has at least ``min_returns`` returns.

    Factors are leave-one-out: a company is excluded from its own industry's factor, which prevents label
    leakage and makes the share of correct predictions a fair measure of accuracy. The model is fitted eagerly.
    """
    residuals = storage.materialize(compute_residual_returns(prices, min_returns))
    companies = entities.join(residuals.select("ticker").distinct(), "ticker").select(
        "cik", "ticker", "industry"
    )
    # Companies with the same ticker and label get the same prediction, so score each such group once.
    company_groups = companies.groupBy("ticker", "industry").agg(
        F.count("*").alias("companies")
    )
    observations = residuals.join(company_groups, "ticker")
    factors = storage.materialize(
        observations.filter(col("industry").isNotNull())
        .groupBy("dt", col("industry").alias("candidate"))
        .agg(
            F.sum(col("move") * col("companies")).alias("total"),
            F.sum("companies").alias("members"),
        )
    )

    is_own_industry = col("industry").eqNullSafe(col("candidate")).cast("int")
    peer_count = col("members") - is_own_industry
    factor = (col("total") - is_own_industry * col("move")) / (peer_count + SHRINKAGE)
    similarity = try_divide(F.sum(col("move") * factor), sqrt(F.sum(factor * factor)))
    scores = (
        observations.join(factors, "dt")
        .filter(peer_count > 0)
        .groupBy(struct("ticker", "industry").alias("subject"), "candidate")
        .agg((-similarity).alias("distance"))
        .filter(col("distance").isNotNull())
    )
    best_candidates = dedupe_by_key(
        scores, ["subject"], ["distance", "candidate"], keep="first"
    )
    prediction = coalesce("candidate", _most_common_other_label(companies))
    return (
        companies.withColumn("subject", struct("ticker", "industry"))
        .join(best_candidates, "subject", "left")
        .select(*companies.columns, prediction.alias("predicted_industry"))
    )


def _most_common_other_label(companies: DataFrame) -> Column:
    """Return the other companies' most common label, the fallback when no dates overlap with a labelled company."""
    label_counts = (
        companies.filter(col("industry").isNotNull()).groupBy("industry").count()
    )
    candidates = []
    for label, count in label_counts.orderBy(desc("count"), "industry").take(2):
        peer_count = count - col("industry").eqNullSafe(label).cast("bigint")
        candidates.append(
            when(
                peer_count > 0,
                struct((-peer_count).alias("order"), lit(label).alias("label")),
            )
        )
    return (
        array_min(array(*candidates))["label"]
        if candidates
        else lit(None).cast("string")
    )
