"""Market-wide analytics: trading calendar, breadth, industry returns and ticker betas.

DataFrames with one row per day or month are broadcast, since the calendar bounds their size regardless of input size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    datediff,
    lit,
    percentile_approx,
    posexplode,
    product,
    regr_intercept,
    regr_r2,
    regr_slope,
    size,
    sort_array,
    trunc,
    when,
)

from marketloom.functions.measures import relative_change, varies
from marketloom.operators.companies import ticker_industries
from marketloom.operators.indicators import daily_returns, lag_bars
from marketloom.operators.ranking import Distribution
from marketloom.operators.screens import Band

RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def market_calendar(prices: DataFrame) -> DataFrame:
    """Return each trading day (a date with any bar), with its sequence number and previous and next trading days."""
    days = (
        prices.select("dt").distinct().agg(sort_array(collect_list("dt")).alias("days"))
    )
    num_days = size("days")
    calendar_entries = arrays_zip(
        col("days").alias("dt"),
        F.slice(array_prepend("days", lit(None).cast("date")), 1, num_days).alias(
            "day_before"
        ),
        F.slice("days", 2, num_days).alias("day_after"),
    )
    return days.select(posexplode(calendar_entries).alias("day_number", "day")).select(
        "day_number", "day.*"
    )


def daily_jump_history(prices: DataFrame, band: Band) -> DataFrame:
    """Screen the full history for price changes within ``band`` between consecutive trading days."""
    day_pairs = market_calendar(prices).select(
        col("day_before").alias("start_date"), col("dt").alias("end_date")
    )
    jumps = (
        prices.select(
            "ticker",
            lag_bars("dt").alias("start_date"),
            lag_bars("close").alias("start_price"),
            col("dt").alias("end_date"),
            col("close").alias("end_price"),
        )
        .withColumn("pct_change", relative_change(col("start_price"), col("end_price")))
        .filter(col("pct_change").between(*band))
    )
    return jumps.join(
        broadcast(day_pairs), ["start_date", "end_date"], "left_semi"
    ).select(*jumps.columns)


def find_coverage_gaps(prices: DataFrame) -> DataFrame:
    """Return the ranges of trading days missing between a ticker's consecutive bars."""
    calendar = broadcast(market_calendar(prices))
    return (
        prices.select(
            "ticker", lag_bars("dt").alias("stopped"), col("dt").alias("resumed")
        )
        .filter(datediff("resumed", "stopped") > 1)
        .join(calendar.alias("before"), col("stopped") == col("before.dt"))
        .join(calendar.alias("after"), col("resumed") == col("after.dt"))
        .select(
            "ticker",
            col("before.day_after").alias("gap_start"),
            col("after.day_before").alias("gap_end"),
            (col("after.day_number") - col("before.day_number") - 1)
            .cast("bigint")
            .alias("missing_days"),
        )
        .filter(col("missing_days") > 0)
    )


def market_breadth(prices: DataFrame) -> DataFrame:
    """Compute daily counts of advancing, declining and unchanged tickers, with the mean and exact median return."""
    distribution = Distribution(daily_returns(prices), ["dt"], "daily_return")
    daily_return = col("daily_return")
    num_tickers = col("count")
    directions = {
        "advancers": daily_return > 0,
        "decliners": daily_return < 0,
        "unchanged": daily_return == 0,
    }
    daily_stats = distribution.values.groupBy("dt").agg(
        F.sum(num_tickers).alias("num_tickers"),
        *[
            F.sum(when(condition, num_tickers).otherwise(0)).alias(name)
            for name, condition in directions.items()
        ],
        (F.sum(daily_return * num_tickers) / F.sum(num_tickers)).alias("avg_return"),
    )
    return daily_stats.join(distribution.median("median_return"), "dt")


def industry_returns(prices: DataFrame, entities: DataFrame) -> DataFrame:
    """Compute the equal-weighted return and a cumulative return index (base 100) per industry and day."""
    cumulative_window = (
        Window.partitionBy("industry")
        .orderBy("dt")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        daily_returns(prices)
        .join(ticker_industries(entities), "ticker")
        .groupBy("industry", "dt")
        .agg(count("*").alias("num_tickers"), avg("daily_return").alias("avg_return"))
        .withColumn(
            "index_level", 100 * product(1 + col("avg_return")).over(cumulative_window)
        )
    )


def market_beta(prices: DataFrame, min_returns: int = 60) -> DataFrame:
    """Fit a least-squares regression of each ticker's returns on the equal-weighted market return."""
    returns = daily_returns(prices)
    market_returns = returns.groupBy("dt").agg(
        avg("daily_return").alias("market_return")
    )
    regression_columns = ("daily_return", "market_return")
    regressions = (
        returns.join(broadcast(market_returns), "dt")
        .groupBy("ticker")
        .agg(
            count("*").alias("num_returns"),
            regr_intercept(*regression_columns).alias("alpha"),
            regr_slope(*regression_columns).alias("beta"),
            when(varies("daily_return"), regr_r2(*regression_columns)).alias(
                "r_squared"
            ),
            varies("market_return").alias("market_varies"),
        )
    )
    return regressions.filter(
        (col("num_returns") >= min_returns) & col("market_varies")
    ).drop("market_varies")


def approx_return_quantiles(prices: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute approximate quantiles of all daily returns per month, with a rank error of at most ``1 / accuracy``."""
    quantiles = percentile_approx(
        "daily_return", list(RETURN_QUANTILES.values()), accuracy
    )
    return (
        daily_returns(prices)
        .groupBy(trunc("dt", "month").alias("month_start"))
        .agg(
            count("*").alias("num_returns"),
            *[quantiles[i].alias(name) for i, name in enumerate(RETURN_QUANTILES)],
        )
    )


def approx_liquidity_tiers(
    prices: DataFrame, num_tiers: int = 10, accuracy: int = 1000
) -> DataFrame:
    """Compute each ticker's monthly mean dollar volume and its ``tier`` in that month, where 1 is the least liquid.

    Tier boundaries come from a quantile sketch, which avoids sorting each month.
    """
    monthly = (
        prices.filter((col("close") > 0) & (col("volume") >= 0))
        .groupBy("ticker", trunc("dt", "month").alias("month_start"))
        .agg(avg(col("close") * col("volume")).alias("dollar_volume"))
    )
    quantiles = [tier / num_tiers for tier in range(1, num_tiers)]
    bounds = monthly.groupBy("month_start").agg(
        percentile_approx("dollar_volume", quantiles, accuracy).alias("cuts")
    )
    tier = 1 + size(F.filter("cuts", lambda bound: bound < col("dollar_volume")))
    return monthly.join(broadcast(bounds), "month_start").select(
        *monthly.columns, tier.alias("tier")
    )
