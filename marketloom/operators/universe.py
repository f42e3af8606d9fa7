"""Build the ticker universe and determine which tickers need fetching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, upper, when

from marketloom.functions.dates import Day, day_start
from marketloom.functions.symbols import clean_symbol, file_ticker, is_price_file

# Exchange-traded funds that are tracked even if they appear in no symbol list.
PRICE_FUNDS = ("SPY", "QQQ", "SOXL", "SOXS", "VOO", "SOXX", "XLK")
PROFILE_FUNDS = (*PRICE_FUNDS, "IBIT")


def build_ticker_universe(
    listings: DataFrame, funds: Sequence[str] = PRICE_FUNDS
) -> DataFrame:
    """Return distinct tickers from ``listings`` and ``funds``. ``abc.b`` and ``ABC^B`` both normalize to ``ABC-B``."""
    fund_symbols = explode(lit(list(funds)).cast("array<string>")).alias("symbol")
    symbols = listings.select("symbol").unionByName(
        listings.sparkSession.range(0, 1, 1, 1).select(fund_symbols)
    )
    return (
        symbols.select(clean_symbol(col("symbol")).alias("ticker")).dropna().distinct()
    )


def file_freshness(files: DataFrame, run_date: Day) -> DataFrame:
    """Return each ticker's latest file landing time and whether it is on or after ``run_date`` (UTC).

    ``files`` only needs ``file_name`` and ``landed_at``, so it can be raw bars or a directory listing.
    """
    file_name = col("file_name")
    return (
        files.filter(is_price_file(file_name))
        .groupBy(file_ticker(file_name).alias("ticker"))
        .agg(F.max("landed_at").alias("last_landed_at"))
        .withColumn("fresh", col("last_landed_at") >= day_start(run_date))
    )


def build_price_worklist(universe: DataFrame, freshness: DataFrame) -> DataFrame:
    """Return tickers whose prices need fetching, labeled ``new`` (no file yet) or ``stale``."""
    reason = when(col("fresh").isNull(), "new").when(~col("fresh"), "stale")
    return (
        universe.join(freshness, "ticker", "left")
        .select("ticker", reason.alias("reason"))
        .dropna()
    )


def build_profile_worklist(universe: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return tickers without a profile. Profiles never expire."""
    return universe.join(profiles.select("ticker").distinct(), "ticker", "left_anti")


def worklist_counts(universe: DataFrame, freshness: DataFrame) -> DataFrame:
    """Count listed, fresh, stale and to-fetch tickers in one row. Fresh and stale include those no longer listed."""
    is_listed = col("listed")
    is_fresh = col("fresh")
    return (
        universe.withColumn("listed", lit(True))
        .join(freshness, "ticker", "full")
        .agg(
            count_if(is_listed).alias("universe_count"),
            count_if(is_fresh).alias("fresh_count"),
            count_if(~is_fresh).alias("stale_count"),
            count_if(is_listed & ~is_fresh.eqNullSafe(True)).alias("fetch_count"),
        )
    )


def filter_responses_by_ticker(responses: DataFrame, tickers: DataFrame) -> DataFrame:
    """Filter vendor responses to the given tickers, ignoring the letter case used in the request."""
    return responses.withColumn("ticker", upper("ticker")).join(
        tickers, "ticker", "left_semi"
    )
