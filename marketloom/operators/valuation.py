"""Join prices with filings. A report is considered public from the day after it was filed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    explode,
    floor,
    last,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from marketloom.functions.dates import Day, Period, as_date
from marketloom.functions.measures import ratio_to_positive, simple_return
from marketloom.operators.companies import ticker_companies
from marketloom.operators.lookups import within
from marketloom.operators.mart import (
    ANNUAL_FORM,
    METRICS,
    StarSchema,
    filing_metric,
    filing_metrics,
)
from marketloom.operators.merge import dedupe_by_key
from marketloom.operators.ranking import exact_median
from marketloom.sources import storage


def prices_with_fundamentals(prices: DataFrame, star: StarSchema) -> DataFrame:
    """Enrich each bar with the metrics of its company's latest public report as of that date.

    The as-of join unions bars with reports and forward-fills the latest report per ticker. This shuffles
    the bars once and avoids joining each to all earlier reports. Reports are deduplicated to one per company
    and day, so window partition size is bounded by the date range regardless of filing volume.
    """
    companies = ticker_companies(star.entities).select("ticker", "cik")
    reports = (
        star.reports.filter(col("filed_date").isNotNull())
        .groupBy("cik", col("filed_date").alias("dt"))
        .agg(F.max("accn").alias("accn"))
        .join(filing_metrics(star), "accn", "left")
        .join(companies, "cik")
    )
    # Company rows have a null date and sort first, supplying the cik for bars before the first report.
    report_events = reports.unionByName(companies, allowMissingColumns=True).select(
        "ticker", "dt", struct("cik", "accn", *METRICS).alias("report")
    )
    is_report = col("report").isNotNull()
    as_of_window = (
        Window.partitionBy("ticker")
        .orderBy("dt", is_report)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        prices.select("ticker", "dt", "close")
        .unionByName(report_events, allowMissingColumns=True)
        .withColumn("known", last("report", ignorenulls=True).over(as_of_window))
        .filter(~is_report)
        .select("ticker", "dt", "close", "known.*")
        .withColumn("market_value", col("close") * col("shares_out"))
    )


def peer_valuation(prices: DataFrame, star: StarSchema, as_of_date: Day) -> DataFrame:
    """Compare each company's P/E ratio on ``as_of_date`` with its industry median, using its latest annual report."""
    public_filings = star.filings.filter(
        (col("form") == ANNUAL_FORM) & (col("filed_date") < lit(as_date(as_of_date)))
    )
    latest_filings = dedupe_by_key(
        public_filings.select("cik", "filed_date", "accn"),
        ["cik"],
        ["filed_date", "accn"],
    )
    earnings = latest_filings.join(filing_metric(star, "eps_diluted"), "accn").filter(
        col("eps_diluted") > 0
    )
    closes = within(prices, Period.of(as_of_date)).filter(col("close") > 0)
    ratios = (
        star.entities.filter(col("industry").isNotNull())
        .join(earnings, "cik")
        .join(closes, "ticker")
        .select("cik", "ticker", "industry", "close", "eps_diluted")
        .withColumn("pe_ratio", try_divide("close", "eps_diluted"))
    )
    ratios = storage.materialize(ratios)
    medians = exact_median(ratios, ["industry"], "pe_ratio", "industry_median_pe")
    relative_pe = try_divide("pe_ratio", "industry_median_pe")
    return ratios.join(medians, "industry").select(
        *ratios.columns, "industry_median_pe", relative_pe.alias("relative_pe")
    )


def filing_reaction(
    prices: DataFrame, star: StarSchema, reaction_days: int = 7, baseline_days: int = 28
) -> DataFrame:
    """Compute the return and volume ratio around each quarterly or annual filing.

    The return runs from the last positive adjusted close before the filing date to the first after it, each
    at most ``reaction_days`` away. Mean volume over the ``reaction_days`` starting on the filing date is
    compared with the preceding ``baseline_days``. All intervals are in calendar days.
    """
    filings = (
        star.reports.join(star.entities, "cik")
        .select("accn", "ticker", "filed_date")
        .dropna()
    )
    lookback_days = max(reaction_days, baseline_days)

    # Turn the range join into an equi-join on date buckets as wide as the range, so each range spans at most two.
    def date_bucket(date_col: str, offset_days: int = 0):
        return floor(
            (unix_date(date_col) + offset_days) / (lookback_days + reaction_days + 1)
        )

    buckets = sequence(
        date_bucket("filed_date", -lookback_days),
        date_bucket("filed_date", reaction_days),
    )
    events = (
        filings.select("ticker", "filed_date")
        .distinct()
        .withColumn("stretch", explode(buckets))
    )

    days_from_filing = datediff("dt", "filed_date")
    valid_price_date = when(col("adj_close") > 0, col("dt"))
    date_before = when(days_from_filing.between(-reaction_days, -1), valid_price_date)
    date_after = when(days_from_filing.between(1, reaction_days), valid_price_date)
    reaction_volume = avg(
        when(days_from_filing.between(0, reaction_days - 1), col("volume"))
    )
    baseline_volume = avg(
        when(days_from_filing.between(-baseline_days, -1), col("volume"))
    )
    reactions = (
        prices.withColumn("stretch", date_bucket("dt"))
        .join(events, ["ticker", "stretch"])
        .groupBy("ticker", "filed_date")
        .agg(
            F.max(date_before).alias("before_dt"),
            F.min(date_after).alias("after_dt"),
            simple_return(
                max_by("adj_close", date_before), min_by("adj_close", date_after)
            ).alias("pct_change"),
            ratio_to_positive(reaction_volume, baseline_volume).alias("volume_ratio"),
        )
        .dropna(subset=["before_dt", "after_dt"])
    )
    return filings.join(reactions, ["ticker", "filed_date"]).select(
        "accn", *reactions.columns
    )
