"""Fundamentals analysis: growth, peer rankings, restatements and concept coverage."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    datediff,
    get,
    inline_outer,
    lag,
    lit,
    size,
    struct,
    substring_index,
    trim,
    unix_date,
    when,
    year,
)

from marketloom.functions.measures import approx_distinct, ratio_to_positive
from marketloom.operators.mart import ANNUAL_FORM, METRICS, StarSchema, filing_metric
from marketloom.operators.merge import dedupe_by_key
from marketloom.operators.ranking import with_rank
from marketloom.sources import storage

FIGURE_KEY = ("cik", "concept_id", "unit_id", "period_start", "period_end")
# Minimum and maximum number of days between a fiscal period's start and end dates.
QUARTER_DAYS = (75, 120)
YEAR_DAYS = (350, 380)


def current_period_figures(star: StarSchema, units: DataFrame) -> DataFrame:
    """Return the current-period mart metrics for each quarterly or annual report and ``currency``.

    The current period ends on the latest end date among the report's duration facts, regardless of concept or
    value, excluding those that end after the filing date. Only values for the quarter (or year, in an annual report)
    ending on that date are used. Missing or null values yield a null metric, with no fallback to prior-year or
    year-to-date values. ``shares_out`` is the latest share count on or after the period end. A report with no
    current-period monetary values produces one row with a null currency.
    """
    end = col("span.end")
    concept = col("concept")
    value = col("value")
    periods = (
        star.facts.filter(col("period_start").isNotNull())
        .select("accn", "period_end")
        .distinct()
    )
    has_ended = col("filed_date").isNull() | (col("period_end") <= col("filed_date"))
    reports = (
        star.reports.drop("period_end")
        .join(periods, "accn", "left")
        .groupBy("accn", "cik", "form", "fy", "fp")
    )
    reports = storage.materialize(
        reports.agg(F.max(when(has_ended, col("period_end"))).alias("period_end"))
    )

    days = datediff(end, "span.start")
    full_period = when(col("form") == ANNUAL_FORM, days.between(*YEAR_DAYS)).otherwise(
        days.between(*QUARTER_DAYS)
    )
    is_share_count = concept == METRICS["shares_out"]
    covers_period = (end == col("period_end")) & full_period
    is_current = when(is_share_count, end >= coalesce("period_end", end)).otherwise(
        covers_period
    )
    # Per-share units have the form ``USD / shares``.
    currency = when(~is_share_count, trim(substring_index("unit_key", "/", 1)))
    monetary_metrics = {
        metric: name for metric, name in METRICS.items() if metric != "shares_out"
    }
    report_metrics = (
        star.named_facts.filter(concept.isin(*METRICS.values()))
        .join(reports, "accn")
        .filter(is_current)
        .join(units, "unit_id", "left")
        .groupBy("accn", is_share_count.alias("is_count"), currency.alias("currency"))
        .agg(
            F.max(when(is_share_count, struct(end, value)))["value"].alias(
                "shares_out"
            ),
            *[
                F.max(when(concept == name, value)).alias(metric)
                for metric, name in monetary_metrics.items()
            ],
        )
        .groupBy("accn")
        .agg(
            F.max("shares_out").alias("shares_out"),
            collect_list(
                when(~col("is_count"), struct("currency", *monetary_metrics))
            ).alias("by_currency"),
        )
    )
    return (
        reports.join(report_metrics, "accn", "left")
        .join(star.entities, "cik")
        .select("*", inline_outer("by_currency"))
        .select(
            "accn",
            "cik",
            "ticker",
            "form",
            "fy",
            "fp",
            "period_end",
            "currency",
            *METRICS,
        )
    )


def trailing_twelve_months(
    facts: DataFrame,
    filings: DataFrame,
    concepts: DataFrame,
    names: Sequence[str] = ("Revenues", "NetIncomeLoss"),
) -> DataFrame:
    """Return the latest reported quarterly values and their TTM totals per company, named concept and unit.

    Q4 is rarely reported. When a year has exactly its first three quarters, Q4 is computed as the annual value minus
    their sum and flagged as ``derived``. ``ttm_value`` is null unless the four quarters are contiguous. Restatements
    are first deduplicated by period end date, so each series' window size is bounded by the calendar.
    """
    series_key = ["cik", "concept", "unit_id"]
    start = col("period_start")
    end = col("period_end")
    selected_concepts = concepts.filter(col("name").isin(*names)).select(
        "concept_id", col("name").alias("concept")
    )
    days = datediff(end, start)
    is_year = col("is_year")
    order_columns = ["filed_date", "accn", "fact_id"]
    reported_facts = (
        facts.dropna(subset=["cik", "unit_id", "value"])
        .filter(days.between(*QUARTER_DAYS) | days.between(*YEAR_DAYS))
        .join(selected_concepts, "concept_id")
        .join(filings.select("accn", "filed_date").dropna(), "accn")
        .select(
            *series_key,
            days.between(*YEAR_DAYS).alias("is_year"),
            start,
            end,
            "value",
            *order_columns,
        )
    )
    latest_facts = dedupe_by_key(
        reported_facts, [*series_key, "is_year", "period_end"], order_columns
    )

    def are_contiguous(periods: Column, expected_count: int) -> Column:
        adjacent_pairs = pairwise(get(periods, i) for i in range(expected_count))
        gaps = [
            datediff(later["period_start"], earlier["period_end"])
            for earlier, later in adjacent_pairs
        ]
        return reduce(and_, [gap == 1 for gap in gaps], size(periods) == expected_count)

    def sum_values(periods: Column) -> Column:
        return aggregate(periods, lit(0.0), lambda acc, period: acc + period["value"])

    window = Window.partitionBy(*series_key).orderBy(unix_date(end))
    period = struct(start, end, "value")
    trailing_quarters = collect_list(when(~is_year, period)).over(
        window.rangeBetween(-YEAR_DAYS[1], 0)
    )
    quarters = col("inside")
    last_four_quarters = col("last_four")
    q3_end = get(quarters, 2)["period_end"]
    only_q4_missing = (
        are_contiguous(quarters, 3)
        & (get(quarters, 0)["period_start"] == start)
        & (q3_end < end)
    )
    return (
        latest_facts.withColumn("inside", trailing_quarters)
        .withColumn(
            "inside", F.filter(quarters, lambda quarter: quarter["period_end"] >= start)
        )
        .filter(~is_year | only_q4_missing)
        .select(
            *series_key,
            when(is_year, date_add(q3_end, 1)).otherwise(start).alias("period_start"),
            end,
            when(is_year, col("value") - sum_values(quarters))
            .otherwise(col("value"))
            .alias("value"),
            is_year.alias("derived"),
        )
        .withColumn("last_four", collect_list(period).over(window.rowsBetween(-3, 0)))
        .withColumn(
            "ttm_value",
            when(are_contiguous(last_four_quarters, 4), sum_values(last_four_quarters)),
        )
        .drop("last_four")
    )


def fiscal_revenue(star: StarSchema) -> DataFrame:
    """Return the maximum reported revenue per company, fiscal year and fiscal period."""
    return (
        filing_metric(star, "revenue")
        .join(
            star.reports.filter(col("fy").isNotNull() & col("fp").isNotNull()), "accn"
        )
        .groupBy("cik", "fy", "fp")
        .agg(F.max("revenue").alias("revenue"))
        .join(star.entities, "cik")
        .select("cik", "ticker", "industry", "fy", "fp", "revenue")
    )


def revenue_growth(star: StarSchema) -> DataFrame:
    """Compute year-over-year revenue growth against the same fiscal period exactly one year earlier."""
    window = Window.partitionBy("cik", "fp").orderBy("fy")
    revenue = col("revenue")
    prior_revenue = col("prior_revenue")
    return (
        fiscal_revenue(star)
        .drop("industry")
        .withColumn(
            "prior_revenue",
            when(lag("fy").over(window) + 1 == col("fy"), lag(revenue).over(window)),
        )
        .withColumn("growth", ratio_to_positive(revenue - prior_revenue, prior_revenue))
    )


def peer_revenue_ranks(star: StarSchema) -> DataFrame:
    """Compute each company's revenue rank and share within its industry for every fiscal period."""
    peer_group_key = ["industry", "fy", "fp"]
    revenues = storage.materialize(
        fiscal_revenue(star).filter(col("industry").isNotNull())
    )
    totals = revenues.groupBy(*peer_group_key).agg(
        count("*").alias("num_peers"), F.sum("revenue").alias("total")
    )
    revenue_share = ratio_to_positive(col("revenue"), col("total"))
    return (
        with_rank(revenues, peer_group_key, "revenue", "revenue_rank")
        .join(totals, peer_group_key)
        .select(
            *revenues.columns,
            "num_peers",
            "revenue_rank",
            revenue_share.alias("revenue_share"),
        )
    )


def restated_facts(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Return facts that a company reported with multiple distinct values, with their first and latest filings."""
    report = struct("filed_date", "accn", "fact_id", "value")
    first_report = F.min(report)
    latest_report = F.max(report)
    return (
        facts.dropna(subset=["cik", "concept_id", "unit_id", "period_end", "value"])
        .join(
            filings.select("accn", "filed_date").filter(col("filed_date").isNotNull()),
            "accn",
        )
        .groupBy(*FIGURE_KEY)
        .agg(
            count("*").alias("reports"),
            count_distinct("value").alias("distinct_values"),
            first_report["accn"].alias("first_accn"),
            first_report["value"].alias("first_value"),
            latest_report["accn"].alias("latest_accn"),
            latest_report["value"].alias("latest_value"),
        )
        .filter(col("distinct_values") > 1)
    )


def approx_concept_coverage(facts: DataFrame, concepts: DataFrame) -> DataFrame:
    """Return the fact count and approximate distinct company and filing counts per concept and year."""
    return (
        facts.filter(col("period_end").isNotNull())
        .groupBy("concept_id", year("period_end").alias("year"))
        .agg(
            count("*").alias("num_facts"),
            approx_distinct("cik").alias("num_companies"),
            approx_distinct("accn").alias("num_filings"),
        )
        .join(concepts, "concept_id")
        .select(
            "concept_id",
            "ns",
            "name",
            "year",
            "num_facts",
            "num_companies",
            "num_filings",
        )
    )
